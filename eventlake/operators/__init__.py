"""Reusable relational building blocks: ranking, de-duplication, sketches, graph
components, fuzzy matching and keyed upserts. All are DataFrame plans."""
