"""Nearest-word search under Levenshtein distance without comparing every pair.

Deletion neighbourhoods (as in SymSpell): if two strings are within edit distance
``d``, deleting at most ``d`` characters from each gives a common string (each
substitution costs one deletion on both sides, each insertion or deletion one on one
side). Joining on those variants finds every pair within ``d`` exactly, as an
equi-join; the exact distance is then computed only for those candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(word: Column, max_deletes: int) -> Column:
    """Distinct strings made by deleting up to ``max_deletes`` code points (the word included)."""
    if max_deletes not in (0, 1, 2):
        raise ValueError("max_deletes must be 0, 1 or 2")
    n = F.char_length(word)

    def drop_at(s: Column, i: Column) -> Column:
        return F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1))

    variants = F.array(word)
    if max_deletes >= 1:
        once = F.transform(F.sequence(F.lit(1), n), lambda i: drop_at(word, i))
        variants = F.concat(variants, F.when(n >= 1, once).otherwise(F.array().cast("array<string>")))
        if max_deletes == 2:
            twice = F.flatten(F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.transform(F.sequence(i, n - 1),
                                      lambda j: drop_at(drop_at(word, i), j))))
            variants = F.concat(variants, F.when(n >= 2, twice).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(variants)


def nearest_words(queries: DataFrame, query_col: str, candidates: DataFrame, cand_col: str,
                  max_distance: int = 2) -> DataFrame:
    """For each query string, the candidate with least Levenshtein distance (ties: smallest
    candidate in code-point order), when that distance is at most ``max_distance``.

    Returns ``(query_col, suggestion, distance)``.
    """
    q = queries.select(F.col(query_col).alias("q")).distinct()
    c = candidates.select(F.col(cand_col).alias("c")).distinct()
    # Longer strings can't match, and the number of variants grows with the square of the length.
    longest = c.agg(F.max(F.char_length("c"))).first()[0] or 0
    q = q.where(F.char_length("q") <= longest + max_distance)
    qv = q.select("q", F.explode(deletion_variants(F.col("q"), max_distance)).alias("v"))
    cv = c.select("c", F.explode(deletion_variants(F.col("c"), max_distance)).alias("v"))
    pairs = qv.join(cv, "v").select("q", "c").distinct()
    scored = (pairs.select("q", "c", F.levenshtein("q", "c", max_distance).alias("distance"))
                   .where(F.col("distance").between(0, max_distance)))
    best = scored.groupBy("q").agg(F.min_by(F.struct("c", "distance"), F.struct("distance", "c")).alias("b"))
    return best.select(F.col("q").alias(query_col), F.col("b.c").alias("suggestion"),
                       F.col("b.distance").cast("int").alias("distance"))
