"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def documents(spark, texts, schema: str = SCHEMA):
    """Rows with ascending ids, or with the id given beside a text."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)], schema)


def odd_texts(seed: int = 3) -> list:
    """Nulls, blanks, repeated rows, one long text, odd white space, shared and periodic passages."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    own = [prose(rng, 80) for _ in range(6)]
    return [None, "", " \t\n", own[0], own[0], f"{own[1]} {passage} {own[2]}", f"{passage}\n{own[3]}", "one two",
            f"{own[4]}  {passage.replace(' ', chr(10), 5)}", "same " * 90, prose(rng, 6000), "Ünï cödé \U0001F600 " * 20,
            (None, own[5]), (3, own[0]), (7, "seven " + own[5]), "\v\f\r" + own[4]]
