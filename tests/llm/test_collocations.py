"""Phrases against a count of all pairs and triples of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventlake.llm import collocations


def plain_collocations(rows, size, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            cuts = [(10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((score, a, phrase, f[phrase[:k]], f[phrase[k:]]))
        longer = Counter()
        for _, a, phrase, _, _ in kept:
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        kept = [c for c in kept if len(c[2]) == 3 or 100 * longer[c[2]] < 50 * c[1]]
        kept.sort(key=lambda c: (-c[0], -c[1], " ".join(c[2]).encode()))
        out += [(lang, i + 1, " ".join(p), a, l, r, totals[lang], score) for i, (score, a, p, l, r) in enumerate(kept[:size])]
    return sorted(out)


def texts(rng, n):
    names = [f"w{i}" for i in range(150)]
    share = [1 / (i + 1) for i in range(150)]
    fixed = [rng.choices(names, k=3) for _ in range(25)]
    for _ in range(n):
        words = []
        while len(words) < 120:
            words += rng.choice(fixed) if rng.random() < 0.2 else [rng.choices(names, share)[0]]
            if rng.random() < 0.1:
                words[-1] += rng.choice(".,;:!?\n\v\f\r")
        yield " ".join(words).replace("w1 ", "W1\t ")


@pytest.mark.parametrize("size", [12, 60, 2000])
def test_phrases_equal_those_of_all_counts(spark, size):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "en", "de", None, ""]), t) for t in texts(rng, 160)]
    rows += [("en", None), ("fr", None), ("en", ""), (None, " . "), ("es", "una vez " * 30), ("x", "Ünï cÖdÉ \U0001F600 " * 12)]
    found = collocations.collocations(spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int"), size).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, size, 10)


def test_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
