"""The dual-tree search against the score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from eventlake.llm import ranked_search
from tests.llm.corpora import documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_lists(docs, items, size=10):
    """(item_id, rank, doc_id, score), computed document by document."""
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n, length = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(term for _, terms in held for term in terms)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * sum(terms.values()) * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * m)) for t in plain_terms(text)), doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:size]) if score < 0]
    return sorted(out)


@pytest.mark.parametrize("small_nodes", [False, True])
def test_lists_equal_those_of_all_scores(spark, monkeypatch, small_nodes):
    if small_nodes:
        monkeypatch.setattr(ranked_search, "NODE_TERMS", 60)
        monkeypatch.setattr(ranked_search, "NODE_DOCS", 32)
        monkeypatch.setattr(ranked_search, "PASS_BYTES", 2000)
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 300), 3000) for _ in range(400)]
    items = [" ".join(rng.choice(texts).split()[:40]) + " The" for _ in range(40)] + [texts[3]] * 2 + ["w1x", "w1x-W1X w2x"]
    texts += [f"{items[i % 7]} The Ünï-{i % 3}" for i in range(90)]
    found = ranked_search.best_documents(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == plain_lists(enumerate(texts), enumerate(items))


def test_odd_rows(spark):
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    items = [(1, None), (2, ""), (3, texts[3]), (3, texts[3]), (4, "ünï ÜNÏ cödé"), (5, "same same 90"), (6, "unseen")]
    table = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, rank int")
    found = ranked_search.best_documents(documents(spark, texts), table).collect()
    assert sorted(tuple(r) for r in found) == plain_lists(enumerate(texts), sorted(set(items), key=str))
    assert ranked_search.best_documents(documents(spark, []), table).count() == 0
    assert ranked_search.best_documents(documents(spark, texts), table.limit(0)).count() == 0
    without_id = ranked_search.best_documents(documents(spark, [(None, "one two"), (5, "one two"), (6, "three")]),
                                              spark.createDataFrame([(1, "two")], "item_id long, text string"))
    assert [r["doc_id"] for r in without_id.orderBy("rank").collect()] == [5, None]
