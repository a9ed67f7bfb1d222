"""SimHash components against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from eventlake.llm import fingerprints
from tests.llm.corpora import documents, odd_texts, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """Least position that links of at most three bits reach from each."""
    own = list(range(len(prints)))
    values = np.array(prints, np.uint64)
    todo, seen = [], set()
    for start in range(len(prints)):
        if start in seen:
            continue
        seen.add(start)
        todo = [start]
        while todo:
            at = todo.pop()
            own[at] = start
            near = np.flatnonzero(np.bitwise_count(values ^ values[at]) <= 3).tolist()
            todo += [n for n in near if n not in seen]
            seen.update(near)
    return own


def test_documents_have_the_component_of_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        words = prose(rng, 400, 5000).split()
        for _ in range(8):
            words[rng.randrange(400)] = "Changed"
            texts.append(" ".join(words))
    texts += ["", None, " \n", "One two", "one\vTWO", "one"]
    rows = fingerprints.fingerprint_components(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in rows} == dict(enumerate(prints))
    own = components(prints)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(own))
    assert len(set(own)) < len(texts) - 50


@pytest.mark.parametrize("subtree", [1 << 16, 40])
def test_crowded_fingerprints(spark, monkeypatch, subtree):
    """Clusters of close fingerprints, also where the tries have to be divided further."""
    monkeypatch.setattr(fingerprints, "SUBTREE", subtree)
    rng = random.Random(8)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(120):
            prints.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(7))}))
    prints = sorted(prints)
    own = components(prints)
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    links = fingerprints.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    place = {p: i for i, p in enumerate(signed)}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for one, two in links:
        a, b = sorted((root(place[one]), root(place[two])))
        parent[b] = a
    assert [root(i) for i in range(len(prints))] == own


def test_odd_rows_and_other_columns(spark):
    docs = documents(spark, odd_texts(), "doc_id long, text string, fingerprint string, component_id string, n long")
    rows = fingerprints.fingerprint_components(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if not r["fingerprint"]} == {0}
    assert fingerprints.fingerprint_components(documents(spark, [])).count() == 0


def test_a_very_long_text_is_read_in_parts():
    text = " ".join(f"word{i % 977}" for i in range(400_000))
    words = text.encode().split()
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)], np.uint64)
    bits = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
    assert fingerprints.fingerprint(text) == sum(1 << b for b, on in enumerate(bits) if on)
