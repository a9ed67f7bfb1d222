"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path

import numpy as np

from eventlake.llm import near_duplicates
from tests.llm.corpora import documents, odd_texts, prose


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def runs_of_five(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_hold_all_links(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = prose(rng, 200, 5000)
        texts += [base, base, *[edited(rng, base, rng.randrange(1, 8)) for _ in range(6)]]
    rng.shuffle(texts)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    own = list(range(len(texts)))
    sets = [runs_of_five(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and own[a] != own[b]:
            own = [min(own[a], own[b]) if o in (own[a], own[b]) else o for o in own]
    assert found == dict(enumerate(own))
    assert sum(r["chosen"] for r in rows) == len(set(own))


def test_pairs_within_a_large_template_family(spark):
    rng = random.Random(5)
    template = prose(rng, 300, 5000).split()
    texts = []
    for _ in range(1500):
        at = rng.randrange(250)
        text = " ".join(template[:at] + prose(rng, 45, 10 ** 6).split() + template[at + 45:])
        texts += [text, edited(rng, text, 4)]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    wrong = sum(found[i] != i - i % 2 for i in range(len(texts)))
    assert wrong == 0


def test_odd_rows_keep_one_of_each_class(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The only near copies are those of the text without an id, which give way to one that has an id.
    different = {(t[1] if isinstance(t, tuple) else t) or "" for t in texts}
    without_id = next(t[1] for t in texts if isinstance(t, tuple) and t[0] is None)
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(different - {without_id})
    assert near_duplicates.without_near_duplicates(documents(spark, [])).count() == 0


def test_shuffled_texts_do_not_stay_on_disk(spark):
    rng = random.Random(3)
    texts = [prose(rng, 2000, 5000) for _ in range(200)]
    docs = documents(spark, texts + [edited(rng, text, 3) for text in texts]).checkpoint()

    def stored():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return sum(f.stat().st_size for d in folders for f in Path(d).rglob("shuffle_*"))

    before = stored()
    found = near_duplicates.near_duplicates(docs)
    assert stored() - before < sum(map(len, texts))
    assert found.where("n_texts = 2").count() == len(docs.collect())


def test_order_counts_in_alignment():
    pieces = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned_share(pieces, pieces, 0.8) == 1
    assert near_duplicates.aligned_share(pieces, np.roll(pieces, 50), 0.8) <= 0.5
