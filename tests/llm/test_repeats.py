"""Removal of repeated passages and strings against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm import passage_dedup, repeats, substring_dedup
from eventlake.llm.suffix_merge import common_prefix, decode_run, encode_run, merge_runs
from tests.llm.corpora import documents, odd_texts


def kept_words(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        yield len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()


@pytest.mark.parametrize("group_bytes", [1 << 21, 2000])
def test_repeated_passages(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats.in_groups, "__defaults__", (group_bytes,))
    docs = documents(spark, odd_texts()).withColumn("n_words", F.lit("clash"))
    out = passage_dedup.remove_repeated_passages(docs, 12)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed"]
    got = Counter((r["n_words"], r["n_removed"], " ".join((r["text"] or "").encode().split() and
                   [w.decode() for w in (r["text"] or "").encode().split()])) for r in out.collect())
    assert got == Counter(kept_words([r["text"] for r in docs.collect()], 12))
    assert out.where("text IS NULL").count() == 1
    same = out.where("n_removed = 0").select("doc_id", "text").exceptAll(docs.select("doc_id", "text"))
    assert same.count() == 0


def left_bytes(rows, window):
    most = 1 << 63
    raw = [(most if i is None else i, i, (t or "").encode()) for i, t in rows]
    first = {}
    for rank, _, text in sorted(raw):
        for k in range(len(text) - window + 1):
            first.setdefault(text[k:k + window], rank)
    for rank, i, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if first[text[k:k + window]] < rank:
                gone[k:k + window] = b"\1" * window
        spans = sum(1 for k in range(len(text)) if gone[k] and (k == 0 or not gone[k - 1]))
        yield i, len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()


@pytest.mark.parametrize("group_bytes", [1 << 21, 2000])
def test_strings_of_earlier_documents(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats.in_groups, "__defaults__", (group_bytes,))
    docs = documents(spark, odd_texts(5))
    out = substring_dedup.held_earlier(docs, 50)
    got = Counter((r[0], r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in out.collect())
    assert got == Counter(left_bytes([(r["doc_id"], r["text"]) for r in docs.collect()], 50))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert passage_dedup.remove_repeated_passages(docs).count() == 0
    assert substring_dedup.held_earlier(docs).count() == 0


def test_merge_of_front_coded_runs():
    rng, width = random.Random(1), 12
    for _ in range(100):
        runs = []
        for _ in range(rng.randint(1, 9)):
            run = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(1, width))) for _ in range(rng.randint(1, 20)))
            shared, rest = encode_run(run, width)
            runs.append(decode_run(shared, bytes(map(len, run)), rest, width))
            assert runs[-1] == [int.from_bytes(s.ljust(width, b"\0"), "big") for s in run]
        places, out = [0] * len(runs), []
        for run, shared in merge_runs(runs, width):
            out.append(runs[run][places[run]])
            places[run] += 1
            assert len(out) == 1 or shared == common_prefix(*out[-2:], width)
        assert out == sorted(x for run in runs for x in run)
