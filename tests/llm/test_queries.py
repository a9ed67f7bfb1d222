"""The queries over the standard tables: their columns, their folds and that every document is there."""

from __future__ import annotations

import os
import random
import zlib

import pytest

import corpus_pipeline
from eventlake.llm import (collocations, curriculum, decontamination, fingerprints, html_extraction, language_model,
                           near_duplicates, passage_dedup, quality_classifier, ranked_search, rule_ledger, substring_dedup,
                           toxicity)
from tests.llm.corpora import documents, odd_texts, prose

N = 120


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Small tables made up for the test; every fifth document is junk, every seventh holds a telling word."""
    root = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(13)
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    item = prose(rng, 50)
    while len(texts) < N:
        n = len(texts)
        text = "!!! ### 123 $$$ " * 30 if n % 5 == 0 else prose(rng, 120)
        texts.append(f"{text} {'badword ' * 4 if n % 7 == 0 else ''}{item if n == 50 else ''}")
    tables = {
        "documents": documents(spark, texts),
        "labels": spark.createDataFrame([(i, int(i % 5 != 0), int(i % 7 == 0)) for i in range(12, N)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
        "pages": spark.createDataFrame([(1, "http://a.test/1", "<body><p>One &amp; two</p></body>"), (2, None, None)],
                                       "page_id long, url string, html string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


QUERIES = {
    curriculum.mix_query: ["doc_id", "size", "source_size", "target", "taken"],
    toxicity.toxicity_query: ["doc_id", "held_out", "score", "predicted"],
    language_model.perplexity_query: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    passage_dedup.repeated_passages_query: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    rule_ledger.quality_rules_query: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept"],
    substring_dedup.repeated_strings_query: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    quality_classifier.quality_query: ["doc_id", "held_out", "score", "predicted"],
    near_duplicates.near_duplicates_query: ["doc_id", "class_id"],
    fingerprints.fingerprint_components_query: ["doc_id", "fingerprint", "component_id"],
}
HELD_OUT = {toxicity.toxicity_query: (4, 2), language_model.perplexity_query: (7, 2), quality_classifier.quality_query: (5, 0)}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_one_row_per_document(spark, tables, query):
    rows = query(spark, tables).collect()
    assert set(QUERIES[query]) <= set(rows[0].asDict())
    assert sorted(r["doc_id"] for r in rows) == list(range(N))
    if query in HELD_OUT:
        parts, held = HELD_OUT[query]
        assert all(r["held_out"] == (fold(r["doc_id"], parts) == held) for r in rows)
    if "predicted" in QUERIES[query]:
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    if "kept" in QUERIES[query]:
        assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in rows)
        assert not any(r["base_failed"] and r["kept"] for r in rows)


def test_searches_and_pages(spark, tables):
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks_query(spark, tables).collect()} == {(50, 1)}
    best = ranked_search.best_documents_query(spark, tables).collect()
    assert [r["doc_id"] for r in best if r["rank"] == 1] == [50] and len(best) == 10
    assert {r["lang"] for r in collocations.collocations_query(spark, tables).collect()} == {"en"}
    pages = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_extraction.main_text_query(spark, tables).collect()}
    assert pages == {1: ("One & two", 9), 2: ("", 0)}


def test_the_pipeline_keeps_good_documents(spark, tables, monkeypatch):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:-1])
    docs = corpus_pipeline.run(spark, tables)
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 50 not in kept and not any("###" in (text or "") for text in kept.values())
    clean = {i for i in range(20, N) if i % 5 and i != 50}
    assert len(clean & set(kept)) >= 0.9 * len(clean)
    # The mix reads some sources in part and others more than once.
    read = [r["doc_id"] for r in stages[-1][1](spark, docs, tables).collect()]
    assert set(read) <= set(kept) and len(read) == len(set(read)) > 0
