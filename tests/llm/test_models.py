"""The trained models on made-up texts: held-out accuracy, gradients and exact probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm import gru, language_model, quality_classifier, toxicity
from tests.llm.corpora import documents, odd_texts, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: a tenth holds an insult, a fifth is shouted junk."""
    rng, texts, labels = random.Random(5), [], []
    for i in range(600):
        words = prose(rng, rng.randrange(20, 120), 3000).split()
        toxic, good = int(i % 10 == 0), int(i % 5 != 1)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["nitwit", "blockhead"])
        texts.append(" ".join(words) if good else " ".join(w.upper() + "!!" for w in words))
        labels.append((i, good, toxic))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, label):
    right = (F.col("score") >= 0.3) == (F.col(label) == 1)
    return scored.join(labels, "doc_id").where("doc_id % 5 = 0 OR doc_id % 5 = 1").agg(F.avg(right.cast("int"))).first()[0]


def test_quality_on_held_out_rows(spark, labelled):
    docs, labels = labelled
    model = quality_classifier.train(docs, labels, quality_classifier.remainder("doc_id", 5) == 0)
    assert accuracy(quality_classifier.scored(docs, model), labels, "quality") > 0.97


def test_toxicity_on_held_out_rows(spark, labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels, quality_classifier.remainder("doc_id", 4) == 2)
    assert accuracy(toxicity.scored(docs, model), labels, "toxic") > 0.9


@pytest.mark.parametrize("module", [quality_classifier, toxicity])
def test_odd_rows_and_no_labels(spark, module):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, odd_texts()).withColumn("score", F.lit("clash"))
    model = module.train(docs, labels, F.lit(False))
    scores = [r["score"] for r in module.scored(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert module.scored(documents(spark, []), model).count() == 0


def test_network_gradients():
    words = gru.Words(pa.array(["the quick brown fox", "jumps over a lazy dog again and again"]))
    net = gru.GRUClassifier(words.hashes)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    at, _ = words.windows()
    x, mask = net._window_inputs(net.inputs(words), words.which, at)
    labels = np.array([1.0, 0.0])
    g, _ = net.gradients(x, mask, labels)

    def loss():
        logit = net.forward(x, mask)[0]
        return np.mean(np.log1p(np.exp(logit)) - labels * logit)

    for name in ("fx", "fh", "bx", "bh", "attend", "out"):
        flat = net.p[name].reshape(-1)
        value = flat[3]
        flat[3] = value + 1e-3
        high = loss()
        flat[3] = value - 1e-3
        low = loss()
        flat[3] = value
        assert math.isclose((high - low) / 2e-3, g[name].reshape(-1)[3], rel_tol=0.02, abs_tol=1e-6)


@pytest.mark.parametrize("often", [65535, 3])
def test_probabilities_match_the_formula(spark, monkeypatch, often):
    """Also where the counts of frequent pairs have a table of their own."""
    monkeypatch.setattr(language_model, "_OFTEN", often)
    rng = random.Random(9)
    # Few words, so that all counts of counts are there.
    texts = [" ".join(f"w{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(60)) for _ in range(40)]
    corpus, docs = documents(spark, texts), documents(spark, [*texts[:5], None, "W1 unknown w2"])
    seen, pairs = Counter(), Counter()
    tokens = [[*t.split(), 1] for t in texts]
    for t in tokens:
        seen.update(t)
        pairs.update(zip([0, *t], t))

    def discounts(n):
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0.5 for k in (1, 2, 3)]

    before = Counter(v for _, v in pairs)
    high, total = discounts(Counter(pairs.values())), sum(before.values())
    spread = Counter(before.values())
    low = discounts(spread) if all(spread[k] for k in (1, 2, 3, 4)) else [0, 0.5, 0.5, 0.5]
    uniform = sum(low[min(n, 3)] for n in before.values()) / total / (len(seen) + 1)
    follows, left = Counter(), Counter()
    for (u, _), n in pairs.items():
        follows[u] += n
        left[u] += high[min(n, 3)]

    def probability(u, v):
        p = (before[v] - low[min(before[v], 3)]) / total + uniform
        return (pairs[u, v] - high[min(pairs[u, v], 3)] + left[u] * p) / follows[u] if follows[u] else p

    assert math.isclose(sum(probability("w1", v) for v in seen) + left["w1"] / follows["w1"] * uniform, 1)
    rows = {r["doc_id"]: r for r in language_model.perplexity(docs, corpus).collect()}
    for i, text in enumerate([*texts[:5], "", "w1 unknown w2"]):
        own = [*text.split(), 1]
        assert math.isclose(rows[i]["score"], sum(math.log10(probability(u, v)) for u, v in zip([0, *own], own)), rel_tol=1e-9)
        assert rows[i]["n_known"] == sum(v in seen for v in own) and rows[i]["train_tokens"] == sum(seen.values())


def test_scoring_without_a_corpus(spark):
    rows = language_model.perplexity(documents(spark, ["a b", None]), documents(spark, [])).collect()
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]
