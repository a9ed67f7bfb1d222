"""Score documents for toxicity with a recurrent network over all their windows of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.gru import GRUClassifier, Words
from eventlake.llm.quality_classifier import THRESHOLD, labelled_sample, remainder
from eventlake.session import read_table


def one_of_each(words: Words) -> np.ndarray:
    """Numbers of the texts to learn from: one of those whose least pair of words, by hash, is the same.

    Near copies share that pair. Left in, they would make every word of theirs look telling.
    """
    word = words.hashes[words.which]
    pair = arrays.mix(word[:-1] * np.uint64(3) + word[1:])
    key = np.arange(len(words.first) - 1, dtype=np.uint64)
    for text in np.flatnonzero(np.diff(words.first) > 1):
        key[text] = pair[words.first[text]:words.first[text + 1] - 1].min()
    return np.sort(np.unique(key, return_index=True)[1])


class ToxicityModel:
    """A network's highest window score in a text, turned into a probability."""

    def fit(self, texts: pa.Array, labels: np.ndarray, share: float) -> ToxicityModel:
        """Learn from three quarters of the texts; the others show what a score is worth.

        ``share`` is how often label 1 is among all texts, however often it is among these.
        """
        single = one_of_each(Words(texts))
        texts, labels = texts.take(pa.array(single)), labels[single]
        own = np.arange(len(texts)) % 4 != 3
        words = Words(texts.filter(pa.array(own)))
        self.network = GRUClassifier(self.telling(words, labels[own])).fit(words, labels[own])
        best = self.highest(Words(texts.filter(pa.array(~own))))
        # Newton steps of a logistic regression on the highest score, held back by two made-up rows.
        x = np.stack([np.append(best, [-2.0, 2.0]), np.ones(len(best) + 2)], 1)
        y, self.scale = np.append(labels[~own], [0.0, 1.0]), np.array([0.5, 0.0])
        ones = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        weight = np.where(y == 1, share / ones, (1 - share) / (1 - ones))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30)))
            hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.01
            self.scale = self.scale + np.clip(np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 0.01 * self.scale), -1, 1)
        return self

    @staticmethod
    def telling(words: Words, labels: np.ndarray, least: float = 25.0) -> np.ndarray:
        """Words whose share of label 1 is higher than chance allows (by chi-squared), for the vocabulary."""
        texts = len(labels)
        text = np.repeat(np.arange(texts), np.diff(words.first))
        pairs = np.unique(words.which.astype(np.int64) * max(1, texts) + text)
        word, one = pairs // max(1, texts), labels[pairs % max(1, texts)]
        held, toxic = np.bincount(word, minlength=len(words.hashes)), np.bincount(word, one, len(words.hashes))
        expected = held * labels.mean() if texts else held
        return words.hashes[(toxic > expected) & ((toxic - expected) ** 2 > least * expected) & (toxic >= 3)]

    def highest(self, words: Words) -> np.ndarray:
        at, text = words.windows()
        best = np.full(len(words.first) - 1, -20.0)
        np.maximum.at(best, text, np.clip(self.network.window_logits(words, at), -20, 20))
        return best

    def score(self, texts: pa.Array) -> np.ndarray:
        best = self.highest(Words(texts))
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * best + self.scale[1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, fold: Column, rows: int = 1500) -> ToxicityModel:
    """Fit the model to up to ``rows`` labelled documents outside ``fold`` and as many toxic ones.

    The driver gets their whole texts, since a few words anywhere can make a text toxic.
    """
    toxic = labels.where("toxic = 1")
    sample = labelled_sample(labels, "toxic", fold, rows).union(labelled_sample(toxic, "toxic", fold, rows)).distinct()
    table = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "_label", "text")
                 .toArrow().sort_by([("doc_id", "ascending"), ("_label", "ascending"), ("text", "ascending")]))
    known = labels.where(F.col("toxic").isin(0, 1) & ~fold)
    share = min(0.99, max(0.01, known.agg(F.avg("toxic")).first()[0] or 0.0))
    return ToxicityModel().fit(table["text"], table["_label"].to_numpy().astype(float), share)


def scored(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text, from 0 to 1.

    Every word lies in a scored window. An input column of that name is replaced. Null and
    empty texts get the score of a window without words. Repeated rows are scored one by
    one; an empty table gives an empty one.
    """

    def each(texts: pa.Array) -> pa.Array:
        parts = [model.score(part) for part in arrays.slices(texts, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    score = F.arrow_udf(each, "double").asNondeterministic()
    return docs.drop(column).select("*", score("text").alias(column))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"), remainder("doc_id", 4) == 2)
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
