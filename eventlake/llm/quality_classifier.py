"""Score documents for quality with an additive model over measurements of their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.additive_model import AdditiveModel
from eventlake.llm.measures import MEASURES, measure, with_measures
from eventlake.session import read_table

#: Scores from here on count as label 1.
THRESHOLD = 0.3


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of a document number as text, modulo ``divisor``; deals out folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def features(measured: np.ndarray) -> np.ndarray:
    """Rates that don't depend on a text's length, and its length on a log scale."""
    m = dict(zip(MEASURES, measured.T.astype(float)))
    words, lines, letters = (np.maximum(m[k], 1) for k in ("n_words", "n_lines", "word_chars"))
    return np.stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_upper_words"] / words, m["n_shouts"] / words, m["n_doubled_words"] / words,
        m["n_distinct_words"] / words, m["n_digits"] / letters, m["n_stops"] / words], axis=1)


def labelled_sample(labels: DataFrame, label: str, fold: Column, rows: int) -> DataFrame:
    """``doc_id`` and label of up to ``rows`` labelled documents outside ``fold``, picked by hash."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where(
        F.col("doc_id").isNotNull() & F.col("_label").isin(0, 1) & ~fold).distinct()
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(rows)


def train(docs: DataFrame, labels: DataFrame, fold: Column, rows: int = 20_000) -> AdditiveModel:
    """Fit the model to a sample of at most ``rows`` labelled documents outside ``fold``.

    Only the measurements of the sample reach the driver, some 100 bytes a document.
    """
    sample = labelled_sample(labels, "quality", fold, rows)
    found = with_measures(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    table = found.select("doc_id", "_label", "_measures.*").toPandas().sort_values(["doc_id", "_label", *MEASURES])
    return AdditiveModel().fit(features(table[list(MEASURES)].to_numpy()), table["_label"].to_numpy())


def scored(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text, from 0 to 1.

    An input column of that name is replaced. Null and empty texts get the score of a text
    without words. Repeated rows are scored one by one; an empty table gives an empty one.
    """

    def each(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(measure(texts))))

    score = F.arrow_udf(each, "double").asNondeterministic()
    return docs.drop(column).select("*", score("text").alias(column))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"), remainder("doc_id", 5) == 0)
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
