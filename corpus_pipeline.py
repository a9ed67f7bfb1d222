"""Prepare a training corpus from raw documents, in stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps. Between
stages the documents are written to the shared work folder and read again, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import curriculum, decontamination, near_duplicates, passage_dedup, quality_classifier
from eventlake.llm.columns import set_apart
from eventlake.session import new_work_dir, read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts.

    Null and empty texts are judged like all others, and repeated rows one by one.
    """
    raw = read_table(spark, tables_dir, "documents")
    model = quality_classifier.train(raw, read_table(spark, tables_dir, "labels"), F.lit(False))
    docs, restored = set_apart(docs, "doc_id", "text")
    scored = quality_classifier.scored(docs, model, "quality")
    return restored(scored.where(F.col("quality") >= quality_classifier.THRESHOLD).drop("quality"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates. Null and empty texts are copies of each other."""
    return near_duplicates.without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with others. A null text stays null."""
    cut = passage_dedup.remove_repeated_passages(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What training reads, in its order: each document with the moments it is read at.

    Documents without a word are never read and go.
    """
    return curriculum.mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality_classifier", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the standard ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
