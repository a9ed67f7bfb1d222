"""Scoring unverified tags by how much their usage resembles that of verified tags.

Per-tag usage features are aggregated over channel messages with one distributed
plan; a class-weighted logistic regression (Spark ML, trained with distributed
gradient aggregation) learns verified versus unverified tags, and every unverified
tag gets the model's probability of looking verified, for moderators to review in
descending order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import read_table, work_root
from eventlake.sources.events import channel_messages, tag_rows

FEATURES = ["log_authors", "log_messages", "log_channels", "log_days", "author_concentration",
            "length", "padded", "has_upper", "non_ascii"]


def tag_usage_features(events: DataFrame) -> DataFrame:
    """One row per non-NULL tag with usage and spelling features."""
    rows = (tag_rows(channel_messages(events), "event_id", "date", "message_from", "message_channel_to")
            .where(F.col("tag").isNotNull()))
    per_author = rows.groupBy("tag", "message_from").agg(F.count_distinct("event_id").alias("n"))
    concentration = per_author.groupBy("tag").agg((F.max("n") / F.sum("n")).alias("author_concentration"))
    usage = rows.groupBy("tag").agg(
        F.count_distinct("message_from").alias("authors"),
        F.count_distinct("event_id").alias("messages"),
        F.count_distinct("message_channel_to").alias("channels"),
        F.count_distinct("date").alias("days"))
    t = F.col("tag")
    return (usage.join(concentration, "tag")
                 .select("tag", "authors", "messages", "channels", "days",
                         F.log1p("authors").alias("log_authors"), F.log1p("messages").alias("log_messages"),
                         F.log1p("channels").alias("log_channels"), F.log1p("days").alias("log_days"),
                         F.coalesce("author_concentration", F.lit(1.0)).alias("author_concentration"),
                         F.char_length(t).cast("double").alias("length"),
                         F.when(t.rlike(r"(?U)^\s|\s$"), 1.0).otherwise(0.0).alias("padded"),
                         F.when(t != F.lower(t), 1.0).otherwise(0.0).alias("has_upper"),
                         F.when(t.rlike(r"[^\x00-\x7F]"), 1.0).otherwise(0.0).alias("non_ascii")))


def labelled_features(events: DataFrame, verified: DataFrame) -> DataFrame:
    v = verified.where(F.col("tag").isNotNull()).select("tag").distinct().withColumn("label", F.lit(1.0))
    feats = tag_usage_features(events).join(v, "tag", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    positives = feats.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / positives if positives > 0 else 1.0
    neg_w = 0.5 / (1 - positives) if positives < 1 else 1.0
    return feats.withColumn("weight", F.when(F.col("label") == 1.0, pos_w).otherwise(neg_w))


def fit_scorer(training: DataFrame):
    """Scaled features into a weighted logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01,
                           maxIter=100),
    ]).fit(training)


def tag_verification_scoring(events: DataFrame, verified: DataFrame) -> DataFrame:
    """Unverified tags with their usage and a score in [0, 1]; higher looks more verified."""
    work_root(events.sparkSession)
    data = labelled_features(events, verified).checkpoint()
    model = fit_scorer(data)
    scored = model.transform(data.where(F.col("label") == 0.0))
    return scored.select("tag", "authors", "messages", "channels", "days",
                         vector_to_array("probability")[1].alias("score"))


def tag_verification_scoring_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "social_events")
    verified = read_table(spark, tables_dir, "verified_tags")
    return tag_verification_scoring(events, verified)
