"""The social event record: raw line schema and the flat column view used by analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_STRUCT = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("message_from", T.LongType()),
    T.StructField("message_to", T.LongType()),
    T.StructField("message_channel_to", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("reaction_from", T.LongType()),
    T.StructField("reaction_type", T.StringType()),
    T.StructField("message_reacted", T.LongType()),
    T.StructField("subscription_channel", T.LongType()),
    T.StructField("subscription_user", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
])

# One raw JSON line: the day comes from its directory, never from the line.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event", EVENT_STRUCT),
])

# Columns of the lake and of the JSON scans.
LAKE_COLUMNS = ["event_id", "date", "event_type", "message_from", "message_channel_to", "tags", "datetime"]


def lake_projection(events: DataFrame) -> DataFrame:
    """Nested event rows to the flat lake columns (nested pruning keeps the read narrow)."""
    return events.select(
        "event_id", "date", "event_type",
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_channel_to").alias("message_channel_to"),
        F.col("event.tags").alias("tags"),
        F.col("event.datetime").alias("datetime"),
    )


def channel_messages(events: DataFrame) -> DataFrame:
    """Messages posted to a channel: ``event_type = 'message'`` and a channel id.

    Accepts nested event rows (with an ``event`` struct) or flat lake rows.
    """
    if "event" in events.columns:
        events = events.select(
            "event_id", "date", "event_type",
            F.col("event.message_from").alias("message_from"),
            F.col("event.message_channel_to").alias("message_channel_to"),
            F.col("event.tags").alias("tags"),
        )
    return events.where((F.col("event_type") == "message") & F.col("message_channel_to").isNotNull())


def tag_rows(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per tag element; NULL and empty arrays give none, a NULL element is a tag."""
    return messages.select(*keep, F.explode("tags").alias("tag"))
