"""Per-user, per-channel and per-message activity summaries of the social event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import utc_date
from eventlake.operators.relational import first_by_order, top_k, top_k_per_group
from eventlake.session import read_table

# Relative standard deviation for HyperLogLog++ estimates: 2% keeps every group well
# inside a 10% bound (5 sigma) with about 4 KB of registers per group.
APPROX_RSD = 0.02


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "social_events")


def acting_user() -> Column:
    """The user who did what an event records: wrote, reacted or subscribed."""
    return (F.when(F.col("event_type") == "message", F.col("event.message_from"))
             .when(F.col("event_type") == "reaction", F.col("event.reaction_from"))
             .when(F.col("event_type") == "subscription", F.col("event.subscription_user")))


def author_daily_activity(events: DataFrame) -> DataFrame:
    """Messages written, reactions given and subscriptions made per (user, directory date)."""
    acts = (events.select(acting_user().alias("user_id"), "date", "event_type", "event_id")
             .where(F.col("user_id").isNotNull())
             .distinct())
    return acts.groupBy("user_id", "date").agg(
        F.count(F.when(F.col("event_type") == "message", 1)).alias("messages"),
        F.count(F.when(F.col("event_type") == "reaction", 1)).alias("reactions"),
        F.count(F.when(F.col("event_type") == "subscription", 1)).alias("subscriptions"),
    )


def author_daily_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_daily_activity(_events(spark, tables_dir))


def channel_daily_activity(events: DataFrame) -> DataFrame:
    """Messages, distinct authors and subscriptions per (channel, directory date)."""
    channel = (F.when(F.col("event_type") == "message", F.col("event.message_channel_to"))
                .when(F.col("event_type") == "subscription", F.col("event.subscription_channel")))
    author = F.when(F.col("event_type") == "message", F.col("event.message_from"))
    rows = (events.select(channel.alias("channel_id"), "date", "event_type", "event_id", author.alias("author"))
                  .where(F.col("channel_id").isNotNull()))
    return rows.groupBy("channel_id", "date").agg(
        F.count_distinct(F.when(F.col("event_type") == "message", F.col("event_id"))).alias("messages"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct(F.when(F.col("event_type") == "subscription", F.col("event_id"))).alias("subscriptions"),
    )


def channel_daily_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_daily_activity(_events(spark, tables_dir))


def top_authors_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most distinct messages per directory date, with their share."""
    msgs = (events.where(F.col("event_type") == "message")
                  .select("date", F.col("event.message_from").alias("message_from"), "event_id")
                  .where(F.col("message_from").isNotNull()))
    per_author = msgs.groupBy("date", "message_from").agg(F.count_distinct("event_id").alias("messages"))
    per_day = msgs.groupBy("date").agg(F.count_distinct("event_id").alias("day_messages"))
    ranked = top_k_per_group(per_author, ["date"], [F.desc("messages"), F.asc("message_from")], k)
    return (ranked.join(per_day, "date")
                  .select("date", "rank", "message_from", "messages",
                          (F.col("messages") / F.col("day_messages")).alias("share")))


def top_authors_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_daily(_events(spark, tables_dir))


def reaction_counts(events: DataFrame) -> DataFrame:
    """Distinct reactions and distinct reacting users per (reacted message, reaction type)."""
    rows = (events.where(F.col("event_type") == "reaction")
                  .select(F.col("event.message_reacted").alias("message_reacted"),
                          F.col("event.reaction_type").alias("reaction_type"),
                          "event_id", F.col("event.reaction_from").alias("reaction_from"))
                  .where(F.col("message_reacted").isNotNull()))
    return rows.groupBy("message_reacted", "reaction_type").agg(
        F.count_distinct("event_id").alias("reactions"),
        F.count_distinct("reaction_from").alias("distinct_users"),
    )


def reaction_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reaction_counts(_events(spark, tables_dir))


def channel_subscribers(events: DataFrame) -> DataFrame:
    """Distinct subscribers and first/last subscription time per channel."""
    rows = (events.where(F.col("event_type") == "subscription")
                  .select(F.col("event.subscription_channel").alias("subscription_channel"),
                          F.col("event.subscription_user").alias("subscription_user"),
                          F.col("event.datetime").alias("datetime"))
                  .where(F.col("subscription_channel").isNotNull()))
    return rows.groupBy("subscription_channel").agg(
        F.count_distinct("subscription_user").alias("subscribers"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
    )


def channel_subscribers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_subscribers(_events(spark, tables_dir))


def approx_channel_reach(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per (channel, directory date)."""
    rows = (events.where(F.col("event_type") == "message")
                  .select(F.col("event.message_channel_to").alias("message_channel_to"), "date",
                          F.col("event.message_from").alias("message_from"))
                  .where(F.col("message_channel_to").isNotNull()))
    return rows.groupBy("message_channel_to", "date").agg(
        F.approx_count_distinct("message_from", rsd).alias("approx_authors"))


def approx_channel_reach_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_channel_reach(_events(spark, tables_dir))


def message_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of message length (code points) per day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the rank
    error stays below ``1 / accuracy`` of the day's row count.
    """
    rows = (events.where(F.col("event_type") == "message")
                  .select("date", F.char_length(F.col("event.message")).alias("length"))
                  .where(F.col("length").isNotNull()))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (rows.groupBy("date").agg(q.alias("q"))
                .select("date", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")))


def message_length_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_length_quantiles(_events(spark, tables_dir))


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event id, taken from its earliest arrival directory."""
    flat = events.select(
        "event_id", "date", "event_type",
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_channel_to").alias("message_channel_to"),
        F.col("event.tags").alias("tags"),
        F.col("event.datetime").alias("datetime"))
    values = ["date", "event_type", "message_from", "message_channel_to", "tags", "datetime"]
    # Ordering by every column makes the pick deterministic even if copies ever differ.
    return first_by_order(flat, ["event_id"], values, values).select("event_id", *values)


def event_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_dedup(_events(spark, tables_dir))


def late_event_report(events: DataFrame) -> DataFrame:
    """Rows per (arrival day, whole days of delay) for events landing after their UTC day."""
    rows = (events.select("date", F.col("event.datetime").alias("datetime"))
                  .where(F.col("datetime").isNotNull())
                  .select("date", F.datediff(F.col("date"), utc_date("datetime")).alias("lag_days"))
                  .where(F.col("lag_days") >= 1))
    return rows.groupBy("date", "lag_days").agg(F.count(F.lit(1)).alias("events"))


def late_event_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_report(_events(spark, tables_dir))


def preview(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` events by (event_id, date): a defined order, so every run agrees."""
    rows = events.select("event_id", "date", "event_type", F.col("event.message_from").alias("message_from"))
    return top_k(rows, [F.asc("event_id"), F.asc("date")], n).drop("rank")


def preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(_events(spark, tables_dir))


# Reference SQL (DuckDB, over the tables registered as views under their names).

AUTHOR_DAILY_ACTIVITY_SQL = """
WITH acts AS (
  SELECT CASE event_type WHEN 'message' THEN event.message_from
                         WHEN 'reaction' THEN event.reaction_from
                         WHEN 'subscription' THEN event.subscription_user END AS user_id,
         date, event_type, event_id
  FROM social_events)
SELECT user_id, date,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'message') AS messages,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'subscription') AS subscriptions
FROM acts WHERE user_id IS NOT NULL
GROUP BY user_id, date
"""

CHANNEL_DAILY_ACTIVITY_SQL = """
WITH rows AS (
  SELECT CASE event_type WHEN 'message' THEN event.message_channel_to
                         WHEN 'subscription' THEN event.subscription_channel END AS channel_id,
         date, event_type, event_id, event.message_from AS author
  FROM social_events)
SELECT channel_id, date,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'message') AS messages,
       count(DISTINCT author) FILTER (WHERE event_type = 'message') AS authors,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'subscription') AS subscriptions
FROM rows WHERE channel_id IS NOT NULL
GROUP BY channel_id, date
"""

TOP_AUTHORS_DAILY_SQL = """
WITH m AS (
  SELECT date, event.message_from AS message_from, event_id FROM social_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL),
per_author AS (SELECT date, message_from, count(DISTINCT event_id) AS messages FROM m GROUP BY date, message_from),
per_day AS (SELECT date, count(DISTINCT event_id) AS day_messages FROM m GROUP BY date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY messages DESC, message_from ASC) AS rank FROM per_author)
SELECT r.date, CAST(r.rank AS INTEGER) AS rank, r.message_from, r.messages,
       CAST(r.messages AS DOUBLE) / d.day_messages AS share
FROM ranked r JOIN per_day d USING (date) WHERE r.rank <= 10
"""

REACTION_COUNTS_SQL = """
SELECT event.message_reacted AS message_reacted, event.reaction_type AS reaction_type,
       count(DISTINCT event_id) AS reactions, count(DISTINCT event.reaction_from) AS distinct_users
FROM social_events
WHERE event_type = 'reaction' AND event.message_reacted IS NOT NULL
GROUP BY 1, 2
"""

CHANNEL_SUBSCRIBERS_SQL = """
SELECT event.subscription_channel AS subscription_channel,
       count(DISTINCT event.subscription_user) AS subscribers,
       min(event.datetime) AS first_at, max(event.datetime) AS last_at
FROM social_events
WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL
GROUP BY 1
"""

EVENT_DEDUP_SQL = """
SELECT event_id, min(date) AS date,
       arg_min(event_type, date) AS event_type,
       arg_min(event.message_from, date) AS message_from,
       arg_min(event.message_channel_to, date) AS message_channel_to,
       arg_min(event.tags, date) AS tags,
       arg_min(event.datetime, date) AS datetime
FROM social_events GROUP BY event_id
"""

LATE_EVENT_REPORT_SQL = """
WITH l AS (
  SELECT date, CAST(date - CAST(make_timestamp(epoch_us(event.datetime)) AS DATE) AS INTEGER) AS lag_days
  FROM social_events WHERE event.datetime IS NOT NULL)
SELECT date, lag_days, count(*) AS events FROM l WHERE lag_days >= 1 GROUP BY date, lag_days
"""

PREVIEW_SQL = """
SELECT event_id, date, event_type, event.message_from AS message_from
FROM social_events ORDER BY event_id, date LIMIT 10
"""
