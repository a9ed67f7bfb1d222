"""Tag popularity as streams over the Parquet lake, whose day directories arrive in date order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.time import lookback_dates
from eventlake.plans.tags import windowed_tag_authors
from eventlake.sources.lake import partition_dates
from eventlake.operators.relational import remove_matching
from eventlake.session import hadoop_fs, path_exists
from eventlake.sources.events import EVENT_STRUCT, channel_messages, tag_rows
from eventlake.streaming.runner import drain

PAIRS_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("message_from", T.LongType()),
    T.StructField("date", T.DateType()),
])

LAKE_FILE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event", EVENT_STRUCT),
    T.StructField("date", T.DateType()),
    T.StructField("event_type", T.StringType()),
])


def lake_stream(spark: SparkSession, lake_root: str, max_files_per_trigger: int | None = None,
                event_type: str | None = None) -> DataFrame:
    """New files of the lake, of one event type or all, as a stream; ``date`` and ``event_type`` come from the path."""
    r = spark.readStream.schema(LAKE_FILE_SCHEMA).option("basePath", lake_root)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    types = f"/event_type={event_type}" if event_type else ""
    return r.parquet(f"{lake_root.rstrip('/')}/date=*{types}")


def stream_tag_candidates(spark: SparkSession, events: DataFrame, verified: DataFrame, pairs_root: str,
                          output: str, checkpoint: str, depth: int = 7, threshold: int = 100,
                          partitions: int | None = None) -> StreamingQuery:
    """Candidates for each arriving day D over D-depth+1..D, written to ``output/date=D``.

    Each micro-batch appends the distinct (day, tag, author) triples it brings to
    ``pairs_root`` (the daily building block; duplicates from a retried batch do not
    change distinct counts), then recomputes, in one job, every day whose window is
    complete and holds an arrived day, from those triples alone, and overwrites those days'
    output partitions, so a restart never duplicates a day. A day has arrived once it has
    any event, be it no message.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        triples = (tag_rows(channel_messages(batch), "date", "message_from")
                   .select("date", "tag", "message_from").distinct())
        triples.write.mode("append").partitionBy("date").parquet(pairs_root)
        arrived = sorted(r[0] for r in batch.select("date").distinct().collect())
        for d in arrived:
            # A day counts as present even when it brings no tag.
            fs, jpath = hadoop_fs(spark, f"{pairs_root}/date={d.isoformat()}")
            fs.mkdirs(jpath)
        have = set(partition_dates(spark, pairs_root))
        touched = {d + dt.timedelta(days=i) for d in arrived for i in range(depth)}
        ends = sorted(d for d in touched if all(x in have for x in lookback_dates(d, depth)))
        if not ends:
            return
        needed = sorted({x for d in ends for x in lookback_dates(d, depth)})
        window = spark.read.schema(PAIRS_SCHEMA).option("basePath", pairs_root).parquet(
            *[f"{pairs_root}/date={x.isoformat()}" for x in needed])
        counts = (windowed_tag_authors(window.withColumn("tags", F.array("tag")), depth, ends)
                  .where(F.col("suggested_count") >= F.lit(int(threshold))))
        (remove_matching(counts, verified, "tag").select("tag", "suggested_count", "date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date").parquet(output))

    # A micro-batch is read with all columns it is given, so texts and other fields are left out before.
    used = F.struct(*[F.col(f"event.{name}").alias(name) for name in ("message_from", "message_channel_to", "tags")])
    events = events.select("event_id", "date", "event_type", used.alias("event"))
    return drain(events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                 spark, partitions)


def read_streamed_candidates(spark: SparkSession, output: str) -> DataFrame:
    schema = "tag STRING, suggested_count BIGINT, date DATE"
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema).select("date", "tag", "suggested_count")
    return spark.read.schema(schema).option("basePath", output).parquet(output).select("date", "tag", "suggested_count")


def tag_trend_windows(messages: DataFrame, lateness: str = "1 day", window: str = "1 day") -> DataFrame:
    """Distinct authors per tag per event-time window, with a lateness bound.

    Two chained stateful aggregations: first one row per (window, tag, author), then
    a count per (window, tag). Both evict state behind the watermark, and events
    older than it are dropped. Output rows appear once their window is final.
    """
    rows = (tag_rows(messages.select(F.col("event.datetime").alias("event_time"),
                                     F.col("event.message_from").alias("message_from"),
                                     F.col("event.tags").alias("tags"),
                                     "event_type", F.col("event.message_channel_to").alias("message_channel_to"))
                     .where((F.col("event_type") == "message") & F.col("message_channel_to").isNotNull()),
                     "event_time", "message_from")
            .where(F.col("event_time").isNotNull() & F.col("message_from").isNotNull()))
    pairs = (rows.withWatermark("event_time", lateness)
                 .groupBy(F.window("event_time", window).alias("w"), "tag", "message_from").count())
    per_tag = (pairs.groupBy(F.window(F.window_time("w"), window).alias("w"), "tag")
                    .agg(F.count(F.lit(1)).alias("authors")))
    return per_tag.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "authors")


def stream_tag_trend_windows(messages: DataFrame, output: str, checkpoint: str,
                             lateness: str = "1 day", partitions: int | None = None) -> StreamingQuery:
    w = (tag_trend_windows(messages, lateness).writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint))
    return drain(w, messages.sparkSession, partitions)

