"""Streaming de-duplication of location pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.plans.pings import decode_pings
from eventlake.streaming.runner import drain

PING_COLUMNS = ["lat", "timestamp", "lon", "client_id"]


def dedup_pings(records: DataFrame) -> DataFrame:
    """One ping per (client_id, whole second) across the whole stream; NULL keys are equal.

    The state keeps every key seen (no watermark), so late pings are never dropped
    and a row from an earlier micro-batch is never replaced.
    """
    return decode_pings(records).select(*PING_COLUMNS).dropDuplicates(["client_id", "timestamp"])


def dedup_pings_bounded(records: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """De-duplication whose state is evicted behind an event-time watermark.

    The key holds the event-time second itself, so state for a key is evicted once the
    watermark (the latest second seen minus ``lateness``) passes it: state stays bounded
    by the lateness window. Repeats inside the window are dropped, as are pings without
    a valid second, and pings older than the watermark: Spark checks input rows against
    the watermark of the previous micro-batch, so the bound takes effect one batch after
    the watermark has moved.

    A ping from a clock that runs ahead counts as of its broker time, so that it can't push
    the watermark past the others; it is a repeat only within one broker second.
    """
    decoded = decode_pings(records).where("timestamp IS NOT NULL").select(
        *PING_COLUMNS, F.least("timestamp", F.date_trunc("second", "broker_time")).alias("event_time"))
    return (decoded.withWatermark("event_time", lateness)
                   .dropDuplicates(["client_id", "timestamp", "event_time"]).select(*PING_COLUMNS))


def stream_location_pings(records: DataFrame, output: str, checkpoint: str,
                          partitions: int | None = None) -> StreamingQuery:
    """Append each new distinct ping once to Parquet at ``output``; exactly once with the
    checkpoint, also across restarts."""
    w = (dedup_pings(records).writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint))
    return drain(w, records.sparkSession, partitions)


def stream_location_pings_bounded(records: DataFrame, output: str, checkpoint: str,
                                  lateness: str = "1 hour", partitions: int | None = None) -> StreamingQuery:
    w = (dedup_pings_bounded(records, lateness).writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint))
    return drain(w, records.sparkSession, partitions)
