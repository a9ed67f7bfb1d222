"""Gap-based sessions and consecutive-point sums that stay balanced under a hot key.

A plain window over ``partitionBy(key)`` puts all of one key's rows into one task.
Here rows are first split into (key, time bucket) groups; sessions and consecutive
pairs are found inside each bucket, and only one summary row per local session (or
per bucket) takes part in the second, per-key pass that stitches buckets together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(points: DataFrame, key: str, ts: str, gap_seconds: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of distinct ``(key, ts)`` points split where the gap exceeds ``gap_seconds``.

    Returns ``(key, session_start, session_end, pings)``.
    """
    pts = points.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull()).distinct()
    sec = F.unix_seconds(F.col(ts))
    pts = pts.withColumn("_bucket", F.floor(sec / F.lit(bucket_seconds)))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(F.col(ts)).over(w)
    starts = F.when(prev.isNull() | (sec - F.unix_seconds(prev) > F.lit(gap_seconds)), 1).otherwise(0)
    local = pts.withColumn("_start", starts).withColumn("_local", F.sum("_start").over(w))
    local_sessions = local.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("pings"))
    w2 = Window.partitionBy(key).orderBy("first_ts")
    prev_last = F.lag("last_ts").over(w2)
    new_session = F.when(prev_last.isNull() | (F.unix_seconds(F.col("first_ts")) - F.unix_seconds(prev_last)
                                               > F.lit(gap_seconds)), 1).otherwise(0)
    stitched = (local_sessions.withColumn("_new", new_session)
                              .withColumn("_session", F.sum("_new").over(w2)))
    return stitched.groupBy(key, "_session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("pings").alias("pings")).drop("_session")


def consecutive_sum(points: DataFrame, group_cols: list[str], ts: str, step, bucket_seconds: int = 3600) -> DataFrame:
    """Sum of ``step(prev_row, row)`` over consecutive rows by ``ts`` within each group.

    ``step`` receives two dicts of columns (``prev`` and ``cur``) holding every
    non-group column. Returns ``(*group_cols, total, points)``.
    """
    cols = [c for c in points.columns if c not in group_cols]
    b = points.withColumn("_bucket", F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)))
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(ts)
    prev = {c: F.lag(c).over(w) for c in cols}
    cur = {c: F.col(c) for c in cols}
    inner = b.withColumn("_d", step(prev, cur))
    firsts = F.min_by(F.struct(*cols), F.col(ts))
    lasts = F.max_by(F.struct(*cols), F.col(ts))
    per_bucket = inner.groupBy(*group_cols, "_bucket").agg(
        F.sum(F.coalesce("_d", F.lit(0.0))).alias("_inner"), F.count(F.lit(1)).alias("_n"),
        firsts.alias("_first"), lasts.alias("_last"))
    w2 = Window.partitionBy(*group_cols).orderBy("_bucket")
    prev_last = F.lag("_last").over(w2)
    bridge = step({c: prev_last[c] for c in cols}, {c: F.col("_first")[c] for c in cols})
    return (per_bucket.withColumn("_bridge", F.coalesce(bridge, F.lit(0.0)))
                      .groupBy(*group_cols)
                      .agg((F.sum("_inner") + F.sum("_bridge")).alias("total"), F.sum("_n").alias("points")))
