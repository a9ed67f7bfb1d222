"""Raw JSON events to the Parquet lake, lake audits, and the lake-reading tag jobs.

Lake layout: ``<lake>/date=D/event_type=T/part-*.parquet`` holding ``event_id`` and
the whole ``event`` struct of every raw line. A day is written by one job with
``overwrite`` on its own directory, so it is replaced whole and never leaves an
event type behind; the committer's ``_SUCCESS`` marker tells a finished day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import lookback_dates, parse_date
from eventlake.plans import tags as tag_plans
from eventlake.session import OPEN_FOLDERS, configured, hadoop_fs, path_exists
from eventlake.sources.events import RAW_LINE_SCHEMA, lake_projection
from eventlake.sources.lake import (
    TIMESTAMP_FORMAT, day_dir, latest_lake_date, partition_dates, read_lake, read_lake_days, read_raw_day,
    read_raw_tree, with_exact_type,
)

LAKE_COLUMNS = ["event_id", "date", "event_type", "message_from", "message_channel_to", "tags", "datetime"]


def write_lake_day(lines: DataFrame, lake_root: str, date: dt.date, mode: str = "errorifexists") -> None:
    """Write one day's lines under ``date=D`` split by ``event_type``.

    ``errorifexists`` fails and leaves an existing day untouched; ``overwrite``
    replaces the whole day directory.
    """
    (with_exact_type(lines).select("event_id", "event_type", "exact_type", "event")
          .write.mode(mode).partitionBy("event_type").parquet(day_dir(lake_root, date)))


def day_complete(spark: SparkSession, lake_root: str, date: dt.date) -> bool:
    return path_exists(spark, f"{day_dir(lake_root, date)}/_SUCCESS")


def read_lake_day(spark: SparkSession, lake_root: str, date: dt.date | str) -> DataFrame:
    d = parse_date(date)
    return lake_projection(read_lake(spark, lake_root, d)).select(*LAKE_COLUMNS)


def partition_events(spark: SparkSession, raw_root: str, lake_root: str, date: dt.date | str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Convert the raw day ``date`` (default: the latest) into the lake and read it back."""
    d = parse_date(date) if date is not None else partition_dates(spark, raw_root)[-1]
    write_lake_day(read_raw_day(spark, raw_root, d), lake_root, d, mode)
    return read_lake_day(spark, lake_root, d)


def mark_day_complete(spark: SparkSession, lake_root: str, date: dt.date) -> None:
    """Create the day's ``_SUCCESS`` marker (an empty file) once all its files are committed."""
    fs, jpath = hadoop_fs(spark, f"{day_dir(lake_root, date)}/_SUCCESS")
    fs.create(jpath, True).close()


def raw_day_bytes(spark: SparkSession, raw_root: str, date: dt.date) -> int:
    """Bytes under one raw day directory (file-system metadata, no data read)."""
    fs, jpath = hadoop_fs(spark, day_dir(raw_root, date))
    return int(fs.getContentSummary(jpath).getLength())


def day_groups(sizes: Sequence[tuple[dt.date, int]], max_bytes: int, max_days: int) -> list[list[dt.date]]:
    """Consecutive days packed into groups of at most ``max_bytes`` (a larger day stands
    alone) and at most ``max_days``, so one job's work, and what a failure repeats, stays
    bounded at any scale."""
    groups: list[list[dt.date]] = []
    current: list[dt.date] = []
    used = 0
    for d, size in sizes:
        if current and (used + size > max_bytes or len(current) >= max_days):
            groups.append(current)
            current, used = [], 0
        current.append(d)
        used += size
    if current:
        groups.append(current)
    return groups


def convert_days(spark: SparkSession, raw_root: str, lake_root: str, days: Sequence[dt.date],
                 days_per_job: int = 92, parallel_days: int = 8, max_bytes_per_job: int = 256 << 30,
                 lines_to_lake: Callable[[DataFrame], DataFrame] | None = None,
                 also: Callable[[DataFrame, list[dt.date]], None] | None = None) -> list[dt.date]:
    """Write the given raw days into the lake, marking each finished day.

    Days with no directory yet are written together, up to ``days_per_job`` days and
    ``max_bytes_per_job`` raw bytes per job, with ``partitionBy("date", "event_type")``;
    their markers are created only after the job commits. A day that already has a directory (left by a stopped run) is rewritten
    alone with ``overwrite`` on its directory, so it is replaced whole.
    ``lines_to_lake`` filters the lines that enter the lake; ``also`` receives each
    parsed group (persisted) to write side outputs from the same parse. Rewrites of
    single days write separate directories and may run ``parallel_days`` at a time.
    """
    keep = lines_to_lake or (lambda df: df)
    fresh = [d for d in days if not path_exists(spark, day_dir(lake_root, d))]
    stale = [d for d in days if d not in fresh]

    def run_group(group: list[dt.date]) -> list[dt.date]:
        paths = [day_dir(raw_root, d) for d in group]
        lines = (spark.read.schema(RAW_LINE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
                      .option("basePath", raw_root).json(paths))
        if also is not None:
            lines = lines.persist()
        try:
            if also is not None:
                also(lines, group)
            (with_exact_type(keep(lines)).select("event_id", "event", "exact_type", "date", "event_type")
                 .write.mode("append").partitionBy("date", "event_type").parquet(lake_root))
        finally:
            if also is not None:
                lines.unpersist()
        for d in group:
            mark_day_complete(spark, lake_root, d)
        return group

    def run_stale(d: dt.date) -> list[dt.date]:
        lines = read_raw_day(spark, raw_root, d)
        if also is not None:
            lines = lines.persist()
        try:
            if also is not None:
                also(lines, [d])
            write_lake_day(keep(lines), lake_root, d, "overwrite")
        finally:
            if also is not None:
                lines.unpersist()
        return [d]

    # Group jobs append under the lake root and would share its committer's temporary
    # folder, so they run one after another; each is already as wide as its days.
    sizes = [(d, raw_day_bytes(spark, raw_root, d)) for d in fresh]
    done = [day for g in day_groups(sizes, max_bytes_per_job, days_per_job) for day in run_group(g)]
    if parallel_days <= 1 or len(stale) <= 1:
        done += [day for d in stale for day in run_stale(d)]
    else:
        with ThreadPoolExecutor(max_workers=parallel_days) as pool:
            done += [day for days_done in pool.map(run_stale, stale) for day in days_done]
    return sorted(done)


def lake_backfill(spark: SparkSession, raw_root: str, lake_root: str, parallel_days: int = 8,
                  dates: Sequence[dt.date] | None = None, days_per_job: int = 92) -> list[dt.date]:
    """Convert every raw day that has no finished lake day.

    Finished days (with their ``_SUCCESS`` marker) are skipped, so a stopped backfill
    resumes without duplicating them; an unfinished day is replaced whole. Returns
    the days written by this run.
    """
    todo = [d for d in (dates or partition_dates(spark, raw_root)) if not day_complete(spark, lake_root, d)]
    with configured(spark, OPEN_FOLDERS):
        return convert_days(spark, raw_root, lake_root, todo, days_per_job, parallel_days)


def read_lake_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """The whole lake in the flat lake columns."""
    return lake_projection(read_lake(spark, lake_root)).select(*LAKE_COLUMNS)


def quarantine_reason():
    """First failing validation rule of a raw line, or NULL for a good line."""
    return (F.when(F.col("event_type").isNull(), F.lit("no_type"))
             .when(F.col("event.datetime").isNull(), F.lit("no_time"))
             .when((F.col("event_type") == "message") & F.col("event.message_from").isNull(), F.lit("no_author")))


def event_quarantine(spark: SparkSession, raw_root: str, lake_root: str, quarantine_root: str,
                     parallel_days: int = 8, days_per_job: int = 92) -> DataFrame:
    """Validate raw days: good lines to the lake, bad lines with a reason to quarantine.

    Each group of days is parsed once and persisted while both outputs are written;
    quarantine days are overwritten per day, so a rerun never duplicates them.
    Returns the quarantine table.
    """
    todo = [d for d in partition_dates(spark, raw_root) if not day_complete(spark, lake_root, d)]

    def set_aside(lines: DataFrame, days: list[dt.date]) -> None:
        (lines.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
              .select("event_id", "event_type", "reason", "date")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("date").parquet(quarantine_root))

    convert_days(spark, raw_root, lake_root, todo, days_per_job, parallel_days=1,
                 lines_to_lake=lambda lines: lines.where(quarantine_reason().isNull()), also=set_aside)
    schema = "event_id BIGINT, event_type STRING, reason STRING, date DATE"
    if not path_exists(spark, quarantine_root):
        return spark.createDataFrame([], schema).select("event_id", "date", "event_type", "reason")
    return (spark.read.schema(schema).option("basePath", quarantine_root).parquet(quarantine_root)
                 .select("event_id", "date", "event_type", "reason"))


def lake_partition_counts(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """Rows per (date, event_type) in the raw input against the lake; NULL types are a group."""
    raw = read_raw_tree(spark, raw_root).groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("raw_rows"))
    lake = (read_lake(spark, lake_root).groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("lake_rows"))
            .withColumnRenamed("date", "l_date").withColumnRenamed("event_type", "l_type"))
    joined = raw.join(lake, (raw["date"] == lake["l_date"]) & raw["event_type"].eqNullSafe(lake["l_type"]), "left")
    return joined.select("date", "event_type", "raw_rows",
                         F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
                         (F.col("raw_rows") == F.coalesce("lake_rows", F.lit(0))).alias("matches"))


def tag_candidates_job(spark: SparkSession, lake_root: str, verified_path: str, output_path: str,
                       date: dt.date | str | None = None, depth: int = 7, threshold: int = 100,
                       mode: str = "errorifexists", on_missing: str = "error") -> DataFrame:
    """Tag candidates from the lake's message partitions of the look-back days, written as Parquet.

    Only ``date=D/event_type=message`` directories of the window are listed and read.
    The output fails if it exists unless ``mode="overwrite"``.
    """
    end = parse_date(date) if date is not None else latest_lake_date(spark, lake_root)
    events = read_lake_days(spark, lake_root, lookback_dates(end, depth), ["message"], on_missing)
    result = tag_plans.tag_candidates(events, spark.read.parquet(verified_path), end, depth, threshold)
    result.write.mode(mode).parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path).select("tag", "suggested_count")


def multi_horizon_job(spark: SparkSession, lake_root: str, verified_path: str, output_path: str,
                      date: dt.date | str | None = None,
                      horizons: Sequence[tuple[int, int]] = tag_plans.DEFAULT_HORIZONS,
                      mode: str = "errorifexists", on_missing: str = "error") -> DataFrame:
    """Candidates for every horizon from one read of the longest horizon's partitions,
    written as Parquet split by ``depth``."""
    end = parse_date(date) if date is not None else latest_lake_date(spark, lake_root)
    longest = max(d for d, _ in horizons)
    events = read_lake_days(spark, lake_root, lookback_dates(end, longest), ["message"], on_missing)
    result = tag_plans.multi_horizon_candidates(events, spark.read.parquet(verified_path), end, horizons)
    result.write.mode(mode).partitionBy("depth").parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path).select("depth", "tag", "suggested_count")
