"""Raw JSON event trees (``date=D`` directories of JSON lines) and the Parquet event lake
(``date=D/event_type=T`` directories)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import parse_date
from eventlake.session import list_dir_names, path_exists
from eventlake.sources.events import EVENT_STRUCT, RAW_LINE_SCHEMA

# Fractions are kept to the microsecond when lines are written or read.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def day_dir(root: str, date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/date={parse_date(date).isoformat()}"


def partition_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates of the ``date=D`` directories under ``root`` (a listing, no scan)."""
    out = []
    for name in list_dir_names(spark, root):
        if name.startswith("date="):
            out.append(dt.date.fromisoformat(name[len("date="):]))
    return sorted(out)


def read_raw_day(spark: SparkSession, raw_root: str, date: dt.date | str) -> DataFrame:
    """One day of raw JSON lines with the explicit line schema; ``date`` is the directory's."""
    d = parse_date(date)
    return (spark.read.schema(RAW_LINE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
                 .json(day_dir(raw_root, d))
                 .withColumn("date", F.lit(d)))


def read_raw_tree(spark: SparkSession, raw_root: str) -> DataFrame:
    """All raw days with the explicit line schema; ``date`` comes from directory names."""
    return (spark.read.schema(RAW_LINE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
                 .json(raw_root))


def json_scan(spark: SparkSession, raw_root: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read the whole raw tree, inferring the line schema and discovering ``date``.

    Fields missing from the inferred schema (absent from every line) come back as
    NULL columns of their documented type, so the output schema is stable.
    """
    raw = spark.read.option("samplingRatio", sampling_ratio).json(raw_root)
    names = set(raw.schema["event"].dataType.names) if "event" in raw.columns else set()

    def field(name: str, cast: str, use_try: bool = False):
        if name not in names:
            return F.lit(None).cast(EVENT_STRUCT[name].dataType).alias(name)
        c = F.col(f"event.{name}")
        return (c.try_cast(cast) if use_try else c.cast(cast)).alias(name)

    return raw.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("date").cast("date").alias("date"),
        (F.col("event_type").cast("string") if "event_type" in raw.columns else F.lit(None).cast("string")).alias("event_type"),
        field("message_from", "long"),
        field("message_channel_to", "long"),
        field("tags", "array<string>"),
        field("datetime", "timestamp", use_try=True),
    )


def with_exact_type(lines: DataFrame) -> DataFrame:
    """Lines for the lake, with the event type as a data column beside the partition column.

    A directory name can't tell an empty type from a missing one.
    """
    return lines.withColumn("exact_type", F.col("event_type"))


def read_lake(spark: SparkSession, lake_root: str, date: dt.date | str | None = None) -> DataFrame:
    """The whole lake or one day of it: ``event_id``, ``event``, ``date`` and ``event_type``."""
    path = lake_root if date is None else day_dir(lake_root, date)
    rows = spark.read.option("basePath", lake_root).parquet(path)
    return rows.withColumn("event_type", F.col("exact_type")).drop("exact_type")


def read_lake_days(spark: SparkSession, lake_root: str, dates: Sequence[dt.date],
                   event_types: Sequence[str] | None = None, on_missing: str = "error") -> DataFrame:
    """Only the named day (and event type) directories, by explicit leaf paths.

    A missing day raises ``FileNotFoundError`` unless ``on_missing="skip"``. A day
    without a directory for a requested event type simply has no such rows.
    """
    paths = []
    for d in dates:
        day = day_dir(lake_root, d)
        if not path_exists(spark, day):
            if on_missing == "skip":
                continue
            raise FileNotFoundError(f"lake day {day} does not exist")
        if event_types is None:
            paths.append(day)
        else:
            paths.extend(p for p in (f"{day}/event_type={t}" for t in event_types) if path_exists(spark, p))
    if not paths:
        raise FileNotFoundError(f"no lake directories for {list(dates)} under {lake_root}")
    return spark.read.option("basePath", lake_root).parquet(*paths)


def latest_lake_date(spark: SparkSession, lake_root: str) -> dt.date:
    dates = partition_dates(spark, lake_root)
    if not dates:
        raise FileNotFoundError(f"no day directories under {lake_root}")
    return dates[-1]
