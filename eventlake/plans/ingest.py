"""Load raw event lines into the lake without losing what the schema doesn't expect.

Fields without a column are kept beside the event as one JSON object, so a new field can be
read back before anyone has named it. Lines that can't be read as an event, and lines with a
value that its column can't hold, are set aside with their text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json import as_object, keep_last_of_repeated_keys, parse_document, with_parsed
from eventlake.plans.lake import day_complete, day_groups, mark_day_complete, raw_day_bytes
from eventlake.session import path_exists
from eventlake.sources.events import EVENT_STRUCT, RAW_LINE_SCHEMA
from eventlake.sources.lake import TIMESTAMP_FORMAT, day_dir, partition_dates, read_lake, with_exact_type

BROKEN_SCHEMA = "line STRING, date DATE"


def unnamed_fields(document: Column | str, names: Sequence[str]) -> Column:
    """The fields of a JSON object that aren't among ``names``, as JSON text; NULL if there are none."""
    others = F.map_filter(as_object(document), lambda key, _: ~key.isin(list(names)))
    return F.when(F.size(others) > 0, F.to_json(others))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Text lines (``value``, ``date``) as ``event_id, event_type, event, unknown_fields,
    unknown_line_fields, date, broken_line``.

    ``unknown_fields`` come from inside ``event``, ``unknown_line_fields`` from beside it. A line
    is broken if it isn't exactly one JSON object, or if a named field holds a value of another
    type; then only ``broken_line`` is filled.
    """
    keep_last_of_repeated_keys(lines.sparkSession)
    schema = T.StructType([*RAW_LINE_SCHEMA.fields, T.StructField("_unfit", T.StringType())])
    options = {"columnNameOfCorruptRecord": "_unfit", "timestampFormat": TIMESTAMP_FORMAT}
    read = F.struct(parse_document("value").alias("doc"), F.from_json("value", schema, options).alias("line"))
    parsed = with_parsed(lines.select("value", "date"), "read", read).select("value", "date", "read.*")
    good = F.coalesce(as_object("doc").isNotNull() & F.col("line._unfit").isNull(), F.lit(False))

    def kept(column: Column) -> Column:
        return F.when(good, column)

    event = F.try_variant_get("doc", "$.event", "variant")
    return parsed.select(
        *[kept(F.col(f"line.{name}")).alias(name) for name in RAW_LINE_SCHEMA.names],
        kept(unnamed_fields(event, EVENT_STRUCT.names)).alias("unknown_fields"),
        kept(unnamed_fields("doc", RAW_LINE_SCHEMA.names)).alias("unknown_line_fields"),
        "date", F.when(~good, F.col("value")).alias("broken_line"))


def ingest_event_lines(spark: SparkSession, raw_root: str, lake_root: str, broken_root: str,
                       dates: Sequence[dt.date] | None = None, max_bytes_per_job: int = 256 << 30,
                       days_per_job: int = 92) -> list[dt.date]:
    """Write every raw day that the lake doesn't have yet; returns the days written.

    Readable lines go to the lake, split by day and event type, the others with their text to
    ``broken_root``, split by day. Both are replaced day by day and a day is marked as complete
    after both, so a load that stopped part way can be repeated. Broken lines stop nothing.
    """
    todo = [d for d in (dates or partition_dates(spark, raw_root)) if not day_complete(spark, lake_root, d)]
    for group in day_groups([(d, raw_day_bytes(spark, raw_root, d)) for d in todo], max_bytes_per_job, days_per_job):
        lines = spark.read.option("basePath", raw_root).text([day_dir(raw_root, d) for d in group])
        parsed = parse_event_lines(lines.withColumn("date", F.col("date").cast("date"))).persist()
        try:
            (parsed.where(F.col("broken_line").isNotNull()).select(F.col("broken_line").alias("line"), "date")
                   .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("date").parquet(broken_root))
            (with_exact_type(parsed.where(F.col("broken_line").isNull())).drop("broken_line")
                   .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("date", "event_type").parquet(lake_root))
        finally:
            parsed.unpersist()
        for day in group:
            mark_day_complete(spark, lake_root, day)
    return todo


def read_broken_lines(spark: SparkSession, broken_root: str) -> DataFrame:
    """Lines that couldn't be read: ``date`` and ``line``."""
    if not path_exists(spark, broken_root):
        return spark.createDataFrame([], BROKEN_SCHEMA).select("date", "line")
    return spark.read.schema(BROKEN_SCHEMA).option("basePath", broken_root).parquet(broken_root).select("date", "line")


def ingested_lines(spark: SparkSession, lake_root: str, broken_root: str) -> DataFrame:
    """Every loaded line: what the lake holds of it besides the named fields, or its text."""
    lake = read_lake(spark, lake_root).select("date", "event_id", "event_type", "unknown_fields",
                                              F.lit(None).cast("string").alias("broken_line"))
    none = [F.lit(None).cast(kind).alias(name) for name, kind in
            (("event_id", "long"), ("event_type", "string"), ("unknown_fields", "string"))]
    return lake.union(read_broken_lines(spark, broken_root).select("date", *none, "line"))
