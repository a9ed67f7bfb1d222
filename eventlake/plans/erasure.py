"""Erase all events of users who asked for it from the event lake.

Only the folders (one per day and event type) that hold such events are written again. The rows
that stay are first written to a folder of the run; then Spark replaces the lake's folders from
there. If the job stops in between, the next run finds the complete copy and finishes, so no row
is lost. No other job may write to the lake during an erasure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import hadoop_fs, list_dir_names, path_exists
from eventlake.sources.events import EVENT_STRUCT
from eventlake.sources.lake import read_lake

#: Fields of ``event`` that name a user whose event it is.
USER_FIELDS = ("message_from", "message_to", "reaction_from", "subscription_user")
COUNTS_SCHEMA = "date DATE, event_type STRING, erased BIGINT, kept BIGINT"
#: Columns of a folder that holds no event any more.
NO_EVENTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event", EVENT_STRUCT),
                          T.StructField("exact_type", T.StringType())])
_PREPARED, _PUBLISHED = "_PREPARED", "_PUBLISHED"


def _with_erased(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` joined with the ids to erase (``id``, each once), and the condition that a row is of such a user."""
    hit = F.lit(False)
    for name in USER_FIELDS:
        rows = rows.join(ids.withColumnRenamed("id", f"_{name}"), F.col(f"event.{name}") == F.col(f"_{name}"), "left")
        hit = hit | F.col(f"_{name}").isNotNull()
    return rows, hit


def _files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Event files as stored, with ``event_type`` as its folder has it. With ``paths`` only those
    folders are read, with every column that any of their files has."""
    reader = spark.read.option("basePath", root).option("mergeSchema", paths is not None)
    fields = reader.parquet(*(paths or [root])).schema.fields
    # A type such as 007 must not be taken for a number.
    exact = [T.StructField("event_type", T.StringType()) if f.name == "event_type" else f for f in fields]
    return reader.schema(T.StructType(exact)).parquet(*(paths or [root]))


def _folder(spark: SparkSession, date, event_type: str | None) -> str:
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return f"date={date.isoformat()}/{escape('event_type', event_type)}"


def _prepare(spark: SparkSession, lake_root: str, users: DataFrame, run: str) -> None:
    """Count the rows to erase per folder, and copy what stays in the folders that have any."""
    ids = users.select(F.col(users.columns[0]).cast("long").alias("id")).where(F.col("id").isNotNull()).distinct().persist()
    try:
        # Once the ids are counted Spark knows their size, and only shuffles all events to join them if it must.
        ids.count()
        _copy_without(spark, lake_root, ids, run)
    finally:
        ids.unpersist()


def _copy_without(spark: SparkSession, lake_root: str, ids: DataFrame, run: str) -> None:
    rows, hit = _with_erased(_files(spark, lake_root).select("date", "event_type", "event"), ids)
    counts = (rows.groupBy("date", "event_type").agg(F.count_if(hit).alias("erased"), F.count_if(~hit).alias("kept"))
                  .where("erased > 0"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{run}/counts")
    affected = spark.read.schema(COUNTS_SCHEMA).parquet(f"{run}/counts").collect()
    if affected:
        paths = [f"{lake_root}/{_folder(spark, r['date'], r['event_type'])}" for r in affected]
        stored = _files(spark, lake_root, paths)
        rows, hit = _with_erased(stored, ids)
        rows.where(~hit).select(*stored.columns).write.mode("overwrite").partitionBy("date", "event_type").parquet(f"{run}/rows")


def _publish(spark: SparkSession, lake_root: str, run: str) -> None:
    """Replace the affected folders of the lake by their copies without the erased rows."""
    affected = spark.read.schema(COUNTS_SCHEMA).parquet(f"{run}/counts")
    if not affected.isEmpty():
        emptied = affected.where("kept = 0").collect()
        if not affected.where("kept > 0").isEmpty():
            (_files(spark, f"{run}/rows").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("date", "event_type").parquet(lake_root))
        for row in emptied:
            folder = f"{lake_root}/{_folder(spark, row['date'], row['event_type'])}"
            spark.createDataFrame([], NO_EVENTS).write.mode("overwrite").parquet(folder)
    _mark(spark, run, _PUBLISHED)


def _mark(spark: SparkSession, run: str, name: str) -> None:
    fs, marker = hadoop_fs(spark, f"{run}/{name}")
    fs.create(marker, True).close()


def erase_users(spark: SparkSession, lake_root: str, users: DataFrame, runs_root: str) -> DataFrame:
    """Erase every event of the users whose ids are in the first column of ``users``.

    An event goes if one of them wrote, received, reacted or subscribed; other users' reactions to
    an erased message stay. ``runs_root`` keeps a folder for each run with the numbers of erased
    rows and the copies; an unfinished run there is finished first. Running again changes nothing.
    Returns this run's report: ``date, erased``.
    """
    lake_root, runs_root = lake_root.rstrip("/"), runs_root.rstrip("/")
    runs = [name for name in list_dir_names(spark, runs_root) if name.startswith("run=")]
    for name in runs:
        run = f"{runs_root}/{name}"
        if path_exists(spark, f"{run}/{_PREPARED}") and not path_exists(spark, f"{run}/{_PUBLISHED}"):
            _publish(spark, lake_root, run)
    run = f"{runs_root}/run={max((int(name[4:]) for name in runs), default=-1) + 1:08d}"
    _prepare(spark, lake_root, users, run)
    _mark(spark, run, _PREPARED)
    _publish(spark, lake_root, run)
    return erased_per_day(spark, run)


def erased_per_day(spark: SparkSession, *runs: str) -> DataFrame:
    """Rows erased per day over the given folders of runs."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(*[f"{run}/counts" for run in runs])
    return counts.groupBy("date").agg(F.sum("erased").alias("erased"))


def remaining_events(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's rows with the users they name and the message."""
    return read_lake(spark, lake_root).select(
        "event_id", "date", "event_type", *[F.col(f"event.{name}").alias(name) for name in USER_FIELDS],
        F.col("event.message").alias("message"))
