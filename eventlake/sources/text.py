"""Text files arriving in a watched directory, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files as ``(file_path, arrived_at, text)``; ``arrived_at`` is the file's
    modification time, the moment it appeared."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path).select(F.col("_metadata.file_path").alias("file_path"),
                               F.col("_metadata.file_modification_time").alias("arrived_at"),
                               F.col("value").alias("text"))
