"""Kafka-shaped record topics: ``key, value, topic, partition, offset, timestamp, timestampType``.

Jobs take DataFrames with these columns, so the same code runs on a live Kafka source
(``format("kafka")``) or on record files (any file format with this schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def kafka_batch(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A bounded read of a topic from the earliest to the latest offset of every partition."""
    return (spark.read.format("kafka").options(**options)
                 .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())


def kafka_stream(spark: SparkSession, options: dict[str, str], max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic subscription from the earliest offset (``kafka.*`` options carry security settings)."""
    r = spark.readStream.format("kafka").options(**options).option("startingOffsets", "earliest")
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load()


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       file_format: str = "parquet") -> DataFrame:
    """Record files arriving in ``path`` as a stream, oldest file first."""
    r = spark.readStream.schema(RECORD_SCHEMA).format(file_format)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)
