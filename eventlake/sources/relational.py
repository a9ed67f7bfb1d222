"""Relational tables over JDBC and key-value snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read is split into
    ``num_partitions`` parallel range queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def kv_snapshot_scan(spark: SparkSession, path: str) -> DataFrame:
    """A key-value store snapshot as ``(key, value)`` rows with JSON text values."""
    return spark.read.parquet(path).select("key", "value")
