"""Tables that are replaced as a whole: an upsert joins the old rows with the new ones and writes the result.

A table has two folders. The one whose job finished last is the table; the next write goes to the
other one. So readers never see half a table, and a write that stops leaves it as it was. A reader
that is still busy two writes later has to start again.

One job at a time may write to a table. For targets that change often and in small parts, a
relational database with one ``MERGE`` per batch (see :mod:`eventlake.sinks.jdbc`) is the alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.operators.relational import shuffled
from eventlake.session import newest_finished

FOLDERS = ("copy=0", "copy=1")


class KeyedTable:
    """Rows with a key, in Parquet files."""

    def __init__(self, spark: SparkSession, root: str, key_cols: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_cols = list(key_cols)
        self.schema = schema

    def initialize(self, rows: DataFrame) -> None:
        """Write ``rows`` unless the table exists already."""
        if newest_finished(self.spark, self.root) is None:
            self._replace(rows)

    def upsert(self, updates: DataFrame) -> None:
        """Replace rows by key with ``updates`` (one row per key). The same updates again change nothing."""
        kept = self.read().join(shuffled(updates.select(*self.key_cols)), self.key_cols, "left_anti")
        self._replace(kept.select(*self.schema.names).union(updates.select(*self.schema.names)))

    def read(self) -> DataFrame:
        current = newest_finished(self.spark, self.root)
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{current}")

    def _replace(self, rows: DataFrame) -> None:
        current = newest_finished(self.spark, self.root)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/{FOLDERS[current == FOLDERS[0]]}")
