"""Starting and draining streaming queries."""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def shuffle_partitions(spark: SparkSession | None, n: int | None):
    """Run a query with ``n`` shuffle partitions (the state partitions of a stateful stream,
    fixed by its first run), restoring the session's values afterwards.

    As many tasks look up the files of a micro-batch; by default Spark starts a task for each file.
    """
    if spark is None or n is None:
        yield
        return
    keys = ("spark.sql.shuffle.partitions", "spark.sql.sources.parallelPartitionDiscovery.parallelism")
    old = {key: spark.conf.get(key) for key in keys}
    for key in keys:
        spark.conf.set(key, str(n))
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def drain(writer: DataStreamWriter, spark: SparkSession | None = None,
          partitions: int | None = None) -> StreamingQuery:
    """Process everything available now (respecting per-trigger limits), then stop.

    With ``partitions``, the query (and its state, on a first run) uses that many
    shuffle partitions. Raises the query's exception if a micro-batch failed.
    """
    with shuffle_partitions(spark, partitions):
        q = writer.trigger(availableNow=True).start()
        try:
            q.awaitTermination()
        finally:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_paced(writer: DataStreamWriter, interval: str, idle_batches_to_stop: int = 1,
              timeout_seconds: float | None = None, spark: SparkSession | None = None,
              partitions: int | None = None) -> StreamingQuery:
    """Run with a processing-time trigger (one micro-batch per ``interval``) until a
    trigger finds no new data, then stop. Raises ``TimeoutError`` if that takes longer than
    ``timeout_seconds``; what earlier micro-batches wrote stays."""
    with shuffle_partitions(spark, partitions):
        return _run_paced(writer, interval, idle_batches_to_stop, timeout_seconds)


def _run_paced(writer: DataStreamWriter, interval: str, idle_batches_to_stop: int,
               timeout_seconds: float | None) -> StreamingQuery:
    q = writer.trigger(processingTime=interval).start()
    started = time.monotonic()
    try:
        idle = 0
        last = -1
        while q.isActive:
            q.awaitTermination(1)
            progress = q.lastProgress
            if progress is not None and progress["batchId"] != last:
                last = progress["batchId"]
                idle = idle + 1 if progress["numInputRows"] == 0 else 0
                if idle >= idle_batches_to_stop:
                    break
            if timeout_seconds is not None and time.monotonic() - started > timeout_seconds:
                raise TimeoutError(f"still reading new data after {timeout_seconds} seconds")
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
