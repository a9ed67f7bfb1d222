"""Result and message sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_sink(result: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: list[str] | None = None) -> None:
    """Write a result table; fails if the path exists unless ``mode='overwrite'``."""
    w = result.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_messages(messages: DataFrame, path_or_topic: str, kafka_options: dict[str, str] | None = None,
                     batch_tag: str | None = None) -> None:
    """Publish ``(key, value)`` messages.

    With ``kafka_options`` the rows go to the Kafka topic ``path_or_topic`` (the writer
    batches and raises if delivery fails, which fails the micro-batch). Without, they
    are written as Parquet under ``path_or_topic/batch=<batch_tag>``, overwriting that
    batch's folder so a retried batch does not publish twice to files.
    """
    if kafka_options is not None:
        (messages.select("key", "value").write.format("kafka").options(**kafka_options)
                 .option("topic", path_or_topic).save())
        return
    target = path_or_topic if batch_tag is None else f"{path_or_topic}/batch={batch_tag}"
    messages.write.mode("overwrite").parquet(target)
