"""Running token counts over a stream of text lines (complete output every micro-batch)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.text import split_tokens
from eventlake.functions.time import utc_hour
from eventlake.session import newest_finished
from eventlake.streaming.runner import drain


def running_counts(lines: DataFrame) -> DataFrame:
    """Stateful count per token; the state holds one row per distinct token."""
    return lines.select(F.explode(split_tokens("text")).alias("words")).groupBy("words").count()


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Stateful count per (UTC arrival hour, token); no watermark, so no file is late."""
    return (lines.select(utc_hour("arrived_at").alias("window_start"), F.explode(split_tokens("text")).alias("words"))
                 .groupBy("window_start", "words").count())


def batch_dir(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch={batch_id:010d}"


def _complete(path: str) -> Callable[[DataFrame, int], None]:
    """Each micro-batch's complete result goes to its own folder under ``path``; a retried
    batch rewrites only its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(path, batch_id))
    return write


def read_complete_output(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The complete result that was written last under ``output``, by this run or, after a fresh
    checkpoint, by a later one whose batches count from 0 again."""
    newest = newest_finished(spark, output)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output.rstrip('/')}/{newest}")


def stream_word_count(lines: DataFrame, output: str, checkpoint: str,
                      partitions: int | None = None) -> StreamingQuery:
    """Complete counts after each micro-batch under ``output`` (read the newest with
    :func:`read_complete_output`); state in ``checkpoint``."""
    w = (running_counts(lines).writeStream.outputMode("complete")
         .foreachBatch(_complete(output)).option("checkpointLocation", checkpoint))
    return drain(w, lines.sparkSession, partitions)


def stream_word_counts_hourly(lines: DataFrame, output: str, checkpoint: str,
                              partitions: int | None = None) -> StreamingQuery:
    w = (hourly_counts(lines).writeStream.outputMode("complete")
         .foreachBatch(_complete(output)).option("checkpointLocation", checkpoint))
    return drain(w, lines.sparkSession, partitions)


def unknown_words(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tokens with no dictionary entry, or one row per NULL-id entry of the token.

    This is the left join of distinct tokens to the dictionary on exact words, kept
    where the joined id is NULL, so entries with an id suppress the token.
    """
    known = dictionary.select(F.col("words").alias("d_words"), "id")
    tokens = counts.select("words")
    j = tokens.join(known, tokens["words"] == known["d_words"], "left")
    return j.where(F.col("id").isNull()).select("words")


def stream_unknown_words(lines: DataFrame, load_dictionary: Callable[[], DataFrame], output: str,
                         checkpoint: str, partitions: int | None = None) -> StreamingQuery:
    """Complete list of unknown tokens after each micro-batch.

    ``load_dictionary`` is called inside every micro-batch (a JDBC read in
    production), so each batch sees the dictionary as it is then.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        unknown_words(batch, load_dictionary()).write.mode("overwrite").parquet(batch_dir(output, batch_id))

    w = (running_counts(lines).writeStream.outputMode("complete")
         .foreachBatch(write).option("checkpointLocation", checkpoint))
    return drain(w, lines.sparkSession, partitions)
