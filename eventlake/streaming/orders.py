"""The order service as one Structured Streaming query.

Each micro-batch is decoded once and persisted, then, in this order:

1. staged records are reduced to the latest per ``object_id`` (highest offset) and
   upserted into the staging table, so staging never waits for lookups;
2. user and restaurant documents are read as they are now and joined;
3. enriched orders are published as JSON messages without a key;
4. rejects and per-record outcomes are written to their tables.

Every output of batch ``b`` of query ``q`` is keyed by ``(q, b)`` and overwritten on a
retry; the staging upsert is idempotent. A restart from the checkpoint resumes after
the last committed batch; a fresh checkpoint replays the topic and the staging table
converges to the same content, while publishing is at least once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.json import keep_last_of_repeated_keys
from eventlake.plans import orders as order_plans
from eventlake.session import stored
from eventlake.sinks.files import publish_messages
from eventlake.sinks.tables import KeyedTable
from eventlake.streaming.runner import drain, run_paced

STAGING_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("sent_dttm", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])


def staging_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["object_id"], STAGING_SCHEMA)


@dataclass
class OrderService:
    """Paths and dimension loader of one deployment of the service."""

    spark: SparkSession
    staging_root: str
    load_documents: Callable[[], DataFrame]
    published: str
    rejects: str
    outcomes: str
    kafka_options: dict[str, str] | None = None
    enriched: str | None = None
    run_tag: str = field(default="run")
    # Shuffle partitions of each micro-batch's jobs (None: the session's setting).
    partitions: int | None = None
    # "reject" sets failing records aside; "fail" stops the batch (after staging) instead.
    on_error: str = "reject"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"{self.run_tag}-{batch_id:010d}"
        with stored(order_plans.decode_orders(batch)) as decoded:
            latest = order_plans.latest_staged(decoded)
            staging_table(self.spark, self.staging_root).upsert(latest)
            # Once the keys are counted Spark knows their size, and only shuffles all documents to join them if it must.
            # Both lookups find the stored documents again, so all documents are read once.
            documents = self.load_documents()
            with (stored(order_plans.referenced_keys(decoded)) as keys,
                  stored(order_plans.needed_documents(keys, documents)),
                  stored(order_plans.classify_orders(decoded, documents)) as classified):
                if self.on_error == "fail":
                    bad = classified.where("outcome = 'rejected'").select("partition", "offset", "reason").first()
                    if bad is not None:
                        raise ValueError(f"order record {bad['partition']}/{bad['offset']} rejected: {bad['reason']}")
                publish_messages(order_plans.enriched_message(classified), self.published, self.kafka_options, tag)
                if self.enriched is not None:
                    order_plans.enriched_orders(classified).write.mode("overwrite").parquet(f"{self.enriched}/batch={tag}")
                order_plans.rejected_orders(classified).write.mode("overwrite").parquet(f"{self.rejects}/batch={tag}")
                order_plans.order_outcomes(classified).write.mode("overwrite").parquet(f"{self.outcomes}/batch={tag}")

    def writer(self, records: DataFrame, checkpoint: str):
        # The stream runs in a copy of the session. Only if both parse alike does Spark find persisted rows again.
        keep_last_of_repeated_keys(self.spark)
        return records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)

    def run(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Consume everything available, then stop."""
        return drain(self.writer(records, checkpoint), self.spark, self.partitions)

    def run_paced(self, records: DataFrame, checkpoint: str, interval: str = "25 seconds") -> StreamingQuery:
        """One micro-batch per ``interval``; the per-batch record cap comes from the
        source (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``)."""
        return run_paced(self.writer(records, checkpoint), interval, spark=self.spark, partitions=self.partitions)

    def staging(self) -> DataFrame:
        return staging_table(self.spark, self.staging_root).read()


def read_published(spark: SparkSession, published: str) -> DataFrame:
    """Published JSON messages back as flat enriched columns (for checks and audits)."""
    from pyspark.sql import functions as F

    msgs = spark.read.parquet(published)
    v = F.try_parse_json(F.col("value").cast("string"))

    def g(path: str, t: str):
        return F.try_variant_get(v, path, t)

    return msgs.select(
        "partition", "offset", g("$.object_id", "bigint").alias("object_id"),
        g("$.object_type", "string").alias("object_type"), g("$.payload.date", "string").alias("order_date"),
        g("$.payload.cost", "double").alias("cost"), g("$.payload.payment", "double").alias("payment"),
        g("$.payload.status", "string").alias("status"),
        g("$.payload.restaurant.id", "string").alias("restaurant_id"),
        g("$.payload.restaurant.name", "string").alias("restaurant_name"),
        g("$.payload.user.id", "string").alias("user_id"), g("$.payload.user.name", "string").alias("user_name"),
        g("$.payload.user.login", "string").alias("user_login"),
        F.to_json(g("$.payload.products", "variant")).alias("products"))
