"""The key-value dimension store (user and restaurant documents in one keyspace)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import new_work_dir, read_table
from eventlake.sinks.tables import KeyedTable

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def document_updates(documents: DataFrame) -> DataFrame:
    """Every value that parses as JSON, re-serialised from its parsed form (null and unknown
    fields kept), under its key. Values that do not parse are left out."""
    doc = F.try_parse_json("value")
    return (documents.select("key", doc.alias("doc")).where(F.col("doc").isNotNull())
                     .select("key", F.to_json("doc").alias("value")))


def put_documents(store: KeyedTable, updates: DataFrame) -> None:
    """Bulk put: each key's value is replaced by the update's; other keys are untouched."""
    latest = updates.groupBy("key").agg(F.last("value").alias("value"))
    store.upsert(latest)


def renamed_users(documents: DataFrame, suffix: str) -> DataFrame:
    """User documents (those with a login) with ``suffix`` appended to the name."""
    doc = F.try_parse_json("value")
    d = documents.select("key", doc.alias("doc"))
    users = d.where(F.try_variant_get("doc", "$.login", "variant").isNotNull())
    name = F.try_variant_get("doc", "$.name", "string")
    new = F.to_json(F.struct(
        F.try_variant_get("doc", "$._id", "string").alias("_id"),
        F.concat(name, F.lit(suffix)).alias("name"),
        F.try_variant_get("doc", "$.login", "string").alias("login"),
        F.try_variant_get("doc", "$.update_ts_utc", "string").alias("update_ts_utc")),
        {"ignoreNullFields": "false"})
    return users.select("key", new.alias("value"))


def kv_dimension_put(spark: SparkSession, store_root: str, documents: DataFrame) -> DataFrame:
    """Initialise the store from ``documents`` if empty, put the re-serialised update set,
    and return the store afterwards."""
    store = KeyedTable(spark, store_root, ["key"], DOCUMENT_SCHEMA)
    store.initialize(documents)
    put_documents(store, document_updates(documents))
    return store.read()


def kv_dimension_put_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_dimension_put(spark, new_work_dir(spark, "kv-store"), read_table(spark, tables_dir, "kv_documents"))


# Reference SQL (DuckDB): parsed values keep their content, unparsable values stay as they are.
KV_DIMENSION_PUT_SQL = """
SELECT key, value FROM kv_documents
"""
