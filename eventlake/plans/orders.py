"""The order service as set-based jobs over a Kafka-shaped order topic.

Every record is classified once (:func:`classify_orders`):

* ``skipped``: JSON ``null``, ``{}`` or ``[]``;
* staged: an object with an integer ``object_id`` and the keys ``object_type``,
  ``sent_dttm`` and ``payload`` (values may be JSON null);
* ``published``: staged, its payload has every key the enriched order needs, and
  both the user and the restaurant document exist with the needed fields;
* ``rejected`` otherwise, with the first failing reason: ``not_json``,
  ``missing_field``, ``unknown_user``, ``unknown_restaurant``.

Staging keeps, per ``object_id``, the staged record with the highest offset (all
versions of an order share a partition), whatever its ``sent_dttm``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.json import (
    as_array, as_object, decode_utf8, has_key, keep_last_of_repeated_keys, parse_document, strict_utf8, with_parsed,
)
from eventlake.functions.time import utc_date
from eventlake.operators.relational import first_by_order, shuffled, top_k_per_group
from eventlake.session import read_table

STAGING_COLUMNS = ["object_id", "object_type", "sent_dttm", "payload"]
ENVELOPE_KEYS = ("object_id", "object_type", "sent_dttm", "payload")
PAYLOAD_KEYS = ("date", "cost", "payment", "final_status", "order_items", "user.id", "restaurant.id")
ENRICHED_COLUMNS = ["partition", "offset", "object_id", "object_type", "order_date", "cost", "payment", "status",
                    "restaurant_id", "restaurant_name", "user_id", "user_name", "user_login", "products"]
APPROX_ACCURACY = 10_000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_messages")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_orders")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_documents")


def topic_batch_scan(records: DataFrame) -> DataFrame:
    """Every record with key and value decoded as UTF-8 text; nothing filtered."""
    return records.select("partition", "offset", decode_utf8("key").alias("key"),
                          decode_utf8("value").alias("value"), "timestamp")


def topic_batch_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_batch_scan(_records(spark, tables_dir))


def parse_sent_dttm(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` or ISO ``T`` form, optional fraction, as TIMESTAMP_NTZ."""
    return text.try_cast("timestamp_ntz")


def _is_integer(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant")) == F.lit("BIGINT")


def decode_orders(records: DataFrame) -> DataFrame:
    """Parse each record's value into a VARIANT and derive the envelope columns.

    A value must be valid UTF-8 and hold one JSON value and nothing else.
    """
    keep_last_of_repeated_keys(records.sparkSession)
    doc = parse_document(strict_utf8("value"))
    d = with_parsed(records.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value"), "doc", doc)
    obj = as_object("doc")
    arr = as_array("doc")
    skipped = F.coalesce(F.is_variant_null("doc") | (F.size(obj) == 0) | (F.size(arr) == 0), F.lit(False))
    is_object = obj.isNotNull()
    envelope = _is_integer(F.col("doc"), "$.object_id")
    for k in ENVELOPE_KEYS[1:]:
        envelope = envelope & has_key("doc", f"$.{k}")
    payload = F.try_variant_get("doc", "$.payload", "variant")
    payload_ok = F.lit(True)
    for k in PAYLOAD_KEYS:
        payload_ok = payload_ok & has_key(payload, f"$.{k}")
    return d.select(
        "partition", "offset", "broker_time", "value",
        skipped.alias("skipped"),
        (is_object & ~skipped).alias("is_object"),
        F.coalesce(is_object & envelope, F.lit(False)).alias("staged"),
        F.coalesce(payload_ok, F.lit(False)).alias("payload_ok"),
        F.when(_is_integer(F.col("doc"), "$.object_id"), F.try_variant_get("doc", "$.object_id", "bigint")).alias("object_id"),
        F.try_variant_get("doc", "$.object_type", "string").alias("object_type"),
        parse_sent_dttm(F.try_variant_get("doc", "$.sent_dttm", "string")).alias("sent_dttm"),
        payload.alias("payload"),
    )


def staged_records(decoded: DataFrame) -> DataFrame:
    """Records with a full envelope, in staging columns plus their position."""
    return decoded.where("staged").select("partition", "offset", "object_id", "object_type", "sent_dttm",
                                          F.to_json("payload").alias("payload"))


def latest_staged(decoded: DataFrame) -> DataFrame:
    """Per object_id, the staged record with the highest offset (one struct, so no mixing)."""
    return first_by_order(staged_records(decoded), ["object_id"], ["offset", "partition"],
                          ["object_type", "sent_dttm", "payload"], latest=True)


def merge_staging(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: rows of ``latest`` replace rows of ``current`` with the same object_id."""
    kept = current.select(*STAGING_COLUMNS).join(shuffled(latest.select("object_id")), "object_id", "left_anti")
    return kept.unionByName(latest.select(*STAGING_COLUMNS))


def order_staging(records: DataFrame, staged: DataFrame) -> DataFrame:
    """The staging table after upserting every staged record onto ``staged``."""
    return merge_staging(staged, latest_staged(decode_orders(records)))


def order_staging_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_staging(_records(spark, tables_dir), _staged(spark, tables_dir))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Key-value documents to ``(key, name, login, has_name, has_login)``; bad JSON has neither."""
    d = with_parsed(documents.select("key", "value"), "doc", F.try_parse_json("value"))
    is_obj = as_object("doc").isNotNull()
    return d.select(
        "key",
        F.try_variant_get("doc", "$.name", "string").alias("name"),
        F.try_variant_get("doc", "$.login", "string").alias("login"),
        F.coalesce(is_obj & has_key("doc", "$.name"), F.lit(False)).alias("has_name"),
        F.coalesce(is_obj & has_key("doc", "$.login"), F.lit(False)).alias("has_login"),
    )


def needed_documents(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents whose key is in ``keys`` (one column ``key``), before any JSON is parsed."""
    return documents.join(keys, "key", "left_semi")


def referenced_keys(decoded: DataFrame) -> DataFrame:
    """User and restaurant ids referenced by the payloads of decoded records, each once."""
    users = decoded.select(F.try_variant_get("payload", "$.user.id", "string").alias("key"))
    rests = decoded.select(F.try_variant_get("payload", "$.restaurant.id", "string").alias("key"))
    return users.unionByName(rests).where(F.col("key").isNotNull()).distinct()


def classify_orders(decoded: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds user/restaurant lookups, ``outcome`` and ``reason`` to decoded records.

    Only the documents the records reference are parsed, and they are projected to
    their few needed fields before the two left joins; Spark chooses broadcast or
    sort-merge by size, and adaptive skew handling splits a hot restaurant's partition.
    """
    docs = parse_documents(needed_documents(referenced_keys(decoded), documents))
    users = docs.select(F.col("key").alias("user_key"), F.col("name").alias("user_name"),
                        F.col("login").alias("user_login"),
                        (F.col("has_name") & F.col("has_login")).alias("user_ok"))
    rests = docs.select(F.col("key").alias("rest_key"), F.col("name").alias("restaurant_name"),
                        F.col("has_name").alias("restaurant_ok"))
    d = decoded.select("*",
                       F.try_variant_get("payload", "$.user.id", "string").alias("user_id"),
                       F.try_variant_get("payload", "$.restaurant.id", "string").alias("restaurant_id"))
    j = (d.join(users, d["user_id"] == users["user_key"], "left")
          .join(rests, F.col("restaurant_id") == rests["rest_key"], "left"))
    reason = (F.when(F.col("skipped"), F.lit(None))
               .when(~F.col("is_object"), F.lit("not_json"))
               .when(~F.col("staged") | ~F.col("payload_ok"), F.lit("missing_field"))
               .when(~F.coalesce("user_ok", F.lit(False)), F.lit("unknown_user"))
               .when(~F.coalesce("restaurant_ok", F.lit(False)), F.lit("unknown_restaurant")))
    outcome = (F.when(F.col("skipped"), F.lit("skipped"))
                .when(reason.isNull(), F.lit("published"))
                .otherwise(F.lit("rejected")))
    return j.withColumn("reason", reason).withColumn("outcome", outcome)


def enriched_orders(classified: DataFrame) -> DataFrame:
    """Published records in the enriched order's flat columns."""
    p = F.col("payload")
    return classified.where(F.col("outcome") == "published").select(
        "partition", "offset", "object_id", F.lit("order").alias("object_type"),
        F.try_variant_get(p, "$.date", "string").alias("order_date"),
        F.try_variant_get(p, "$.cost", "double").alias("cost"),
        F.try_variant_get(p, "$.payment", "double").alias("payment"),
        F.try_variant_get(p, "$.final_status", "string").alias("status"),
        "restaurant_id", "restaurant_name", "user_id", "user_name", "user_login",
        F.to_json(F.try_variant_get(p, "$.order_items", "variant")).alias("products"))


def enriched_message(classified: DataFrame) -> DataFrame:
    """One JSON message value per published record, without a key. What the payload holds is
    passed on as it came: a long decimal keeps its digits, a number stays a number."""
    sent = lambda path: F.try_variant_get("payload", path, "variant")
    payload = F.struct(
        F.col("object_id").alias("id"), sent("$.date").alias("date"), sent("$.cost").alias("cost"),
        sent("$.payment").alias("payment"), sent("$.final_status").alias("status"),
        F.struct(sent("$.restaurant.id").alias("id"), F.col("restaurant_name").alias("name")).alias("restaurant"),
        F.struct(sent("$.user.id").alias("id"), F.col("user_name").alias("name"), F.col("user_login").alias("login")).alias("user"),
        sent("$.order_items").alias("products"))
    value = F.to_json(F.struct("object_id", F.lit("order").alias("object_type"), payload.alias("payload")),
                      {"ignoreNullFields": "false"})
    return classified.where(F.col("outcome") == "published").select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), "partition", "offset")


def rejected_orders(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "rejected").select(
        "partition", "offset", F.col("value").cast("string").alias("value"), "reason")


def order_outcomes(classified: DataFrame) -> DataFrame:
    return classified.select("partition", "offset", "object_id", "outcome", "staged", "reason")


def order_enrichment_batch(records: DataFrame, documents: DataFrame) -> DataFrame:
    return enriched_orders(classify_orders(decode_orders(records), documents)).select(*ENRICHED_COLUMNS)


def order_rejects_batch(records: DataFrame, documents: DataFrame) -> DataFrame:
    return rejected_orders(classify_orders(decode_orders(records), documents))


def order_outcomes_batch(records: DataFrame, documents: DataFrame) -> DataFrame:
    return order_outcomes(classify_orders(decode_orders(records), documents))


def reject_reason_daily(rejects: DataFrame, records: DataFrame) -> DataFrame:
    """Rejected records per UTC broker day and reason."""
    times = records.select("partition", "offset", F.col("timestamp").alias("broker_time"))
    return (rejects.join(times, ["partition", "offset"])
                   .groupBy(utc_date("broker_time").alias("day"), "reason")
                   .agg(F.count(F.lit(1)).alias("rejects")))


def reject_reason_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = classify_orders(decode_orders(_records(spark, tables_dir)), _documents(spark, tables_dir))
    return (classified.where(F.col("outcome") == "rejected")
                      .groupBy(utc_date("broker_time").alias("day"), "reason")
                      .agg(F.count(F.lit(1)).alias("rejects")))


def order_status_changes(records: DataFrame) -> DataFrame:
    """Orders with two or more staged records: version count and first/last final status."""
    s = decode_orders(records).where("staged").select(
        "object_id", "offset", "partition", F.try_variant_get("payload", "$.final_status", "string").alias("status"))
    agg = s.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("status"), F.struct("offset", "partition")).alias("first"),
        F.max_by(F.struct("status"), F.struct("offset", "partition")).alias("last"))
    return agg.where(F.col("versions") >= 2).select(
        "object_id", "versions", F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("changed"))


def order_status_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_changes(_records(spark, tables_dir))


def staging_history(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Every version of every order: the earlier staging row as version 0, then staged
    records by offset; ``is_current`` marks the highest version."""
    base = staged.select(*STAGING_COLUMNS, F.lit(-1).cast("long").alias("offset"), F.lit(-1).alias("partition"))
    recs = staged_records(decode_orders(records)).select(*STAGING_COLUMNS, "offset", "partition")
    w = Window.partitionBy("object_id").orderBy("offset", "partition")
    has_base = base.select("object_id", F.lit(1).alias("_b"))
    allv = base.unionByName(recs)
    numbered = allv.withColumn("_n", F.row_number().over(w))
    numbered = numbered.join(has_base, "object_id", "left")
    version = (F.col("_n") - F.coalesce("_b", F.lit(0))).cast("int")
    wmax = Window.partitionBy("object_id")
    return (numbered.withColumn("version", version)
                    .withColumn("is_current", F.col("_n") == F.max("_n").over(wmax))
                    .select("object_id", "version", "object_type", "sent_dttm", "payload", "is_current"))


def staging_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_history(_records(spark, tables_dir), _staged(spark, tables_dir))


def order_typed_view(staging: DataFrame) -> DataFrame:
    """The staging table with typed columns drawn from the JSON payload."""
    staging, p = with_parsed(staging, "_parsed", F.try_parse_json("payload")), F.col("_parsed")
    date_text = F.try_variant_get(p, "$.date", "string")
    order_date = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                        date_text.try_cast("timestamp_ntz"))
    return staging.select(
        "object_id", "object_type", "sent_dttm", order_date.alias("order_date"),
        F.try_variant_get(p, "$.cost", "double").alias("cost"),
        F.try_variant_get(p, "$.payment", "double").alias("payment"),
        F.try_variant_get(p, "$.final_status", "string").alias("final_status"),
        F.try_variant_get(p, "$.user.id", "string").alias("user_id"),
        F.try_variant_get(p, "$.restaurant.id", "string").alias("restaurant_id"),
        F.size(as_array(F.try_variant_get(p, "$.order_items", "variant"))).alias("items_raw"),
    ).withColumn("items", F.when(F.col("items_raw") >= 0, F.col("items_raw")).cast("int")).drop("items_raw")


def order_items_flat(staging: DataFrame) -> DataFrame:
    """One row per element of each staged order's item list."""
    items = as_array(F.try_variant_get(F.try_parse_json("payload"), "$.order_items", "variant"))
    return (staging.select("object_id", F.posexplode(items).alias("item_index", "item"))
                   .select("object_id", F.col("item_index").cast("int").alias("item_index"),
                           F.try_variant_get("item", "$.id", "string").alias("item_id"),
                           F.try_variant_get("item", "$.name", "string").alias("name"),
                           F.try_variant_get("item", "$.price", "double").alias("price"),
                           F.try_variant_get("item", "$.quantity", "bigint").alias("quantity")))


def restaurant_daily_revenue(typed: DataFrame) -> DataFrame:
    t = typed.where(F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull())
    closed = F.col("final_status") == "CLOSED"
    return t.groupBy("restaurant_id", F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(closed, 1)).alias("closed_orders"),
        F.coalesce(F.sum(F.when(closed, F.col("payment"))), F.lit(0.0)).alias("revenue"))


def user_order_stats(typed: DataFrame) -> DataFrame:
    t = typed.where(F.col("user_id").isNotNull())
    closed = F.col("final_status") == "CLOSED"
    return t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(closed, 1)).alias("closed_orders"),
        F.coalesce(F.sum(F.when(closed, F.col("payment"))), F.lit(0.0)).alias("paid"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def product_popularity(typed: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    closed = typed.where((F.col("final_status") == "CLOSED") & F.col("restaurant_id").isNotNull()).select(
        "object_id", "restaurant_id")
    sold = (items.where(F.col("item_id").isNotNull()).join(closed, "object_id")
                 .groupBy("restaurant_id", "item_id").agg(F.sum("quantity").alias("quantity")))
    return top_k_per_group(sold, ["restaurant_id"], [F.desc_nulls_last("quantity"), F.asc("item_id")], k).select(
        "restaurant_id", "rank", "item_id", "quantity")


def order_value_quantiles(typed: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    t = typed.where(F.col("restaurant_id").isNotNull() & F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (t.groupBy("restaurant_id").agg(q.alias("q"))
             .select("restaurant_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_typed_view(order_staging(_records(spark, tables_dir), _staged(spark, tables_dir)))


def order_typed_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def order_items_flat_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_items_flat(order_staging(_records(spark, tables_dir), _staged(spark, tables_dir)))


def restaurant_daily_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_daily_revenue(_typed(spark, tables_dir))


def user_order_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_order_stats(_typed(spark, tables_dir))


def product_popularity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = order_staging(_records(spark, tables_dir), _staged(spark, tables_dir))
    return product_popularity(order_typed_view(staging), order_items_flat(staging))


def order_value_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_value_quantiles(_typed(spark, tables_dir))


def order_enrichment_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_enrichment_batch(_records(spark, tables_dir), _documents(spark, tables_dir))


def order_rejects_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_rejects_batch(_records(spark, tables_dir), _documents(spark, tables_dir))


def order_outcomes_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes_batch(_records(spark, tables_dir), _documents(spark, tables_dir))


# Reference SQL (DuckDB). JSON values are compared by parsed value, not as text.

_ORDER_RECORDS_CTE = """
rec AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, value, try_cast(decode(value) AS JSON) AS j
  FROM order_messages),
cls AS (
  SELECT *,
         coalesce(json_type(j) = 'NULL'
                  OR (json_type(j) = 'OBJECT' AND len(json_keys(j)) = 0)
                  OR (json_type(j) = 'ARRAY' AND json_array_length(j) = 0), false) AS skipped,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.object_id') IN ('BIGINT', 'UBIGINT')
                  AND json_exists(j, '$.object_type') AND json_exists(j, '$.sent_dttm')
                  AND json_exists(j, '$.payload'), false) AS staged,
         coalesce(json_exists(j, '$.payload.date') AND json_exists(j, '$.payload.cost')
                  AND json_exists(j, '$.payload.payment') AND json_exists(j, '$.payload.final_status')
                  AND json_exists(j, '$.payload.order_items') AND json_exists(j, '$.payload.user.id')
                  AND json_exists(j, '$.payload.restaurant.id'), false) AS payload_ok
  FROM rec),
staged_rec AS (
  SELECT "partition", "offset", CAST(json_extract(j, '$.object_id') AS BIGINT) AS object_id,
         json_extract_string(j, '$.object_type') AS object_type,
         try_cast(json_extract_string(j, '$.sent_dttm') AS TIMESTAMP) AS sent_dttm,
         CAST(json_extract(j, '$.payload') AS VARCHAR) AS payload, j
  FROM cls WHERE staged),
latest AS (
  SELECT object_id, arg_max(object_type, ("offset", "partition")) AS object_type,
         arg_max(sent_dttm, ("offset", "partition")) AS sent_dttm, arg_max(payload, ("offset", "partition")) AS payload
  FROM staged_rec GROUP BY object_id),
staging AS (
  SELECT object_id, object_type, sent_dttm, payload FROM staged_orders
  WHERE object_id NOT IN (SELECT object_id FROM latest)
  UNION ALL SELECT object_id, object_type, sent_dttm, payload FROM latest)
"""

_ORDER_DOCS_CTE = """
, docs AS (SELECT key, try_cast(value AS JSON) AS d FROM kv_documents),
users AS (SELECT key, json_extract_string(d, '$.name') AS user_name, json_extract_string(d, '$.login') AS user_login
          FROM docs WHERE json_type(d) = 'OBJECT' AND json_exists(d, '$.name') AND json_exists(d, '$.login')),
rests AS (SELECT key, json_extract_string(d, '$.name') AS restaurant_name
          FROM docs WHERE json_type(d) = 'OBJECT' AND json_exists(d, '$.name')),
judged AS (
  SELECT c.*, json_extract_string(j, '$.payload.user.id') AS user_id,
         json_extract_string(j, '$.payload.restaurant.id') AS restaurant_id,
         u.user_name, u.user_login, r.restaurant_name,
         CASE WHEN c.skipped THEN NULL
              WHEN NOT c.is_object THEN 'not_json'
              WHEN NOT c.staged OR NOT c.payload_ok THEN 'missing_field'
              WHEN u.key IS NULL THEN 'unknown_user'
              WHEN r.key IS NULL THEN 'unknown_restaurant' END AS reason
  FROM cls c
  LEFT JOIN users u ON u.key = json_extract_string(c.j, '$.payload.user.id')
  LEFT JOIN rests r ON r.key = json_extract_string(c.j, '$.payload.restaurant.id'))
"""

ORDER_STAGING_SQL = "WITH " + _ORDER_RECORDS_CTE + "SELECT * FROM staging"

TOPIC_BATCH_SCAN_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp" FROM order_messages
"""

ORDER_ENRICHMENT_SQL = "WITH " + _ORDER_RECORDS_CTE + _ORDER_DOCS_CTE + """
SELECT "partition", "offset", CAST(json_extract(j, '$.object_id') AS BIGINT) AS object_id, 'order' AS object_type,
       json_extract_string(j, '$.payload.date') AS order_date,
       CAST(json_extract(j, '$.payload.cost') AS DOUBLE) AS cost,
       CAST(json_extract(j, '$.payload.payment') AS DOUBLE) AS payment,
       json_extract_string(j, '$.payload.final_status') AS status,
       restaurant_id, restaurant_name, user_id, user_name, user_login,
       CAST(json_extract(j, '$.payload.order_items') AS VARCHAR) AS products
FROM judged WHERE NOT skipped AND reason IS NULL
"""

PUBLISHED_ORDER_MESSAGES_SQL = "WITH " + _ORDER_RECORDS_CTE + _ORDER_DOCS_CTE + """
SELECT "partition", "offset", NULL AS key,
       json_object('object_id', CAST(json_extract(j, '$.object_id') AS BIGINT), 'object_type', 'order',
                   'payload', json_object(
                       'id', CAST(json_extract(j, '$.object_id') AS BIGINT),
                       'date', json_extract_string(j, '$.payload.date'),
                       'cost', CAST(json_extract(j, '$.payload.cost') AS DOUBLE),
                       'payment', CAST(json_extract(j, '$.payload.payment') AS DOUBLE),
                       'status', json_extract_string(j, '$.payload.final_status'),
                       'restaurant', json_object('id', restaurant_id, 'name', restaurant_name),
                       'user', json_object('id', user_id, 'name', user_name, 'login', user_login),
                       'products', json_extract(j, '$.payload.order_items'))) AS value
FROM judged WHERE NOT skipped AND reason IS NULL
"""

ORDER_REJECTS_SQL = "WITH " + _ORDER_RECORDS_CTE + _ORDER_DOCS_CTE + """
SELECT "partition", "offset", decode(value) AS value, reason FROM judged WHERE reason IS NOT NULL
"""

ORDER_MESSAGE_OUTCOMES_SQL = "WITH " + _ORDER_RECORDS_CTE + _ORDER_DOCS_CTE + """
SELECT "partition", "offset",
       CASE WHEN json_type(j, '$.object_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.object_id') AS BIGINT) END
         AS object_id,
       CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'published' ELSE 'rejected' END AS outcome,
       staged, reason
FROM judged
"""

REJECT_REASON_DAILY_SQL = "WITH " + _ORDER_RECORDS_CTE + _ORDER_DOCS_CTE + """
SELECT CAST(make_timestamp(epoch_us(broker_time)) AS DATE) AS day, reason, count(*) AS rejects
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_CHANGES_SQL = "WITH " + _ORDER_RECORDS_CTE + """
, s AS (SELECT object_id, "offset", "partition", json_extract_string(j, '$.payload.final_status') AS status
        FROM staged_rec),
a AS (SELECT object_id, count(*) AS versions,
             arg_min(status, ("offset", "partition")) AS first_status,
             arg_max(status, ("offset", "partition")) AS last_status
      FROM s GROUP BY object_id HAVING count(*) >= 2)
SELECT object_id, versions, first_status, last_status, first_status IS DISTINCT FROM last_status AS changed FROM a
"""

STAGING_HISTORY_SQL = "WITH " + _ORDER_RECORDS_CTE + """
, v AS (
  SELECT object_id, object_type, sent_dttm, payload, -1 AS "offset", -1 AS "partition", 0 AS base FROM staged_orders
  UNION ALL
  SELECT object_id, object_type, sent_dttm, payload, "offset", "partition", 1 FROM staged_rec),
n AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY "offset", "partition") AS rn,
             count(*) OVER (PARTITION BY object_id) AS cnt,
             max(CASE WHEN base = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY object_id) AS has_base
      FROM v)
SELECT object_id, CAST(rn - has_base AS INTEGER) AS version, object_type, sent_dttm, payload, rn = cnt AS is_current
FROM n
"""

_TYPED_CTE = """
, typed AS (
  SELECT object_id, object_type, sent_dttm,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.date'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_cast(json_extract_string(p, '$.date') AS TIMESTAMP) END AS order_date,
         try_cast(json_extract(p, '$.cost') AS DOUBLE) AS cost,
         try_cast(json_extract(p, '$.payment') AS DOUBLE) AS payment,
         json_extract_string(p, '$.final_status') AS final_status,
         json_extract_string(p, '$.user.id') AS user_id,
         json_extract_string(p, '$.restaurant.id') AS restaurant_id,
         CASE WHEN json_type(p, '$.order_items') = 'ARRAY' THEN CAST(json_array_length(p, '$.order_items') AS INTEGER) END
           AS items
  FROM (SELECT *, try_cast(payload AS JSON) AS p FROM staging))
"""

ORDER_TYPED_VIEW_SQL = "WITH " + _ORDER_RECORDS_CTE + _TYPED_CTE + "SELECT * FROM typed"

ORDER_ITEMS_FLAT_SQL = "WITH " + _ORDER_RECORDS_CTE + """
, arr AS (SELECT object_id, try_cast(payload AS JSON) -> '$.order_items' AS items FROM staging),
el AS (SELECT object_id, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i, items
       FROM arr WHERE json_type(items) = 'ARRAY')
SELECT object_id, CAST(i AS INTEGER) AS item_index,
       json_extract_string(items, '$[' || i || '].id') AS item_id,
       json_extract_string(items, '$[' || i || '].name') AS name,
       try_cast(json_extract(items, '$[' || i || '].price') AS DOUBLE) AS price,
       try_cast(json_extract(items, '$[' || i || '].quantity') AS BIGINT) AS quantity
FROM el
"""

RESTAURANT_DAILY_REVENUE_SQL = "WITH " + _ORDER_RECORDS_CTE + _TYPED_CTE + """
SELECT restaurant_id, CAST(order_date AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE final_status = 'CLOSED') AS closed_orders,
       coalesce(sum(payment) FILTER (WHERE final_status = 'CLOSED'), 0.0) AS revenue
FROM typed WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

USER_ORDER_STATS_SQL = "WITH " + _ORDER_RECORDS_CTE + _TYPED_CTE + """
SELECT user_id, count(*) AS orders, count(*) FILTER (WHERE final_status = 'CLOSED') AS closed_orders,
       coalesce(sum(payment) FILTER (WHERE final_status = 'CLOSED'), 0.0) AS paid,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM typed WHERE user_id IS NOT NULL GROUP BY 1
"""

PRODUCT_POPULARITY_SQL = "WITH " + _ORDER_RECORDS_CTE + _TYPED_CTE + """
, arr AS (SELECT object_id, try_cast(payload AS JSON) -> '$.order_items' AS items FROM staging),
el AS (SELECT object_id, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i, items
       FROM arr WHERE json_type(items) = 'ARRAY'),
flat AS (SELECT object_id, json_extract_string(items, '$[' || i || '].id') AS item_id,
                try_cast(json_extract(items, '$[' || i || '].quantity') AS BIGINT) AS quantity FROM el),
sold AS (SELECT t.restaurant_id, f.item_id, sum(f.quantity) AS quantity
         FROM flat f JOIN typed t USING (object_id)
         WHERE t.final_status = 'CLOSED' AND t.restaurant_id IS NOT NULL AND f.item_id IS NOT NULL
         GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC NULLS LAST, item_id) AS rank
      FROM sold)
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, item_id, quantity FROM r WHERE rank <= 10
"""
