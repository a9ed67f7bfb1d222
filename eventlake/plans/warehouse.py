"""Orders and menus as warehouse tables: a star schema of ordered items, and dish prices over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.json import as_array, as_number, as_object, keep_last_of_repeated_keys, parse_document
from eventlake.operators.relational import first_by_order, shuffled
from eventlake.plans.orders import order_items_flat, order_staging, order_typed_view
from eventlake.session import new_work_dir, read_table


def _text(value: Column | str, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def menu_versions(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Every menu that a restaurant document brought: ``restaurant_id, version, valid_from, valid_to, menu``.

    The snapshot's document is in force from the start (``valid_from`` null), each change from
    ``put_at``; of changes at one instant the one with the highest ``change_id`` counts. A document
    that isn't a JSON object with a menu leaves the menu before it in force.
    """
    keep_last_of_repeated_keys(documents.sparkSession)
    latest = first_by_order(changes, ["key", "put_at"], ["change_id"], ["value"], latest=True)
    every = (documents.select("key", F.lit(None).cast("timestamp").alias("valid_from"), "value")
                      .union(latest.select("key", "put_at", "value")))
    menus = every.select("key", "valid_from", as_array(F.try_variant_get(parse_document("value"), "$.menu", "variant")).alias("menu"))
    order = Window.partitionBy("key").orderBy(F.asc_nulls_first("valid_from"))
    return menus.where(F.col("menu").isNotNull()).select(
        F.col("key").alias("restaurant_id"), F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "menu")


def menu_price_history(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods in which a restaurant offered a dish at one price.

    ``valid_from`` is null from the start, ``valid_to`` (exclusive) is null while still in force.
    Documents that leave the price as it is don't split a period; a dish or price that comes back
    starts a new one. Dishes without an id or a numeric price aren't listed; of a repeated id in one
    menu the first such entry counts.
    """
    dish = menu_versions(documents, changes).select(
        "restaurant_id", "version", "valid_from", "valid_to", F.posexplode("menu").alias("place", "dish"))
    dish = dish.select("restaurant_id", "version", "valid_from", "valid_to", "place",
                       _text("dish", "$.id").alias("item_id"),
                       as_number(F.try_variant_get("dish", "$.price", "variant")).alias("price"))
    offered = first_by_order(dish.where("item_id IS NOT NULL AND price IS NOT NULL"), ["restaurant_id", "item_id", "version"],
                             ["place"], ["valid_from", "valid_to", "price"])
    order = Window.partitionBy("restaurant_id", "item_id").orderBy("version")
    goes_on = (F.lag("version").over(order) == F.col("version") - 1) & (F.lag("price").over(order) == F.col("price"))
    marked = offered.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    periods = marked.withColumn("period", F.sum("starts").over(order))
    return (periods.groupBy("restaurant_id", "item_id", "period")
                   .agg(F.first("price").alias("price"), F.min_by("valid_from", "version").alias("valid_from"),
                        F.max_by("valid_to", "version").alias("valid_to"))
                   .select("restaurant_id", "item_id", "price", "valid_from", "valid_to"))


def menu_price_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return menu_price_history(read_table(spark, tables_dir, "kv_documents"), read_table(spark, tables_dir, "document_changes"))


def item_facts(staging: DataFrame) -> DataFrame:
    """One row per ordered item, with the ids of its user, restaurant and dish."""
    orders = order_typed_view(staging).select("object_id", "user_id", "restaurant_id")
    return order_items_flat(staging).join(shuffled(orders), "object_id").select(
        "object_id", "item_index", "user_id", "restaurant_id", "item_id", "price", "quantity")


def named_keys(facts: DataFrame, key: str, documents: DataFrame) -> DataFrame:
    """A row for each ``key`` that the facts name, with the name in its document, if there is one."""
    ids = facts.where(F.col(key).isNotNull()).select(key).distinct()
    names = documents.select(F.col("key").alias(key), _text(_object("value"), "$.name").alias("name"))
    return ids.join(shuffled(names), key, "left")


def _object(value: str) -> Column:
    """The document if it is a JSON object."""
    document = parse_document(value)
    return F.when(as_object(document).isNotNull(), document)


def dishes(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """A row for each dish of a restaurant that the facts name, with its category on the menu."""
    ids = facts.where("restaurant_id IS NOT NULL AND item_id IS NOT NULL").select("restaurant_id", "item_id").distinct()
    needed = documents.join(shuffled(ids.select(F.col("restaurant_id").alias("key")).distinct()), "key", "left_semi")
    menu = needed.select(F.col("key").alias("restaurant_id"), F.posexplode(
        as_array(F.try_variant_get(_object("value"), "$.menu", "variant"))).alias("place", "dish"))
    entries = menu.select("restaurant_id", "place", _text("dish", "$.id").alias("item_id"), _text("dish", "$.category").alias("category"))
    listed = first_by_order(entries.where("item_id IS NOT NULL"), ["restaurant_id", "item_id"], ["place"], ["category"])
    return ids.join(shuffled(listed), ["restaurant_id", "item_id"], "left")


def load_star_schema(staging: DataFrame, documents: DataFrame, warehouse: str) -> None:
    """Write ``users``, ``restaurants``, ``dishes`` and ``items`` (the facts) under ``warehouse``.

    Every id that a fact names gets exactly one dimension row, described by a document or not.
    ``documents`` has one row per key. The tables are checked once they are written; a fact
    without its dimension rows, or with several, raises an error.
    """
    spark = staging.sparkSession
    keep_last_of_repeated_keys(spark)
    item_facts(staging).write.mode("overwrite").parquet(f"{warehouse}/items")
    facts = spark.read.parquet(f"{warehouse}/items")
    named_keys(facts, "user_id", documents).write.mode("overwrite").parquet(f"{warehouse}/users")
    named_keys(facts, "restaurant_id", documents).write.mode("overwrite").parquet(f"{warehouse}/restaurants")
    dishes(facts, documents).write.mode("overwrite").parquet(f"{warehouse}/dishes")
    check_star_schema(spark, warehouse)


DIMENSIONS = {"users": ["user_id"], "restaurants": ["restaurant_id"], "dishes": ["restaurant_id", "item_id"]}


def check_star_schema(spark: SparkSession, warehouse: str) -> None:
    """Raise an error unless every id that the facts name has exactly one dimension row."""
    facts = spark.read.parquet(f"{warehouse}/items")
    for table, keys in DIMENSIONS.items():
        named = facts.select(*keys).dropna().distinct().withColumn("facts", F.lit(1))
        rows = spark.read.parquet(f"{warehouse}/{table}").groupBy(*keys).agg(F.count("*").alias("rows"))
        wrong = named.join(shuffled(rows), keys, "left").where(F.coalesce("rows", F.lit(0)) != 1).first()
        if wrong is not None:
            raise ValueError(f"{table} has {wrong['rows'] or 0} rows for {[wrong[k] for k in keys]}")


def read_star_schema(spark: SparkSession, warehouse: str) -> DataFrame:
    """The facts joined with their dimensions, one row per ordered item."""
    read = lambda table: spark.read.parquet(f"{warehouse}/{table}")
    dimension = lambda table: shuffled(read(table))
    return (read("items").join(dimension("users").withColumnRenamed("name", "user_name"), "user_id", "left")
            .join(dimension("restaurants").withColumnRenamed("name", "restaurant_name"), "restaurant_id", "left")
            .join(dimension("dishes"), ["restaurant_id", "item_id"], "left")
            .select("object_id", "item_index", "user_id", "user_name", "restaurant_id", "restaurant_name",
                    "item_id", "category", "price", "quantity"))


def order_star_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = order_staging(read_table(spark, tables_dir, "order_messages"), read_table(spark, tables_dir, "staged_orders"))
    warehouse = new_work_dir(spark, "warehouse")
    load_star_schema(staging, read_table(spark, tables_dir, "kv_documents"), warehouse)
    return read_star_schema(spark, warehouse)


def order_price_audit(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Ordered items whose price isn't the menu's at the time of the order, read as UTC.

    ``menu_price`` is null if the restaurant's menu didn't list the dish then. ``history`` comes from
    ``menu_price_history``.
    """
    orders = order_typed_view(staging).select("object_id", "restaurant_id", "order_date")
    items = (order_items_flat(staging).where("item_id IS NOT NULL AND price IS NOT NULL")
             .join(orders.where("restaurant_id IS NOT NULL AND order_date IS NOT NULL"), "object_id"))
    # The session's time zone doesn't matter: both times are counted in microseconds.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', order_date)")
    periods = history.select("restaurant_id", "item_id", F.col("price").alias("menu_price"),
                             F.unix_micros("valid_from").alias("start"), F.unix_micros("valid_to").alias("end"))
    # A dish has one period at a time, so one lookup by restaurant and dish finds it.
    menus = periods.groupBy("restaurant_id", "item_id").agg(F.collect_list(F.struct("start", "end", "menu_price")).alias("periods"))
    at = F.filter("periods", lambda p: (p["start"].isNull() | (p["start"] <= F.col("at"))) & (p["end"].isNull() | (F.col("at") < p["end"])))
    priced = (items.withColumn("at", micros).join(menus, ["restaurant_id", "item_id"], "left")
                   .withColumn("menu_price", F.get(at, F.lit(0))["menu_price"]))
    return priced.where(F.col("menu_price").isNull() | (F.col("menu_price") != F.col("price"))).select(
        "object_id", "item_index", "restaurant_id", "item_id", "order_date", "quantity", "price", "menu_price")


def order_price_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = order_staging(read_table(spark, tables_dir, "order_messages"), read_table(spark, tables_dir, "staged_orders"))
    return order_price_audit(staging, menu_price_history_query(spark, tables_dir))
