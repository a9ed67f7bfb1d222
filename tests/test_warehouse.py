"""Menu prices over time and the star schema, against plain versions that go document by document."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import warehouse
from eventlake.plans.orders import order_staging
from eventlake.session import read_table
from tests.helpers import assert_same, rows, spark_rows


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def parsed(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def plain_price_history(documents, changes):
    """Each restaurant's menus in order; a price ends where the next menu doesn't repeat it."""
    found = []
    for key in {d["key"] for d in documents} | {c["key"] for c in changes}:
        puts = {}
        for c in sorted((c for c in changes if c["key"] == key), key=lambda c: c["change_id"]):
            puts[c["put_at"]] = c["value"]
        versions = [(None, d["value"]) for d in documents if d["key"] == key] + sorted(puts.items())
        open_ = {}
        for start, value in versions:
            document = parsed(value)
            if document is None or not isinstance(document.get("menu"), list):
                continue
            menu = {}
            for dish in document["menu"]:
                price = dish.get("price") if isinstance(dish, dict) else None
                if isinstance(dish, dict) and dish.get("id") is not None and isinstance(price, (int, float)) and not isinstance(price, bool):
                    menu.setdefault(as_text(dish["id"]), float(price))
            for item, (price, since) in list(open_.items()):
                if menu.get(item) != price:
                    found.append((key, item, price, since, start))
                    del open_[item]
            for item, price in menu.items():
                open_.setdefault(item, (price, start))
        found += [(key, item, price, since, None) for item, (price, since) in open_.items()]
    return found


def test_price_history(spark, tables):
    documents, changes = read_table(spark, tables, "kv_documents"), read_table(spark, tables, "document_changes")
    expected = plain_price_history(documents.collect(), changes.collect())
    assert_same(spark_rows(warehouse.menu_price_history_query(spark, tables)), rows(expected))


def test_prices_that_return_and_menus_that_break(spark):
    # Made up for the test: menus of one restaurant, some of them unreadable.
    def menu(**prices):
        return json.dumps({"name": "Test", "menu": [{"id": k, "price": v} for k, v in prices.items()]})

    documents = spark.createDataFrame([("r", menu(a=1, b=2)), ("u", '{"login": "x"}')], "key string, value string")
    puts = [(1, 10, menu(a=1, b=3)), (2, 20, menu(a=1)), (3, 30, "{broken"), (4, 40, '["menu"]'), (5, 50, menu(b=3, a=1.0)),
            (7, 60, menu(b=2)), (6, 60, menu(b=9)), (8, 70, '{"menu": [{"id": "b", "price": "2"}, {"id": "b", "price": 4}, null, 5]}')]
    changes = spark.createDataFrame([(i, at, "r", value) for i, at, value in puts], "change_id long, at long, key string, value string")
    changes = changes.select("change_id", F.timestamp_seconds("at").alias("put_at"), "key", "value")
    found = warehouse.menu_price_history(documents, changes).select(
        "item_id", "price", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert {tuple(r) for r in found} == {
        ("a", 1.0, None, 60), ("b", 2.0, None, 10), ("b", 3.0, 10, 20), ("b", 3.0, 50, 60), ("b", 2.0, 60, 70), ("b", 4.0, 70, None)}


def test_star_schema_keeps_every_fact(spark, tables, scratch):
    staging = warehouse.order_staging(read_table(spark, tables, "order_messages"), read_table(spark, tables, "staged_orders"))
    known = {d["key"]: parsed(d["value"]) or {} for d in read_table(spark, tables, "kv_documents").collect()}
    expected = []
    for order in staging.collect():
        payload = parsed(order["payload"]) or {}
        user, restaurant = (as_text((payload.get(k) or {}).get("id")) for k in ("user", "restaurant"))
        items = payload.get("order_items")
        for index, item in enumerate(items if isinstance(items, list) else []):
            menu = known.get(restaurant, {}).get("menu")
            listed = [d for d in menu if isinstance(d, dict) and as_text(d.get("id")) == as_text(item.get("id"))] if isinstance(menu, list) else []
            category = listed[0].get("category") if listed and item.get("id") is not None else None
            price, quantity = item.get("price"), item.get("quantity")
            expected.append((order["object_id"], index, user, as_text(known.get(user, {}).get("name")), restaurant,
                             as_text(known.get(restaurant, {}).get("name")), as_text(item.get("id")), category,
                             None if price is None else float(price), quantity))
    assert_same(spark_rows(warehouse.order_star_schema_query(spark, tables)), rows(expected))


def test_a_missing_dimension_row_is_an_error(spark, scratch):
    payload = json.dumps({"user": {"id": "u"}, "restaurant": {"id": "r"}, "order_items": [{"id": "d", "price": 1, "quantity": 2}]})
    staging = spark.createDataFrame([(1, "order", None, payload)], "object_id long, object_type string, sent_dttm timestamp_ntz, payload string")
    path = os.path.join(scratch, "warehouse")
    warehouse.load_star_schema(staging, spark.createDataFrame([], "key string, value string"), path)
    assert [tuple(r) for r in warehouse.read_star_schema(spark, path).collect()] == [(1, 0, "u", None, "r", None, "d", None, 1.0, 2)]
    spark.createDataFrame([], "user_id string, name string").write.mode("overwrite").parquet(f"{path}/users")
    with pytest.raises(ValueError, match="users has 0 rows"):
        warehouse.check_star_schema(spark, path)


def test_price_audit(spark, tables):
    staging = warehouse.order_staging(read_table(spark, tables, "order_messages"), read_table(spark, tables, "staged_orders"))
    documents, changes = read_table(spark, tables, "kv_documents"), read_table(spark, tables, "document_changes")
    history = {}
    utc = [F.date_format(F.to_utc_timestamp("put_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("put_at")]
    changes = changes.select("key", "value", "change_id", *utc)
    for restaurant, item, price, start, end in plain_price_history(documents.collect(), changes.collect()):
        history.setdefault((restaurant, item), []).append((start or "", end or "9", price))
    expected = []
    items = {(r["object_id"], r["item_index"]): r for r in warehouse.order_items_flat(staging).collect()}
    orders = {r["object_id"]: r for r in warehouse.order_typed_view(staging).collect()}
    for (object_id, index), item in items.items():
        order = orders[object_id]
        if None in (item["item_id"], item["price"], order["restaurant_id"], order["order_date"]):
            continue
        at = order["order_date"].strftime("%Y-%m-%d %H:%M:%S.%f")
        listed = [p for start, end, p in history.get((order["restaurant_id"], item["item_id"]), []) if start <= at < end]
        if listed != [item["price"]]:
            expected.append((object_id, index, order["restaurant_id"], item["item_id"], order["order_date"], item["quantity"],
                             item["price"], listed[0] if listed else None))
    assert_same(spark_rows(warehouse.order_price_audit_query(spark, tables)), rows(expected))


def test_tables_that_grow_are_never_broadcast(spark, small_tables, tmp_path):
    staging = order_staging(read_table(spark, small_tables, "order_messages"), read_table(spark, small_tables, "staged_orders"))
    documents = read_table(spark, small_tables, "kv_documents")
    warehouse.load_star_schema(staging, documents, str(tmp_path))
    facts = spark.read.parquet(str(tmp_path / "items"))
    for table in (warehouse.item_facts(staging), warehouse.named_keys(facts, "user_id", documents),
                  warehouse.dishes(facts, documents), warehouse.read_star_schema(spark, str(tmp_path))):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
