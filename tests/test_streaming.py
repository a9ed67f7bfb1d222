"""Streams over files that arrive between runs: multi-batch state, restarts from the
checkpoint, retried batches and full replays (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from eventlake.plans import orders
from eventlake.sources.text import text_file_stream
from eventlake.sources.topic import RECORD_SCHEMA, record_file_stream
from eventlake.streaming import orders as order_stream
from eventlake.streaming import pings as ping_stream
from eventlake.streaming import words as word_stream
from eventlake.streaming.runner import shuffle_partitions


def _write_text(path: str, lines: list[str], mtime: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_word_count_across_batches_and_restart(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    _write_text(f"{src}/f1.txt", ["a,b,a"], 1_700_000_000)
    _write_text(f"{src}/f2.txt", ["c, b,"], 1_700_000_100)
    word_stream.stream_word_count(text_file_stream(spark, src, 1), out, ck)
    schema = "words STRING, count BIGINT"
    first = {r["words"]: r["count"] for r in word_stream.read_complete_output(spark, out, schema).collect()}
    assert first == {"a": 2, "b": 1, "c": 1, " b": 1, "": 1}
    _write_text(f"{src}/f3.txt", ["d,a"], 1_700_000_200)
    word_stream.stream_word_count(text_file_stream(spark, src, 1), out, ck)
    final = {r["words"]: r["count"] for r in word_stream.read_complete_output(spark, out, schema).collect()}
    assert final == {"a": 3, "b": 1, "c": 1, " b": 1, "": 1, "d": 1}


def test_word_count_is_current_after_a_fresh_checkpoint(spark, scratch):
    src, out = (os.path.join(scratch, n) for n in ("in", "out"))
    for i, text in enumerate(["a", "b", "c"]):
        _write_text(f"{src}/f{i}.txt", [text], 1_700_000_000 + i)
    word_stream.stream_word_count(text_file_stream(spark, src, 1), out, os.path.join(scratch, "ck1"))
    _write_text(f"{scratch}/other/f.txt", ["z"], 1_700_000_100)
    word_stream.stream_word_count(text_file_stream(spark, f"{scratch}/other", 1), out, os.path.join(scratch, "ck2"))
    assert [tuple(r) for r in word_stream.read_complete_output(spark, out, "words STRING, count BIGINT").collect()] == [("z", 1)]


def test_unknown_words_read_dictionary_each_batch(spark, scratch):
    src, out, ck, dict_path = (os.path.join(scratch, n) for n in ("in", "out", "ck", "dict"))
    spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id BIGINT, words STRING").write.parquet(dict_path)
    _write_text(f"{src}/f1.txt", ["a,b,a", "c, b,"], 1_700_000_000)
    word_stream.stream_unknown_words(text_file_stream(spark, src, 1), lambda: spark.read.parquet(dict_path), out, ck)
    assert sorted(r[0] for r in word_stream.read_complete_output(spark, out, "words STRING").collect()) == \
        ["", " b", "c"]
    spark.createDataFrame([(3, "c"), (4, "d")], "id BIGINT, words STRING").write.mode("append").parquet(dict_path)
    _write_text(f"{src}/f2.txt", ["d,a"], 1_700_000_100)
    word_stream.stream_unknown_words(text_file_stream(spark, src, 1), lambda: spark.read.parquet(dict_path), out, ck)
    # "c" still has its NULL-id entry; "d" is known now.
    assert sorted(r[0] for r in word_stream.read_complete_output(spark, out, "words STRING").collect()) == \
        ["", " b", "c"]


def _record_file(spark, path: str, values: list[str | None], first_offset: int, mtime: int) -> None:
    broker = dt.datetime(2023, 11, 14, 23, 0, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode(), "pings", 0, first_offset + i, broker, 0)
            for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    for name in os.listdir(path):
        full = os.path.join(path, name)
        if name.endswith(".parquet") and os.path.getmtime(full) > mtime + 10_000_000:
            os.utime(full, (mtime, mtime))


def test_ping_dedup_across_batches_and_restart(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    _record_file(spark, src, ['{"client_id":"a","timestamp":1700000000.25,"lat":1,"lon":2}',
                              '{"client_id":"b","timestamp":1700000000,"lat":"x","lon":2}', 'oops'], 0, 1_700_000_000)
    ping_stream.stream_location_pings(record_file_stream(spark, src, 1), out, ck)
    _record_file(spark, src, ['{"client_id":"a","timestamp":1700000000.75,"lat":9,"lon":9}',
                              '{"client_id":"a","timestamp":1600000000,"lat":1,"lon":2}', '{}'], 3, 1_700_000_100)
    ping_stream.stream_location_pings(record_file_stream(spark, src, 1), out, ck)
    got = spark.read.parquet(out).select("client_id", F.unix_seconds("timestamp").alias("t"), "lat").collect()
    keys = [(r["client_id"], r["t"]) for r in got]
    assert len(keys) == len(set(keys)) == 4
    assert {(r["client_id"], r["t"], r["lat"]) for r in got} == {
        ("a", 1700000000, 1.0), ("b", 1700000000, None), (None, None, None), ("a", 1600000000, 1.0)}


def _order_values():
    base = {"object_id": 1, "object_type": "order", "sent_dttm": "2024-01-01 10:00:00",
            "payload": {"date": "2024-01-01 09:55:00", "cost": 10, "payment": 10, "final_status": "OPEN",
                        "user": {"id": "u1"}, "restaurant": {"id": "r1"}, "order_items": []}}
    update = dict(base, object_type="order_update", sent_dttm="2023-12-31 10:00:00",
                  payload=dict(base["payload"], final_status="CANCELLED"))
    other = dict(base, object_id=2, payload=dict(base["payload"], user={"id": "u404"}))
    return [json.dumps(base), json.dumps(other)], [json.dumps(update), "null", "bad"]


def test_order_service_retry_and_replay_converge(spark, scratch):
    first, second = _order_values()
    src = os.path.join(scratch, "topic")
    _record_file(spark, src, first, 0, 1_700_000_000)
    _record_file(spark, src, second, 2, 1_700_000_100)
    docs = spark.createDataFrame([("u1", '{"name":"U","login":"u"}'), ("r1", '{"name":"R"}')],
                                 "key STRING, value STRING")
    base = os.path.join(scratch, "svc")
    svc = order_stream.OrderService(spark, f"{base}/staging", lambda: docs, f"{base}/published",
                                    f"{base}/rejects", f"{base}/outcomes")
    order_stream.staging_table(spark, svc.staging_root).initialize(
        spark.createDataFrame([(7, "order", dt.datetime(2020, 1, 1), "{}")], order_stream.STAGING_SCHEMA))
    svc.run(record_file_stream(spark, src, 1), f"{base}/ck")

    def snapshot():
        return sorted((r["object_id"], r["object_type"], json.loads(r["payload"]).get("final_status"))
                      for r in svc.staging().collect())

    expected = [(1, "order_update", "CANCELLED"), (2, "order", "OPEN"), (7, "order", None)]
    assert snapshot() == expected
    # A retried micro-batch (same data, same batch id) leaves the table unchanged.
    svc.process_batch(spark.read.schema(RECORD_SCHEMA).parquet(src).where("offset >= 2"), 1)
    assert snapshot() == expected
    # A fresh checkpoint replays the whole topic and converges to the same table.
    svc.run_tag = "replay"
    svc.run(record_file_stream(spark, src, 1), f"{base}/ck2")
    assert snapshot() == expected
    published = spark.read.parquet(f"{base}/published")
    assert published.where("batch LIKE 'run-%'").count() == 2
    assert {r["reason"] for r in spark.read.parquet(f"{base}/rejects").collect()} == {"unknown_user", "not_json"}
    outcomes = spark.read.parquet(f"{base}/outcomes").where("batch LIKE 'run-%'")
    assert outcomes.count() == 5
    assert orders.STAGING_COLUMNS == svc.staging().columns


def test_order_service_parses_each_record_once(spark, scratch, monkeypatch):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    first, _ = _order_values()
    src, base = os.path.join(scratch, "topic"), os.path.join(scratch, "svc")
    _record_file(spark, src, first, 0, 1_700_000_000)
    docs = spark.createDataFrame([("u1", '{"name":"U","login":"u"}')], "key STRING, value STRING")
    outcomes, plans = orders.order_outcomes, []

    def planned(classified):
        plans.append(classified._jdf.queryExecution().withCachedData().toString())
        return outcomes(classified)

    monkeypatch.setattr(orders, "order_outcomes", planned)
    order_stream.OrderService(spark, f"{base}/staging", lambda: docs, f"{base}/published", f"{base}/rejects",
                              f"{base}/outcomes").run(record_file_stream(spark, src, 1), f"{base}/ck")
    assert len(plans) == 1 and plans[0].startswith("InMemoryRelation")


def test_stream_state_partitions_are_set_per_query(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    _write_text(f"{src}/f1.txt", ["a,b,a"], 1_700_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    word_stream.stream_word_count(text_file_stream(spark, src, 1), out, ck, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = os.path.join(ck, "state", "0")
    assert sorted(os.listdir(state))[:3] == ["0", "1", "2"] and "3" not in os.listdir(state)


def test_order_service_stores_decoded_records_before_it_uses_them(spark, scratch, monkeypatch):
    first, _ = _order_values()
    src, base = os.path.join(scratch, "topic"), os.path.join(scratch, "svc")
    _record_file(spark, src, first, 0, 1_700_000_000)
    docs = spark.createDataFrame([("u1", '{"name":"U","login":"u"}')], "key STRING, value STRING")
    latest, whole = orders.latest_staged, []

    def seen(decoded):
        whole.append(decoded._jdf.queryExecution().withCachedData().cacheBuilder().isCachedColumnBuffersLoaded())
        return latest(decoded)

    monkeypatch.setattr(orders, "latest_staged", seen)
    order_stream.OrderService(spark, f"{base}/staging", lambda: docs, f"{base}/published", f"{base}/rejects",
                              f"{base}/outcomes").run(record_file_stream(spark, src, 1), f"{base}/ck")
    assert whole == [True]


def test_order_service_counts_the_document_keys_and_joins_them_once(spark, scratch, monkeypatch):
    first, _ = _order_values()
    src, base = os.path.join(scratch, "topic"), os.path.join(scratch, "svc")
    _record_file(spark, src, first, 0, 1_700_000_000)
    docs = spark.createDataFrame([("u1", '{"name":"U","login":"u"}')], "key STRING, value STRING")
    needed, plans = orders.needed_documents, []

    def planned(keys, documents):
        found = needed(keys, documents)
        plans.append(found._jdf.queryExecution().withCachedData().toString())
        return found

    monkeypatch.setattr(orders, "needed_documents", planned)
    order_stream.OrderService(spark, f"{base}/staging", lambda: docs, f"{base}/published", f"{base}/rejects",
                              f"{base}/outcomes").run(record_file_stream(spark, src, 1), f"{base}/ck")
    join, again = plans
    assert "LeftSemi" in join.splitlines()[1] and "InMemoryRelation [key#" in join
    assert again.startswith("InMemoryRelation [key#")


def test_order_service_can_stop_on_the_first_reject(spark, scratch):
    import pytest

    first, second = _order_values()
    src = os.path.join(scratch, "topic")
    _record_file(spark, src, first, 0, 1_700_000_000)
    docs = spark.createDataFrame([("u1", '{"name":"U","login":"u"}'), ("r1", '{"name":"R"}')],
                                 "key STRING, value STRING")
    base = os.path.join(scratch, "svc")
    svc = order_stream.OrderService(spark, f"{base}/staging", lambda: docs, f"{base}/published",
                                    f"{base}/rejects", f"{base}/outcomes", on_error="fail")
    with pytest.raises(Exception, match="unknown_user"):
        svc.run(record_file_stream(spark, src, 1), f"{base}/ck")
    # Staging precedes the lookups, so the batch's orders were staged before it stopped.
    assert {r["object_id"] for r in svc.staging().collect()} == {1, 2}


def test_bounded_ping_dedup_drops_repeats_and_late_pings(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    base = 1_700_000_000
    _record_file(spark, src, [f'{{"client_id":"a","timestamp":{base + s},"lat":1,"lon":2}}' for s in (0, 5, 5.5, 10)],
                 0, 1_700_000_000)
    _record_file(spark, src, [f'{{"client_id":"a","timestamp":{base - 7200},"lat":1,"lon":2}}',
                              f'{{"client_id":"a","timestamp":{base + 5},"lat":3,"lon":3}}',
                              f'{{"client_id":"a","timestamp":{base + 20},"lat":1,"lon":2}}'], 4, 1_700_000_100)
    _record_file(spark, src, [f'{{"client_id":"a","timestamp":{base - 9000},"lat":1,"lon":2}}',
                              f'{{"client_id":"a","timestamp":{base + 30},"lat":1,"lon":2}}'], 7, 1_700_000_200)
    ping_stream.stream_location_pings_bounded(record_file_stream(spark, src, 1), out, ck, "1 hour", 2)
    got = sorted(r[0] - base for r in spark.read.parquet(out).select(F.unix_seconds("timestamp")).collect())
    # The repeat of second 5 is dropped; the late ping of the third batch is older than the
    # watermark Spark applies to that batch and is dropped too (the second batch's is not,
    # since input rows are checked against the previous batch's watermark).
    assert [t for t in got if t >= 0] == [0, 5, 10, 20, 30]
    assert -9000 not in got and len(got) == len(set(got))


def test_arriving_files_are_looked_up_by_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with shuffle_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
