"""Rules of each job, checked on small tables built here (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventlake.functions.text import normal_form, split_tokens
from eventlake.functions.time import epoch_to_second, lookback_dates, utc_date, utc_hour
from eventlake.plans import activity, orders, pings, tags, words
from eventlake.sources.topic import RECORD_SCHEMA
from eventlake.streaming.words import unknown_words
from tests.events_data import D, TAG_CASES, event, events_frame


def _verified(spark, values):
    return spark.createDataFrame([(v,) for v in values], "tag STRING")


def test_tag_candidates_rules(spark):
    ev = events_frame(spark, TAG_CASES)
    got = tags.tag_candidates(ev, _verified(spark, ["old", None]), "2024-01-28", depth=2, threshold=2)
    assert sorted(got.collect(), key=repr) == sorted([("a", 2), (None, 2)], key=repr)


def test_tag_candidates_threshold_is_inclusive_and_counts_authors(spark):
    ev = events_frame(spark, TAG_CASES)
    got = {r["tag"]: r["suggested_count"] for r in
           tags.tag_candidates(ev, _verified(spark, []), "2024-01-28", depth=2, threshold=1).collect()}
    # "b": authors 1 (twice) and 7 writes "B" which differs; author NULL is not counted.
    assert got["b"] == 1 and got["B"] == 1 and got["a"] == 2 and got["old"] == 2


def test_multi_horizon_equals_separate_runs(spark):
    ev = events_frame(spark, TAG_CASES)
    verified = _verified(spark, ["old"])
    horizons = [(1, 1), (2, 2), (3, 1)]
    got = tags.multi_horizon_candidates(ev, verified, "2024-01-28", horizons)
    expected = set()
    for depth, threshold in horizons:
        for r in tags.tag_candidates(ev, verified, "2024-01-28", depth, threshold).collect():
            expected.add((depth, r["tag"], r["suggested_count"]))
    assert set(map(tuple, got.collect())) == expected


def test_rolling_candidates_need_complete_windows(spark):
    ev = events_frame(spark, TAG_CASES)
    got = tags.rolling_tag_candidates(ev, _verified(spark, []), depth=2, threshold=1)
    dates = {r["date"] for r in got.collect()}
    # 2024-01-26 has no 2024-01-25; every later day has its day before.
    assert dates == {D("2024-01-27"), D("2024-01-28"), D("2024-01-29")}


def test_new_candidates_compare_null_tags_as_equal(spark):
    ev = events_frame(spark, TAG_CASES)
    got = tags.new_tag_candidates(ev, _verified(spark, []), "2024-01-28", depth=2, threshold=1)
    # The day before (window 01-26..01-27) already had "a", "b", "old" and NULL.
    assert {r["tag"] for r in got.collect()} == {"B"}


def test_missing_day_in_window_is_an_error(spark):
    ev = events_frame(spark, TAG_CASES)
    with pytest.raises(FileNotFoundError):
        tags.new_tag_candidates(ev, _verified(spark, []), "2024-01-26", depth=2, threshold=1)


def test_tag_pairs_and_variants(spark):
    rows = [
        (1, D("2024-01-01"), "message", event(1, 5, ["x", "y", "x", None, "z"])),
        (1, D("2024-01-02"), "message", event(1, 5, ["x", "y", "x", None, "z"])),
        (2, D("2024-01-01"), "message", event(2, 5, ["y", "x"])),
        (3, D("2024-01-01"), "message", event(3, None, ["x", "y"])),
        (4, D("2024-01-01"), "message", event(4, 6, [" Foo", "foo", "FOO ", "bar"])),
    ]
    ev = events_frame(spark, rows)
    pairs = {tuple(r) for r in tags.tag_cooccurrence(ev, min_messages=2).collect()}
    assert pairs == {("x", "y", 2)}
    variants = {r["tag"]: r["normal"] for r in tags.tag_variant_groups(ev).collect()}
    assert variants == {" Foo": "foo", "foo": "foo", "FOO ": "foo"}


def test_split_tokens_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (" b,B",)], "text STRING")
    got = [r[0] for r in df.select(split_tokens("text")).collect()]
    assert got == [["a", "", "b", ""], [""], [" b", "B"]]


def test_unknown_words_left_join_semantics(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 1), ("", 1), (" b", 1), ("e", 1)],
                                   "words STRING, count BIGINT")
    dictionary = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c"), (None, "e"), (None, "e"), (3, "d"), (None, "d")],
        "id BIGINT, words STRING")
    got = sorted(r[0] for r in unknown_words(counts, dictionary).collect())
    # "d" has one entry with an id and one without: the left join keeps the NULL-id row once.
    assert got == ["", " b", "c", "d", "e", "e"]


def test_word_batch_counts_and_coverage(spark):
    lines = spark.createDataFrame(
        [("f1", 0, dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc), "a,b,a"),
         ("f1", 1, dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc), "c, b,"),
         ("f2", 0, dt.datetime(2026, 1, 2, 0, 10, tzinfo=dt.timezone.utc), "d,a")],
        "file_name STRING, line_no INT, arrived_at TIMESTAMP, text STRING")
    dictionary = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id BIGINT, words STRING")
    counts = {r["words"]: r["count"] for r in words.word_counts(lines).collect()}
    assert counts == {"a": 3, "b": 1, "c": 1, " b": 1, "": 1, "d": 1}
    unknown = {r["words"]: r["count"] for r in words.unknown_word_counts(lines, dictionary).collect()}
    assert unknown == {"c": 1, " b": 1, "": 1, "d": 1}
    cov = {r["day"]: (r["tokens"], r["known"]) for r in words.dictionary_coverage(lines, dictionary).collect()}
    assert cov == {D("2026-01-01"): (6, 3), D("2026-01-02"): (2, 1)}
    per_file = {r["file_name"]: tuple(r)[2:] for r in words.word_counts_per_file(lines, dictionary).collect()}
    assert per_file == {"f1": (2, 6, 5, 3), "f2": (1, 2, 2, 1)}


def test_text_file_dedup_compares_line_by_line(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(hours=1)
    lines = spark.createDataFrame(
        [("a.txt", 0, t, "x"), ("a.txt", 1, t, "y"),
         ("a.retry.txt", 0, later, "x"), ("a.retry.txt", 1, later, "y"),
         ("b.txt", 0, later, "y"), ("b.txt", 1, later, "x"),
         ("c.txt", 0, later + dt.timedelta(hours=1), "x"), ("c.txt", 1, later + dt.timedelta(hours=1), "y")],
        "file_name STRING, line_no INT, arrived_at TIMESTAMP, text STRING")
    got = {tuple(r) for r in words.text_file_dedup(lines).collect()}
    assert got == {("a.retry.txt", "a.txt", 2), ("c.txt", "a.txt", 2)}


def test_dictionary_quality_reasons(spark):
    d = spark.createDataFrame([(None, "x"), (1, ""), (2, " pad"), (3, "rep"), (4, "rep"), (5, "Word"), (6, "word"),
                               (7, None)], "id BIGINT, words STRING")
    got = sorted(((r["id"], r["reason"]) for r in words.dictionary_quality(d).collect()), key=repr)
    assert got == sorted([(None, "null_id"), (1, "empty"), (2, "padded"), (3, "repeated"), (4, "repeated"),
                          (5, "variant"), (6, "variant"), (7, "empty")], key=repr)


def _records(spark, values, start=0, broker=None):
    broker = broker or dt.datetime(2023, 11, 14, 23, 0, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode(), "t", 0, start + i, broker, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_ping_decoding(spark):
    values = ['{"client_id":"a","timestamp":1700000000.75,"lat":1,"lon":2}',
              '{"client_id":"b","timestamp":-1.5,"lat":"x","lon":2}',
              'oops', '{}', None,
              '{"client_id":"c","timestamp":"1700000000"}',
              '{"client_id":"d","timestamp":1700000000123}',
              '{"client_id":"e","timestamp":1e17}',
              '{"client_id":"f","timestamp":NaN,"lat":NaN}']
    got = [tuple(r) for r in pings.decode_pings(_records(spark, values))
           .select("client_id", F.unix_seconds("timestamp"), "lat", "lon").orderBy("offset").collect()]
    assert got[0] == ("a", 1700000000, 1.0, 2.0)
    assert got[1] == ("b", -1, None, 2.0)
    assert got[2] == got[3] == got[4] == (None, None, None, None)
    assert got[5] == ("c", None, None, None)
    assert got[6][:2] == ("d", None) and got[7][:2] == ("e", None)
    assert got[8][0] == "f" and got[8][1] is None


def test_ping_dedup_keeps_one_all_null_row(spark):
    values = ['{"client_id":"a","timestamp":1700000000.25,"lat":1,"lon":2}',
              '{"client_id":"a","timestamp":1700000000.75,"lat":9,"lon":9}',
              'oops', '{}', '[]']
    got = pings.distinct_pings(pings.decode_pings(_records(spark, values))).collect()
    assert len(got) == 2
    kept = [r for r in got if r["client_id"] == "a"][0]
    assert (kept["lat"], kept["lon"]) == (1.0, 2.0)


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts TIMESTAMP")
    r = df.select(utc_date("ts").alias("d"), F.unix_seconds(utc_hour("ts")).alias("h")).first()
    assert r["d"] == D("2026-01-01") and r["h"] == 1767310200 - 1800
    e = spark.createDataFrame([(float("nan"),), (2.6e11,), (-62135596800.5,)], "x DOUBLE")
    assert [r[0] for r in e.select(F.unix_seconds(epoch_to_second("x"))).collect()] == [None, None, -62135596800]
    assert lookback_dates(D("2024-03-01"), 2) == [D("2024-02-29"), D("2024-03-01")]


def test_normal_form_trims_unicode_space_then_lowers(spark):
    df = spark.createDataFrame([(" Foo\t",), ("ÀB ",)], "t STRING")
    assert [r[0] for r in df.select(normal_form("t")).collect()] == ["foo", "àb"]


# The order message of the staging rules, with an unknown field that only staging keeps.
ORDER = {"object_id": 1, "object_type": "draft", "sent_dttm": "2024-01-01 10:00:00",
         "payload": {"date": "2024-01-01 09:55:00", "cost": 12.5, "payment": None, "final_status": "CLOSED",
                     "user": {"id": "u1"}, "restaurant": {"id": "r1"},
                     "order_items": [{"id": "p1", "quantity": 2}], "note": "staged only"}}


def _order_case(spark):
    later = dict(ORDER, sent_dttm="2023-12-31T09:00:00.5", payload=dict(ORDER["payload"], final_status="CANCELLED"))
    no_cost = {k: v for k, v in ORDER["payload"].items() if k != "cost"}
    values = [json.dumps(ORDER), json.dumps(later),
              json.dumps(dict(ORDER, object_id=2, payload=dict(ORDER["payload"], user={"id": "nobody"}))),
              json.dumps(dict(ORDER, object_id=3, payload=no_cost)),
              json.dumps({k: v for k, v in ORDER.items() if k != "object_id"}),
              "not json", "{}", "null", "[]",
              json.dumps(dict(ORDER, object_id=4, payload=dict(ORDER["payload"], restaurant={"id": "r404"})))]
    records = _records(spark, values)
    docs = spark.createDataFrame([("u1", '{"name":"User One","login":"one"}'), ("r1", '{"name":"Cafe"}'),
                                  ("bad", '{"name":')], "key STRING, value STRING")
    staged = spark.createDataFrame([(9, "order", dt.datetime(2020, 1, 1), "{}")],
                                   "object_id BIGINT, object_type STRING, sent_dttm TIMESTAMP_NTZ, payload STRING")
    return records, docs, staged


def test_order_staging_rules(spark):
    records, docs, staged = _order_case(spark)
    got = {r["object_id"]: r for r in orders.order_staging(records, staged).collect()}
    assert set(got) == {1, 2, 3, 4, 9}
    one = got[1]
    assert one["object_type"] == "draft"
    assert one["sent_dttm"] == dt.datetime(2023, 12, 31, 9, 0, 0, 500000)
    payload = json.loads(one["payload"])
    assert payload["final_status"] == "CANCELLED" and payload["note"] == "staged only"


def test_order_outcomes_account_for_every_record(spark):
    records, docs, _ = _order_case(spark)
    out = {r["offset"]: (r["outcome"], r["staged"], r["reason"])
           for r in orders.order_outcomes_batch(records, docs).collect()}
    assert out == {
        0: ("published", True, None), 1: ("published", True, None),
        2: ("rejected", True, "unknown_user"), 3: ("rejected", True, "missing_field"),
        4: ("rejected", False, "missing_field"), 5: ("rejected", False, "not_json"),
        6: ("skipped", False, None), 7: ("skipped", False, None), 8: ("skipped", False, None),
        9: ("rejected", True, "unknown_restaurant"),
    }


def test_enriched_message_shape(spark):
    records, docs, _ = _order_case(spark)
    classified = orders.classify_orders(orders.decode_orders(records), docs)
    msg = orders.enriched_message(classified.where("offset = 0")).first()
    assert msg["key"] is None
    assert json.loads(msg["value"]) == {
        "object_id": 1, "object_type": "order",
        "payload": {"id": 1, "date": "2024-01-01 09:55:00", "cost": 12.5, "payment": None, "status": "CLOSED",
                    "restaurant": {"id": "r1", "name": "Cafe"},
                    "user": {"id": "u1", "name": "User One", "login": "one"},
                    "products": [{"id": "p1", "quantity": 2}]}}


def test_published_values_are_passed_on_as_they_came(spark):
    _, docs, _ = _order_case(spark)
    payload = ('"date":"2024-01-01","cost":12345678901234567.89,"payment":7,"final_status":7,'
               '"order_items":[{"id":"p1","price":0.10}],"user":{"id":"u1"},"restaurant":{"id":"r1"}')
    value = f'{{"object_id":1,"object_type":"order","sent_dttm":"2024-01-01 10:00:00","payload":{{{payload}}}}}'
    record = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), bytearray(value.encode()))],
                                   "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    message = orders.enriched_message(orders.classify_orders(orders.decode_orders(record), docs)).first()["value"].decode()
    assert '"cost":12345678901234567.89,"payment":7,"status":7' in message


def test_top_authors_share_and_ties(spark):
    rows = [(i, D("2024-01-01"), "message", event(a, 1)) for i, a in enumerate([5, 5, 3, 3, 4], start=1)]
    got = [tuple(r) for r in activity.top_authors_daily(events_frame(spark, rows), k=2).orderBy("rank").collect()]
    assert got == [(D("2024-01-01"), 1, 3, 2, 0.4), (D("2024-01-01"), 2, 5, 2, 0.4)]


def _python_ping(raw: bytes | None):
    """Brute-force decoding of one ping value, field by field."""
    import math

    if raw is None:
        return (None, None, None, None)
    try:
        v = json.loads(raw.decode("utf-8"))
    except ValueError:
        return (None, None, None, None)
    if not isinstance(v, dict):
        return (None, None, None, None)

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    lat, lon, ts = num(v.get("lat")), num(v.get("lon")), num(v.get("timestamp"))
    client = v.get("client_id") if isinstance(v.get("client_id"), str) else None
    second = int(ts) if ts is not None and not math.isnan(ts) and -62135596801 < ts < 253402300800 else None
    return (lat, lon, second, client)


def test_ping_decoding_matches_brute_force_on_odd_rows(spark, odd_tables):
    import math

    records = spark.read.parquet(f"{odd_tables}/location_pings.parquet")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pings.decode_pings(records).select(
        "partition", "offset", "lat", "lon", F.unix_seconds("timestamp"), "client_id").collect()}
    for r in records.select("partition", "offset", "value").collect():
        expected = _python_ping(r["value"])
        actual = got[(r["partition"], r["offset"])]
        for a, e in zip(actual, expected):
            assert (a is None and e is None) or a == e or (math.isnan(a) and math.isnan(e))


def test_lookup_of_popular_keys(spark):
    from eventlake.operators.relational import lookup

    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)] + [(None, -1)], "k long, v long")
    table = spark.createDataFrame([(i, f"name {i}") for i in range(0, 3000, 2)] + [(1, "one")], "k long, name string")
    for how in ("inner", "left"):
        expected = sorted(map(tuple, rows.join(table, "k", how).collect()), key=repr)
        assert sorted(map(tuple, lookup(rows, table, "k", how, part=100).collect()), key=repr) == expected
