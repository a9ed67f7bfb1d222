"""Records that are almost right: made-up values with text after them, wrong types and bad bytes."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.operators.fuzzy import nearest_words
from eventlake.plans.activity import channel_daily_activity
from eventlake.plans.orders import decode_orders
from eventlake.plans.pings import decode_pings
from tests.events_data import D, event, events_frame

RECORD = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


def records(spark, values):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(0, i, when, v) for i, v in enumerate(values)], RECORD)


PINGS = [
    (b'{"lat": 1, "lon": 2.5, "timestamp": 10, "client_id": "a"}', (1.0, 2.5, True, "a")),
    (b'{"lat": "NaN", "lon": "2.5", "timestamp": "10", "client_id": 123}', (None, None, False, None)),
    (b'{"lat": Infinity, "lon": 2, "timestamp": 1e1, "client_id": "a"}', (float("inf"), 2.0, True, "a")),
    (b'{"lat": 1, "lon": 2, "timestamp": 10} trailing', (None, None, False, None)),
    (b'{"lat": 1, "lon": 2, "timestamp": 10}} x', (None, None, False, None)),
    (b'{"lat": 1}] x', (None, None, False, None)),
    (b"{'lat': 1}", (None, None, False, None)),
    (b'[{"lat": 1}]', (None, None, False, None)),
    (b"", (None, None, False, None)), (None, (None, None, False, None)),
]


def test_pings_take_one_object_with_typed_fields(spark):
    rows = decode_pings(records(spark, [v for v, _ in PINGS])).orderBy("offset").collect()
    assert [(r["lat"], r["lon"], r["timestamp"] is not None, r["client_id"]) for r in rows] == [e for _, e in PINGS]


ORDER = b'{"object_id": 1, "object_type": "o", "sent_dttm": "2026-01-01 00:00:00", "payload": {"note": "x"}}'


@pytest.mark.parametrize("value, staged, skipped", [
    (ORDER, True, False), (ORDER + b" \n", True, False), (ORDER + b" trailing", False, False),
    (ORDER + b"}", False, False), (ORDER + b"," + ORDER, False, False), (b"{} x", False, False), (b"{}", False, True),
    (b"null", False, True), (ORDER.replace(b'"x"', b'"x", "note": "y"'), True, False),
    (ORDER.replace(b'"x"', b'"\xff"'), False, False)])
def test_orders_take_one_valid_document(spark, value, staged, skipped):
    row = decode_orders(records(spark, [value])).first()
    assert (row["staged"], row["skipped"]) == (staged, skipped)


def test_one_event_id_with_two_authors_is_one_message(spark):
    day = D("2024-01-01")
    row = channel_daily_activity(events_frame(spark, [(1, day, "message", event(1, 5)), (1, day, "message", event(2, 5))])).first()
    assert (row["messages"], row["authors"], row["subscriptions"]) == (1, 2, 0)


def test_very_long_word_has_no_near_one(spark):
    words = spark.createDataFrame([("a" * 10_000,), ("wrod",)], "w STRING")
    found = nearest_words(words, "w", spark.createDataFrame([("word",)], "w STRING"), "w").collect()
    assert [tuple(r) for r in found] == [("wrod", "word", 2)]
