"""Raw lines that don't look as expected, and erasures that stop part way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import erasure, ingest
from eventlake.plans.lake import lake_backfill

DAY = dt.date(2026, 1, 2)


def write_day(root, day, lines):
    folder = os.path.join(root, f"date={day.isoformat()}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_unnamed_fields_and_broken_lines_are_kept(spark, scratch):
    # Lines made up for the test, some of them deliberately corrupted.
    lines = ['{"event_id": 1, "event_type": "message", "event": {"message_from": 5, "device": {"build": 7, "x": null}, "a": [1.5]}}',
             '{"event_id": 2, "event": {}, "source": "web"}',
             '{"event_id": 3,',
             '{"event_id": 4, "event": {"message_from": "not a number"}}',
             '{"event_id": 5} {"event_id": 6}',
             '[1, 2]',
             '{"event_id": 7, "event_type": "reaction", "event": {"datetime": "2026-01-02T03:04:05.000006Z"}}']
    raw, lake, broken = (os.path.join(scratch, name) for name in ("raw", "lake", "broken"))
    write_day(raw, DAY, lines)
    assert ingest.ingest_event_lines(spark, raw, lake, broken) == [DAY]
    rows = ingest.ingested_lines(spark, lake, broken).collect()
    assert {r["broken_line"] for r in rows} == {None, lines[2], lines[3], lines[4], lines[5]} and len(rows) == 7
    assert {r["event_id"]: r["unknown_fields"] for r in rows if r["broken_line"] is None} == {
        1: '{"a":[1.5],"device":{"build":7,"x":null}}', 2: None, 7: None}
    stored = {r["event_id"]: r for r in spark.read.parquet(lake).collect()}
    assert stored[2]["unknown_line_fields"] == '{"source":"web"}' and stored[7]["event"]["datetime"] is not None
    assert {r["date"] for r in rows} == {DAY}
    # A second run finds the day complete; a day whose load stopped is replaced whole.
    assert ingest.ingest_event_lines(spark, raw, lake, broken) == []
    os.rename(os.path.join(lake, f"date={DAY}", "_SUCCESS"), os.path.join(scratch, "marker"))
    assert ingest.ingest_event_lines(spark, raw, lake, broken) == [DAY]
    assert ingest.ingested_lines(spark, lake, broken).count() == 7


@pytest.fixture
def lake(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    for day in range(3):
        write_day(raw, DAY + dt.timedelta(days=day), [
            f'{{"event_id": {day * 10 + i}, "event_type": {kind}, "event": {{"{field}": {user}}}}}' for i, (kind, field, user) in enumerate(
                [('"message"', "message_from", 1), ('"message"', "message_to", 2 + day), ('"reaction"', "reaction_from", 3),
                 ("null", "subscription_user", 4), ('"007"', "message_from", 5), ('"a/b=c"', "message_from", 3)])])
    lake_backfill(spark, raw, lake)
    return lake


def remaining(spark, lake):
    return sorted((r["event_id"], r["event_type"]) for r in erasure.remaining_events(spark, lake).collect())


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_erased_users_leave_no_row(spark, scratch, lake):
    before = remaining(spark, lake)
    report = erasure.erase_users(spark, lake, users(spark, 3, 4, 4, None), os.path.join(scratch, "runs"))
    assert {r["date"].day: r["erased"] for r in report.collect()} == {2: 3, 3: 4, 4: 4}
    gone = {2, 3, 5, 11, 12, 13, 15, 21, 22, 23, 25}
    expected = [r for r in before if r[0] not in gone]
    assert remaining(spark, lake) == expected
    again = erasure.erase_users(spark, lake, users(spark, 3, 4), os.path.join(scratch, "runs"))
    assert again.count() == 0 and remaining(spark, lake) == expected


def test_a_stopped_erasure_is_finished_by_the_next(spark, scratch, lake, monkeypatch):
    before = remaining(spark, lake)
    runs = os.path.join(scratch, "runs")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_users(spark, lake, users(spark, 1), runs)
    assert remaining(spark, lake) == before
    erasure.erase_users(spark, lake, users(spark), runs)
    assert remaining(spark, lake) == [r for r in before if r[0] % 10 != 0]


def test_size_of_the_ids_is_known_before_events_are_joined(spark, scratch, monkeypatch):
    sizes = []
    monkeypatch.setattr(erasure, "_copy_without", lambda spark, lake, ids, run: sizes.append(
        ids.select("id")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    events = spark.range(1_000_000).select(F.explode(F.array("id", "id")).alias("user_id"))
    erasure._prepare(spark, scratch, events.where("user_id % 100000 = 0"), scratch)
    assert sizes[0] < 10_000
