"""Raw JSON days to the lake and back, reruns, overwrites, resumed backfills and the
lake-reading tag jobs (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventlake.plans import lake as lake_plans
from eventlake.plans import tags as tag_plans
from eventlake.sources.lake import TIMESTAMP_FORMAT, json_scan
from eventlake.streaming import tags as tag_stream
from tests.events_data import D, TAG_CASES, event, events_frame
from tests.helpers import rows


def _raw(spark, root, data):
    (events_frame(spark, data).write.mode("overwrite").partitionBy("date")
        .option("timestampFormat", TIMESTAMP_FORMAT).json(root))


LINES = TAG_CASES + [
    (20, D("2024-01-28"), None, event(1, 10, ["q"], when=dt.datetime(2024, 1, 28, 1, 2, 3, 456789,
                                                                       tzinfo=dt.timezone.utc))),
    (21, D("2024-01-28"), "subscription", event(sub_channel=3, sub_user=4)),
]


def test_partition_day_round_trip_rerun_and_overwrite(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    _raw(spark, raw, LINES)
    got = lake_plans.partition_events(spark, raw, lake, "2024-01-28")
    expected = events_frame(spark, LINES).where("date = '2024-01-28'")
    assert got.columns == lake_plans.LAKE_COLUMNS
    assert rows(got.collect()) == rows([
        (r["event_id"], r["date"], r["event_type"], r["event"]["message_from"], r["event"]["message_channel_to"],
         r["event"]["tags"], r["event"]["datetime"]) for r in expected.collect()])
    assert os.path.isdir(os.path.join(lake, "date=2024-01-28", "event_type=__HIVE_DEFAULT_PARTITION__"))
    with pytest.raises(AnalysisException):
        lake_plans.partition_events(spark, raw, lake, "2024-01-28")
    _raw(spark, raw, [r for r in LINES if r[2] != "subscription"])
    lake_plans.partition_events(spark, raw, lake, "2024-01-28", mode="overwrite")
    assert not os.path.isdir(os.path.join(lake, "date=2024-01-28", "event_type=subscription"))


def test_backfill_resumes_and_replaces_half_written_day(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    _raw(spark, raw, LINES)
    lake_plans.lake_backfill(spark, raw, lake, dates=[D("2024-01-26")])
    half = os.path.join(lake, "date=2024-01-27", "event_type=stale")
    os.makedirs(half)
    with open(os.path.join(half, "part-0.parquet"), "w") as f:
        f.write("left by a stopped run")
    done = lake_plans.lake_backfill(spark, raw, lake)
    assert sorted(done) == [D("2024-01-27"), D("2024-01-28"), D("2024-01-29")]
    assert not os.path.isdir(half)
    assert lake_plans.lake_backfill(spark, raw, lake) == []
    assert lake_plans.read_lake_rows(spark, lake).count() == len(LINES)
    counts = lake_plans.lake_partition_counts(spark, raw, lake)
    assert counts.where("NOT matches").count() == 0
    assert counts.where("event_type IS NULL").count() == 1


def test_json_scan_discovers_dates_and_schema(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _raw(spark, raw, LINES)
    got = json_scan(spark, raw)
    assert got.count() == len(LINES)
    assert got.schema["date"].dataType.simpleString() == "date"
    micro = got.where("event_id = 20").select(F.unix_micros("datetime")).first()[0]
    assert micro % 1_000_000 == 456789


def test_lake_tag_jobs_read_only_the_window(spark, scratch):
    raw, lake, out = (os.path.join(scratch, n) for n in ("raw", "lake", "out"))
    _raw(spark, raw, LINES)
    lake_plans.lake_backfill(spark, raw, lake)
    verified = os.path.join(scratch, "verified")
    spark.createDataFrame([("old",), (None,)], "tag STRING").write.parquet(verified)
    got = lake_plans.tag_candidates_job(spark, lake, verified, out, "2024-01-28", depth=2, threshold=2)
    assert sorted(got.collect(), key=repr) == sorted([("a", 2), (None, 2)], key=repr)
    with pytest.raises(AnalysisException):
        lake_plans.tag_candidates_job(spark, lake, verified, out, "2024-01-28", depth=2, threshold=2)
    lake_plans.tag_candidates_job(spark, lake, verified, out, "2024-01-28", depth=2, threshold=2, mode="overwrite")
    with pytest.raises(FileNotFoundError):
        lake_plans.tag_candidates_job(spark, lake, verified, out + "2", "2024-01-26", depth=2, threshold=1)
    multi = lake_plans.multi_horizon_job(spark, lake, verified, out + "m", "2024-01-28", [(1, 1), (2, 2)])
    assert {tuple(r) for r in multi.collect()} >= {(2, "a", 2)}
    assert os.path.isdir(os.path.join(out + "m", "depth=1"))


def test_streamed_candidates_equal_rolling_candidates(spark, scratch):
    raw, lake, out, pairs, ck = (os.path.join(scratch, n) for n in ("raw", "lake", "out", "pairs", "ck"))
    _raw(spark, raw, LINES)
    for d in [D("2024-01-26"), D("2024-01-27"), D("2024-01-28"), D("2024-01-29")]:
        lake_plans.lake_backfill(spark, raw, lake, parallel_days=1, dates=[d])
    verified = spark.createDataFrame([("old",)], "tag STRING")
    stream = tag_stream.lake_stream(spark, lake, 1)
    tag_stream.stream_tag_candidates(spark, stream, verified, pairs, out, ck, depth=2, threshold=1)
    tag_stream.stream_tag_candidates(spark, tag_stream.lake_stream(spark, lake, 1), verified, pairs, out, ck,
                                     depth=2, threshold=1)
    got = rows(tag_stream.read_streamed_candidates(spark, out).collect())
    expected = rows(tag_plans.rolling_tag_candidates(events_frame(spark, LINES), verified, 2, 1).collect())
    assert got == expected


def test_streamed_candidates_count_days_without_messages(spark, scratch):
    raw, lake, out, pairs, ck = (os.path.join(scratch, n) for n in ("raw", "lake", "out", "pairs", "ck"))
    lines = [(1, D("2024-01-01"), "message", event(1, 1, ["a"])), (2, D("2024-01-02"), "reaction", event()),
             (3, D("2024-01-03"), "message", event(2, 1, ["a"]))]
    _raw(spark, raw, lines)
    verified = spark.createDataFrame([], "tag STRING")
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        lake_plans.lake_backfill(spark, raw, lake, parallel_days=1, dates=[D(day)])
        tag_stream.stream_tag_candidates(spark, tag_stream.lake_stream(spark, lake, 1), verified, pairs, out, ck,
                                         depth=2, threshold=1)
    got = rows(tag_stream.read_streamed_candidates(spark, out).collect())
    assert got == rows(tag_plans.rolling_tag_candidates(events_frame(spark, lines), verified, 2, 1).collect())
    assert len(got) == 2


def test_empty_event_type_survives_the_lake(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    _raw(spark, raw, [(1, D("2024-01-01"), "", event(1, 1)), (2, D("2024-01-01"), None, event(1, 1)),
                      (3, D("2024-01-01"), "message", event(1, 1))])
    lake_plans.lake_backfill(spark, raw, lake)
    assert {(r["event_id"], r["event_type"]) for r in lake_plans.read_lake_rows(spark, lake).collect()} == {
        (1, ""), (2, None), (3, "message")}
    assert all(r["matches"] for r in lake_plans.lake_partition_counts(spark, raw, lake).collect())


def test_day_groups_bound_bytes_and_days():
    days = [(D("2024-01-01") + dt.timedelta(days=i), size) for i, size in enumerate([5, 5, 20, 1, 1, 1, 1])]
    groups = lake_plans.day_groups(days, max_bytes=10, max_days=3)
    assert [len(g) for g in groups] == [2, 1, 3, 1]


def test_tag_trend_windows_match_exact_counts_for_closed_days(spark, scratch):
    raw, lake, out, ck = (os.path.join(scratch, n) for n in ("raw", "lake", "out", "ck"))
    utc = dt.timezone.utc
    rows = []
    for i in range(60):
        day = i % 3
        when = dt.datetime(2024, 1, 1 + day, 10, i, tzinfo=utc)
        rows.append((i, D("2024-01-01") + dt.timedelta(days=day), "message",
                     event(i % 7, 1, ["x", "y"] if i % 2 else ["x"], when=when)))
    _raw(spark, raw, rows)
    for d in [D("2024-01-01"), D("2024-01-02"), D("2024-01-03")]:
        lake_plans.lake_backfill(spark, raw, lake, parallel_days=1, dates=[d])
    tag_stream.stream_tag_trend_windows(tag_stream.lake_stream(spark, lake, 1), out, ck, "1 hour", 2)
    got = {(dt.date(1970, 1, 1) + dt.timedelta(days=r["start"] // 86400), r["tag"]): r["authors"]
           for r in spark.read.parquet(out).select(F.unix_seconds("window_start").alias("start"), "tag",
                                                   "authors").collect()}
    expected: dict = {}
    for _, _, _, ev in rows:
        key_day = ev[11].date()
        for tag in ev[5]:
            expected.setdefault((key_day, tag), set()).add(ev[1])
    closed = {k: len(v) for k, v in expected.items() if k[0] < dt.date(2024, 1, 3)}
    assert got == closed


def test_backfill_does_not_sort_rows_by_folder(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    monkeypatch.setattr(lake_plans, "convert_days", lambda *_: seen.append(int(spark.conf.get(setting))))
    before = spark.conf.get(setting)
    lake_plans.lake_backfill(spark, scratch, f"{scratch}/lake", dates=[D("2024-01-01")])
    assert seen[0] > 0 and spark.conf.get(setting) == before
