"""Physical plans: pruning and pushdown reach the scan, top-k is limited before the
shuffle, and no Python runs in JVM-only jobs."""

from __future__ import annotations

import os

import pytest

from eventlake.plans import activity, orders, pings, tags, words
from eventlake.plans import lake as lake_plans
from eventlake.sources.lake import TIMESTAMP_FORMAT, read_lake_days
from tests.events_data import D, TAG_CASES, events_frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    activity.author_daily_activity_query, activity.top_authors_daily_query, activity.message_length_quantiles_query,
    tags.tag_author_counts_query, tags.channel_top_tags_query, tags.tag_cooccurrence_query,
    tags.verified_tag_usage_query, words.unknown_word_counts_query, words.unknown_word_suggestions_query,
    words.text_file_dedup_query, pings.client_sessions_query, pings.client_daily_distance_query,
    orders.order_enrichment_batch_query, orders.product_popularity_query, orders.staging_history_query,
]


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_no_python_in_jvm_only_jobs(spark, small_tables, query):
    text = plan(query(spark, small_tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_nested_pruning_reach_the_scan(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(tags.tag_author_counts_query(spark, small_tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(event_type,message)" in text
    assert "IsNotNull(event.message_channel_to)" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "message_from" in read_schema and "tags" in read_schema
    assert "message:" not in read_schema and "reaction_type" not in read_schema


def test_top_k_is_limited_before_the_shuffle(spark, small_tables):
    df = tags.channel_top_tags_query(spark, small_tables)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_lake_reader_lists_only_requested_partitions(spark, scratch):
    raw, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    (events_frame(spark, TAG_CASES).write.partitionBy("date").option("timestampFormat", TIMESTAMP_FORMAT).json(raw))
    lake_plans.lake_backfill(spark, raw, lake)
    df = read_lake_days(spark, lake, [D("2024-01-27"), D("2024-01-28")], ["message"])
    files = df.inputFiles()
    assert files and all(("date=2024-01-27/event_type=message" in f) or ("date=2024-01-28/event_type=message" in f)
                         for f in files)
    assert {r["date"] for r in df.select("date").distinct().collect()} == {D("2024-01-27"), D("2024-01-28")}


def _first_exchange_input(text: str) -> str:
    """The plan text below the first (deepest-listed last) shuffle exchange."""
    return text[text.rfind("Exchange hashpartitioning"):]


def test_distinct_author_counts_combine_before_the_shuffle(spark):
    from tests.events_data import event

    # Made-up skew: one tag carries a third of all rows.
    rows = [(i, D("2024-01-01"), "message", event(i % 50, 1, ["hot"] if i % 3 == 0 else [f"t{i % 40}"]))
            for i in range(3000)]
    df = tags.tag_author_counts(events_frame(spark, rows))
    text = plan(df)
    below = _first_exchange_input(text)
    assert "HashAggregate" in below, "values must be combined map-side before the first shuffle"
    counts = {r["tag"]: r["authors"] for r in df.collect()}
    assert counts["hot"] == 50


def test_per_client_windows_are_split_by_time_bucket(spark):
    import datetime as dt

    from eventlake.operators.sessions import sessionize

    # Made-up skew: one client sends a third of all pings.
    pts = [("gateway" if i % 3 == 0 else f"c{i % 20}",
            dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=37 * i)) for i in range(3000)]
    df = spark.createDataFrame(pts, "client STRING, ts TIMESTAMP")
    out = sessionize(df, "client", "ts", 1800)
    text = plan(out)
    first_window = text[text.rfind("Window ["):]
    assert "_bucket" in first_window.split("\n")[0]
    assert out.where("client = 'gateway'").count() == 1


PING_QUERIES = [pings.latest_client_location_query, pings.client_daily_pings_query, pings.ping_quality_report_query,
                pings.ping_late_arrivals_query, pings.client_sessions_query, pings.ping_grid_density_query,
                pings.client_daily_distance_query, pings.approx_active_clients_query]


@pytest.mark.parametrize("query", PING_QUERIES, ids=lambda q: q.__name__)
def test_every_ping_is_parsed_once(spark, small_tables, query):
    """Two calls make up one strict parse."""
    text = query(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= text.count("from_json") <= 2
