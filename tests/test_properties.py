"""Operators checked against brute-force versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.functions.geo import EARTH_RADIUS_KM
from eventlake.operators.fuzzy import nearest_words
from eventlake.operators.graph import connected_components
from eventlake.operators.sessions import consecutive_sum, sessionize
from eventlake.operators.sketches import misra_gries
from eventlake.plans import tags
from eventlake.functions.geo import haversine_km
from eventlake.sinks.tables import KeyedTable
from eventlake.streaming.orders import STAGING_SCHEMA
from tests.events_data import D, event, events_frame

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


words_st = st.text(alphabet="abcжз", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(words_st, min_size=1, max_size=12), st.lists(words_st, min_size=1, max_size=12))
def test_nearest_words_matches_brute_force(spark, queries, candidates):
    q = spark.createDataFrame([(w,) for w in queries], "w STRING")
    c = spark.createDataFrame([(w,) for w in candidates], "w STRING")
    got = {r["w"]: (r["suggestion"], r["distance"]) for r in nearest_words(q, "w", c, "w", 2).collect()}
    expected = {}
    for w in set(queries):
        best = min((levenshtein(w, x), x) for x in set(candidates))
        if best[0] <= 2:
            expected[w] = (best[1], best[0])
    assert got == expected


@SETTINGS
@given(st.lists(st.sampled_from("abcdefgh"), min_size=1, max_size=400), st.integers(2, 6))
def test_misra_gries_bounds(spark, items, k):
    df = spark.createDataFrame([(x,) for x in items], "x STRING").repartition(3)
    got = {r["item"]: r["approx_count"] for r in misra_gries(df, "x", k).collect()}
    exact = Counter(items)
    n = len(items)
    for item, count in exact.items():
        est = got.get(item, 0)
        assert est <= count
        assert count - est <= n / (k + 1)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("pq"), st.integers(0, 20_000)), min_size=1, max_size=60))
def test_sessions_match_brute_force(spark, points):
    rows = [(c, dt.datetime.fromtimestamp(1_700_000_000 + s, dt.timezone.utc)) for c, s in points]
    df = spark.createDataFrame(rows, "c STRING, ts TIMESTAMP")
    got = sorted((r["c"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["pings"])
                 for r in sessionize(df, "c", "ts", 1800, bucket_seconds=3600).collect())
    expected = []
    for c in sorted({c for c, _ in points}):
        secs = sorted({1_700_000_000 + s for cc, s in points if cc == c})
        start = prev = secs[0]
        n = 1
        for s in secs[1:]:
            if s - prev > 1800:
                expected.append((c, start, prev, n))
                start, n = s, 0
            n += 1
            prev = s
        expected.append((c, start, prev, n))
    assert got == sorted(expected)


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30_000), st.floats(-80, 80), st.floats(-170, 170)),
                min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_consecutive_distance_matches_brute_force(spark, pts):
    rows = [("c", dt.datetime.fromtimestamp(1_700_000_000 + s, dt.timezone.utc), la, lo) for s, la, lo in pts]
    df = spark.createDataFrame(rows, "c STRING, ts TIMESTAMP, lat DOUBLE, lon DOUBLE")

    def step(prev, cur):
        return haversine_km(prev["lat"], prev["lon"], cur["lat"], cur["lon"])

    got = consecutive_sum(df, ["c"], "ts", step, bucket_seconds=3600).first()
    ordered = sorted(pts)
    expected = sum(_hav(ordered[i - 1][1:], ordered[i][1:]) for i in range(1, len(ordered)))
    assert got["points"] == len(pts)
    assert math.isclose(got["total"], expected, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=30))
def test_connected_components_match_union_find(spark, edges):
    df = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}") for a, b in edges], "src STRING, dst STRING")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(f"n{a:02d}"), find(f"n{b:02d}")
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (f"n{a:02d}", f"n{b:02d}")}
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["x", "y", None])), min_size=1, max_size=10))
def test_upsert_is_idempotent(spark, tmp_path_factory, updates):
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("t")), ["object_id"], STAGING_SCHEMA)
    table.initialize(spark.createDataFrame([(1, "a", None, "{}"), (9, "b", None, "{}")], STAGING_SCHEMA))
    latest = {k: v for k, v in updates}
    rows = spark.createDataFrame([(k, v, None, "{}") for k, v in latest.items()], STAGING_SCHEMA)
    table.upsert(rows)
    once = sorted(map(tuple, table.read().collect()), key=repr)
    table.upsert(rows)
    assert sorted(map(tuple, table.read().collect()), key=repr) == once
    expected = {1: "a", 9: "b"}
    expected.update(latest)
    assert {r[0]: r[1] for r in once} == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(1, 6), st.sampled_from(["t1", "t2", "t3"])),
                min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(1, 5), st.integers(1, 3)), min_size=1, max_size=3, unique_by=lambda h: h[0]))
def test_multi_horizon_equals_separate_candidates(spark, msgs, horizons):
    rows = [(i, D("2024-01-10") - dt.timedelta(days=age), "message", event(author, 1, [tag]))
            for i, (age, author, tag) in enumerate(msgs)]
    ev = events_frame(spark, rows)
    verified = spark.createDataFrame([("t3",)], "tag STRING")
    got = {tuple(r) for r in tags.multi_horizon_candidates(ev, verified, "2024-01-10", horizons).collect()}
    expected = set()
    for depth, threshold in horizons:
        for r in tags.tag_candidates(ev, verified, "2024-01-10", depth, threshold).collect():
            expected.add((depth, r[0], r[1]))
    assert got == expected


def test_approx_counts_stay_within_bounds(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 150_000).alias("v"))
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    approx = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.approx_count_distinct("v", 0.02).alias("n")).collect()}
    assert all(abs(approx[g] - exact[g]) / exact[g] < 0.10 for g in exact)


def test_tag_scoring_separates_held_out_tags(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from eventlake.plans.tag_scoring import fit_scorer, labelled_features, tag_verification_scoring

    # Made-up usage: "v*" tags are verified and widely used, "u*" tags are niche.
    rows, i = [], 0
    for t in range(40):
        verified_like = t % 2 == 0
        for a in range(30 if verified_like else 3):
            i += 1
            rows.append((i, D("2024-01-01") + dt.timedelta(days=a % 5), "message",
                         event(a + (t % 3), 1 + a % 4, [f"{'v' if verified_like else 'u'}{t}"])))
    ev = events_frame(spark, rows)
    verified = spark.createDataFrame([(f"v{t}",) for t in range(0, 40, 2) if t % 4 == 0], "tag STRING")
    data = labelled_features(ev, verified)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(fit_scorer(train).transform(test))
    assert auc > 0.5
    scored = tag_verification_scoring(ev, verified)
    assert scored.where("tag LIKE 'v%'").agg(F.avg("score")).first()[0] > \
        scored.where("tag LIKE 'u%'").agg(F.avg("score")).first()[0]


def test_an_upsert_that_stops_leaves_the_table_as_it_was(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["object_id"], STAGING_SCHEMA)
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([(i, "order", None, "{}") for i in range(200)], STAGING_SCHEMA))
    table.upsert(spark.createDataFrame([(5, "order_update", None, "{}")], STAGING_SCHEMA))

    def content():
        return {r["object_id"]: r["object_type"] for r in table.read().collect()}

    before = content()
    assert len(before) == 200 and before[5] == "order_update" and before[6] == "order"
    # A write that never finished has no marker.
    spark.createDataFrame([(6, "lost", None, "{}")], STAGING_SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "t" / "copy=0"))
    (tmp_path / "t" / "copy=0" / "_SUCCESS").unlink()
    assert content() == before
    table.upsert(spark.createDataFrame([(7, "order_update", None, "{}")], STAGING_SCHEMA))
    assert content() == before | {7: "order_update"}
