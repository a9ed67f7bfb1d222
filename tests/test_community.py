"""Influence, retention and recommendations against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlake.plans import community
from eventlake.session import read_table
from tests.helpers import assert_same, rows, spark_rows


@pytest.fixture(params=["small_tables", "odd_tables"])
def events(request, spark):
    tables = request.getfixturevalue(request.param)
    return tables, read_table(spark, tables, "social_events").select("event_id", "date", "event_type", "event").collect()


def field(row, name):
    return row["event"][name] if row["event"] is not None else None


def plain_influence(edges):
    nodes = sorted({n for e in edges for n in e})
    place, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    out = Counter(src for src, _ in edges)
    for src, dst in edges:
        passed[place[dst], place[src]] = 1 / out[src]
    passed[:, [place[v] for v in nodes if not out[v]]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(nodes, exact))


def test_influence_is_near_the_exact_solution(spark, events):
    tables, raw = events
    edges = {(field(r, "message_from"), field(r, "message_to")) for r in raw if r["event_type"] == "message"}
    edges = {(a, b) for a, b in edges if a is not None and b is not None and a != b}
    exact, writers = plain_influence(edges), Counter(dst for _, dst in edges)
    found = community.user_influence_query(spark, tables).collect()
    assert {r["user_id"] for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        assert r["influence"] == pytest.approx(exact[r["user_id"]], rel=0.001)
        assert r["writers"] == writers[r["user_id"]]


def test_slowly_settling_graphs(spark):
    """Rings and chains, where influence travels far before it settles."""
    edges = [(i, (i + 1) % 30) for i in range(30)] + [(100, 0)] + [(200 + i, 201 + i) for i in range(12)]
    exact = plain_influence(edges)
    found = {r["node"]: r["influence"] for r in community.influence(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {node: pytest.approx(value, rel=0.001) for node, value in exact.items()}
    assert community.influence(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_retention(spark, events):
    tables, raw = events
    actor = {"message": "message_from", "reaction": "reaction_from", "subscription": "subscription_user"}
    acts = [(r["event_id"], r["date"], field(r, actor[r["event_type"]])) for r in raw if r["event_type"] in actor]
    acts = [a for a in acts if a[2] is not None]
    earliest = {}
    for event_id, date, _ in acts:
        earliest[event_id] = min(date, earliest.get(event_id, date))
    weeks = defaultdict(set)
    for event_id, date, user in acts:
        if date == earliest[event_id]:
            weeks[user].add(date - dt.timedelta(days=date.weekday()))
    cohorts, active = Counter(min(w) for w in weeks.values()), Counter((min(w), x) for w in weeks.values() for x in w)
    last = max(max(w) for w in weeks.values())
    expected = []
    for cohort, users in cohorts.items():
        for n in range((last - cohort).days // 7 + 1):
            count = active[cohort, cohort + dt.timedelta(days=7 * n)]
            expected.append((cohort, n, users, count, count / users))
    assert_same(spark_rows(community.user_retention_query(spark, tables)), rows(expected))


def plain_recommendations(pairs):
    of_user, of_channel = defaultdict(set), defaultdict(set)
    for user, channel in pairs:
        of_user[user].add(channel)
        of_channel[channel].add(user)
    out = []
    for user, own in of_user.items():
        overlap = Counter()
        for channel in own:
            for other in {c for u in of_channel[channel] for c in of_user[u]} - own:
                overlap[other] += len(of_channel[channel] & of_channel[other])
        best = sorted((-(n * n / len(of_channel[c])), c) for c, n in overlap.items())[:5]
        out += [(user, i + 1, c, -score) for i, (score, c) in enumerate(best)]
    return out


def test_recommendations(spark, events):
    tables, raw = events
    pairs = {(field(r, "subscription_user"), field(r, "subscription_channel")) for r in raw if r["event_type"] == "subscription"}
    expected = plain_recommendations({p for p in pairs if None not in p})
    assert_same(spark_rows(community.channel_recommendations_query(spark, tables)), rows(expected))


def test_blocks_of_a_busy_user_pair_up_all_channels(spark):
    pairs = [(u, c) for u in range(12) for c in range(40) if u == 0 or (c * 7 + u) % 5 == 0]
    frame = spark.createDataFrame(pairs, "user_id long, channel long")
    common = {(a, b): n for a, b, n in community.common_subscribers(frame, block=7).collect()}
    users = defaultdict(set)
    for u, c in pairs:
        users[c].add(u)
    assert common == {(a, b): len(users[a] & users[b]) for a in range(40) for b in range(40) if a != b}
    assert_same(spark_rows(community.channel_recommendations(frame)), rows(plain_recommendations(pairs)))


@pytest.mark.parametrize("step", [1, 997])
def test_recommendations_from_small_blocks(spark, step):
    # Channels far apart in number, some of them without common subscribers; products are summed in many pieces.
    pairs = [(u * 31, c * step) for u in range(60) for c in range(50) if (u * c + u + c) % 11 == 0] + [(7, -5)]
    frame = spark.createDataFrame(pairs, "user_id long, channel long")
    got = community.channel_recommendations(frame, block=40, near=150)
    assert_same(spark_rows(got), rows(plain_recommendations(pairs)))


def test_subscriber_activation(spark, events):
    tables, raw = events
    timed = [r for r in raw if field(r, "datetime") is not None]
    start, wrote = {}, defaultdict(list)
    for r in timed:
        if r["event_type"] == "subscription":
            key = field(r, "subscription_channel"), field(r, "subscription_user")
            if None not in key:
                start[key] = min(field(r, "datetime"), start.get(key, field(r, "datetime")))
        elif r["event_type"] == "message":
            wrote[field(r, "message_channel_to"), field(r, "message_from")].append(field(r, "datetime"))
    counts = defaultdict(lambda: [0, 0, 0])
    for key, first in start.items():
        after = [(t - first).total_seconds() / 86400 for t in wrote[key] if t >= first]
        for i, days in enumerate((float("inf"), 7, 84)):
            counts[key[0]][i] += i == 0 or any(a < days for a in after)
    assert_same(spark_rows(community.subscriber_activation_query(spark, tables)), rows((c, *n) for c, n in counts.items()))
