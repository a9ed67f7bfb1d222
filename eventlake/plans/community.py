"""How users relate: influence in direct messages, retention by cohort, channels to recommend."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.relational import top_k_per_group
from eventlake.plans.activity import acting_user
from eventlake.python_tasks import pickle_package_by_value
from eventlake.session import read_table, work_root

DAMPING = 0.85
#: Channels of one user that are paired up with each other in one piece of work.
BLOCK = 1000
#: Neighbours of users' channels that are summed up at a time.
NEIGHBOURS = 2_000_000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "social_events")


def message_graph(events: DataFrame) -> DataFrame:
    """Who wrote to whom: one row ``src, dst`` for each pair of different users."""
    writer, reader = F.col("event.message_from"), F.col("event.message_to")
    return (events.where((F.col("event_type") == "message") & (writer != reader))
                  .select(writer.alias("src"), reader.alias("dst")).distinct())


def influence(edges: DataFrame, tolerance: float = 0.001, damping: float = DAMPING) -> DataFrame:
    """The share of attention that reaches each node of a graph: ``node, influence, writers``.

    Everyone passes their influence on to those they write to, in equal parts, and who writes to
    nobody passes it on to all. Each step brings the result nearer by ``damping`` at least, so what
    is left is at most ``damping / (1 - damping)`` times the last change, summed over all nodes. The
    steps end once that is below ``tolerance`` of the least influence, which every value then keeps.
    """
    work_root(edges.sparkSession)
    edges = edges.checkpoint()
    each = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("writers"))
                 .union(edges.select("dst", F.lit(0), F.lit(1)))
                 .groupBy("node").agg(F.sum("out").alias("out"), F.sum("writers").alias("writers")).checkpoint())
    total = each.count()
    if not total:
        return each.select("node", F.lit(0.0).alias("influence"), "writers")
    ranks = each.select("*", F.lit(1 / total).alias("rank"))
    while True:
        lost = ranks.where("out = 0").agg(F.sum("rank")).first()[0] or 0.0
        given = ranks.where("out > 0").select(F.col("node").alias("src"), (F.col("rank") / F.col("out")).alias("given"))
        received = edges.join(given, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("given").alias("received"))
        base = (1 - damping) / total + damping * lost / total
        rank = F.lit(base) + damping * F.coalesce("received", F.lit(0.0))
        after = (ranks.join(received, "node", "left")
                      .select("node", "out", "writers", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")).checkpoint())
        change, least = after.agg(F.sum("change"), F.min("rank")).first()
        ranks = after.drop("change")
        if change * damping / (1 - damping) <= tolerance * least:
            return ranks.select("node", F.col("rank").alias("influence"), "writers")


def user_influence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A tenth of the tolerance leaves room for rounding in sums.
    return influence(message_graph(_events(spark, tables_dir)), 0.0001).withColumnRenamed("node", "user_id")


def _monday(date: str) -> Column:
    return F.date_sub(date, F.weekday(date))


def user_retention(events: DataFrame) -> DataFrame:
    """For each week in which users first appeared, how many are active in each week from then on.

    The calendar is complete: weeks without an active user of the cohort have ``active`` 0, until
    the last week in which anyone is active. An event that is delivered again counts on its
    earliest day only.
    """
    acts = (events.select("event_id", "date", acting_user().alias("user_id")).where("user_id IS NOT NULL")
                  .groupBy("event_id", "user_id").agg(F.min("date").alias("date")))
    first = F.min("date").over(Window.partitionBy("event_id"))
    weeks = (acts.withColumn("first", first).where("date = first")
                 .select("user_id", _monday("date").alias("week")).distinct())
    own = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (own.select("cohort_week", F.explode("weeks").alias("week"))
                 .groupBy("cohort_week", "week").agg(F.count("*").alias("active")).checkpoint())
    # From here on there is a row per pair of weeks at most.
    last = active.agg(F.max("week").alias("last"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("users"))
    calendar = cohorts.crossJoin(F.broadcast(last)).select(
        "cohort_week", "users", F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("week_no"))
    counted = active.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "active")
    active_users = F.coalesce("active", F.lit(0))
    return calendar.join(counted, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "users", active_users.alias("active"), (active_users / F.col("users")).alias("share"))


def user_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_root(spark)
    return user_retention(_events(spark, tables_dir))


def common_subscribers(subscriptions: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each two channels with common subscribers, both ways round: ``channel, other, common``.

    A user's channels are paired up in blocks, so one who follows very many of them keeps no task busy alone.
    """
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("channel"))
    size = F.count("*").over(Window.partitionBy("user_id"))
    part = F.floor((place - 1) / block).cast("int")
    rows = subscriptions.select("user_id", "channel", part.alias("part"), F.floor((size - 1) / block).cast("int").alias("last"))
    # Each block meets itself and those after it.
    one = rows.select("user_id", "channel", "part", F.explode(F.sequence("part", "last")).alias("with"))
    two = rows.select("user_id", F.col("channel").alias("other"), F.col("part").alias("with"),
                      F.explode(F.sequence(F.lit(0), F.col("part"))).alias("part"))
    pairs = one.join(two, ["user_id", "part", "with"]).where("channel < other").groupBy("channel", "other").agg(F.count("*").alias("common"))
    pairs = pairs.checkpoint()
    return pairs.union(pairs.select("other", "channel", "common"))


def _summed(keys: np.ndarray, amounts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, all below ``span``, with the sums of their ``amounts``."""
    if span <= 4 * len(keys):
        sums = np.bincount(keys, amounts, span)
        found = np.flatnonzero(sums)
        return found, sums[found]
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, amounts)


def _best_channels(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For some users' subscriptions and the neighbours of their channels, each user's ``size`` best neighbours."""
    def best(own: pa.Table, near: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if own.num_rows and near.num_rows:
            lists = {name: near[name].combine_chunks() for name in ("others", "common", "subscribers")}
            flat = {name: column.flatten().to_numpy() for name, column in lists.items()}
            others, first, other = np.unique(flat["others"], return_index=True, return_inverse=True)
            subscribers = flat["subscribers"][first]
            channels = near["channel"].to_numpy()
            lengths = lists["others"].value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(channels)
            users, user = np.unique(own["user_id"].to_numpy(), return_inverse=True)
            by_user = np.argsort(user, kind="stable")
            user, channel = user[by_user], own["channel"].to_numpy()[by_user]
            row = order[np.minimum(np.searchsorted(channels, channel, sorter=order), len(order) - 1)]
            count = np.where(channels[row] == channel, lengths[row], 0)
            # What a user has already, as keys of user and channel.
            place = np.minimum(np.searchsorted(others, channel), len(others) - 1)
            held = others[place] == channel
            has, holder = (user * len(others) + place)[held], user[held]
            # Whole users, with some NEIGHBOURS neighbours at a time.
            piece = (np.cumsum(count) // NEIGHBOURS)[np.searchsorted(user, user)]
            for part in np.split(np.arange(len(user)), np.flatnonzero(np.diff(piece)) + 1):
                n, base = count[part], user[part[0]]
                at = np.arange(n.sum()) + np.repeat(starts[row[part]] - (np.cumsum(n) - n), n)
                keys, overlap = _summed(np.repeat(user[part] - base, n) * len(others) + other[at], flat["common"][at],
                                        int(user[part[-1]] - base + 1) * len(others))
                held_here = slice(*np.searchsorted(holder, [base, user[part[-1]] + 1]))
                new = ~np.isin(keys + base * len(others), has[held_here])
                who, which = np.divmod(keys[new], len(others))
                score = overlap[new] * overlap[new] / subscribers[which]
                ranked = np.lexsort((which, -score, who))
                rank = np.arange(len(ranked)) - np.searchsorted(who, who[ranked])
                top = ranked[rank < size]
                found.append((users[who[top] + base], others[which[top]], score[top]))
        return pa.table(dict(zip(("user_id", "channel_id", "score"), map(np.concatenate, zip(*found)))))
    return best


def channel_recommendations(subscriptions: DataFrame, size: int = 5, block: int = 200_000, near: int = 1_000_000) -> DataFrame:
    """The ``size`` channels that share most subscribers with a user's own: ``user_id, rank, channel_id, score``.

    ``subscriptions`` has distinct ``user_id, channel``. The overlap of a channel with the user's own
    is squared and divided by the channel's subscribers, so that large channels don't win by size.
    This is a product of two sparse matrices, users by channels and channels by channels. A task
    multiplies some ``block`` subscriptions with some ``near`` pairs of channels and passes on each
    user's best, so the products themselves are never shuffled.
    """
    work_root(subscriptions.sparkSession)
    pickle_package_by_value()
    own = subscriptions.select(F.col("user_id").cast("long"), F.col("channel").cast("long")).checkpoint()
    sizes = own.groupBy("channel").agg(F.count("*").alias("subscribers"))
    common = common_subscribers(own).join(sizes.withColumnRenamed("channel", "other"), "other").checkpoint()
    user_blocks, channel_blocks = own.count() // block + 1, common.count() // near + 1
    part = F.pmod(F.xxhash64("other"), F.lit(channel_blocks)).alias("part")
    neighbours = common.groupBy("channel", part).agg(F.collect_list(F.struct("other", "common", "subscribers")).alias("n")).select(
        "channel", "part", F.col("n.other").alias("others"), F.col("n.common").alias("common"), F.col("n.subscribers").alias("subscribers"))
    dealt = own.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)))
    wanted = dealt.select(F.col("channel").alias("channel"), F.col("users").alias("users")).distinct()
    needed = wanted.join(neighbours, "channel")
    everywhere = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(channel_blocks - 1).cast("long"))))
    scored = everywhere.groupBy("users", "part").cogroup(needed.groupBy("users", "part")).applyInArrow(
        _best_channels(size), "user_id LONG, channel_id LONG, score DOUBLE")
    ranked = top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("channel_id")], size)
    return ranked.select("user_id", "rank", "channel_id", "score")


def channel_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = (_events(spark, tables_dir).where("event_type = 'subscription'")
             .select(F.col("event.subscription_user").alias("user_id"), F.col("event.subscription_channel").alias("channel"))
             .dropna().distinct())
    return channel_recommendations(pairs)


def subscriber_activation(events: DataFrame, short_days: int = 7, long_days: int = 84) -> DataFrame:
    """How many subscribers of each channel write in it within 7 and within 84 days of subscribing.

    Times are those of the events. A user's first subscription to a channel counts, and messages
    from before it don't.
    """
    e = F.col("event")
    timed = events.where(e["datetime"].isNotNull()).select("event_type", "event", F.unix_micros(e["datetime"]).alias("at"))
    subscribed = timed.where("event_type = 'subscription'").select(
        e["subscription_channel"].alias("channel_id"), e["subscription_user"].alias("user_id"), "at").dropna()
    wrote = timed.where("event_type = 'message'").select(
        e["message_channel_to"].alias("channel_id"), e["message_from"].alias("user_id"), "at").dropna()
    start = subscribed.groupBy("channel_id", "user_id").agg(F.min("at").alias("start"))
    # The first message after the start decides about both spans.
    first = (wrote.join(start, ["channel_id", "user_id"]).where("at >= start")
                  .groupBy("channel_id", "user_id").agg(F.min(F.col("at") - F.col("start")).alias("after")))
    within = lambda days: F.count_if(F.col("after") < days * 86_400_000_000)
    return start.join(first, ["channel_id", "user_id"], "left").groupBy("channel_id").agg(
        F.count("*").alias("subscribers"), within(short_days).alias("active_7d"), within(long_days).alias("active_84d"))


def subscriber_activation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_activation(_events(spark, tables_dir))
