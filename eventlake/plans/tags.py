"""Tag popularity over channel messages: candidates for verification, rolling and
multi-horizon candidates, usage of verified tags, per-channel rankings, spelling
variants, co-occurrence and co-occurrence clusters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import normal_form
from eventlake.functions.time import lookback_dates, parse_date
from eventlake.operators.graph import connected_components
from eventlake.operators.relational import remove_matching, top_k_per_group
from eventlake.session import new_work_dir, read_table
from eventlake.sources.events import channel_messages, tag_rows

APPROX_RSD = 0.02
DEFAULT_HORIZONS: tuple[tuple[int, int], ...] = ((7, 100), (84, 1000))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "social_events")


def _verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "verified_tags")


def latest_date(events: DataFrame) -> dt.date:
    """Greatest directory date (answered from Parquet statistics and one tiny aggregate)."""
    return events.agg(F.max("date")).first()[0]


def present_dates(events: DataFrame) -> list[dt.date]:
    """Distinct directory dates: one row per calendar day, so bounded by the calendar."""
    return sorted(r[0] for r in events.select("date").distinct().collect())


def complete_window_dates(dates: Sequence[dt.date], depth: int) -> list[dt.date]:
    """Dates D whose window D-depth+1..D is fully present."""
    have = set(dates)
    return [d for d in sorted(have) if all(x in have for x in lookback_dates(d, depth))]


def tag_author_count(messages: DataFrame, by: Sequence[str] = ("tag",), name: str = "suggested_count") -> DataFrame:
    """Distinct non-NULL authors per tag (and any extra keys).

    Spark plans this as a partial aggregate on (keys, tag, author), a shuffle on
    those, then a partial count per (keys, tag) before the second shuffle, so a hot
    tag is spread by author before it is counted.
    """
    return (tag_rows(messages, *[c for c in by if c != "tag"], "message_from")
            .groupBy(*by).agg(F.count_distinct("message_from").alias(name)))


def tag_candidates(events: DataFrame, verified: DataFrame, date: dt.date | str,
                   depth: int = 7, threshold: int = 100) -> DataFrame:
    """Unverified tags used by at least ``threshold`` distinct authors in channel messages
    of the directory days ``date - depth + 1 .. date``."""
    days = lookback_dates(parse_date(date), depth)
    msgs = channel_messages(events).where(F.col("date").between(days[0], days[-1]))
    counts = tag_author_count(msgs).where(F.col("suggested_count") >= F.lit(int(threshold)))
    return remove_matching(counts, verified, "tag").select("tag", "suggested_count")


def multi_horizon_candidates(events: DataFrame, verified: DataFrame, date: dt.date | str,
                             horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS) -> DataFrame:
    """Candidates for several (depth, threshold) horizons from one scan of the longest one.

    Each (tag, author) pair is reduced to its youngest age in days; an author counts
    for a horizon when that age is below the horizon's depth, which equals the
    distinct count over that horizon alone.
    """
    end = parse_date(date)
    longest = max(d for d, _ in horizons)
    start = lookback_dates(end, longest)[0]
    msgs = channel_messages(events).where(F.col("date").between(start, end))
    pairs = (tag_rows(msgs, "date", "message_from")
             .groupBy("tag", "message_from")
             .agg(F.min(F.datediff(F.lit(end), F.col("date"))).alias("age")))
    aggs = []
    for i, (depth, _) in enumerate(horizons):
        inside = F.col("age") < F.lit(depth)
        aggs.append(F.count(F.when(inside, F.col("message_from"))).alias(f"n{i}"))
        aggs.append(F.max(inside).alias(f"seen{i}"))
    per_tag = pairs.groupBy("tag").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(depth).cast("int").alias("depth"), F.lit(threshold).alias("threshold"),
                 F.col(f"n{i}").alias("suggested_count"), F.col(f"seen{i}").alias("seen"))
        for i, (depth, threshold) in enumerate(horizons)]))
    out = (per_tag.select("tag", rows.alias("h"))
                  .select(F.col("h.depth").alias("depth"), "tag", F.col("h.suggested_count").alias("suggested_count"),
                          F.col("h.threshold").alias("threshold"), F.col("h.seen").alias("seen"))
                  .where(F.col("seen") & (F.col("suggested_count") >= F.col("threshold"))))
    return remove_matching(out, verified, "tag").select("depth", "tag", "suggested_count")


def windowed_tag_authors(messages: DataFrame, depth: int, end_dates: Sequence[dt.date]) -> DataFrame:
    """Distinct authors per (D, tag) over days D-depth+1..D for every D in ``end_dates``.

    Every distinct (tag, author, day) triple is copied to the ``depth`` windows that
    contain its day, so the cost is a fixed factor of the distinct triples.
    """
    triples = tag_rows(messages, "date", "message_from").select("tag", "message_from", "date").distinct()
    spread = triples.select("tag", "message_from",
                            F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), depth - 1))).alias("window_end"))
    spread = spread.where(F.col("window_end").isin(list(end_dates)))
    return (spread.groupBy("window_end", "tag").agg(F.count_distinct("message_from").alias("suggested_count"))
                  .withColumnRenamed("window_end", "date"))


def rolling_tag_candidates(events: DataFrame, verified: DataFrame, depth: int = 7,
                           threshold: int = 100) -> DataFrame:
    """Tag candidates for every date that has a complete look-back window."""
    ends = complete_window_dates(present_dates(events), depth)
    if not ends:
        return events.sparkSession.createDataFrame([], "date DATE, tag STRING, suggested_count BIGINT")
    msgs = channel_messages(events).where(F.col("date").between(lookback_dates(ends[0], depth)[0], ends[-1]))
    counts = windowed_tag_authors(msgs, depth, ends).where(F.col("suggested_count") >= F.lit(int(threshold)))
    return remove_matching(counts, verified, "tag").select("date", "tag", "suggested_count")


def rolling_tag_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candidate history, written as one Parquet partition per date and read back."""
    out = new_work_dir(spark, "rolling_tag_candidates")
    result = rolling_tag_candidates(_events(spark, tables_dir), _verified(spark, tables_dir))
    result.write.partitionBy("date").parquet(out)
    return spark.read.schema(result.schema).parquet(out).select("date", "tag", "suggested_count")


def new_tag_candidates(events: DataFrame, verified: DataFrame, date: dt.date | str | None = None,
                       depth: int = 7, threshold: int = 100) -> DataFrame:
    """Candidates of ``date`` that were not candidates the day before (NULL tags equal)."""
    end = parse_date(date) if date is not None else latest_date(events)
    prev = end - dt.timedelta(days=1)
    window = lookback_dates(end, depth + 1)
    have = set(r[0] for r in events.where(F.col("date").between(window[0], end)).select("date").distinct().collect())
    missing = [d for d in lookback_dates(end, depth) if d not in have]
    if missing:
        raise FileNotFoundError(f"look-back window of {end} lacks days {missing}")
    ends = [end] + ([prev] if all(d in have for d in lookback_dates(prev, depth)) else [])
    msgs = channel_messages(events).where(F.col("date").between(window[0], end))
    counts = windowed_tag_authors(msgs, depth, ends).where(F.col("suggested_count") >= F.lit(int(threshold)))
    cands = remove_matching(counts, verified, "tag")
    today = cands.where(F.col("date") == F.lit(end)).select("tag", "suggested_count")
    before = cands.where(F.col("date") == F.lit(prev)).select(F.col("tag").alias("prev_tag"))
    return today.join(before, today["tag"].eqNullSafe(before["prev_tag"]), "left_anti")


def new_tag_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_tag_candidates(_events(spark, tables_dir), _verified(spark, tables_dir))


def tag_author_counts(events: DataFrame) -> DataFrame:
    """Distinct authors and distinct messages per tag over all channel messages."""
    rows = tag_rows(channel_messages(events), "event_id", "message_from")
    return rows.groupBy("tag").agg(F.count_distinct("message_from").alias("authors"),
                                   F.count_distinct("event_id").alias("messages"))


def tag_author_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_author_counts(_events(spark, tables_dir))


def daily_tag_authors(events: DataFrame) -> DataFrame:
    """Distinct authors per (directory date, tag) over channel messages."""
    return tag_author_count(channel_messages(events), by=("date", "tag"), name="authors").select("date", "tag", "authors")


def daily_tag_authors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_tag_authors(_events(spark, tables_dir))


def approx_tag_authors(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per tag over channel messages."""
    rows = tag_rows(channel_messages(events), "message_from")
    return rows.groupBy("tag").agg(F.approx_count_distinct("message_from", rsd).alias("approx_authors"))


def approx_tag_authors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_tag_authors(_events(spark, tables_dir))


def verified_tag_usage(events: DataFrame, verified: DataFrame, date: dt.date | str | None = None,
                       days: int = 7) -> DataFrame:
    """Distinct authors of each verified tag over the last ``days`` days and over all days."""
    end = parse_date(date) if date is not None else latest_date(events)
    start = lookback_dates(end, days)[0]
    tags = verified.where(F.col("tag").isNotNull()).select("tag").distinct()
    rows = tag_rows(channel_messages(events), "date", "message_from").join(tags, "tag", "left_semi")
    per_author = (rows.where(F.col("message_from").isNotNull())
                      .groupBy("tag", "message_from")
                      .agg(F.max(F.col("date").between(start, end)).alias("recent")))
    used = per_author.groupBy("tag").agg(F.count(F.when(F.col("recent"), 1)).alias("authors_7d"),
                                         F.count(F.lit(1)).alias("authors_all"))
    return (tags.join(used, "tag", "left")
                .select("tag", F.coalesce("authors_7d", F.lit(0)).cast("long").alias("authors_7d"),
                        F.coalesce("authors_all", F.lit(0)).cast("long").alias("authors_all")))


def verified_tag_usage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verified_tag_usage(_events(spark, tables_dir), _verified(spark, tables_dir))


def channel_top_tags(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tags with most distinct authors in each channel (ties by tag)."""
    msgs = channel_messages(events)
    counts = (tag_rows(msgs, "message_channel_to", "message_from")
              .where(F.col("tag").isNotNull())
              .groupBy("message_channel_to", "tag").agg(F.count_distinct("message_from").alias("authors")))
    ranked = top_k_per_group(counts, ["message_channel_to"], [F.desc("authors"), F.asc("tag")], k)
    return ranked.select("message_channel_to", "rank", "tag", "authors")


def channel_top_tags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_top_tags(_events(spark, tables_dir))


def tag_variant_groups(events: DataFrame) -> DataFrame:
    """Verbatim tags sharing a trimmed, lower-cased form with at least one other spelling."""
    msgs = (events.where(F.col("event_type") == "message")
                  .select(F.col("event.message_from").alias("message_from"), F.col("event.tags").alias("tags")))
    per_tag = (tag_rows(msgs, "message_from").where(F.col("tag").isNotNull())
               .groupBy("tag").agg(F.count_distinct("message_from").alias("authors"))
               .withColumn("normal", normal_form("tag"))
               .where(F.col("normal") != ""))
    shared = per_tag.groupBy("normal").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return per_tag.join(shared.select("normal"), "normal").select("normal", "tag", "authors")


def tag_variant_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_variant_groups(_events(spark, tables_dir))


def tag_pairs(events: DataFrame) -> DataFrame:
    """One row per (message, unordered pair of its distinct non-NULL tags), smaller tag first.

    Pairs are generated inside each message's own tag set, whose size is that of one
    message, so no group larger than a message is ever expanded.
    """
    per_message = (tag_rows(channel_messages(events), "event_id")
                   .where(F.col("tag").isNotNull())
                   .groupBy("event_id").agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    pairs = F.flatten(F.transform(
        F.col("tags"),
        lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size("tags")),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (per_message.where(F.size("tags") >= 2)
                       .select("event_id", F.explode(pairs).alias("p"))
                       .select("event_id", "p.tag_a", "p.tag_b"))


def tag_cooccurrence(events: DataFrame, min_messages: int = 20) -> DataFrame:
    """Pairs of tags appearing together in at least ``min_messages`` channel messages."""
    return (tag_pairs(events).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("messages"))
                             .where(F.col("messages") >= F.lit(int(min_messages))))


def tag_cooccurrence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_cooccurrence(_events(spark, tables_dir))


def tag_clusters(events: DataFrame, min_messages: int = 20) -> DataFrame:
    """Connected components of the frequent co-occurrence graph; a cluster is named by its
    smallest tag."""
    edges = tag_cooccurrence(events, min_messages).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), F.col("component").alias("cluster"), "size")


def tag_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_clusters(_events(spark, tables_dir))


# Reference SQL (DuckDB). Candidate windows end on the greatest date; thresholds and
# depths are the defaults above.

_TAG_ROWS_CTE = """
tag_rows AS (
  SELECT date, event_id, message_from, unnest(tags) AS tag FROM (
    SELECT date, event_id, event.message_from AS message_from, event.tags AS tags
    FROM social_events WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL))
"""

_WINDOW_CANDIDATES_CTE = """
days AS (SELECT DISTINCT date FROM social_events),
ends AS (SELECT d.date AS end_date FROM days d
         WHERE (SELECT count(*) FROM days x WHERE x.date BETWEEN d.date - 6 AND d.date) = 7),
windowed AS (
  SELECT e.end_date AS date, t.tag, count(DISTINCT t.message_from) AS suggested_count
  FROM ends e JOIN tag_rows t ON t.date BETWEEN e.end_date - 6 AND e.end_date
  GROUP BY e.end_date, t.tag),
candidates AS (
  SELECT date, tag, suggested_count FROM windowed c
  WHERE suggested_count >= 100 AND NOT EXISTS (SELECT 1 FROM verified_tags v WHERE v.tag = c.tag))
"""

ROLLING_TAG_CANDIDATES_SQL = ("WITH " + _TAG_ROWS_CTE + "," + _WINDOW_CANDIDATES_CTE
                              + "SELECT date, tag, suggested_count FROM candidates")

NEW_TAG_CANDIDATES_SQL = ("WITH " + _TAG_ROWS_CTE + "," + _WINDOW_CANDIDATES_CTE + """
, today AS (SELECT * FROM candidates WHERE date = (SELECT max(date) FROM social_events)),
before AS (SELECT * FROM candidates WHERE date = (SELECT max(date) FROM social_events) - 1)
SELECT tag, suggested_count FROM today t
WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.tag IS NOT DISTINCT FROM t.tag)
""")

TAG_AUTHOR_COUNTS_SQL = ("WITH " + _TAG_ROWS_CTE + """
SELECT tag, count(DISTINCT message_from) AS authors, count(DISTINCT event_id) AS messages
FROM tag_rows GROUP BY tag
""")

DAILY_TAG_AUTHORS_SQL = ("WITH " + _TAG_ROWS_CTE + """
SELECT date, tag, count(DISTINCT message_from) AS authors FROM tag_rows GROUP BY date, tag
""")

VERIFIED_TAG_USAGE_SQL = ("WITH " + _TAG_ROWS_CTE + """
, v AS (SELECT DISTINCT tag FROM verified_tags WHERE tag IS NOT NULL),
d AS (SELECT max(date) AS d FROM social_events)
SELECT v.tag,
       (SELECT count(DISTINCT t.message_from) FROM tag_rows t, d
         WHERE t.tag = v.tag AND t.date BETWEEN d.d - 6 AND d.d) AS authors_7d,
       (SELECT count(DISTINCT t.message_from) FROM tag_rows t WHERE t.tag = v.tag) AS authors_all
FROM v
""")

CHANNEL_TOP_TAGS_SQL = """
WITH t AS (
  SELECT message_channel_to, message_from, unnest(tags) AS tag FROM (
    SELECT event.message_channel_to AS message_channel_to, event.message_from AS message_from, event.tags AS tags
    FROM social_events WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL)),
c AS (SELECT message_channel_to, tag, count(DISTINCT message_from) AS authors
      FROM t WHERE tag IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY message_channel_to ORDER BY authors DESC, tag ASC) AS rank FROM c)
SELECT message_channel_to, CAST(rank AS INTEGER) AS rank, tag, authors FROM r WHERE rank <= 5
"""

TAG_VARIANT_GROUPS_SQL = """
WITH t AS (
  SELECT message_from, unnest(tags) AS tag FROM (
    SELECT event.message_from AS message_from, event.tags AS tags FROM social_events WHERE event_type = 'message')),
per_tag AS (
  SELECT tag, lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) AS normal, count(DISTINCT message_from) AS authors
  FROM t WHERE tag IS NOT NULL GROUP BY tag),
shared AS (SELECT normal FROM per_tag WHERE normal <> '' GROUP BY normal HAVING count(*) >= 2)
SELECT normal, tag, authors FROM per_tag WHERE normal IN (SELECT normal FROM shared)
"""

TAG_COOCCURRENCE_SQL = """
WITH s AS (
  SELECT DISTINCT event_id, tag FROM (
    SELECT event_id, unnest(event.tags) AS tag FROM social_events
    WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL)
  WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS messages
FROM s a JOIN s b ON a.event_id = b.event_id AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 20
"""

TAG_CLUSTERS_SQL = """
WITH RECURSIVE s AS (
  SELECT DISTINCT event_id, tag FROM (
    SELECT event_id, unnest(event.tags) AS tag FROM social_events
    WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL)
  WHERE tag IS NOT NULL),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b FROM s a JOIN s b ON a.event_id = b.event_id AND a.tag < b.tag
  GROUP BY 1, 2 HAVING count(*) >= 20),
edges AS (SELECT tag_a AS x, tag_b AS y FROM pairs UNION SELECT tag_b, tag_a FROM pairs),
reach(start, node) AS (
  SELECT DISTINCT x, x FROM edges
  UNION
  SELECT r.start, e.y FROM reach r JOIN edges e ON e.x = r.node),
comp AS (SELECT start AS tag, min(node) AS cluster FROM reach GROUP BY start)
SELECT tag, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM comp
"""
