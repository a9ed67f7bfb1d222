"""Mix sources to target weights along a curriculum, as one DataFrame plan.

Each source has a schedule: how much of it training wants at each moment from 0 (start)
to 1 (end). The integral of a schedule is the source's overall weight; the inverse of its
running integral turns "the n-th word taken from this source" into a moment. Documents are
then sorted by the moment at which training first reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.columns import set_apart
from eventlake.session import read_table

Schedule = Sequence[tuple[float, float]]

#: (moment, weight) points, joined by lines. Their integrals are 5, 2 and 1: the first kind
#: of source leads at the start, the last one gains towards the end.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))

_RESULTS = ("size", "source_size", "target", "taken", "position", "positions")


def _word_count(text: str) -> Column:
    """Words of a text: each becomes one letter, and white space goes."""
    letters = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), " \t\n\v\f\r", "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def _integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def _pieces(schedule: Schedule) -> Column:
    """The lines of a schedule with the share of the demand that lies before each."""
    total, before, pieces = _integral(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append(F.struct(F.lit(before / total).alias("before"), F.lit(t0).alias("start"),
                               F.lit(w0 / total).alias("rate"), F.lit((w1 - w0) / (t1 - t0) / total).alias("slope")))
        before += (t1 - t0) * (w0 + w1) / 2
    return F.array(*pieces)


def _moment(pieces: Column, share: Column) -> Column:
    """The moment by which training has taken ``share`` of a source's target."""
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= share), -1)
    more = share - piece["before"]
    root = piece["rate"] + F.sqrt(F.greatest(F.lit(0.0), piece["rate"] * piece["rate"] + 2 * piece["slope"] * more))
    return F.least(F.lit(1.0), piece["start"] + F.when(root > 0, 2 * more / root).otherwise(0.0))


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], most: float) -> DataFrame:
    """Add ``_schedule`` and ``target`` to a table with one row (``_source, source_size``) per source.

    A source whose share exceeds ``most`` times its size stops there, and the others share
    the excess by weight. Filled up in the order of (limit / weight), the sources that stop
    come first, so one running sum finds them.
    """
    number = (F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1) % len(schedules)
    weights = F.array(*[F.lit(float(_integral(s))) for s in schedules])
    table = (sources.select("*", number.cast("int").alias("_schedule"))
                    .select("*", F.get(weights, F.col("_schedule")).alias("_weight"),
                            (F.col("source_size") * float(most)).alias("_limit")))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    sharing = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    table = table.select("*", (left / sharing).alias("_level"), F.row_number().over(filling).alias("_order"))
    free = F.col("_limit") > F.col("_weight") * F.col("_level")
    level = F.min(F.when(free, F.struct("_order", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_limit"), F.coalesce(F.col("_weight") * level, F.col("_limit")))
    return table.select("_source", "source_size", "_schedule", target.alias("target"))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most: float = 3.0,
                buckets: int = 4096) -> DataFrame:
    """``docs`` in training order, with how much of each document the mix takes.

    Sources, ordered by name with null last, get the ``schedules`` in turn. Together they
    take as many words as there are; none takes more than ``most`` times its own. A source
    is read in a fixed random order, again from the start if its target exceeds its size,
    and the last document read is cut where the target is met.

    Adds ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, repeats
    counted), ``position`` (moment of the first reading, from 0 to 1; null if never read)
    and ``positions`` (of all readings). Input columns of these names are replaced. Null and
    empty texts have size 0 and are never read. Repeated rows are separate documents. An
    empty table gives an empty table.

    Running sums go through ``buckets`` hash ranges per source, so that no task sees a
    source as a whole.
    """
    docs, restored = set_apart(docs.drop(*_RESULTS), "doc_id", "text", "source")
    order = F.xxhash64("doc_id", "text")
    sized = docs.select("*", _word_count("text").alias("size"), F.col("source").alias("_source"),
                        order.alias("_order"))
    # A source that is null needs a key that equals itself.
    key = F.coalesce(F.concat(F.lit("="), F.col("_source")), F.lit("")).alias("_key")
    sized = sized.select("*", key, F.pmod(F.shiftright("_order", 20), F.lit(buckets)).alias("_bucket"))
    parts = sized.groupBy("_key", "_source", "_bucket").agg(F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy("_source").agg(F.sum("_words").alias("source_size")), schedules, most)
    target_key = F.coalesce(F.concat(F.lit("="), F.col("_source")), F.lit("")).alias("_key")
    before = F.sum("_words").over(Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    plan = (parts.select("_key", "_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
                 .join(targets.select(target_key, "source_size", "_schedule", "target"), "_key"))

    within = (Window.partitionBy("_key", "_bucket").orderBy("_order", "doc_id")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("_before") + F.sum("size").over(within) - F.col("size")
    placed = sized.join(plan, ["_key", "_bucket"]).select("*", start.alias("_start"))
    rounds = F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))
    starts = F.filter(F.transform(rounds, lambda n: F.col("_start") + n * F.col("source_size")),
                      lambda at: (at < F.floor("target")) & (F.col("size") > 0))
    taken = F.aggregate(F.col("_starts"), F.lit(0).cast("long"),
                        lambda total, at: total + F.least(F.col("size"), F.floor("target") - at))
    moments = F.array(*[_pieces(s) for s in schedules])
    positions = F.transform("_starts", lambda at: _moment(F.get(moments, F.col("_schedule")), at / F.col("target")))
    mixed = (placed.select("*", starts.alias("_starts"))
                   .select(*docs.columns, "size", "source_size", "target", taken.alias("taken"),
                           positions.alias("positions"))
                   .select(*docs.columns, "size", "source_size", "target", "taken",
                           F.get("positions", F.lit(0)).alias("position"), "positions"))
    # The second key spreads the documents that are never read, which have no position.
    return restored(mixed).orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc_id"))


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and when."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).drop("text", "source")
