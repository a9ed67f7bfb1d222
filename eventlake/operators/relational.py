"""Ranking, de-duplication and keyed selection expressed with DataFrame operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most ``k`` rows per group and a hot group
    never lands whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` (a per-partition take-ordered, then one small merge), numbered from 1."""
    head = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def first_by_order(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str],
                   value_cols: Sequence[str], latest: bool = False) -> DataFrame:
    """One row per key: the value columns of the row that is least (or greatest) in order.

    A single ``min_by``/``max_by`` over one struct keeps all columns from the same row
    and aggregates map-side, so repeated keys are combined before the shuffle.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    values = F.struct(*[F.col(c) for c in value_cols])
    pick = F.max_by(values, order) if latest else F.min_by(values, order)
    return (df.groupBy(*key_cols).agg(pick.alias("_row"))
              .select(*key_cols, *[F.col("_row")[c].alias(c) for c in value_cols]))


def remove_matching(df: DataFrame, reference: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no non-NULL value of ``reference[col]`` (NOT EXISTS).

    A NULL in ``df`` is never removed.
    """
    keys = reference.where(F.col(col).isNotNull()).select(col).distinct()
    return df.join(keys, col, "left_anti")


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles it instead of sending it whole to every task.

    Sizes estimated from compressed files, or from a few columns, can be a tenth of what a table
    takes in the driver's memory. This is for tables that grow with the data.
    """
    return df.hint("merge")


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", keys: DataFrame | None = None,
           part: int = 1000) -> DataFrame:
    """``rows`` joined with ``table``, which has at most one row per ``key``, without a hot task.

    A key that more than a thousandth of all rows hold, and more than ``part``, is dealt in parts of
    that size, each with its own copy of the key's row in ``table``: two thousand copies at most.
    ``keys`` has the key of every row, if it is cheaper to count than ``rows``; it is read twice and
    best checkpointed.
    """
    spark, counted = rows.sparkSession, rows if keys is None else keys
    parts = F.ceil(F.count("*") / max(counted.count() / 1000, part)).cast("int")
    hot = counted.where(F.col(key).isNotNull()).groupBy(key).agg(parts.alias("_parts")).where("_parts > 1")
    found = hot.collect()
    if not found:
        return rows.join(table, key, how)
    hot = F.broadcast(spark.createDataFrame(found, hot.schema))
    number = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), number).cast("int")).drop("_parts"))
    copies = table.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), number - 1))).drop("_parts")
    return dealt.join(copies, [key, "_part"], how).drop("_part")
