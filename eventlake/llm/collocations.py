"""Find the phrases of each language whose words stand together far more often than apart.

A phrase of two or three words is cut in two, and its count squared is set against the product
of the counts of both parts. All words and pairs of words are counted first. Triples are far
more numerous, so they are counted best-first: a triple can't occur more often than the pairs
in it, so those bound its score, and only triples that can still reach the end of the list are
counted, together with those around pairs that stand in the list and might be parts of a longer
phrase. If the list isn't full of settled phrases then, the bound is lowered for the languages
concerned.

Which words and pairs are open is told to the tasks in bit tables of a fixed size. Words that
fall on one bit cost some counting but change no result. Words are told apart by 64-bit hashes
of their text and language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.operators.relational import lookup, top_k_per_group
from eventlake.session import read_table, work_root

#: Scores are whole millionths.
UNIT = 1_000_000
#: A phrase is only a part of a longer one that occurs at least half as often.
PART = 0.5
#: Slots of a bit table, and the bits of each: what a pair is open for.
SLOTS = 1 << 24
FREQUENT, BEGINS, ENDS, LISTED = range(4)
_BUCKET = 1 << 15
_BREAKS = b".,;:!?\n\v\f\r"


def _words(batch: pa.RecordBatch):
    """For parts of a batch of ``lang, text``: words' ids and spans, whether the next word follows
    in the same piece of text, the bytes, and each word's text."""
    at = 0
    for part in arrays.slices(batch.column("text")):
        data, offsets = arrays.text_bytes(part)
        data = arrays.lower(data)
        starts, ends, first = arrays.word_spans(data, offsets, b" \t" + _BREAKS)
        names, edges = arrays.text_bytes(batch.column("lang").slice(at, len(part)))
        text = at + np.repeat(np.arange(len(part)), np.diff(first))
        langs = arrays.mix(arrays.word_hashes(names, edges[:-1], edges[1:]) + np.uint64(1))
        ids = arrays.mix(arrays.word_hashes(data, starts, ends) + langs[text - at])
        breaks = np.zeros(256, np.int32)
        breaks[list(_BREAKS)] = 1
        passed = np.concatenate([np.zeros(1, np.int32), np.cumsum(breaks[data], dtype=np.int32)])
        follows = np.zeros(len(ids), bool)
        follows[:-1] = (text[1:] == text[:-1]) & (passed[starts[1:]] == passed[ends[:-1]])
        yield ids, starts, ends, follows, data, text
        at += len(part)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, starts, ends, _, data, text in _words(batch):
            own, at, n = np.unique(ids, return_index=True, return_counts=True)
            edges = np.concatenate([[0], np.cumsum(ends[at] - starts[at])])
            spread = np.repeat(starts[at] - edges[:-1], np.diff(edges)) + np.arange(edges[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), batch.column("lang").take(pa.array(text[at])).cast(pa.string()),
                 arrays.string_array(data[spread], edges), pa.array(n)], ["id", "lang", "word", "n"])


def _slot(one, two):
    return (one ^ (two >> np.uint64(7))) & np.uint64(SLOTS - 1)


def _is_open(table: np.ndarray, slot: np.ndarray, bit: int) -> np.ndarray:
    at = slot * np.uint64(4) + np.uint64(bit)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _counted(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """Distinct rows and how often each comes."""
    key = columns[0]
    for column in columns[1:]:
        key = arrays.mix(key + np.uint64(1)) + column
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(c[at].view(np.int64)) for c in columns] + [pa.array(n)], names + ["n"])


def _count_pairs(table: np.ndarray) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, _, follows, _, _ in _words(batch):
                good = _is_open(table, ids & np.uint64(SLOTS - 1), FREQUENT)
                at = np.flatnonzero(follows[:-1] & good[:-1] & good[1:])
                yield _counted([ids[at], ids[at + 1]], ["one", "two"])

    return each


def _count_triples(table: np.ndarray) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, _, follows, _, _ in _words(batch):
                at = np.flatnonzero(follows[:-2] & follows[1:-1])
                slot = _slot(ids[:-1], ids[1:])
                frequent = _is_open(table, slot, FREQUENT)
                at = at[frequent[at] & frequent[at + 1]]
                one, two = slot[at], slot[at + 1]
                at = at[(_is_open(table, one, BEGINS) & _is_open(table, two, ENDS))
                        | _is_open(table, one, LISTED) | _is_open(table, two, LISTED)]
                yield _counted([ids[at], ids[at + 1], ids[at + 2]], ["one", "two", "three"])

    return each


def _bit_table(rows: DataFrame, slot: Column, bits: list[Column]) -> np.ndarray:
    """A bit for each slot and condition; as large for a few rows as for many."""
    kinds = F.array_compact(F.array(*[F.when(condition, F.lit(bit)) for bit, condition in enumerate(bits)]))
    place = rows.select((slot * 4).alias("slot"), F.explode(kinds).alias("bit")).select((F.col("slot") + F.col("bit")).alias("at"))
    packed = (place.groupBy(F.floor(F.col("at") / _BUCKET).alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.col("at") % _BUCKET).alias("bits")).collect())
    table = np.zeros((4 * SLOTS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, held in packed:
        table[bucket] = np.frombuffer(held, np.uint8)
    return table.ravel()


def _score(a: str, left: str, right: str) -> Column:
    """``UNIT * a * a / (left * right)``, rounded down, in decimals that hold the products."""
    a, left, right = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, left, right))
    return F.expr(f"CAST({UNIT} * {a} * {a} DIV ({left} * {right}) AS BIGINT)")


def _candidates(pairs: DataFrame, triples: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases that are no part of a longer one, with the counts of their weakest cut."""
    head = lookup(triples, words.select(F.col("id").alias("one"), F.col("f").alias("f_one")), "one").checkpoint()
    tail = lookup(head, words.select(F.col("id").alias("three"), "lang", F.col("f").alias("f_three")), "three")
    begin = pairs.select("one", "two", F.col("a").alias("f_begin"))
    end = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("f_end"))
    cuts = F.array(F.struct(_score("a", "f_one", "f_end").alias("score"), F.lit(1).alias("k"),
                            F.col("f_one").alias("l"), F.col("f_end").alias("r")),
                   F.struct(_score("a", "f_begin", "f_three").alias("score"), F.lit(2).alias("k"),
                            F.col("f_begin").alias("l"), F.col("f_three").alias("r")))
    three = (tail.join(begin, ["one", "two"]).join(end, ["two", "three"]).withColumn("cut", F.array_min(cuts))
                 .select("lang", "one", "two", "three", "a", "cut.l", "cut.r", "cut.score"))
    within = (triples.select("one", "two", "a").union(triples.select("two", "three", "a"))
                     .groupBy("one", "two").agg(F.max("a").alias("longer")))
    two = (pairs.join(within, ["one", "two"], "left").where(F.coalesce("longer", F.lit(0)) < PART * F.col("a"))
                .select("lang", "one", "two", F.lit(None).cast("long").alias("three"), "a", "l", "r", "score"))
    return two.union(three)


def collocations(docs: DataFrame, size: int = 2000, least: int = 10) -> DataFrame:
    """The ``size`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and ``r`` how often the
    parts of its weakest cut do, ``n`` the number of words in the language. Only A-Z are
    lower-cased; phrases don't reach across ``.,;:!?`` or line ends. A null ``lang`` is ``und``;
    null and empty texts have no words; repeated rows count each time. Equal scores are ranked by
    ``a``, then by phrase. Other columns are ignored; an empty table gives an empty one.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = (texts.mapInArrow(_count_words, "id long, lang string, word string, n long")
                    .groupBy("id", "lang", "word").agg(F.sum("n").alias("f")).checkpoint())
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n")).checkpoint()
    words = counted.where(F.col("f") >= least)
    low = F.lit(SLOTS - 1)
    table = _bit_table(words, F.col("id").bitwiseAND(low), [F.lit(True)])
    pairs = (texts.mapInArrow(_count_pairs(table), "one long, two long, n long")
                  .groupBy("one", "two").agg(F.sum("n").alias("a")).where(F.col("a") >= least).checkpoint())
    pairs = lookup(pairs, words.select(F.col("id").alias("one"), "lang", F.col("f").alias("l")), "one").checkpoint()
    pairs = (lookup(pairs, words.select(F.col("id").alias("two"), F.col("f").alias("r")), "two")
             .withColumn("score", _score("a", "l", "r")).checkpoint())

    slot = F.col("one").bitwiseXOR(F.shiftrightunsigned("two", 7)).bitwiseAND(low)
    # Bounds are compared as doubles; the slack keeps rounding from closing a phrase.
    reach = F.col("least_score") / UNIT * (1 - 1e-9)
    left, found, frontier = totals, [], 2 * size
    while True:
        last = top_k_per_group(pairs, ["lang"], [F.desc("score")], frontier).where(F.col("rank") == frontier)
        bound = left.join(last.select("lang", F.col("score").alias("least_score")), "lang", "left").fillna(0, ["least_score"]).checkpoint()
        own = pairs.join(bound, "lang")
        table = _bit_table(own, slot, [F.lit(True), F.col("a") >= reach * F.col("l"), F.col("a") >= reach * F.col("r"),
                                       F.col("score") >= F.col("least_score")])
        triples = (texts.join(left, "lang", "left_semi").mapInArrow(_count_triples(table), "one long, two long, three long, n long")
                        .groupBy("one", "two", "three").agg(F.sum("n").alias("a")).where(F.col("a") >= least).checkpoint())
        settled = (_candidates(pairs, triples, words).join(bound, "lang")
                   .where(F.col("score") >= F.col("least_score")).checkpoint())
        full = settled.groupBy("lang").agg(F.count("*").alias("found"))
        done = bound.join(full, "lang", "left").where((F.col("least_score") == 0) | (F.col("found") >= size)).select("lang")
        found.append(settled.join(done, "lang", "left_semi"))
        left = left.join(done, "lang", "left_anti").checkpoint()
        if left.isEmpty():
            break
        frontier *= 8
    best = reduce(DataFrame.union, found)
    for place in ("one", "two", "three"):
        text = words.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"))
        best = best.join(text, place, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "one_word", "two_word", "three_word"))
    ranked = top_k_per_group(best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], size)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of every language."""
    return collocations(read_table(spark, tables_dir, "documents"))
