"""Find benchmark items inside documents, also with small edits, and drop such documents.

Items are cut into overlapping pieces. A place that matches a piece of m characters with at
most k edits shares at least m + 1 - q - k * q of its q-grams with it, all near one diagonal
(position in the document minus position in the piece). So shared q-grams are counted in
overlapping bands of diagonals, bands that reach the bound are kept, and a banded alignment
settles whether the piece is really there.

Texts are compared by their UTF-8 bytes, with Latin letters in lower case and runs of white
space as one space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.columns import set_apart
from eventlake.session import read_table

_GAP = 0xFF
#: Bytes of letters, digits and non-ASCII characters.
_WORD = np.array([chr(b).isalnum() if b < 128 else b != _GAP for b in range(256)])


@dataclass(frozen=True)
class Limits:
    gram: int = 10
    #: Characters of a piece, and how far apart pieces start: an excerpt as long as both together holds a whole one.
    piece: int = 60
    step: int = 15
    #: One edit is allowed per so many characters.
    per_edit: int = 15
    #: Items with fewer characters must be there to the letter, as whole words. Those without
    #: a single q-gram, a word or two, tell nothing about a leak and are not searched.
    exact_below: int = 40


def normalised(data: np.ndarray, offsets: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with single spaces and ``gap`` filler bytes before and after each text.

    Returns the bytes, the source position of each, and the offsets of the texts with the
    filler that follows them.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[0x41:0x5B] += 0x20
    fold[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20
    # Accented Latin capitals are two bytes, the second of which lies 32 below the small letter's.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = fold[data] + np.uint8(0x20) * accented
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    source = np.flatnonzero(keep)
    text = np.searchsorted(offsets, source, "right") - 1
    to = np.arange(len(source)) + gap * (text + 1)
    out = np.full(len(source) + gap * len(offsets), _GAP, np.uint8)
    origin = np.zeros(len(out), np.int64)
    out[to], origin[to] = data[source], source
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return out, origin, kept + gap * np.arange(1, len(offsets) + 1)


class PieceIndex:
    """The q-grams of all pieces of a set of items, searched in many texts at once."""

    def __init__(self, items: list[tuple[int | None, str]], limits: Limits):
        self.limits, pieces, self.items, self.starts = limits, [], [], []
        for item, text in items:
            raw = np.frombuffer(text.encode(), np.uint8)
            plain = normalised(raw, np.array([0, len(raw)]), 0)[0].tobytes().strip()
            if len(plain) < limits.gram:
                continue
            last = max(0, len(plain) - limits.piece)
            for at in sorted({*range(0, last, limits.step), last}):
                pieces.append(plain[at:at + limits.piece])
                self.items.append(item)
                self.starts.append(at)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.exact = self.lengths < limits.exact_below
        self.edits = np.where(self.exact, 0, self.lengths // limits.per_edit)
        self.bound = np.maximum(1, self.lengths + 1 - limits.gram - self.edits * limits.gram)
        self.text = np.full((len(pieces), limits.piece), _GAP, np.uint8)
        for row, piece in zip(self.text, pieces):
            row[:len(piece)] = np.frombuffer(piece, np.uint8)
        self.band = limits.piece // limits.per_edit + 1
        joined = self.text.ravel()
        grams = self._grams(joined)
        at = np.arange(len(grams))
        inside = at % limits.piece + limits.gram <= np.repeat(self.lengths, limits.piece)[:len(grams)]
        order = np.argsort(grams[inside], kind="stable")
        self.grams, self.at = grams[inside][order], at[inside][order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams & np.uint64(len(self.maybe) - 1)] = True

    def _grams(self, data: np.ndarray) -> np.ndarray:
        return arrays.gram_hashes(arrays.byte_values(data), self.limits.gram)

    def search(self, column: pa.Array) -> list[list[dict]]:
        """For each text, the items that it holds: number, extent in bytes and fewest edits."""
        found: list[list[dict]] = [[] for _ in range(len(column))]
        if not len(self.grams) or not len(column):
            return found
        data, offsets = arrays.text_bytes(column)
        # A band may start this much before a text and end as much after it.
        gap = self.limits.piece + 4 * self.band
        text, origin, edges = normalised(data, offsets, gap)
        grams = self._grams(text)
        hits = np.flatnonzero(self.maybe[grams & np.uint64(len(self.maybe) - 1)])
        low = np.searchsorted(self.grams, grams[hits], "left")
        real = self.grams[np.minimum(low, len(self.grams) - 1)] == grams[hits]
        hits, low = hits[real], low[real]
        # Where even all hits of a piece's reach don't meet the least bound, none can.
        least, reach = int(self.bound.min()), self.limits.piece + 2 * self.band
        if len(hits) < least:
            return found
        dense = np.zeros(len(hits) + 1, np.int64)
        first = np.flatnonzero(hits[least - 1:] - hits[:len(hits) - least + 1] < reach)
        np.add.at(dense, first, 1)
        np.add.at(dense, first + least, -1)
        near = np.cumsum(dense)[:-1] > 0
        hits, low = hits[near], low[near]
        count = np.searchsorted(self.grams, grams[hits], "right") - low
        entry = self.at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        piece, diagonal = entry // self.limits.piece, np.repeat(hits, count) - entry % self.limits.piece
        bands = len(text) // self.band + 2
        key = piece * bands + diagonal // self.band
        key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        piece, start = key // bands, key % bands * self.band
        good = shared >= self.bound[piece]
        piece, start = piece[good], start[good]
        edits, end = self.align(text, piece, start)
        inside = _WORD[text[end - self.lengths[piece] - 1]] | _WORD[text[np.minimum(end, len(text) - 1)]]
        for i in np.flatnonzero((edits <= self.edits[piece]) & ~(self.exact[piece] & inside)):
            row = int(np.searchsorted(edges, end[i], "right"))
            row = min(max(row - 1, 0), len(column) - 1)
            last = int(origin[end[i] - 1]) + 1
            begin = max(int(offsets[row]), last - int(self.lengths[piece[i]]))
            found[row].append({"item": self.items[piece[i]], "start": begin - int(offsets[row]),
                               "end": last - int(offsets[row]), "edits": int(edits[i])})
        return [self._joined(pieces) for pieces in found]

    def align(self, text: np.ndarray, piece: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits from each piece to a place in its band, and where that place ends."""
        width = 4 * self.band
        column = np.arange(width)
        cost = np.zeros((len(piece), width), np.int64)
        best, end = np.full(len(piece), 1 << 30), np.zeros(len(piece), np.int64)
        # Cell c of row i pairs i characters of the piece with the text up to start - band + i + c.
        left = start - self.band
        for i in range(self.limits.piece):
            other = text[np.clip(left[:, None] + i + column, 0, len(text) - 1)]
            step = cost + (other != self.text[piece, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - column, axis=1) + column
            done = self.lengths[piece] == i + 1
            if done.any():
                best[done] = cost[done].min(1)
                end[done] = left[done] + i + 1 + cost[done].argmin(1)
        return best, end

    @staticmethod
    def _joined(pieces: list[dict]) -> list[dict]:
        items: dict = {}
        for p in pieces:
            known = items.setdefault(p["item"], dict(p))
            known["start"], known["end"] = min(known["start"], p["start"]), max(known["end"], p["end"])
            known["edits"] = min(known["edits"], p["edits"])
        return list(items.values())


def _item_blocks(benchmark: DataFrame, limits: Limits, block: int):
    """Broadcast lists of the items, each with about ``block`` characters.

    Any number of items can be searched: every block costs one more look at the documents.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= limits.gram)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block + 1
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).distinct()
        rows = sorted(part.collect(), key=lambda r: (r[0] is None, r))
        if rows:
            yield spark.sparkContext.broadcast([tuple(r) for r in rows])


def _holds(items, limits: Limits) -> Column:
    """The items of a broadcast list that a text holds."""
    kind = pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))

    built = []  # by the first batch of a task

    def each(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(PieceIndex(items.value, limits))
        parts = [pa.array(built[0].search(part), kind) for part in arrays.slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(each, "array<struct<item: long, start: long, end: long, edits: long>>").asNondeterministic()("text")


def leaks(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits(), block: int = 2_000_000) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id, item_id, start, end, edits``.

    An item is in a document if one of its pieces is, with at most one edit per
    ``limits.per_edit`` characters; short items must be there unchanged. ``start`` and ``end`` are about where the found pieces
    begin and end, in bytes; ``edits`` is the fewest of any piece. Null texts hold nothing and
    items that are null or have less than ``limits.gram`` characters are not searched. A repeated row is reported again. Items
    with one id count as one. No items or no documents give an empty table.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"doc_id {kind}, item_id long, start long, end long, edits long")
    for items in _item_blocks(benchmark, limits, block):
        held = docs.select("doc_id", F.explode(_holds(items, limits)).alias("found"))
        found = found.union(held.select("doc_id", "found.item", "found.start", "found.end", "found.edits"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits(), block: int = 2_000_000) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark item in the sense of ``leaks``."""
    docs, restored = set_apart(docs, "text")
    for items in _item_blocks(benchmark, limits, block):
        docs = docs.select("*", F.size(_holds(items, limits)).alias("held")).where("held = 0").drop("held")
    return restored(docs)


def leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, verbatim or with small edits."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
