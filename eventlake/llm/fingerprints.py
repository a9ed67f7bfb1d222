"""Group documents whose SimHash fingerprints differ in a few bits, by a self-join of binary tries.

A fingerprint has 64 bits; similar texts differ in few of them. The fingerprints of a trie are
joined with themselves by walking down from pairs of nodes to the pairs of their children,
adding up the bits that differ on the way, and turning back where they exceed the budget.

One trie over all fingerprints would pair up most of its upper nodes. So each fingerprint
stands in four tries, each with another quarter of its bits in front: of two fingerprints
within three bits at least one quarter is equal, so each trie is only joined below nodes that
share their first quarter. These subtrees are what Spark deals to its tasks. A subtree that is
too large for one is divided in the same way by its remaining bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.graph import connected_components
from eventlake.operators.relational import lookup
from eventlake.session import read_table, work_root

SHINGLE_WORDS = 3
SEED = 42
#: Bits in which linked fingerprints may differ. The tries' parts rest on there being one part more.
BUDGET = 3
#: Fingerprints in a subtree that one task joins. After five divisions 16 bits are left, so none has more.
SUBTREE = 1 << 16
#: Node pairs walked at once.
FRONTIER = 1 << 19
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text about a megabyte at a time; each list repeats the last two words before it."""
    at, tail = 0, []
    while at < len(text):
        gap = _SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        words = tail + text[at:end].split()
        yield words
        at, tail = end, words[1 - SHINGLE_WORDS:]


def fingerprint(text: str | None) -> int:
    """The bits that are set in more than half of the hashes of a text's three-word shingles.

    A-Z are lower-cased. A text of one or two words is one shingle; without a word all bits are 0.
    """
    count, total = np.zeros(64, np.int64), 0
    first = True
    for words in _word_lists((text or "").encode().lower()):
        if len(words) < SHINGLE_WORDS:
            continue
        joined = b" ".join(words)
        edges = [0, *accumulate(len(w) + 1 for w in words)]
        spans = map(slice, edges, (e - 1 for e in edges[SHINGLE_WORDS:]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), "<u8")
        for part in np.array_split(hashes, len(hashes) // (1 << 16) + 1):
            count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
        first = False
    if first:
        words = (text or "").encode().lower().split()
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def _fingerprint(text: str = "text") -> Column:
    def each(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(each, "long").asNondeterministic()(text)


class Trie:
    """Subtrees over sorted keys, joined with themselves; ``root`` is the first linked key of each."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.ones = keys, {}
        self.root = np.arange(len(keys))

    def _middle(self, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        """Where the keys of each node whose next bit is set begin."""
        if depth not in self.ones:
            bit = (self.keys >> np.uint64(63 - depth)) & np.uint64(1)
            self.ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
        return end - (self.ones[depth][end] - self.ones[depth][start])

    def _link(self, one: np.ndarray, two: np.ndarray) -> None:
        while True:
            a, b = self.root[one], self.root[two]
            apart = a != b
            if not apart.any():
                return
            one, two, a, b = one[apart], two[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def join(self, start: np.ndarray, end: np.ndarray, depth: int, budget: int) -> None:
        """Link keys of the same subtree that differ in at most ``budget`` bits."""
        own = end - start > 1
        stack = [(depth, np.stack([start, end, start, end])[:, own], np.zeros(own.sum(), np.int8))]
        while stack:
            depth, nodes, differ = stack.pop()
            if nodes.shape[1] > FRONTIER:
                half = nodes.shape[1] // 2
                stack += [(depth, nodes[:, :half], differ[:half]), (depth, nodes[:, half:], differ[half:])]
                continue
            # Nodes whose keys are all linked with each other have nothing to add.
            changes = np.concatenate([[0], np.cumsum(self.root[1:] != self.root[:-1])])
            a, a_end, b, b_end = nodes
            linked = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                      & (self.root[a] == self.root[b]))
            single = (a_end - a == 1) & (b_end - b == 1)
            leaf = single & ~linked
            close = np.bitwise_count(self.keys[a[leaf]] ^ self.keys[b[leaf]]) <= budget
            self._link(a[leaf][close], b[leaf][close])
            nodes, differ = nodes[:, ~linked & ~single], differ[~linked & ~single]
            if not nodes.shape[1]:
                continue
            a, a_end, b, b_end = nodes
            a_mid, b_mid = self._middle(a, a_end, depth), self._middle(b, b_end, depth)
            apart = a != b
            children = [((a, a_mid, b, b_mid), 0, True), ((a_mid, a_end, b_mid, b_end), 0, True),
                        ((a, a_mid, b_mid, b_end), 1, True), ((a_mid, a_end, b, b_mid), 1, apart)]
            kept = []
            for (x, x_end, y, y_end), more, wanted in children:
                keep = (x < x_end) & (y < y_end) & (differ + more <= budget) & wanted & ((x != y) | (x_end - x > 1))
                kept.append((np.stack([x, x_end, y, y_end])[:, keep], differ[keep] + np.int8(more)))
            stack.append((depth + 1, np.concatenate([n for n, _ in kept], 1), np.concatenate([d for _, d in kept])))


def _linked(depth: int):
    """For sorted batches of ``path, part, turned, fingerprint``: each fingerprint and the first one linked to it."""
    def joined(rows: pa.Table) -> pa.RecordBatch:
        path, part, turned, own = (rows[c].to_numpy() for c in ("path", "part", "turned", "fingerprint"))
        new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (part[1:] != part[:-1])]))
        trie = Trie(turned.view(np.uint64))
        # Most links differ in one bit; what they connect need not be walked again.
        for budget in (1, BUDGET):
            trie.join(new, np.append(new[1:], len(turned)), depth, budget)
        found = np.flatnonzero(trie.root != np.arange(len(own)))
        return pa.RecordBatch.from_arrays([pa.array(own[found]), pa.array(own[trie.root[found]])], ["one", "two"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n < 4 * SUBTREE:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            last = np.flatnonzero((rows["path"].to_numpy() == rows["path"][-1].as_py())
                                  & (rows["part"].to_numpy() == rows["part"][-1].as_py()))[0]
            if last:
                yield joined(rows.slice(0, last))
            held, n = rows.slice(last).to_batches(), len(rows) - last
        if n:
            yield joined(pa.Table.from_batches(held))

    return each


def _divided(rows: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Each row once for every part of its bits after ``depth``, with that part in front of the others."""
    left = 64 - depth
    width = left // (BUDGET + 1)
    low = (1 << left) - 1
    low = F.lit(low - (1 << 64) if low >= 1 << 63 else low)

    def turned(by: int) -> Column:
        rest = F.col("turned").bitwiseAND(low)
        swapped = F.shiftleft(rest, by).bitwiseOR(F.shiftrightunsigned(rest, left - by)) if by else rest
        return F.col("turned").bitwiseAND(F.bitwise_not(low)).bitwiseOR(swapped.bitwiseAND(low))

    ways = F.array(*[F.struct((F.col("path") * (BUDGET + 1) + i).alias("path"), turned(i * width).alias("turned"))
                     for i in range(BUDGET + 1)])
    depth += width
    return (rows.select("fingerprint", F.explode(ways).alias("way")).select("way.*", "fingerprint")
                .withColumn("part", F.shiftrightunsigned("turned", 64 - depth))), depth


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``one, two`` that connect all distinct fingerprints within the bit budget, directly or over others.

    The number of pairs grows with the number of fingerprints, not with that of close pairs.
    """
    rows, depth, found = fingerprints.select("fingerprint", F.col("fingerprint").alias("turned"), F.lit(0).alias("path")), 0, []
    while True:
        rows, depth = _divided(rows, depth)
        large = rows.groupBy("path", "part").agg(F.count("*").alias("n")).where(F.col("n") > SUBTREE).drop("n").checkpoint()
        final = large.isEmpty()
        ready = rows if final else rows.join(large, ["path", "part"], "left_anti")
        columns = ["path", "part", "turned", "fingerprint"]
        found.append(ready.select(*columns).repartition("path", "part").sortWithinPartitions("path", "part", "turned")
                          .mapInArrow(_linked(depth), "one long, two long"))
        if final:
            return reduce(DataFrame.union, found)
        rows = rows.join(large, ["path", "part"], "left_semi").drop("part").checkpoint()


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (a long) and ``component_id``.

    Fingerprints that differ in at most three bits are linked; ``component_id`` is the least
    ``doc_id`` that links reach, the document's own included. Null and empty texts have the
    fingerprint 0 and are linked like all others. Repeated rows stay; a null ``doc_id`` keeps its
    row and names a component only as null, if no other id is in it. Other columns are ignored;
    an empty table gives an empty one.
    """
    work_root(docs.sparkSession)
    rows = docs.select(_fingerprint().alias("fingerprint"), F.col("doc_id").cast("long").alias("doc_id")).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    label = connected_components(fingerprint_links(first), "one", "two")
    known = first.join(label.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        F.coalesce("component", "fingerprint").alias("component"), "fingerprint", "first").checkpoint()
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    return lookup(rows, lookup(known, least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def fingerprint_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal digits, and its component."""
    found = fingerprint_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
