"""Find which pieces of the texts can repeat at all, and route them to shards.

The removal of repeated passages compares every window of a text with every other one.
Comparing is only worthwhile where two windows share their anchor (see
``arrays.anchored_segments``), so the documents are dealt into groups of a few megabytes
and go through three steps that reuse one shuffle of the texts:

1. every group reports the hashes of its anchors, and shards of hashes find those that
   occur twice;
2. every group sends the segments around such anchors to the shard of the anchor, each
   distinct segment once, so a passage copied a million times reaches its shard once per
   group;
3. the shards' answers return to the groups, which apply them to the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one Python call handles, besides a text that is longer alone.
GROUP_BYTES = 2 << 20
GROUP, SHARD = "_text_group", "_shard"
_LOW = np.uint64((1 << 48) - 1)


def in_groups(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """``docs`` dealt by hash into groups of about ``group_bytes``, and their number."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = total // group_bytes + 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias(GROUP)
    return docs.select("*", group).repartition(GROUP), count


def by_shard(keys: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """(shard, positions of its keys) for each shard that has any of the hashes."""
    shard = keys % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    return [(int(shard[part[0]]), part) for part in np.split(order, cuts) if len(part)]


def blobs(group: int, parts: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table({SHARD: pa.array([k for k, _ in parts], pa.int64()),
                     GROUP: pa.array([group] * len(parts), pa.int64()),
                     "data": pa.array([b for _, b in parts], pa.binary())})


BLOBS = f"{SHARD} long, {GROUP} long, data binary"


def narrow(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of each hash. Hashes that meet by chance only cost a comparison."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint16).reshape(-1, 4)[:, :3]).tobytes()


def widened(data) -> np.ndarray:
    parts = np.zeros((len(data) // 6, 4), np.uint16)
    parts[:, :3] = np.frombuffer(data, np.uint16).reshape(-1, 3)
    return parts.view("<u8").ravel()


def _twice(table: pa.Table) -> pa.Table:
    """Of the anchors that groups reported to a shard, send each group those seen twice.

    A group reports an anchor that it holds more than once with two equal entries.
    """
    groups = table[GROUP].to_pylist()
    lists = [widened(x.as_buffer()) for x in table["data"]]
    hashes = np.sort(np.concatenate(lists))
    again = hashes[1:][hashes[1:] == hashes[:-1]]
    found = []
    for group, own in zip(groups, lists):
        at = np.searchsorted(again, own)
        own = own[again[np.minimum(at, len(again) - 1)] == own] if len(again) else own[:0]
        if len(own):
            found.append((group, narrow(np.unique(own))))
    return pa.table({GROUP: pa.array([g for g, _ in found], pa.int64()),
                     "data": pa.array([b for _, b in found], pa.binary())})


def answered(grouped: DataFrame, count: int, cut: Callable, prepare: Callable, pack: Callable, solve: Callable) -> DataFrame:
    """Rows ``(group, data)`` with what the shards found out about the groups' segments.

    ``cut(table)`` gives the segments of a group's texts, first of all their anchors'
    hashes; ``prepare(table, segments, chosen)`` does once per group what concerns all the
    chosen ones, and ``pack(prepared, at)`` encodes those of one shard, at a cost that only
    depends on their number;
    ``solve(groups, payloads)`` compares a shard's payloads and yields (group, answer).
    """
    shards = count // 2 + 1

    def report(table: pa.Table) -> pa.Table:
        anchors = np.sort(cut(table)[0] & _LOW)
        same = np.zeros(len(anchors), bool)
        same[2:] = (anchors[2:] == anchors[1:-1]) & (anchors[2:] == anchors[:-2])
        anchors = anchors[~same]
        return blobs(table[GROUP][0].as_py(), [(s, narrow(anchors[at])) for s, at in by_shard(anchors, shards)])

    def send(key, table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows or not shared.num_rows:
            return blobs(0, [])
        segments = cut(table)
        wanted = np.concatenate([widened(x.as_buffer()) for x in shared["data"]])
        anchors = segments[0] & _LOW
        chosen = np.flatnonzero(np.isin(anchors, wanted))
        if not len(chosen):
            return blobs(0, [])
        ready = prepare(table, segments, chosen)
        return blobs(key[0].as_py(), [(s, pack(ready, at)) for s, at in by_shard(anchors[chosen], shards)])

    def compare(table: pa.Table) -> pa.Table:
        found = list(solve(table[GROUP].to_pylist(), [x.as_buffer() for x in table["data"]]))
        return pa.table({GROUP: pa.array([g for g, _ in found], pa.int64()),
                         "data": pa.array([b for _, b in found], pa.binary())})

    answers = f"{GROUP} long, data binary"
    shared = (grouped.groupBy(GROUP).applyInArrow(report, BLOBS)
                     .groupBy(SHARD).applyInArrow(_twice, answers))
    sent = grouped.groupBy(GROUP).cogroup(shared.groupBy(GROUP)).applyInArrow(send, BLOBS)
    return sent.groupBy(SHARD).applyInArrow(compare, answers)


def applied(grouped: DataFrame, answers: DataFrame, apply: Callable, schema) -> DataFrame:
    """``apply(texts, answers)`` for every group of documents, whether or not it has answers."""

    def each(table: pa.Table, found: pa.Table) -> pa.Table:
        return apply(table, [x.as_buffer() for x in found["data"]])

    return grouped.groupBy(GROUP).cogroup(answers.groupBy(GROUP)).applyInArrow(each, schema)
