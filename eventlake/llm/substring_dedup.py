"""Remove byte strings that an earlier document already holds.

The suffixes that could repeat are routed to shards (see ``repeats``), each as the text
from its anchor on, in runs that are sorted and front-coded by the sender. A shard merges
the runs with a loser tree that carries common prefixes along, so the merge yields the
suffix order together with the lengths of the prefixes that neighbours share. Two windows
are equal if their parts after the anchor share a long enough prefix there and the parts
before the anchor, of which a rolling hash is kept, are equal too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import arrays, repeats
from eventlake.llm.suffix_merge import decode_run, encode_run, merge_runs
from eventlake.session import read_table

#: Bytes in the piece by which windows are routed.
ANCHOR_BYTES = 20
_SEGMENT = np.dtype([("before", "u1"), ("after", "u1"), ("several", "u1"), ("doc", "<i8"), ("key", "<u8")])
_EARLIER = np.dtype([("segment", "<u8"), ("start", "u1"), ("end", "u1"), ("doc", "<i8")])


def first_holders(before, after, hashes_before, order, shared, docs, window: int) -> np.ndarray:
    """For every segment and window in it, the least document that holds the window.

    Column b is the window with b bytes before the anchor; windows that the segment
    lacks hold the largest number.
    """
    most = np.iinfo(np.int64).max
    first = np.full((len(docs), window + 1), most, np.int64)
    rank = np.empty(len(docs), np.int64)
    rank[order] = np.arange(len(docs))
    for b in range(window + 1):
        rows = np.flatnonzero((before >= b) & (after >= window - b))
        if not len(rows):
            continue
        alike = np.cumsum(shared < window - b)[rank[rows]].astype(np.uint64)
        key = arrays.mix(hashes_before[b][rows] + alike * np.uint64(0x9E3779B97F4A7C15))
        by = np.argsort(key)
        cuts = np.flatnonzero(np.concatenate([[True], key[by][1:] != key[by][:-1]]))
        least = np.minimum.reduceat(docs[rows][by], cuts)
        first[rows[by], b] = np.repeat(least, np.diff(np.append(cuts, len(by))))
    return first


class _Suffixes:
    """The group steps of ``repeats`` for windows of bytes."""

    def __init__(self, window: int):
        self.window, self.anchor = window, min(ANCHOR_BYTES, window)

    def ids(self, table: pa.Table) -> np.ndarray:
        """Document numbers; a missing one counts as the last."""
        most = np.iinfo(np.int64).max
        return pa.compute.fill_null(table["doc_id"].cast(pa.int64()), most).to_numpy()

    def segments(self, data: np.ndarray, offsets: np.ndarray):
        return arrays.anchored_segments(arrays.gram_hashes(arrays.byte_values(data), self.anchor),
                                        offsets, self.window, self.anchor)

    def cut(self, table: pa.Table):
        data, offsets = arrays.text_bytes(table["text"])
        return *self.segments(data, offsets), data, offsets

    def prepare(self, table, segments, chosen) -> tuple:
        _, starts, ends, anchors, data, offsets = segments
        starts, ends, anchors = starts[chosen], ends[chosen], anchors[chosen].astype(np.int64)
        docs = self.ids(table)[np.searchsorted(offsets, starts, "right") - 1]
        return data.tobytes(), starts, ends, anchors, docs, arrays.span_hashes(arrays.byte_values(data), starts, ends)

    def pack(self, prepared, at) -> bytes:
        text, (starts, ends, anchors, docs, keys) = prepared[0], (x[at] for x in prepared[1:])
        by = np.lexsort((docs, keys))
        new = np.flatnonzero(np.concatenate([[True], keys[by][1:] != keys[by][:-1]]))
        one, last = by[new], by[np.append(new[1:], len(by)) - 1]
        strings = [text[a:b] for a, b in zip(anchors[one].tolist(), ends[one].tolist())]
        order = sorted(range(len(strings)), key=strings.__getitem__)
        shared, rest = encode_run([strings[i] for i in order], self.window)
        one, last = one[order], last[order]
        head = np.empty(len(one), _SEGMENT)
        head["before"], head["after"] = anchors[one] - starts[one], ends[one] - anchors[one]
        head["doc"], head["several"], head["key"] = docs[one], docs[last] != docs[one], keys[one]
        left = b"".join([text[a:b] for a, b in zip(starts[one].tolist(), anchors[one].tolist())])
        return np.array([len(one), len(rest)]).tobytes() + head.tobytes() + shared + rest + left

    def solve(self, groups, payloads):
        heads, runs, lefts = [], [], []
        for data in payloads:
            n, rest = np.frombuffer(data, np.int64, 2).tolist()
            head = np.frombuffer(data, _SEGMENT, n, 16)
            at = 16 + head.nbytes
            data = memoryview(data)
            runs.append(decode_run(bytes(data[at:at + n]), head["after"].tobytes(),
                                   bytes(data[at + n:at + n + rest]), self.window))
            heads.append(head)
            lefts.append(np.frombuffer(data[at + n + rest:], np.uint8))
        head, left = np.concatenate(heads), np.concatenate(lefts)
        cuts = np.concatenate([[0], np.cumsum([len(h) for h in heads])])
        turns = np.fromiter(merge_runs(runs, self.window), np.dtype((np.int64, 2)), len(head))
        del runs
        # The i-th turn of a run is its i-th string.
        order = np.empty(len(head), np.int64)
        order[np.argsort(turns[:, 0], kind="stable")] = np.arange(len(head))
        before = head["before"].astype(np.int64)
        edge = np.cumsum(before)
        rolling, hashes = np.zeros(len(head), np.uint64), []
        for b in range(self.window + 1):
            hashes.append(rolling)
            has = before > b
            rolling = rolling.copy()
            rolling[has] = arrays.mix(rolling[has] + left[edge[has] - 1 - b].astype(np.uint64) + np.uint64(1))
        first = first_holders(before, head["after"], hashes, order, turns[:, 1], head["doc"], self.window)
        # From the left: the window that starts i bytes into a segment has before - i bytes before the anchor.
        first = first[:, ::-1]
        wanted = (first < head["doc"][:, None]) | (first == head["doc"][:, None]) & (head["several"] > 0)[:, None]
        starts = wanted.copy()
        starts[:, 1:] &= ~wanted[:, :-1] | (first[:, 1:] != first[:, :-1])
        ends = wanted
        ends[:, :-1] &= ~wanted[:, 1:] | (first[:, 1:] != first[:, :-1])
        row, start = np.nonzero(starts)
        _, end = np.nonzero(ends)
        found = np.empty(len(row), _EARLIER)
        found["segment"], found["doc"] = head["key"][row], first[row, start]
        found["start"] = start - (self.window - before[row])
        found["end"] = end - (self.window - before[row]) + 1
        edges = np.searchsorted(row, cuts)
        for group, a, b in zip(groups, edges[:-1], edges[1:]):
            if b > a:
                yield group, found[a:b].tobytes()

    def covered(self, table: pa.Table, answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, offsets and whether each byte lies in a window of an earlier document."""
        data, offsets = arrays.text_bytes(table["text"])
        hit = np.zeros(len(data) + 1, np.int32)
        if answers:
            _, starts, ends, _ = self.segments(data, offsets)
            keys = arrays.span_hashes(arrays.byte_values(data), starts, ends)
            docs = self.ids(table)[np.searchsorted(offsets, starts, "right") - 1]
            found = np.concatenate([np.frombuffer(x, _EARLIER) for x in answers])
            found = found[np.argsort(found["segment"])]
            low = np.searchsorted(found["segment"], keys, "left")
            count = np.searchsorted(found["segment"], keys, "right") - low
            which = np.repeat(np.arange(len(keys)), count)
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            good = found["doc"][at] < docs[which]
            which, at = which[good], at[good]
            np.add.at(hit, starts[which] + found["start"][at], 1)
            np.add.at(hit, starts[which] + found["end"][at] - 1 + self.window, -1)
        return data, offsets, np.cumsum(hit[:-1]) > 0


def held_earlier(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each document without strings that an earlier document holds.

    A byte of a text (as UTF-8) goes if some ``length`` bytes around it also start in a
    document with a smaller ``doc_id``. Strings never run across documents and are judged
    on the input. Cuts may fall inside a character, so the rest is returned as bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, rest``. A null text is empty; a null
    ``doc_id`` counts as larger than all others; rows with the same ``doc_id`` don't
    remove each other. An empty table gives an empty table. Other columns are ignored.
    """
    if not 0 < length <= 255:
        raise ValueError("length must be between 1 and 255 bytes")
    steps = _Suffixes(length)

    def cut_out(table: pa.Table, answers) -> pa.Table:
        data, offsets, gone = steps.covered(table, answers)
        removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        opens[inner] = gone[inner]
        spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
        rest = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), table.num_rows,
            [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(removed),
                         "n_spans": np.diff(spans), "rest": rest.cast(pa.binary())})

    grouped, count = repeats.in_groups(docs.select("doc_id", "text"))
    answers = repeats.answered(grouped, count, steps.cut, steps.prepare, steps.pack, steps.solve)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return repeats.applied(grouped, answers, cut_out,
                           f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, rest binary")


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that earlier ones hold, and a digest of the remaining bytes."""
    left = held_earlier(read_table(spark, tables_dir, "documents"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(rest, 256) AS kept_sha256")
