"""Remove passages of many words that stand more than once in a corpus.

The documents' segments that could repeat are routed to shards (see ``repeats``). Each
shard builds a compressed FM-index of its distinct segments and streams them through it:
backward search gives, for an end position, the longest match that occurs elsewhere, and
the matches of at least ``words`` words are reported as intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm import arrays, repeats
from eventlake.llm.fm_index import FMIndex
from eventlake.llm.columns import set_apart
from eventlake.session import read_table

#: Words in the piece by which windows are routed.
ANCHOR_WORDS = 8
_SEGMENT = np.dtype([("words", "<i4"), ("copies", "<i4")])
_COVER = np.dtype([("segment", "<u8"), ("start", "<i4"), ("end", "<i4")])


def repeated_intervals(segments: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int):
    """Intervals of the segments whose windows of ``window`` symbols occur more than once.

    ``segments`` joins distinct segments of symbols that start at ``offsets``; one with
    several ``copies`` repeats as a whole. Returns (segment number, start, end).
    """
    lengths = np.diff(offsets)
    whole = np.flatnonzero(copies > 1)
    found = [(whole, np.zeros(len(whole), np.int64), lengths[whole])]
    single = np.flatnonzero(copies == 1)
    if not len(single) or len(lengths) < 2 and lengths[0] <= window:
        return found[0]
    _, symbols = np.unique(segments, return_inverse=True)
    # Symbol 0 parts the segments, so that no match runs from one into the next.
    text = np.zeros(len(segments) + len(lengths), np.int64)
    text[np.arange(len(segments)) + np.repeat(np.arange(len(lengths)), lengths)] = symbols + 1
    index = FMIndex(text, int(lengths.max()) + 1)
    base = (offsets[:-1] + np.arange(len(lengths)))[single]
    first = index.longest(text, base + window, base) - base
    end = lengths[single]
    rows = np.arange(len(single))
    while len(rows):
        start = index.longest(text, (base + end)[rows], base[rows]) - base[rows]
        good = end[rows] - start >= window
        found.append((single[rows[good]], start[good], end[rows[good]]))
        # Windows further left all hold the symbols from start - 1 to the first window's end.
        rows = rows[(start > 0) & (first[rows] < start) & (end[rows] > window)]
        end[rows] -= 1
    return tuple(np.concatenate(x) for x in zip(*found))


class _Segments:
    """The group steps of ``repeats`` for windows of words."""

    def __init__(self, window: int):
        self.window, self.anchor = window, min(ANCHOR_WORDS, window)

    def segments(self, words: np.ndarray, first: np.ndarray):
        return arrays.anchored_segments(arrays.gram_hashes(words, self.anchor), first, self.window, self.anchor)[:3]

    def cut(self, table: pa.Table):
        data, offsets = arrays.text_bytes(table["text"])
        starts, ends, first = arrays.word_spans(data, offsets)
        words = arrays.word_hashes(data, starts, ends)
        return *self.segments(words, first), words

    def prepare(self, table, segments, chosen) -> tuple:
        _, starts, ends, words = segments
        starts, ends = starts[chosen], ends[chosen]
        return words, starts, ends, arrays.span_hashes(words, starts, ends)

    def pack(self, prepared, at) -> bytes:
        words, (starts, ends, keys) = prepared[0], (x[at] for x in prepared[1:])
        _, at, copies = np.unique(keys, return_index=True, return_counts=True)
        head = np.empty(len(at), _SEGMENT)
        head["words"], head["copies"] = (ends - starts)[at], np.minimum(copies, 2)
        body = np.concatenate([words[a:b] for a, b in zip(starts[at], ends[at])])
        return np.int64(len(at)).tobytes() + head.tobytes() + body.tobytes()

    def solve(self, groups, payloads):
        heads, bodies = [], []
        for data in payloads:
            n = int(np.frombuffer(data, np.int64, 1)[0])
            heads.append(np.frombuffer(data, _SEGMENT, n, 8))
            bodies.append(np.frombuffer(data, np.uint64, -1, 8 + n * _SEGMENT.itemsize))
        head, body = np.concatenate(heads), np.concatenate(bodies)
        ends = np.cumsum(head["words"], dtype=np.int64)
        starts = ends - head["words"]
        keys, at, own = np.unique(arrays.span_hashes(body, starts, ends), return_index=True, return_inverse=True)
        copies = np.bincount(own, head["copies"]).astype(np.int64)
        lengths = (ends - starts)[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])
        segment, start, end = repeated_intervals(body[take], offsets, copies, self.window)
        cover = np.empty(len(segment), _COVER)
        cover["segment"], cover["start"], cover["end"] = keys[segment], start, end
        order = np.argsort(segment, kind="stable")
        cover, segment = cover[order], segment[order]
        cuts = np.concatenate([[0], np.cumsum([len(h) for h in heads])])
        for group, a, b in zip(groups, cuts[:-1], cuts[1:]):
            mine = cover[np.isin(segment, own[a:b])]
            if len(mine):
                yield group, mine.tobytes()

    def covered(self, table: pa.Table, answers) -> tuple:
        """Spans of the words and whether each lies in a repeated window."""
        data, offsets = arrays.text_bytes(table["text"])
        starts, ends, first = arrays.word_spans(data, offsets)
        hit = np.zeros(len(starts) + 1, np.int64)
        if answers:
            words = arrays.word_hashes(data, starts, ends)
            _, seg_start, seg_end = self.segments(words, first)
            keys = arrays.span_hashes(words, seg_start, seg_end)
            cover = np.sort(np.concatenate([np.frombuffer(x, _COVER) for x in answers]), order="segment")
            low = np.searchsorted(cover["segment"], keys, "left")
            count = np.searchsorted(cover["segment"], keys, "right") - low
            which = np.repeat(np.arange(len(keys)), count)
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            np.add.at(hit, seg_start[which] + cover["start"][at], 1)
            np.add.at(hit, seg_start[which] + cover["end"][at], -1)
        return data, offsets, starts, first, np.cumsum(hit)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """``docs`` without the words of passages that occur anywhere else.

    A word goes if some run of ``words`` consecutive words that holds it also starts at
    another place, in the same or another document. All copies go. Runs are judged on the
    input, so what is left may bring new neighbours together. White space before a removed
    run stays; documents without such a run keep their text unchanged.

    Adds ``n_words`` (words before) and ``n_removed``; input columns of these names are
    replaced. A null text counts as empty and stays null. Repeated rows are copies of each
    other, whatever their ids. An empty table gives an empty table.
    """
    docs, restored = set_apart(docs.drop("n_words", "n_removed"), "doc_id", "text")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    steps = _Segments(words)

    def cut_out(table: pa.Table, answers) -> pa.Table:
        data, offsets, starts, first, gone = steps.covered(table, answers)
        # A removed word takes the white space up to the next word or the end of its text along.
        follow = np.append(starts[1:], len(data))
        last = first[1:][np.diff(first) > 0] - 1
        follow[last] = offsets[1:][np.diff(first) > 0]
        edge = np.zeros(len(data) + 1, np.int8)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, follow[gone], -1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        left = np.concatenate([[0], np.cumsum(keep)])[offsets]
        text = arrays.string_array(data[keep], left)
        nulls = table["text"].combine_chunks().is_null()
        text = pa.compute.if_else(nulls, pa.scalar(None, pa.string()), text)
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        table = table.drop_columns([repeats.GROUP])
        table = table.set_column(table.column_names.index("text"), "text", text)
        return (table.append_column("n_words", pa.array(np.diff(first), pa.int64()))
                     .append_column("n_removed", pa.array(np.diff(removed), pa.int64())))

    grouped, count = repeats.in_groups(docs)
    answers = repeats.answered(grouped, count, steps.cut, steps.prepare, steps.pack, steps.solve)
    return restored(repeats.applied(grouped, answers, cut_out, schema))


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many stand in repeated passages, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))
