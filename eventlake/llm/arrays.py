"""Vectorised text handling on Arrow string columns: word spans, hashes, anchors.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Nulls count as empty texts. All functions work on the joined
bytes of a batch, so their cost does not depend on how the bytes fall into texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
#: Bytes hashed at once; bounds the temporary arrays whatever the length of a text.
_HASH_STEP = 1 << 20


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes of a string column and the n + 1 offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The string column whose joined bytes and offsets are given."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and all else as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: bytes = b" \t\n\v\f\r") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of the texts' words. ``gaps`` part words."""
    space = np.zeros(256, bool)
    space[list(gaps)] = True
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(space[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _GRAM_BASE) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``; starts ascend. Equal spans hash alike."""
    out = np.empty(len(starts), np.uint64)
    inverse, i = pow(base, -1, 1 << 64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _HASH_STEP)))
        lo, hi = int(starts[i]), int(ends[i:j].max())
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[lo:hi] * _powers(base, hi - lo), out=total[1:])
        out[i:j] = (total[ends[i:j] - lo] - total[starts[i:j] - lo]) * _powers(inverse, hi - lo + 1)[starts[i:j] - lo]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, computed piecewise to bound memory."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _HASH_STEP)))
        lo, hi = int(starts[i]), int(ends[j - 1])
        out[i:j] = span_hashes(byte_values(data[lo:hi]), starts[i:j] - lo, ends[i:j] - lo, _WORD_BASE)
        i = j
    return out


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``values[i:i + width]`` for every i at which that many values are left."""
    first = np.arange(max(0, len(values) - width + 1))
    return span_hashes(values, first, first + width)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``values[i:i + width]`` for every i, the first on ties."""
    at, low, size = np.arange(len(values), dtype=np.int32 if len(values) < 2**31 else np.int64), values, 1
    while size < width:
        step = min(size, width - size)
        right = low[step:] < low[:-step]
        at, low = np.where(right, at[step:], at[:-step]), np.where(right, low[step:], low[:-step])
        size += step
    return at


def anchored_segments(grams: np.ndarray, offsets: np.ndarray, window: int, gram: int):
    """Cut texts into overlapping segments that hold every window of ``window`` values.

    The anchor of a window is its least ``gram``-long piece by hash. Consecutive windows
    with one anchor form a segment. Equal windows have equal anchors at equal places, so
    whoever compares segments with equal anchors meets every pair of equal windows.
    ``grams`` holds the hash of the piece at each position.

    Returns (anchor's hash, start, end, anchor's position) of the segments; ends are exclusive.
    """
    values = len(grams) + gram - 1
    if len(grams) < window - gram + 1:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    # The upper half of a hash orders the pieces as well and moves half the memory.
    anchor = window_minima((grams >> np.uint64(32)).astype(np.uint32), window - gram + 1)
    fits = np.zeros(values + 1, np.int32)
    lengths = np.diff(offsets)
    long = lengths >= window
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - window + 1, -1)
    fits = np.cumsum(fits)[:len(anchor)] > 0
    opens, closes = fits.copy(), fits.copy()
    changes = anchor[1:] != anchor[:-1]
    opens[1:] &= changes | ~fits[:-1]
    closes[:-1] &= changes | ~fits[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + window
    return grams[anchor[starts]], starts, ends, anchor[starts]


def slices(column, size: int = 2 << 20):
    """Parts of a string column that hold about ``size`` bytes of text, or one longer text."""
    if isinstance(column, pa.ChunkedArray):
        for chunk in column.chunks:
            yield from slices(chunk, size)
        return
    edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))])
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(edges, edges[at] + size, "right")) - 1)
        yield column.slice(at, end - at)
        at = end
