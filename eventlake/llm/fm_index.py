"""A compressed full-text index of integer sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes, sorted by at least their first ``depth`` symbols."""
    rank, size = text.astype(np.int64), 1
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[:-size or None] = rank[size:] + 1
        keys = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(keys, kind="stable")
        steps = np.diff(keys[order]) != 0
        size *= 2
        if size >= depth or steps.all():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])


class FMIndex:
    """Burrows-Wheeler transform of ``text`` in a wavelet matrix.

    Each level keeps one bit per symbol and a running count per 64 of them, so the index
    takes the bits that the alphabet needs instead of the 64 of a hash. It answers
    searches for patterns of up to ``depth`` symbols.
    """

    def __init__(self, text: np.ndarray, depth: int):
        order = _suffix_order(text, depth)
        row = text[order - 1]
        symbols = int(text.max()) + 1
        self.size, self.levels = len(text), []
        for level in reversed(range(max(1, (symbols - 1).bit_length()))):
            bits = (row >> level & 1).astype(bool)
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            packed = np.packbits(bits, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((level, words, ones, len(bits) - int(bits.sum())))
            row = np.concatenate([row[~bits], row[bits]])
        every = np.arange(symbols)
        before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))[:-1]])
        self.shift = before - self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, words, ones, zeros in self.levels:
            word = at >> 6
            below = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            rank = ones[word] + np.bitwise_count(below)
            at = np.where(symbol >> level & 1, zeros + rank, at - rank)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that start with ``symbol`` followed by what the rows low..high start with."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        both += np.tile(self.shift[symbol], 2)
        return both[:len(symbol)], both[len(symbol):]

    def longest(self, text: np.ndarray, end: np.ndarray, floor: np.ndarray, times: int = 2) -> np.ndarray:
        """For each end, the least start >= floor at which text[start:end] occurs ``times`` times."""
        start, rows = end.copy(), np.arange(len(end))
        low, high = np.zeros(len(end), np.int64), np.full(len(end), self.size, np.int64)
        while len(rows := rows[start[rows] > floor[rows]]):
            lo, hi = self.extend(text[start[rows] - 1], low[rows], high[rows])
            often = hi - lo >= times
            rows = rows[often]
            low[rows], high[rows] = lo[often], hi[often]
            start[rows] -= 1
        return start
