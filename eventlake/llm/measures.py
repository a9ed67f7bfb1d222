"""Countable properties of whole texts, computed for a batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays

#: Marks that prose rarely holds.
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words",
            "n_shouts", "n_doubled_words", "n_distinct_words", "n_digits", "n_stops")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _one_of(characters: bytes, data: np.ndarray) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each key: is it the first of its value (in some order), and does the value come twice?"""
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    first, twice = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[order] = new
    twice[order] = ~new | ~np.append(new[1:], True)
    return first, twice


def measure(column) -> np.ndarray:
    """One row of ``MEASURES`` for each text of a string column; zeros for null and empty ones.

    Lines are parted by line feeds and count if they hold a word; a duplicate line equals an
    earlier one of its text. Repeated words stand in a window of three words that its text
    holds twice or more, the first time included. Shouts are exclamation marks, stops the
    marks that end sentences, doubled words equal the word before them.
    """
    parts = [_measure(part) for part in arrays.slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)), np.int64)


def _measure(column: pa.Array) -> np.ndarray:
    data, offsets = arrays.text_bytes(column)
    starts, ends, first = arrays.word_spans(data, offsets)
    words = arrays.word_hashes(data, starts, ends)
    count = np.diff(first)
    salt = arrays.mix(np.arange(1, len(count) + 1, dtype=np.uint64))
    text = np.repeat(np.arange(len(count)), count)

    cuts = np.flatnonzero(data == 0x0A)
    edges = np.union1d(np.concatenate([cuts + 1, offsets[:-1]]), offsets[-1:])
    edges = edges[edges <= len(data)]
    line_starts, line_ends = edges[:-1], edges[1:].copy()
    line_ends -= data[line_ends - 1] == 0x0A
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[held], line_ends[held]
    of = np.searchsorted(offsets, line_starts, "right") - 1
    values = arrays.byte_values(data)
    lines = arrays.span_hashes(values, line_starts, line_ends) + salt[of]
    repeated_line = ~_seen(lines)[0]

    grams = arrays.gram_hashes(words, 3)
    inside = np.flatnonzero(text[:len(grams)] == text[2:])
    again = inside[_seen(grams[inside] + salt[text[inside]])[1]]
    repeats = np.zeros(len(words), bool)
    for shift in range(3):
        repeats[again + shift] = True

    letters = (data & 0xC0) != 0x80
    space = _one_of(b" \t\n\v\f\r", data)
    capital = (data >= 0x41) & (data <= 0x5A)
    capitals = np.concatenate([[0], np.cumsum(capital)])
    upper = capitals[ends] - capitals[starts] >= 2
    doubled = np.zeros(len(words), bool)
    doubled[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    distinct = _seen(words + salt[text])[0]
    texts = len(count)
    return np.stack([
        count, _per_text(letters & ~space, offsets), _per_text(_one_of(SYMBOLS, data), offsets),
        np.bincount(of[repeated_line], minlength=texts), _per_text(repeats, first),
        np.bincount(of, minlength=texts), _per_text(upper, first), _per_text(data == 0x21, offsets),
        _per_text(doubled, first), _per_text(distinct, first), _per_text((data >= 0x30) & (data <= 0x39), offsets),
        _per_text(_one_of(b".?!", data), offsets)], axis=1)


def with_measures(docs: DataFrame, column: str = "_measures") -> DataFrame:
    """``docs`` with a struct of the ``MEASURES`` of its ``text``, computed once per row."""
    def each(texts: pa.Array) -> pa.Array:
        values = measure(texts)
        return pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(MEASURES))

    kind = ", ".join(f"{name}: bigint" for name in MEASURES)
    # Marked as not deterministic so that no optimisation runs it twice per row.
    return docs.select("*", F.arrow_udf(each, f"struct<{kind}>").asNondeterministic()("text").alias(column))
