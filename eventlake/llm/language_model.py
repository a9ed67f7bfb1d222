"""Perplexity under an interpolated, modified Kneser-Ney bigram model of the corpus itself.

Spark counts the bigrams in shards of their hashes. Each shard becomes a sorted array in a
file of the shared work folder, and so do the words with all that smoothing needs to know
about them. The workers that score texts map these files into memory, so that they only
read the pages they need and no process holds the model.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.quality_classifier import remainder
from eventlake.session import local_path, new_work_dir, read_table

#: Tokens that a task counts before it sends them off.
_FLUSH = 2_000_000
_START, _END = np.uint64(1), np.uint64(2)
_LOW = np.uint64((1 << 48) - 1)
_STATS = ("follows", "once", "twice", "more", "contexts", "count")
_WORD = np.dtype([("word", "<u8"), *[(name, "<u8") for name in _STATS]])
#: A bigram's count has 16 bits beside its hash. Where this stands, the count is in a table of its own.
_OFTEN = 65535
_COUNT = np.dtype([("pair", "<u8"), ("count", "<u8")])
#: Model files that a task keeps open.
_OPEN = 256


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """48-bit numbers of all tokens, and the offsets of the texts: words in lower case, then an end."""
    fold = np.arange(256, dtype=np.uint8)
    fold[0x41:0x5B] += 0x20
    data, offsets = arrays.text_bytes(column)
    starts, ends, first = arrays.word_spans(data, offsets)
    edges = first + np.arange(len(first))
    out = np.full(edges[-1], _END, np.uint64)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    out[at] = (arrays.word_hashes(fold[data], starts, ends) & _LOW) | np.uint64(4)
    return out, edges


def contexts(token: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The token before each one; a start mark at the beginning of a text."""
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[edges[:-1]] = _START
    return before


def bigram(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return arrays.mix(before * np.uint64(0x9E3779B97F4A7C15) + token) >> np.uint64(16)


def _shard(key: np.ndarray, shards: int) -> np.ndarray:
    """Shards of equal ranges of 48-bit keys."""
    return ((key >> np.uint64(16)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers, byte by byte, so that their empty upper bytes compress to nothing."""
    planes = b"".join(np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T[:6]).tobytes() for c in columns)
    return np.int64(len(columns[0])).tobytes() + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpacked(data, columns: int) -> list[np.ndarray]:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    planes = np.frombuffer(pa.Codec("zstd").decompress(memoryview(data)[8:], columns * 6 * n), np.uint8)
    out = np.zeros((columns, n, 8), np.uint8)
    out[:, :, :6] = planes.reshape(columns, 6, n).transpose(0, 2, 1)
    return list(out.view("<u8").reshape(columns, n))


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of one of each, and the sums of their values."""
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else order
    sums = [np.add.reduceat(v[order], cuts) if len(key) else v for v in values]
    return key[order][cuts], order[cuts], *sums


def _parts(key: np.ndarray, shards: int, *columns: np.ndarray) -> list[tuple[int, bytes]]:
    """Columns of rows in the order of ``key``, packed for each shard in the order of the first one."""
    shard = _shard(key, shards)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(key)]])
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            by = np.argsort(columns[0][a:b], kind="stable")
            out.append((int(shard[a]), _packed(*[c[a:b][by] for c in columns])))
    return out


def _table(parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch({"shard": pa.array([k for k, _ in parts], pa.int64()),
                            "data": pa.array([b for _, b in parts], pa.binary())})


def _write(path: str, head: np.ndarray, rows: np.ndarray) -> None:
    """Write a model file whole or not at all, also if an attempt is repeated."""
    part = f"{path}.{os.getpid()}-{np.random.default_rng().integers(1 << 62)}"
    with open(part, "wb") as f:
        f.write(head.astype(np.int64).tobytes())
        f.write(rows.tobytes())
    os.replace(part, path)


def _spread(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def count_model(docs: DataFrame, folder: str) -> int:
    """Count the texts of ``docs`` into model files in ``folder``; returns the number of shards.

    ``folder`` must be a path that all workers see as a folder.
    """
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = total // (16 << 20) + 1

    def count(batches):
        held, size = [], 0

        def flush():
            before, token = (np.concatenate(x) for x in zip(*held))
            key, at, times = _summed(bigram(before, token), np.ones(len(token), np.uint64))
            return _table(_parts(key, shards, before[at], token[at], times))

        for batch in batches:
            for part in arrays.slices(batch.column(0)):
                token, edges = tokens(part)
                held.append((contexts(token, edges), token))
                size += len(token)
                if size >= _FLUSH:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def bigrams(key, table):
        before, token, times = (np.concatenate(x) for x in zip(*[_unpacked(d.as_buffer(), 3) for d in table["data"]]))
        pair, at, times = _summed(bigram(before, token), times)
        before, token = before[at], token[at]
        often = np.empty((times >= _OFTEN).sum(), _COUNT)
        often["pair"], often["count"] = pair[times >= _OFTEN], times[times >= _OFTEN]
        _write(f"{folder}/often-{key[0].as_py()}", np.zeros(0), often)
        _write(f"{folder}/bigrams-{key[0].as_py()}", _spread(times), pair << np.uint64(16) | np.minimum(times, np.uint64(_OFTEN)))
        none = np.zeros(len(pair), np.uint64)
        one = none + np.uint64(1)
        rows = [np.concatenate(x) for x in (
            (before, token), (times, none), ((times == 1).astype(np.uint64), none), ((times == 2).astype(np.uint64), none),
            ((times > 2).astype(np.uint64), none), (none, one), (none, times))]
        word, _, *sums = _summed(*rows)
        return pa.Table.from_batches([_table(_parts(word, shards, word, *sums))])

    def words(key, table):
        word, _, *sums = _summed(*[np.concatenate(x) for x in zip(*[_unpacked(d.as_buffer(), 7) for d in table["data"]])])
        rows = np.empty(len(word), _WORD)
        for name, values in zip(_WORD.names, [word, *sums]):
            rows[name] = values
        totals = [int(sums[5].sum()), int((sums[5] > 0).sum()), int(sums[4].sum()), int((sums[4] > 2).sum())]
        _write(f"{folder}/words-{key[0].as_py()}", np.concatenate([totals, _spread(sums[4])]), rows)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64())})

    blob = "shard long, data binary"
    (docs.select("text").mapInArrow(count, blob).groupBy("shard").applyInArrow(bigrams, blob)
         .groupBy("shard").applyInArrow(words, "shard long").count())
    return shards


def _discounts(spread: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from the counts of counts."""
    n = np.maximum(spread.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([0, *[k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]])
    # Small corpora can give senseless values; half a count is then taken off.
    return np.where((found > 0) & (found < [1, 1, 2, 3]) & (spread.min() > 0) | (np.arange(4) == 0), found, 0.5)


class LanguageModel:
    """The model files of a folder, mapped into memory."""

    #: Numbers before the rows of each kind of file, and the rows' type.
    KINDS = {"bigrams": (4, np.dtype("<u8")), "words": (8, _WORD), "often": (0, _COUNT)}

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.file = lru_cache(_OPEN)(self._open)
        pairs, words = np.zeros(4, np.int64), np.zeros(8, np.int64)
        for kind, total in (("bigrams", pairs), ("words", words)):
            for n in range(shards):
                if os.path.exists(f"{folder}/{kind}-{n}"):
                    total += np.fromfile(f"{folder}/{kind}-{n}", np.int64, len(total))
        self.tokens, self.types, self.continuations, more = words[:4].tolist()
        self.discount, self.low_discount = _discounts(pairs), _discounts(words[4:])
        kept = self.low_discount[1:] @ [words[4], words[5], more]
        self.uniform = (kept / self.continuations if self.continuations else 1.0) / (self.types + 1)

    def _open(self, kind: str, n: int) -> np.ndarray:
        path, (head, dtype) = f"{self.folder}/{kind}-{n}", self.KINDS[kind]
        if not os.path.exists(path):  # no key fell into this range
            return np.zeros(0, dtype)
        rows = (os.path.getsize(path) - 8 * head) // dtype.itemsize
        return np.memmap(path, dtype, "r", 8 * head, (rows,)) if rows else np.zeros(0, dtype)

    def _find(self, kind: str, keys: np.ndarray, field: str | None, shift: int):
        """For ascending keys: (rows of keys, file, places in it) per shard."""
        cuts = np.searchsorted(_shard(keys, self.shards), np.arange(self.shards + 1))
        for n in np.flatnonzero(np.diff(cuts)).tolist():
            file, a, b = self.file(kind, n), cuts[n], cuts[n + 1]
            if len(file):
                column = file[field] if field else file
                at = np.minimum(np.searchsorted(column, keys[a:b] << np.uint64(shift)), len(file) - 1)
                same = column[at] >> np.uint64(shift) == keys[a:b]
                yield np.arange(a, b)[same], file, at[same]

    def score(self, column: pa.Array) -> np.ndarray:
        """Tokens, known tokens, base score and log10 probability of each text."""
        token, edges = tokens(column)
        before = contexts(token, edges)
        known, own = np.unique(np.concatenate([token, before]), return_inverse=True)
        info = np.zeros(len(known), _WORD)
        for rows, file, at in self._find("words", known, "word", 0):
            info[rows] = file[at]
        info = {name: info[name].astype(float) for name in _STATS}
        word, context = own[:len(token)], own[len(token):]

        key = bigram(before, token)
        order = np.argsort(key)
        times = np.zeros(len(key))
        for rows, file, at in self._find("bigrams", key[order], None, 16):
            times[order[rows]] = file[at] & np.uint64(0xFFFF)
        order = order[times[order] == _OFTEN]
        for rows, file, at in self._find("often", key[order], "pair", 0):
            times[order[rows]] = file["count"][at]

        held = info["contexts"]
        low = (held - self.low_discount[np.minimum(held, 3).astype(int)]) / max(1, self.continuations) + self.uniform
        follows = np.maximum(info["follows"], 1)
        left = np.where(info["follows"] > 0, (self.discount[1] * info["once"] + self.discount[2] * info["twice"]
                                              + self.discount[3] * info["more"]) / follows, 1.0)
        p = (times - self.discount[np.minimum(times, 3).astype(int)]) / follows[context] + left[context] * low[word]
        count = info["count"][word]
        base = np.log10((count + 1) / (self.tokens + self.types + 1))
        return np.stack([np.diff(edges), *[np.add.reduceat(v, edges[:-1]) for v in (count > 0, base, np.log10(p))]], 1)


def perplexity(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Score the whole texts of ``docs`` by a model counted over all texts of ``corpus``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``. Scores
    are log10 probabilities of the text with its end; the base score is that of single
    tokens with one added to each count. Words unknown to the corpus share the probability
    of one further word. Null counts as an empty text, which has its end as only token.
    Repeated rows count and are scored each. An empty corpus makes all words unknown; an
    empty ``docs`` gives an empty table. Other columns are ignored.
    """
    folder = local_path(new_work_dir(docs.sparkSession, "language-model"))
    if "://" in folder:
        raise ValueError(f"workers can't map files of {folder}; spark.checkpoint.dir must be a mounted folder")
    os.makedirs(folder, exist_ok=True)
    shards = count_model(corpus, folder)
    names = ("n_tokens", "n_known", "base_score", "score", "train_tokens")
    opened = []  # by the first batch of a task

    def each(texts: pa.Array) -> pa.Array:
        if not opened:
            opened.append(LanguageModel(folder, shards))
        parts = [opened[0].score(part) for part in arrays.slices(texts)]
        values = list(np.concatenate(parts).T if parts else np.zeros((4, 0)))
        values.append(np.full(len(texts), opened[0].tokens))
        return pa.StructArray.from_arrays(
            [pa.array(v.astype(float if "score" in n else np.int64)) for n, v in zip(names, values)], list(names))

    kind = "struct<n_tokens: long, n_known: long, base_score: double, score: double, train_tokens: long>"
    scored = docs.select("doc_id", F.arrow_udf(each, kind).asNondeterministic()("text").alias("s"))
    return scored.select("doc_id", "s.n_tokens", "s.n_known", "s.train_tokens", "s.base_score", "s.score",
                         F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity"))


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(remainder(doc_id, 7) == 2, F.lit(False))


def perplexity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of all but a held-out seventh."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return perplexity(docs, docs.where(~held_out())).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                                            "train_tokens", "base_score", "score", "perplexity")
