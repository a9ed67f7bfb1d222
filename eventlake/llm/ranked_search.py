"""Rank all documents for each of many search texts, exactly, with a dual-tree search.

A document's score for an item sums, over the item's terms, the term's weight (the rarer, the
higher) times what its share of the document is worth. So both are vectors over the terms,
and the score is their product. Items and documents are each put into a small hierarchy whose
nodes hold the greatest value of every coordinate below them. The product of two nodes bounds
all scores between them: where it is under the weakest score that the items still need for
their lists, the whole batch is left out, and the result stays exact.

The items are read in passes of bounded size, and every task ranks its own documents; Spark
merges the lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.operators.relational import top_k_per_group
from eventlake.session import read_table

#: Text of the items that one pass over the documents searches for.
PASS_BYTES = 16 << 20
#: Items and terms below one upper node of the items' tree, and items below a lower one.
NODE_ITEMS, NODE_TERMS, LEAF_ITEMS = 256, 4096, 8
#: Documents below an upper and a lower node of the documents' tree.
NODE_DOCS, LEAF_DOCS = 1024, 16
#: ASCII characters that are neither letters nor digits part terms.
_GAPS = bytes(c for c in range(128) if not chr(c).isalnum())
_NO_ID = (1 << 63) - 1


def terms(column) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of each text, and the offsets of the texts."""
    data, offsets = arrays.text_bytes(column)
    data = arrays.lower(data)
    starts, ends, first = arrays.word_spans(data, offsets, _GAPS)
    return arrays.word_hashes(data, starts, ends), first


def _occurrences(column, vocabulary: np.ndarray):
    """Terms of each text, then text, term's place in ``vocabulary`` and number of times for those it holds."""
    hashes, first = terms(column)
    length = np.diff(first)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    pairs, times = np.unique(np.repeat(np.arange(len(length)), length)[known] * len(vocabulary) + place[known],
                             return_counts=True)
    return length, pairs // len(vocabulary), pairs % len(vocabulary), times


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents that hold each term of ``vocabulary``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in arrays.slices(batch.column(0)):
                length, _, term, _ = _occurrences(part, vocabulary)
                total += np.bincount(term, minlength=len(total))
                total[-2:] += (length > 0).sum(), length.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    rows = docs.select("text").mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    total = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in rows:
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


class Node(NamedTuple):
    """Some items: their places, their terms, and the weight of each (item, term) that is not 0."""
    items: np.ndarray
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def matrix(self, kind) -> np.ndarray:
        out = np.zeros((len(self.terms), len(self.items)), kind)
        out[self.term, self.item] = self.weight
        return out

    def greatest(self) -> np.ndarray:
        out = np.zeros(len(self.terms), np.int64)
        np.maximum.at(out, self.term, self.weight)
        return out


def _item_nodes(item: np.ndarray, term: np.ndarray, weight: np.ndarray, held: np.ndarray) -> list[Node]:
    """The upper nodes of the items' tree. Items whose most common term is the same come together."""
    order = np.lexsort((-held[term], item))
    first = order[np.concatenate([[True], item[order][1:] != item[order][:-1]])] if len(order) else order
    nodes, own, seen = [], [], set()

    def close() -> None:
        if own:
            items = np.array(own)
            inside = np.isin(item, items)
            place = np.empty(items.max() + 1, np.int64)
            place[items] = np.arange(len(items))
            found, local = np.unique(term[inside], return_inverse=True)
            nodes.append(Node(items, found, place[item[inside]], local, weight[inside]))

    edges = np.searchsorted(item, np.arange(item.max() + 2)) if len(item) else np.zeros(1, np.int64)
    for i in item[first[np.argsort(term[first], kind="stable")]].tolist():
        mine = set(term[edges[i]:edges[i + 1]].tolist())
        if own and (len(own) == NODE_ITEMS or len(seen | mine) > NODE_TERMS):
            close()
            own, seen = [], set()
        own.append(i)
        seen |= mine
    close()
    return nodes


class Lists:
    """The best documents of each item so far, best first; ``weakest`` is the last score of a full list."""

    def __init__(self, items: int, size: int):
        self.score, self.doc = np.zeros((items, size), np.int64), np.full((items, size), _NO_ID)

    def weakest(self, items: np.ndarray) -> np.ndarray:
        return self.score[items, -1]

    def add(self, item: int, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score[item], score), np.append(self.doc[item], doc)
        best = np.lexsort((doc, -score))[:self.score.shape[1]]
        self.score[item], self.doc[item] = score[best], doc[best]


def _search(lists: Lists, nodes: list[Node], ids: np.ndarray, doc: np.ndarray, term: np.ndarray,
            value: np.ndarray, n_terms: int, kind) -> None:
    """Add documents to the lists: ``value`` is what each (document, term) is worth; documents ascend."""
    greatest = np.zeros(n_terms, np.int64)
    np.maximum.at(greatest, term, value)
    leaf_docs = np.arange(0, len(ids), LEAF_DOCS)
    for node in nodes:
        bound = (node.greatest() * greatest[node.terms]).astype(float).sum()
        if bound == 0 or bound < lists.weakest(node.items).min():
            continue
        place = np.minimum(np.searchsorted(node.terms, term), len(node.terms) - 1)
        inside = node.terms[place] == term
        docs = np.zeros((len(ids), len(node.terms)), kind)
        docs[doc[inside], place[inside]] = value[inside]
        items = node.matrix(kind)
        leaf_items = np.arange(0, len(node.items), LEAF_ITEMS)
        bounds = np.maximum.reduceat(docs, leaf_docs) @ np.maximum.reduceat(items, leaf_items, 1)
        open_ = (bounds > 0) & (bounds >= np.minimum.reduceat(lists.weakest(node.items), leaf_items))
        for at, column in zip(leaf_items, open_.T):
            if not column.any():
                continue
            rows = np.flatnonzero(np.repeat(column, LEAF_DOCS)[:len(ids)])
            scores = docs[rows] @ items[:, at:at + LEAF_ITEMS]
            good = (scores > 0) & (scores >= lists.weakest(node.items[at:at + LEAF_ITEMS]))
            for i in np.flatnonzero(good.any(0)):
                lists.add(node.items[at + i], scores[good[:, i], i].astype(np.int64), ids[rows[good[:, i]]])


def _ranking(vocabulary: np.ndarray, nodes: list[Node], held: np.ndarray, documents: int, length: int,
             n_items: int, size: int, kind) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = Lists(n_items, size)
        for batch in batches:
            at = 0
            for part in arrays.slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(part)).fill_null(_NO_ID).to_numpy()
                at += len(part)
                n, doc, term, times = _occurrences(part, vocabulary)
                longer = 25 + (75 * n * documents) // length
                value = (1_000_000_000 * times) // (1000 * times + 8 * longer[doc])
                # Documents come together if the most common term they hold is the same.
                common = np.full(len(n), len(vocabulary))
                order = np.lexsort((held[term], doc))
                common[doc[order]] = term[order]
                order = np.argsort(common, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                by_rank = np.argsort(rank[doc], kind="stable")
                doc, term, value = rank[doc][by_rank], term[by_rank], value[by_rank]
                for low in range(0, len(ids), NODE_DOCS):
                    a, b = np.searchsorted(doc, [low, low + NODE_DOCS])
                    if a < b:
                        _search(lists, nodes, ids[order[low:low + NODE_DOCS]], doc[a:b] - low, term[a:b], value[a:b],
                                len(vocabulary), kind)
        item, place = np.nonzero(lists.score)
        doc = lists.doc[item, place]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == _NO_ID), pa.array(lists.score[item, place])],
                                         ["item", "doc_id", "score"])

    return each


def _best(docs: DataFrame, items: list, size: int) -> DataFrame:
    """The lists of one pass: ``item`` (its place in ``items``), ``rank, doc_id, score``."""
    hashes, first = terms(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long, rank int")
    documents, length, held = _statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    place = np.searchsorted(vocabulary, hashes)
    pairs, times = np.unique(np.repeat(np.arange(len(items)), np.diff(first)) * len(vocabulary) + place, return_counts=True)
    item, term = pairs // len(vocabulary), pairs % len(vocabulary)
    value = times * weight[term]
    used = (value > 0) & (held[term] > 0)
    nodes = _item_nodes(item[used], term[used], value[used], held)
    # A term is worth less than a million, so this bounds all products. Doubles hold such integers exactly.
    limit = 1_000_000 * max((int(node.greatest().sum()) for node in nodes), default=0)
    rank = _ranking(vocabulary, nodes, held, documents, max(length, 1), len(items), size,
                    np.float64 if limit < 1 << 53 else np.int64)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rank, "item long, doc_id long, score long")
    return top_k_per_group(found, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], size)


def best_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` best documents of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. Equal
    scores are ranked by ``doc_id``, null last, and scores of 0 aren't listed. Null and empty
    texts have no term, so such items give no row. Equal items are searched once; items that
    share an id but not the text have a list each. Repeated documents are ranked row by row.
    Other columns are ignored; empty tables give an empty one.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    passes, found = total // PASS_BYTES + 1, []
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).orderBy("item_id", "text").collect()
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_best(docs, rows, size).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def best_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
