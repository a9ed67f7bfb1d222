"""Group documents that are near copies of each other, by Order MinHash.

A text's pieces are its runs of five words, each labelled with how often it came before, so
that repeats count. For every sketch the pieces of least hash are picked and kept in text
order: texts get equal sketches if they share pieces in the same order, which edits leave
alone and shuffling does not. Texts with an equal sketch are compared with the first of
them; a banded alignment of their pieces decides.

Texts that differ from it may still be near copies of each other, as those written on one
template are. They form a family around its centre, and each is described by how it differs
from the centre. Near copies must differ from it in the same way, at least as much as they stand
apart from it on average, so only texts that share enough of their rarest differences are
compared. What a template gives to all its texts is no difference, and brings none together.
Linked texts form a class.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.columns import set_apart
from eventlake.operators.graph import connected_components
from eventlake.operators.relational import lookup
from eventlake.session import configured, read_table, work_root

PIECE_WORDS = 5
SKETCHES = 16
#: Pieces per sketch.
PICKED = 2
#: Of its sketches, a text has at least this many in common with any near copy, but for one pair in thousands.
COMMON = 4
#: Every step ends in a checkpoint, so what it shuffled can go at once.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def pieces(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the offsets of the texts; a shorter text is one piece."""
    data, offsets = arrays.text_bytes(column)
    starts, ends, first = arrays.word_spans(data, offsets)
    words = arrays.word_hashes(data, starts, ends)
    length = np.diff(first)
    count = np.where(length > 0, np.maximum(length - PIECE_WORDS + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(count)])
    begin = np.repeat(first[:-1] - edges[:-1], count) + np.arange(edges[-1])
    end = np.minimum(begin + PIECE_WORDS, np.repeat(first[1:], count))
    return arrays.span_hashes(words, begin, end), edges


def sketches(column: pa.Array) -> np.ndarray:
    """``SKETCHES`` hashes for each text that has a word; 0 for the others."""
    grams, edges = pieces(column)
    out = np.zeros((len(edges) - 1, SKETCHES), np.uint64)
    has = np.flatnonzero(np.diff(edges))
    if not len(has):
        return out
    count = np.diff(edges)[has]
    text, first = np.repeat(np.arange(len(has)), count), edges[:-1][has]
    key = grams + arrays.mix(np.arange(1, len(has) + 1, dtype=np.uint64))[text]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    seen = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    label = grams.copy()
    label[order] = arrays.mix(grams[order] + seen.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    odd = arrays.mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(SKETCHES):
        hashed, picked = label * odd[i], []
        for _ in range(PICKED):
            least = np.minimum.reduceat(hashed, first)
            at = np.flatnonzero(hashed == least[text])
            at = at[np.concatenate([[True], text[at][1:] != text[at][:-1]])]
            picked.append(at)
            hashed[at] = np.uint64((1 << 64) - 1)
        total = np.full(len(has), i + 1, np.uint64)
        for at in np.sort(np.stack(picked), axis=0):
            total = arrays.mix(total + grams[at])
        out[has, i] = total
    return out


def aligned_share(one: np.ndarray, two: np.ndarray, least: float) -> float:
    """Distinct pieces that two texts share in the same order, out of all their distinct pieces.

    Returns 0 as soon as the share can't reach ``least``.
    """
    a, at_a = np.unique(one, return_index=True)
    b, at_b = np.unique(two, return_index=True)
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    same = b[place] == a
    total = len(a) + len(b) - int(same.sum())
    if same.sum() < least * total:
        return 0.0
    x, y = at_a[same], at_b[place[same]]
    order = np.argsort(x)
    x, y = x[order], y[order]
    # Pieces of one text only are all that can shift the others, so they bound the band.
    band = np.isin(one, b, invert=True).sum() + np.isin(two, a, invert=True).sum() + len(one) - len(a) + len(two) - len(b)
    y = y[np.abs(x - y) <= band]
    if (np.diff(y) > 0).all():
        return len(y) / total
    ends: list[int] = []
    for v in y.tolist():
        at = bisect_right(ends, v)
        ends[at:at + 1] = [v]
    return len(ends) / total


def _sketched(text: str = "text") -> Column:
    def each(texts: pa.Array) -> pa.Array:
        parts = [sketches(part) for part in arrays.slices(texts)]
        flat = np.concatenate(parts).view(np.int64) if parts else np.zeros((0, SKETCHES), np.int64)
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, SKETCHES, dtype=np.int32), pa.array(flat.ravel()))

    return F.arrow_udf(each, "array<long>").asNondeterministic()(text)


def _alike(one: str, two: str, least: float) -> Column:
    def each(ones: pa.Array, twos: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in arrays.slices(ones):
            (a, x), (b, y) = pieces(part), pieces(twos.slice(at, len(part)))
            out += [aligned_share(a[x[i]:x[i + 1]], b[y[i]:y[i + 1]], least) >= least for i in range(len(part))]
            at += len(part)
        return pa.array(out, pa.bool_())

    return F.arrow_udf(each, "boolean").asNondeterministic()(one, two)


def _version(text: str = "text") -> Column:
    """128 bits that stand for a text; exact copies share them."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def difference(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Pieces that only one of two texts has, and twice those that both have but not in the same order."""
    a, at_a = np.unique(one, return_index=True)
    b, at_b = np.unique(two, return_index=True)
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a[i])
    common, place = common[order], at_b[j][order]
    moved = common[:0]
    if not (np.diff(place) > 0).all():
        ends, last, before = [], [], np.full(len(place), -1)
        for n, v in enumerate(place.tolist()):
            at = bisect_right(ends, v)
            before[n] = last[at - 1] if at else -1
            ends[at:at + 1], last[at:at + 1] = [v], [n]
        kept, n = np.zeros(len(place), bool), last[-1]
        while n >= 0:
            kept[n], n = True, before[n]
        moved = common[~kept]
    return np.concatenate([np.setxor1d(a, b, assume_unique=True), moved, arrays.mix(moved)])


def _compared(one: str, two: str) -> Column:
    """Distinct pieces of either text, and their difference."""
    def each(ones: pa.Array, twos: pa.Array) -> pa.Array:
        sizes, changed, at = [], [], 0
        for part in arrays.slices(ones):
            (a, x), (b, y) = pieces(part), pieces(twos.slice(at, len(part)))
            for i in range(len(part)):
                own, other = a[x[i]:x[i + 1]], b[y[i]:y[i + 1]]
                sizes.append((len(np.unique(own)), len(np.unique(other))))
                changed.append(difference(own, other).view(np.int64))
            at += len(part)
        sizes = np.array(sizes, np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(changed, pa.list_(pa.int64()))],
                                          ["size", "centre_size", "changed"])

    return F.arrow_udf(each, "struct<size: long, centre_size: long, changed: array<long>>").asNondeterministic()(one, two)


def _keys(texts: DataFrame) -> DataFrame:
    """A row for each text and sketch."""
    keys = [F.xxhash64(F.lit(i), F.get("sketch", F.lit(i))) for i in range(SKETCHES)]
    return texts.select("version", F.explode(F.array(*keys)).alias("key"))


def _with_company(texts: DataFrame) -> DataFrame:
    """Texts that have a sketch in common with others: how many others over all sketches, and how
    many of its sketches are those of three texts or more, of which some aren't compared with each other."""
    keys = _keys(texts)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return texts.join(keys.join(shared, "key").groupBy("version").agg(
        F.sum("n").alias("company"), F.count_if(F.col("n") > 2).alias("crowded")), "version")


def _with_leaders(texts: DataFrame) -> DataFrame:
    """Each text (``one``) with the first one that has the same sketch (``two``).

    Texts with most company come first: of a text and its edits that is the text, which is
    closer to each edit than they are to each other.
    """
    rank = F.struct(-F.col("company"), F.col("version").alias("other"))
    keys = _keys(texts)
    first = (keys.join(texts.select("version", "company"), "version")
                 .groupBy("key").agg(F.min(rank).alias("first")).select("key", "first.other"))
    return (keys.join(first, "key").where(F.col("version") != F.col("other"))
                .select(F.col("version").alias("one"), F.col("other").alias("two")).distinct())


def _families(pairs: DataFrame, label: DataFrame, company: DataFrame) -> DataFrame:
    """Texts that were compared with each other, over others too, but aren't all linked: ``version, label, centre``.

    The centre of a family is the text with most company.
    """
    # A passage that many texts share gives them a sketch or two in common, not more.
    crowded = company.where(F.col("crowded") >= COMMON).select(F.col("version").alias("one"))
    family = connected_components(pairs.join(crowded, "one", "left_semi"), "one", "two").withColumnRenamed("node", "version")
    member = (family.join(label, "version", "left").join(company.select("version", "company"), "version")
                    .select("version", F.col("component").alias("family"), F.coalesce("label", "version").alias("label"), "company")
                    .checkpoint())
    centre = (member.groupBy("family").agg(F.min(F.struct(-F.col("company"), "version")).alias("first"),
                                           F.min("label").alias("a"), F.max("label").alias("b"))
                    .where("a != b").select("family", F.col("first.version").alias("centre")))
    return member.join(centre, "family").select("version", "label", "centre")


def _alike_differences(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of a family, not linked yet, that can be similar enough.

    ``members`` has ``version, label, centre, size, centre_size, changed``. A text's excess is the
    number of its differences less the share of its size that near copies may differ in. Two texts are
    only similar enough if they have as many differences in common as their excesses are on average.
    One of them must be too far from the centre to be its near copy, so that number is above 0, and with
    the differences of every text in one order, rarest first, the first common one comes early.
    """
    slack = (1 - similarity) / (1 + similarity)
    count = F.size("changed")
    members = members.select("*", (count - slack * F.col("size")).alias("excess"),
                             (count > slack * (F.col("size") + F.col("centre_size"))).alias("far")).checkpoint()
    near_centre = members.where(~F.col("far")).select(F.col("version").alias("one"), F.col("centre").alias("two")).where("one != two")
    least = members.groupBy("centre").agg(F.min("excess").alias("least"), F.min(F.when(F.col("far"), F.col("excess"))).alias("least_far"))
    known = members.join(least.where("least_far IS NOT NULL"), "centre").checkpoint()
    # In each family a difference has a key of its own.
    each = known.select("version", F.explode("changed").alias("piece"), "centre").select(
        F.xxhash64("centre", "piece").alias("key"), "version")
    common = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (each.join(common, "key").groupBy("version")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common")))
    rows = (known.join(ranked, "version")
                 .select("version", "label", "excess", "far", "least", "least_far", F.size("common").alias("left"),
                         F.posexplode("common").alias("at", "found"))
                 .select("version", "label", "excess", "far", "least", "least_far", F.col("found.key").alias("key"),
                         (F.col("left") - F.col("at")).alias("left")))
    room = F.col("left") + 1e-6
    one = rows.where(F.col("far") & (room >= (F.col("excess") + F.col("least")) / 2)).select("key", "version", "label", "excess", "left")
    two = rows.where(room >= (F.col("excess") + F.col("least_far")) / 2).select(
        "key", F.col("version").alias("other"), F.col("label").alias("other_label"), F.col("excess").alias("other_excess"),
        F.col("left").alias("other_left"))
    enough = F.least("left", "other_left") + 1e-6 >= (F.col("excess") + F.col("other_excess")) / 2
    found = one.join(two, "key").where((F.col("label") != F.col("other_label")) & enough)
    return found.select(F.col("version").alias("one"), F.col("other").alias("two")).union(near_centre).distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, class_id, version, n_texts, chosen``.

    Two texts are linked if at least ``similarity`` of their distinct runs of five words are
    common to both, in the same order; a class holds everything that links connect. Exact
    copies are always in one class. ``class_id`` is the least ``doc_id`` of the class,
    ``n_texts`` its number of different texts, and ``chosen`` marks the row to keep: the one
    with that id (rows repeated in full are all marked). A null ``doc_id`` comes last. Texts
    without a word are linked to none but their exact copies; null counts as empty. Other
    columns are ignored; an empty table gives an empty table.

    Each text is compared with the first of every group of equal sketches, so a group of near
    copies costs as many comparisons as it has members. Where that one proves different, the
    text is compared with every other one that differs from the centre of its family in much the
    same way and is not linked yet.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id"), "text", _version().alias("version"))
    with configured(docs.sparkSession, FREE_SHUFFLES):
        texts, label = _linked_texts(docs, similarity)
    labelled = texts.select("version", "id").join(label, "version", "left").select(
        "version", "id", F.coalesce("component", "version").alias("component"))
    classes = labelled.groupBy("component").agg(F.min(F.struct("id", "version")).alias("kept"), F.count("*").alias("n_texts"))
    known = labelled.join(classes, "component").select("version", "kept", "n_texts")
    chosen = (_place() == F.col("kept.id")) & (F.col("version") == F.col("kept.version"))
    class_id = F.when(F.col("kept.id") < F.lit((1 << 63) - 1), F.col("kept.id"))
    return docs.select("doc_id", "version").join(known, "version").select(
        "doc_id", class_id.alias("class_id"), "version", "n_texts", chosen.alias("chosen"))


def _place() -> Column:
    """The ``doc_id`` to order by; a null one comes last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def _linked_texts(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The different texts with their least ``id``, and the component of each that is linked to others."""
    order = _place()
    texts = (docs.select("version", order.alias("id"), _sketched().alias("sketch"))
                 .groupBy("version").agg(F.min(F.struct("id", "sketch")).alias("first"))
                 .select("version", "first.*").checkpoint())
    company = _with_company(texts.where(F.get("sketch", F.lit(0)) != 0)).checkpoint()
    # Only these texts are ever compared. One of each set of exact copies is kept, before it is shuffled.
    body = (docs.groupBy("version").agg(F.first("text").alias("text"))
                .join(company.select("version"), "version", "left_semi").checkpoint())

    def with_texts(pairs: DataFrame) -> DataFrame:
        one, two = (body.select(F.col("version").alias(side), F.col("text").alias(f"{side}_text")) for side in ("one", "two"))
        # The first text of a large group stands in as many pairs as the group has members.
        return lookup(pairs.join(one, "one"), two, "two", keys=pairs)

    def judged(pairs: DataFrame) -> DataFrame:
        both = with_texts(pairs.checkpoint())
        return both.select("one", "two", _alike("one_text", "two_text", similarity).alias("alike")).distinct().checkpoint()

    first = judged(_with_leaders(company))
    links = first.where("alike").select("one", "two")
    label = connected_components(links, "one", "two").withColumnRenamed("node", "version").withColumnRenamed("component", "label")
    family = _families(first, label, company).checkpoint()
    both = with_texts(family.withColumnRenamed("version", "one").withColumnRenamed("centre", "two"))
    members = (both.select(F.col("one").alias("version"), "label", F.col("two").alias("centre"), _compared("one_text", "two_text").alias("c"))
                   .select("version", "label", "centre", "c.*").dropDuplicates(["version"]))
    rest = judged(_alike_differences(members, similarity).join(first, ["one", "two"], "left_anti"))
    links = links.union(rest.where("alike").select("one", "two"))
    return texts, connected_components(links, "one", "two").withColumnRenamed("node", "version")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class that ``near_duplicates`` finds, all columns unchanged."""
    docs, restored = set_apart(docs, "doc_id", "text")
    found = near_duplicates(docs, similarity).where("chosen")
    id_, version = F.col("doc_id"), _version()
    keep = found.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.count("*").alias("_n"))
    kept = docs.join(keep, id_.eqNullSafe(F.col("_id")) & (version == F.col("_version")))
    # Only rows that stand in the table more than once still need to be told apart.
    single = kept.where("_n = 1").select(*docs.columns)
    repeated = kept.where("_n > 1").dropDuplicates(["_id", "_version"]).select(*docs.columns)
    return restored(single.union(repeated))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("version")
