"""Measurements, rules, leaks, source mixing and page extraction on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm import curriculum, decontamination, html_extraction, near_duplicates, passage_dedup, rule_ledger
from tests.llm.corpora import documents, odd_texts, prose
import random

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measurements_and_policies(spark):
    texts = [*odd_texts(), "a line\na line\n\n  \na line", "|x| <b> 50% & more #1 $2 *3", "x y z x y z"]
    docs = documents(spark, texts)
    rows = rule_ledger.ledger(docs)
    got = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
                  for r in rows.collect())
    expected = Counter()
    for r in docs.collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        threes = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected[r["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(hit)] += 1
    assert got == expected
    failed = [r["failed"] for r in rows.collect()]
    effect = {r["rule"]: (r["broken"], r["alone"]) for r in rule_ledger.ablation(rows).collect()}
    for n, rule in enumerate(rule_ledger.RULES):
        assert effect[rule] == (sum(f >> n & 1 for f in failed), sum(f == 1 << n for f in failed))


def test_leaks_with_and_without_edits(spark):
    rng = random.Random(2)
    items = [prose(rng, n, 900) for n in (12, 25, 60)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "short")], "item_id long, text string")
    changed = items[1].replace("w", "v", 3)
    docs = documents(spark, [prose(rng, 300, 900), f"{prose(rng, 50)} {items[0].upper()}", changed, None,
                             f"x  {items[2]}\n{items[0]}", "", " ".join(items[2].split()[20:55])])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(1, 0), (2, 1), (4, 2), (4, 0), (6, 2)}
    small = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark, block=100).collect()}
    assert small == found
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 3, 5}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def targets(sizes: list[int], weights, most: float) -> list[float]:
    """Fill up source by source until no share is above its limit."""
    own = [weights[i % len(weights)] for i in range(len(sizes))]
    capped: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        total = sum(w for i, w in enumerate(own) if i not in capped)
        out = [most * s if i in capped else left * own[i] / total for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in capped and out[i] > most * s}
        if not over:
            return out
        capped |= over


def test_mix_meets_the_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", None]
    rows = [(i, prose(rng, rng.randrange(0, 60)), names[min(i % 9, 4)]) for i in range(400)]
    rows += [(400, "tiny source", "Z"), (401, None, "a"), (0, rows[0][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    out = curriculum.mix_sources(docs, buckets=8)
    got = out.collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = dict(zip(order, targets([sizes[s] for s in order], (5, 2, 1), 3)))
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] <= 3 * r["size"] and (r["taken"] > 0) == (r["position"] is not None)
        assert all(0 <= p <= 1 for p in r["positions"]) and r["positions"] == sorted(r["positions"])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    positions = [r["position"] for r in got if r["position"] is not None]
    assert positions == sorted(positions)
    assert curriculum.mix_sources(docs.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Site</header>"
            "<nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept</div><div class=box>Same on all pages</div>"
            "<{tag}><h1>Title {n}</h1><p>One &amp; <b>two</b>\n three<p>four<br>five<form>Send</form></{tag}>"
            "<div id=comments><p>First!</p></div><footer>&copy;</footer>")
    rows = [(n, f"http://h.example/{n}", page.format(tag="div", n=n)) for n in range(8)]
    rows += [(8, "http://one.example/", page.format(tag="article", n=8)), (9, None, None), (10, "x", ""), (11, "y", "<p>cut o")]
    out = {r["page_id"]: r for r in html_extraction.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[8]["text"] == "Same on all pages\nTitle 8\nOne & two three\nfour five"
    assert out[3]["text"] == "Title 3"  # the rest is alike on every page of this host
    assert [out[n]["text"] for n in (9, 10, 11)] == ["", "", "cut o"] and out[11]["n_chars"] == 5


def test_short_items_and_short_excerpts_are_found(spark):
    rng = random.Random(21)
    item = " ".join(prose(rng, 80).split())
    short = "What is the capital of Mauritius?"
    around = [prose(rng, 30) for _ in range(2)]
    excerpts = [f"{around[0]} {item[at:at + 100]} {around[1]}" for at in range(0, len(item) - 100, 3)]
    texts = [*excerpts, f"Quiz. what is the\ncapital of MAURITIUS? {around[0]}", "What is the capital of Mauritania?",
             f"Somewhat is the capital of Mauritius? {around[1]}"]
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, "Paris"), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, 1) for i in range(len(excerpts))} | {(len(excerpts), 2)}


def test_columns_of_the_caller_come_back(spark):
    """Names that the operators might take for their own."""
    names = ["_source", "_order", "_held_items", "held", "_id", "_version", "_n", "_text_group", "_shard", "_quality"]
    texts = [prose(random.Random(i), 60) for i in range(6)]
    rows = [(i, t, "s", *[f"{name}{i}" for name in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([(1, prose(random.Random(99), 40))], "item_id long, text string")
    for out in (curriculum.mix_sources(docs), decontamination.without_leaks(docs, benchmark),
                near_duplicates.without_near_duplicates(docs), passage_dedup.remove_repeated_passages(docs)):
        assert sorted(tuple(r) for r in out.select(*docs.columns).collect()) == rows
