"""Extract the main text of web pages by deducing the templates of their host.

The pages of a host come from templates with slots, one for each layout. A page is a series of
tokens: the places where blocks of text stand, and the blocks themselves. Tokens that occur
equally often on every page of the host have one occurrence vector and form an equivalence class.
A class is valid if its tokens come in one order on all its pages, and if it has some of the
markup: then it was written once, in a template, while texts that merely repeat bring no places
of their own. Valid classes nest: the one that all pages share is the outermost, those of single
layouts lie in its slots, and those that repeat within a page, such as comments with their
"Reply", are records. What stands in the other slots is the page's own text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.html_blocks import blocks
from eventlake.operators.relational import lookup
from eventlake.session import read_table, work_root

_BLOCK = pa.struct([("place", pa.string()), ("content", pa.bool_()), ("text", pa.string())])


def _parsed() -> Column:
    def each(pages: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("place", "content", "text"), b)) for b in blocks(p.as_py())] for p in pages],
                        pa.list_(_BLOCK))

    return F.arrow_udf(each, "array<struct<place: string, content: boolean, text: string>>").asNondeterministic()("html")


def templates(tokens: DataFrame, pages: int = 3) -> DataFrame:
    """What the valid classes of the hosts cover on each page: ``page, template, records``.

    ``tokens`` has ``host, page, token, kind`` (``page``, ``place`` or ``text``) and ``at``, the number of
    the block. ``template`` lists the texts of a page that belong to classes on ``pages`` pages or
    more, ``records`` the first and last block of repeated classes with a text in them. The occurrence
    vector is summed up as one number, to which every page adds its hash times its count, so a host
    with any number of pages is counted in parallel.
    """
    # A repeated row has the same blocks at the same places.
    counts = (tokens.groupBy("host", "page", "token", "kind")
                    .agg(F.size(F.collect_set("at")).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    # A place counts once for each of its blocks, and once for being there at all.
    ways = F.when(F.col("kind") == "place", F.array(F.struct(F.lit("place").alias("kind"), "n"), F.struct(F.lit("there").alias("kind"), F.lit(1).alias("n"))))
    counts = (counts.withColumn("way", F.explode(F.coalesce(ways, F.array(F.struct("kind", "n")))))
                    .select("host", "page", "token", "way.*", "first", "last")
                    .withColumn("key", F.xxhash64("host", "token", "kind")).checkpoint())
    # Decimals hold sums of hashes that would overflow a long.
    weight = F.col("page").cast("decimal(20,0)") * F.col("n")
    vectors = counts.groupBy("key").agg(F.sum(weight).alias("vector"), F.count("*").alias("pages")).where(F.col("pages") >= pages)
    placed = lookup(counts, vectors.drop("pages"), "key")
    order = F.transform(F.sort_array(F.collect_list(F.struct("first", "kind", "token"))), lambda t: t["token"])
    on_page = (placed.groupBy("page", F.xxhash64("host", "vector").alias("class"))
                     .agg(F.xxhash64(order).alias("order"), F.min("first").alias("first"), F.max("last").alias("last"),
                          F.max("n").alias("n"), F.collect_list(F.when(F.col("kind") == "text", F.col("token"))).alias("texts"),
                          F.max(F.col("kind") == "page").alias("root"), F.max(F.col("kind").isin("place", "there")).alias("markup")).checkpoint())
    valid = (on_page.groupBy("class").agg(F.min("order").alias("a"), F.max("order").alias("b"), F.first("root").alias("root"),
                                          F.first("markup").alias("markup"), F.max("n").alias("most"))
                    .where("a = b AND (root OR markup)").select("class", (~F.col("root") & (F.col("most") > 1)).alias("repeats")))
    record = F.when(F.col("repeats") & (F.size("texts") > 0), F.struct("first", "last"))
    return (lookup(on_page, valid, "class").groupBy("page")
            .agg(F.flatten(F.collect_list("texts")).alias("template"), F.collect_list(record).alias("records")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the text blocks in the slots of each page's template.

    White space inside a block becomes one space, and blocks are joined by line feeds in page
    order. Text inside an article or main element is the page's own even if other pages have
    the same. A page of a host with one or two pages is read by its elements alone, and so is one
    that is the same as all others, of which nothing would be left. A null or empty page gives an
    empty text; a null or odd ``url`` counts as a host of its own name; repeated rows are extracted
    alike. Other columns are ignored; an empty table gives an empty table.
    """
    work_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    # Pages are parsed again for the result: to keep their blocks would take more disk than the pages do.
    parsed = pages.select("page_id", "url", host.alias("host"), F.xxhash64("page_id", "url").alias("page"), _parsed().alias("blocks"))

    def token(kind: str, *parts: Column):
        return F.struct(F.xxhash64(*parts).alias("token"), F.lit(kind).alias("kind"))

    whole = F.array(F.struct(F.lit(-1).alias("at"), F.array(token("page", F.lit(0))).alias("tokens")))
    around = F.transform("blocks", lambda b, i: F.when(~b["content"], F.struct(
        i.alias("at"), F.array(token("place", b["place"]), token("text", b["place"], b["text"])).alias("tokens"))))
    tokens = (parsed.select("host", "page", F.explode(F.concat(whole, F.array_compact(around))).alias("block"))
                    .select("host", "page", "block.at", F.explode("block.tokens").alias("token")).select("host", "page", "at", "token.*"))

    def own(b: Column, i: Column) -> Column:
        return b["content"] | (~F.array_contains("template", F.xxhash64(b["place"], b["text"]))
                               & ~F.exists("records", lambda r: i.between(r["first"], r["last"])))

    left = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(F.filter("blocks", own))
    left = F.when(F.size(left) > 0, left).otherwise(F.col("blocks"))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n")
    return (parsed.join(templates(tokens), "page", "left").select("page_id", "url", text.alias("text"))
                  .select("*", F.length("text").cast("long").alias("n_chars")))


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, tables_dir, "pages"))
