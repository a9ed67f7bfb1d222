"""Token statistics over text lines and the dictionary table.

Tokens are the comma-separated pieces of each line, verbatim (see
:func:`eventlake.functions.text.split_tokens`). A token is *known* when some
dictionary row with a non-NULL id has exactly that word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import normal_form, split_tokens
from eventlake.functions.time import utc_date, utc_hour
from eventlake.operators.fuzzy import nearest_words
from eventlake.operators.relational import top_k
from eventlake.operators.sketches import misra_gries
from eventlake.session import read_table

APPROX_RSD = 0.02


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dictionary_words")


def line_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence, as ``words``."""
    return lines.select(*keep, F.explode(split_tokens("text")).alias("words"))


def known_words(dictionary: DataFrame) -> DataFrame:
    """Distinct words of dictionary rows with a non-NULL id."""
    return dictionary.where(F.col("id").isNotNull() & F.col("words").isNotNull()).select("words").distinct()


def with_known_flag(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds boolean ``known``; the dictionary side is de-duplicated so no token row is repeated."""
    k = known_words(dictionary).withColumn("known", F.lit(True))
    return tokens.join(k, "words", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def word_counts(lines: DataFrame) -> DataFrame:
    return line_tokens(lines).groupBy("words").agg(F.count(F.lit(1)).alias("count"))


def unknown_word_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Occurrences of each token that no dictionary row with an id knows.

    Counting first and then anti-joining means the join sees one row per token.
    """
    return word_counts(lines).join(known_words(dictionary), "words", "left_anti").select("words", "count")


def unknown_word_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_word_counts(_lines(spark, tables_dir), _dictionary(spark, tables_dir))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code-point order."""
    return top_k(word_counts(lines), [F.desc("count"), F.asc("words")], k).select("rank", "words", "count")


def top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir))


def word_counts_per_file(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lines, tokens, distinct tokens and unknown token occurrences per arrived file."""
    toks = with_known_flag(line_tokens(lines, "file_name", "line_no", "arrived_at"), dictionary)
    return toks.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("words").alias("distinct_tokens"),
        F.count(F.when(~F.col("known"), 1)).alias("unknown_tokens"),
    )


def word_counts_per_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts_per_file(_lines(spark, tables_dir), _dictionary(spark, tables_dir))


def word_counts_hourly(lines: DataFrame) -> DataFrame:
    """Token occurrences per UTC hour of file arrival."""
    toks = line_tokens(lines, utc_hour("arrived_at").alias("window_start"))
    return toks.groupBy("window_start", "words").agg(F.count(F.lit(1)).alias("count"))


def word_counts_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts_hourly(_lines(spark, tables_dir))


def dictionary_coverage(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Share of token occurrences per UTC arrival day that the dictionary knows."""
    toks = with_known_flag(line_tokens(lines, utc_date("arrived_at").alias("day")), dictionary)
    agg = toks.groupBy("day").agg(F.count(F.lit(1)).alias("tokens"),
                                  F.count(F.when(F.col("known"), 1)).alias("known"))
    return agg.select("day", "tokens", "known",
                      F.when(F.col("tokens") > 0, F.col("known") / F.col("tokens")).alias("coverage"))


def dictionary_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_coverage(_lines(spark, tables_dir), _dictionary(spark, tables_dir))


def approx_distinct_words(lines: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per UTC arrival day."""
    toks = line_tokens(lines, utc_date("arrived_at").alias("day"))
    return toks.groupBy("day").agg(F.approx_count_distinct("words", rsd).alias("approx_distinct"))


def approx_distinct_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, tables_dir))


def dictionary_quality(dictionary: DataFrame) -> DataFrame:
    """One row per (dictionary row, broken rule): null_id, empty, padded, repeated, variant."""
    d = dictionary.select("id", "words")
    same = (d.where(F.col("words").isNotNull()).groupBy("words").agg(F.count(F.lit(1)).alias("copies")))
    spellings = (d.where(F.col("words").isNotNull()).select("words").distinct()
                  .withColumn("normal", normal_form("words")))
    variants = (spellings.groupBy("normal").agg(F.count(F.lit(1)).alias("spellings"))
                         .where(F.col("spellings") >= 2).select("normal"))
    variant_words = spellings.join(variants, "normal", "left_semi").select("words").withColumn("has_variant", F.lit(True))
    rows = (d.join(same, "words", "left").join(variant_words, "words", "left"))
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("words").isNull() | (F.col("words") == ""), F.lit("empty")),
        F.when(F.col("words").rlike(r"(?U)^\s|\s$"), F.lit("padded")),
        F.when(F.col("copies") >= 2, F.lit("repeated")),
        F.when(F.col("has_variant"), F.lit("variant")),
    )
    return (rows.select("id", "words", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))


def dictionary_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_quality(_dictionary(spark, tables_dir))


def unknown_word_suggestions(lines: DataFrame, dictionary: DataFrame, max_distance: int = 2) -> DataFrame:
    """Closest known word (Levenshtein, ties by word) for each distinct non-empty unknown token."""
    unknown = unknown_word_counts(lines, dictionary).where(F.col("words") != "").select("words")
    cands = known_words(dictionary).where(F.col("words") != "")
    return nearest_words(unknown, "words", cands, "words", max_distance).select("words", "suggestion", "distance")


def unknown_word_suggestions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_word_suggestions(_lines(spark, tables_dir), _dictionary(spark, tables_dir))


def heavy_hitter_words(lines: DataFrame, share: float = 0.001, counters: int = 5000) -> DataFrame:
    """Tokens with at least ``share`` of all occurrences, from Misra-Gries summaries.

    With ``counters`` per partition the under-count is at most N / (counters + 1), so
    reporting estimates at or above ``share * N - N / (counters + 1)`` finds every
    token at ``share`` and never one below ``share - 2 / (counters + 1)``.
    """
    toks = line_tokens(lines)
    total = toks.agg(F.count(F.lit(1))).first()[0]
    slack = 1.0 / (counters + 1)
    return (misra_gries(toks, "words", counters)
            .where(F.col("approx_count") >= F.lit(total * (share - slack)))
            .select(F.col("item").alias("words"), "approx_count"))


def heavy_hitter_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_words(_lines(spark, tables_dir))


def text_file_dedup(lines: DataFrame) -> DataFrame:
    """Files whose lines equal, line by line, those of an earlier-arrived file.

    Files are grouped by an order-independent fingerprint of their (line_no, text)
    pairs (line count plus two independent hash sums); each file is paired with the
    earliest file of its group, and the pair is confirmed by comparing every line, so
    a hash collision can never report a false duplicate.
    """
    h64 = F.xxhash64("line_no", "text").cast("decimal(38,0)")
    h32 = F.hash("line_no", "text").cast("long")
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(h64).alias("h64"), F.sum(h32).alias("h32"))
    order = F.struct("arrived_at", "file_name")
    firsts = files.groupBy("lines", "h64", "h32").agg(
        F.min_by("file_name", order).alias("duplicate_of"),
        F.min(order).alias("first_order"))
    cand = (files.join(firsts, ["lines", "h64", "h32"])
                 .where(F.struct("arrived_at", "file_name") > F.col("first_order"))
                 .select("file_name", "duplicate_of", "lines"))
    a = lines.select("file_name", "line_no", F.col("text").alias("t1"))
    b = lines.select(F.col("file_name").alias("duplicate_of"), "line_no", F.col("text").alias("t2"))
    matched = (cand.join(a, "file_name").join(b, ["duplicate_of", "line_no"])
                   .groupBy("file_name", "duplicate_of", "lines")
                   .agg(F.count(F.when(F.col("t1") == F.col("t2"), 1)).alias("equal_lines")))
    return matched.where(F.col("equal_lines") == F.col("lines")).select("file_name", "duplicate_of", "lines")


def text_file_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_file_dedup(_lines(spark, tables_dir))


# Reference SQL (DuckDB). DuckDB's string_split keeps empty pieces, like split_tokens.

_TOKENS_CTE = """
tokens AS (SELECT file_name, line_no, arrived_at, unnest(string_split(text, ',')) AS words FROM text_lines),
known AS (SELECT DISTINCT words FROM dictionary_words WHERE id IS NOT NULL AND words IS NOT NULL)
"""

STREAM_WORD_COUNT_SQL = "WITH " + _TOKENS_CTE + "SELECT words, count(*) AS count FROM tokens GROUP BY words"

STREAM_UNKNOWN_WORDS_SQL = "WITH " + _TOKENS_CTE + """
, seen AS (SELECT DISTINCT words FROM tokens)
SELECT s.words FROM seen s LEFT JOIN dictionary_words d ON d.words = s.words WHERE d.id IS NULL
"""

UNKNOWN_WORD_COUNTS_SQL = "WITH " + _TOKENS_CTE + """
SELECT words, count(*) AS count FROM tokens t
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.words = t.words) GROUP BY words
"""

TOP_WORDS_SQL = "WITH " + _TOKENS_CTE + """
, c AS (SELECT words, count(*) AS count FROM tokens GROUP BY words)
SELECT CAST(row_number() OVER (ORDER BY count DESC, words ASC) AS INTEGER) AS rank, words, count
FROM c ORDER BY count DESC, words ASC LIMIT 100
"""

WORD_COUNTS_PER_FILE_SQL = "WITH " + _TOKENS_CTE + """
SELECT t.file_name, min(t.arrived_at) AS arrived_at, count(DISTINCT t.line_no) AS lines, count(*) AS tokens,
       count(DISTINCT t.words) AS distinct_tokens, count(*) FILTER (WHERE k.words IS NULL) AS unknown_tokens
FROM tokens t LEFT JOIN known k ON k.words = t.words GROUP BY t.file_name
"""

WORD_COUNTS_HOURLY_SQL = "WITH " + _TOKENS_CTE + """
SELECT make_timestamp((epoch_us(arrived_at) // 3600000000) * 3600000000) AS window_start, words, count(*) AS count
FROM tokens GROUP BY 1, 2
"""

DICTIONARY_COVERAGE_SQL = "WITH " + _TOKENS_CTE + """
SELECT CAST(make_timestamp(epoch_us(t.arrived_at)) AS DATE) AS day, count(*) AS tokens,
       count(k.words) AS known, CAST(count(k.words) AS DOUBLE) / count(*) AS coverage
FROM tokens t LEFT JOIN known k ON k.words = t.words GROUP BY 1
"""

DICTIONARY_QUALITY_SQL = """
WITH d AS (SELECT id, words FROM dictionary_words),
same AS (SELECT words, count(*) AS copies FROM d WHERE words IS NOT NULL GROUP BY words),
spell AS (SELECT DISTINCT words, lower(regexp_replace(words, '^\\s+|\\s+$', '', 'g')) AS normal
          FROM d WHERE words IS NOT NULL),
var AS (SELECT normal FROM spell GROUP BY normal HAVING count(*) >= 2),
flags AS (
  SELECT d.id, d.words,
         [CASE WHEN d.id IS NULL THEN 'null_id' END,
          CASE WHEN d.words IS NULL OR d.words = '' THEN 'empty' END,
          CASE WHEN regexp_matches(d.words, '^\\s|\\s$') THEN 'padded' END,
          CASE WHEN s.copies >= 2 THEN 'repeated' END,
          CASE WHEN sp.normal IN (SELECT normal FROM var) THEN 'variant' END] AS reasons
  FROM d LEFT JOIN same s ON s.words = d.words LEFT JOIN spell sp ON sp.words = d.words)
SELECT id, words, reason FROM (SELECT id, words, unnest(reasons) AS reason FROM flags) WHERE reason IS NOT NULL
"""

TEXT_FILE_DEDUP_SQL = """
WITH f AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines,
         list(struct_pack(n := line_no, t := text) ORDER BY line_no) AS content
  FROM text_lines GROUP BY file_name),
pairs AS (
  SELECT a.file_name, a.lines,
         arg_min(b.file_name, (b.arrived_at, b.file_name)) AS duplicate_of
  FROM f a JOIN f b ON a.content = b.content AND (b.arrived_at, b.file_name) < (a.arrived_at, a.file_name)
  GROUP BY a.file_name, a.lines)
SELECT file_name, duplicate_of, lines FROM pairs
"""
