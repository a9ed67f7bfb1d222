"""Quality rules whose outcomes are recorded once and judged by versioned policies.

The ledger holds the measurements of every document and one bit per rule it breaks. A
policy is a set of rules, so applying one, comparing two or asking what a rule alone
removes are bit operations on the ledger; the texts are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.measures import MEASURES, with_measures
from eventlake.session import read_table

#: Rule name -> when a document breaks it, over the measurements. A rule keeps its place
#: (its bit) for good; new ones go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_or_short_words": "n_words > 0 AND NOT word_chars BETWEEN 2 * n_words AND 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "10 * n_upper_words > 3 * n_words",
    "shouting": "10 * n_shouts > n_words",
    "doubled_words": "10 * n_doubled_words > 2 * n_words",
    "few_distinct_words": "n_words >= 50 AND n_words < 1000 AND 10 * n_distinct_words < 3 * n_words",
    "digits": "2 * n_digits > word_chars AND n_words > 0",
}

#: Policy version -> the rules it applies. Versions are never changed, only added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "long_or_short_words", "repeated_lines", "capitals",
           "shouting", "doubled_words", "few_distinct_words", "digits"),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of each whole text, and ``failed``: a bit per broken rule.

    Null and empty texts measure 0 throughout and so break ``few_words`` alone. Repeated
    rows are judged one by one; other columns are ignored; an empty table gives an empty one.
    """
    measured = with_measures(docs.select("doc_id", "text")).select("doc_id", "_measures.*")
    bits = [F.when(F.expr(broken), F.lit(1 << n)).otherwise(0).cast("long") for n, broken in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select("*", failed.alias("failed"))


def fails(policy: str, failed: str | Column = "failed") -> Column:
    """Whether a ledger row breaks any rule of a policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(mask(policy))) != 0


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does to a ledger: ``rule, broken, alone``.

    ``broken`` counts the documents that break it, ``alone`` those that the policy would
    keep without it. The ledger is first counted by distinct bit sets, of which there are
    at most two to the number of rules.
    """
    applied = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    sets = rows.groupBy(applied.alias("failed")).agg(F.count("*").alias("documents"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    each = sets.select("failed", "documents", F.explode(rules).alias("r"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        total(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("broken"),
        total(F.col("failed") == F.col("r.bit")).alias("alone"))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, the rules it breaks, and whether the policy keeps it."""
    rows = ledger(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", *MEASURES[:5], fails("base").alias("base_failed"),
                       (~fails("base") & ~fails("v1")).alias("kept"), "failed")
