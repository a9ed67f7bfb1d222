"""Small-memory frequency summaries.

Misra-Gries summaries (mergeable, per Agarwal et al., "Mergeable Summaries", PODS 2012):
each partition keeps at most ``k`` counters; a counter under-estimates its token's
count by at most ``n_p / (k + 1)`` for a partition of ``n_p`` items. Summing the
partition summaries per token (a map-side-combined aggregate) bounds the total error
by ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.python_tasks import pickle_package_by_value


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep ``k`` counters: subtract the (k+1)-th largest count and drop non-positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def misra_gries(items: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``col``, merged by summing counters.

    Returns ``(item, approx_count)`` with at most ``k`` rows per input partition before
    the merge; ``approx_count`` never exceeds the exact count and falls short of it by
    at most ``N / (k + 1)``.
    """
    pickle_package_by_value()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts(dropna=False)
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": summary.index.astype(object), "approx_count": summary.values.astype("int64")})

    schema = f"item {items.schema[col].dataType.simpleString()}, approx_count BIGINT"
    return (items.select(col).mapInPandas(summarise, schema)
                 .groupBy("item").agg(F.sum("approx_count").alias("approx_count")))
