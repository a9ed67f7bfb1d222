"""Keep a caller's columns apart from those that an operator adds for itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``used`` ones under names that no operator takes, and how to undo it."""
    names = {name: f"column {i}" for i, name in enumerate(docs.columns) if name not in used}
    return docs.withColumnsRenamed(names), lambda rows: rows.withColumnsRenamed({new: old for old, new in names.items()})
