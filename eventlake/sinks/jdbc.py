"""Relational targets: bulk upsert through a work table and one MERGE statement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(target: str, work: str, key_cols: Sequence[str], value_cols: Sequence[str],
                    dialect: str = "postgresql") -> str:
    """SQL that upserts every row of ``work`` into ``target`` by key in one statement."""
    cols = [*key_cols, *value_cols]
    col_list = ", ".join(cols)
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in value_cols)
        return (f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {work} "
                f"ON CONFLICT ({', '.join(key_cols)}) DO UPDATE SET {updates}")
    on = " AND ".join(f"t.{c} = s.{c}" for c in key_cols)
    sets = ", ".join(f"{c} = s.{c}" for c in value_cols)
    vals = ", ".join(f"s.{c}" for c in cols)
    return (f"MERGE INTO {target} t USING {work} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({vals})")


def write_work_table(rows: DataFrame, url: str, work: str, properties: dict[str, str]) -> None:
    """Bulk-load the update set into a work table with the JDBC writer (batched inserts)."""
    rows.write.mode("overwrite").jdbc(url, work, properties=properties)
