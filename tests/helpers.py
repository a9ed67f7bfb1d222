"""Result comparison for tests: rows are normalised (timestamps to UTC, floats to 9
significant digits, JSON text by parsed value) and compared as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["social_events", "verified_tags", "text_lines", "dictionary_words", "location_pings",
          "order_messages", "kv_documents", "staged_orders"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _num(v):
    if isinstance(v, dict):
        return {k: _num(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_num(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, str):
        try:
            parsed = json.loads(v)
        except ValueError:
            return v
        if isinstance(parsed, (dict, list)):
            return json.dumps(_num(parsed), sort_keys=True, ensure_ascii=False)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def spark_rows(df) -> Counter:
    return rows(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return rows(con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual != expected:
        extra = list((actual - expected).elements())[:limit]
        missing = list((expected - actual).elements())[:limit]
        raise AssertionError(f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
