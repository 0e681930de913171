"""Run expected-result SQL in DuckDB over a data folder and compare its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trade_messages", "trades", "window_metrics", "price_baselines")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, float(f"{v:.9g}")))
        elif isinstance(v, bool):
            key.append((3, int(v)))
        elif isinstance(v, int):
            key.append((2, v))
        else:
            key.append((4, v) if isinstance(v, str) else (5, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def diff_rows(spark_rows, duck_rows, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they match."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, data_dir: str, sql: str, rel: float = 1e-9) -> list[str]:
    cols, expected = duck(data_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} vs duckdb {cols}")
    return problems + diff_rows([tuple(r) for r in df.collect()], expected, rel)
