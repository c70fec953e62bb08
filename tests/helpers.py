"""Shared test helpers: DuckDB views over a tables folder and order-free result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("job_rules", "holiday_list", "poll_ticks", "run_attempts", "outcome_log", "step_events_raw",
              "rule_versions", "dispatches")


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1), or 'odd', the small copy with nulls,
    repeated rows and repeated keys, which sits beside them."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_canon(r[i]) for i in idx) for r in rel.fetchall()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.2f}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[list, list]:
    """Rows only in the first list and rows only in the second (floats compared with tolerance)."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    extra, missing = list((a - b).elements()), list((b - a).elements())
    if not extra or not missing or len(extra) != len(missing):
        return extra, missing
    extra.sort(key=_sort_key)
    missing.sort(key=_sort_key)
    if all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(extra, missing)):
        return [], []
    return extra, missing


def assert_same(df, con, sql: str, limit: int = 5) -> int:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    extra, missing = diff(got, want)
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; extra {sorted(extra, key=str)[:limit]}; "
        f"missing {sorted(missing, key=str)[:limit]}")
    return len(got)
