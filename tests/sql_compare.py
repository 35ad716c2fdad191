"""Run reference SQL in DuckDB over the raw Parquet tables and compare with a
Spark result, ignoring row order and float noise."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("pois", "routes", "visits", "photos", "photo_claims", "landing_lines")


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _key(row):
    # Floats are rounded for ordering only; values are compared with a tolerance.
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, source_dir: str, sql: str) -> None:
    cols, want = run_sql(source_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, (got_cols, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(want)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
