"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

INPUTS = ["heart_rate_seconds", "minute_calories", "minute_intensities", "minute_mets",
          "minute_steps", "minute_sleep", "daily_activity", "weight_log_info", "export_lines",
          "daily_activity_syncs",
          "user_profiles"]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("", )
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
    return False


def assert_same_rows(spark_rows, expected_rows, context: str = "") -> None:
    got = normalise(tuple(r) for r in spark_rows)
    want = normalise(expected_rows)
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{context}: {len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, sql: str, tables_dir: str, context: str = "") -> None:
    assert_same_rows(df.collect(), duck_rows(sql, tables_dir), context)
