"""The approximate reports must stay inside their stated error bounds, checked
against exact values computed from the same table."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from pulsegrid.operators.fit import least_squares_line
from pulsegrid.plans import sketches


def _rank_ok(sorted_values, value, q) -> bool:
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target, slack = q * n, 0.01 * n
    # Some rank of the value (lo+1 .. hi) must lie within the slack of q * n.
    return lo + 1 - slack <= target + 1 and hi + slack >= target - 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heart_rate_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT id, CAST(ts AS DATE), value FROM "
                      f"'{os.path.join(tables_dir, 'heart_rate_seconds.parquet')}' "
                      f"WHERE value IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for i, d, v in rows:
        groups[(i, d)].append(v)
    got = sketches.heart_rate_quantiles_approx(spark, tables_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["id"], r["day"])])
        assert r["readings"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_active_users_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = dict((d, (n, u)) for d, n, u in duckdb.sql(
        f"SELECT CAST(ts AS DATE), count(*), count(DISTINCT id) FROM "
        f"'{os.path.join(tables_dir, 'heart_rate_seconds.parquet')}' GROUP BY 1").fetchall())
    got = sketches.active_users_per_day_approx(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[r["day"]]
        assert r["readings"] == n
        if users < 20:
            assert r["users"] == users
        else:
            assert abs(r["users"] - users) <= 0.05 * users


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_step_quartiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = duckdb.sql(f"SELECT dayofweek(activity_date) + 1, total_steps FROM "
                      f"'{os.path.join(tables_dir, 'daily_activity.parquet')}' "
                      f"WHERE total_steps IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for d, v in rows:
        groups[d].append(v)
    got = sketches.steps_quantiles_by_weekday_approx(spark, tables_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r["day_num"]])
        assert r["days"] == len(values)
        for col, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[col], q), (r, col)


def test_least_squares_matches_numpy(spark):
    # Invented points, with NULLs in either coordinate that the fit must skip.
    pts = [(1.0, 2.1), (2.0, 3.9), (3.0, 6.2), (4.0, 7.8), (None, 1.0), (5.0, None), (6.0, 12.5)]
    df = spark.createDataFrame(pts, "x double, y double")
    row = least_squares_line(df, "y", "x").collect()[0]
    xs = np.array([p[0] for p in pts if None not in p])
    ys = np.array([p[1] for p in pts if None not in p])
    slope, intercept = np.polyfit(xs, ys, 1)
    r2 = np.corrcoef(xs, ys)[0, 1] ** 2
    assert row["n"] == len(xs)
    assert row["slope"] == pytest.approx(slope) and row["intercept"] == pytest.approx(intercept)
    assert row["r2"] == pytest.approx(r2)


def test_least_squares_degenerate_inputs(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    flat = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0), (3.0, 5.0)], "x double, y double")
    for df, n in ((one, 1), (flat, 3)):
        row = least_squares_line(df, "y", "x").collect()[0]
        assert row["n"] == n
        assert row["slope"] is None and row["intercept"] is None and row["r2"] is None
