"""Jobs on single users against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pulsegrid.plans import cohorts, heart_rate, history, ingest, phases, reference_sql
from pulsegrid.schemas import DAILY_TABLE, INPUT_SCHEMAS
from pulsegrid.sources import TableSource
from pulsegrid.sources.declared import append_by_position, declare_table, filled_table
from tests.compare import assert_matches_sql

NIGHT = datetime.datetime(2031, 3, 2, 23, 0)


# ---------------------------------------------------------------- declared tables

def test_rows_go_into_a_declared_table_by_position(spark, out_dir):
    rows = spark.sql("select 7 as calories, date'2031-03-02' as id, 3 as steps, 4 as day, 5 as a, null as b, cast(1.5 as float) as c")
    stored = filled_table(rows, DAILY_TABLE, f"{out_dir}/t")
    assert stored.schema == DAILY_TABLE
    assert [tuple(r) for r in stored.collect()] == [(7, datetime.date(2031, 3, 2), 3, 4, 5, None, 1.5)]
    assert filled_table(rows.limit(0), DAILY_TABLE, f"{out_dir}/none").isEmpty()


def test_a_wrong_type_stops_the_write(spark, out_dir):
    declare_table(spark, "typed_days", DAILY_TABLE, f"{out_dir}/t")
    good = spark.sql("select 1L, date'2031-03-02', 1, 2, 3, 4, cast(1 as float)")
    append_by_position(good, "typed_days")
    with pytest.raises(AnalysisException):
        append_by_position(spark.sql("select 1L, date'2031-03-02', 'many', 2, 3, 4, cast(1 as float)"), "typed_days")
    with pytest.raises(AnalysisException):
        append_by_position(good.drop("4"), "typed_days")
    assert spark.table("typed_days").count() == 1
    spark.sql("DROP TABLE typed_days")


def test_daily_table_of_plain_files_loaded_twice(spark, out_dir):
    files = {
        "a/daily_calories.csv": "﻿Id,ActivityDay,Calories\r\n1,3/2/2031,1800\r\n1,3/2/2031,1900\r\noops,3/2/2031,5\r\n",
        "b/daily_calories.csv": "Id,ActivityDay,Calories\n1,3/2/2031,1800\n",
        "a/weight_log.csv": "Id,Date,WeightKg,WeightPounds,Fat,BMI,IsManualReport,LogId\n"
                            "1,3/2/2031 7:00:00 AM,,150.5,,,True,1\n1,3/2/2031 9:00:00 PM,68,,,,False,2\n",
        "a/notes.csv": "1,3/2/2031,9999\n",
    }
    for copy in ("first", "second"):
        for name, text in files.items():
            path = os.path.join(out_dir, "files", copy, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", newline="") as file:
                file.write(text)
    table = ingest.daily_table_from_files(spark, f"{out_dir}/files", f"{out_dir}/out")
    assert [tuple(r) for r in table.collect()] == [(1, datetime.date(2031, 3, 2), 1900, None, None, None, 150.5)]
    rejected = spark.read.parquet(f"{out_dir}/out/quarantine").collect()
    assert len(rejected) == 2 and all(r["file_name"].endswith("a/daily_calories.csv") and r["line"].startswith("oops") for r in rejected)


# ---------------------------------------------------------------- heart rate

def test_resting_heart_rate_over_midnight(spark):
    rng = random.Random(3)
    times = [NIGHT + datetime.timedelta(minutes=m, seconds=s) for m in range(150) if rng.random() < 0.8 for s in (1, 30)]
    rows = [(user, t, rng.randint(50, 90)) for user in (1, 2) for t in times] * 2
    minutes: dict = {}
    for user, t, value in set(rows):
        minutes.setdefault((user, t.replace(second=0)), []).append(value)
    lowest: dict = {}
    for user, end in minutes:
        means = [sum(v) / len(v) for k in range(30) if (v := minutes.get((user, end - datetime.timedelta(minutes=k))))]
        if len(means) >= 20:
            lowest[user, end.date()] = min(lowest.get((user, end.date()), 999), sum(means) / len(means))
    found = heart_rate.resting_heart_rates(spark.createDataFrame(rows, INPUT_SCHEMAS["heart_rate_seconds"])).collect()
    assert {(r["id"], r["day"]): pytest.approx(r["resting_heart_rate"]) for r in found} == lowest and len(lowest) == 4


# ---------------------------------------------------------------- history

def test_history_of_uploads_in_any_order_and_repeated(spark, odd_dir, out_dir):
    uploads = TableSource(spark, odd_dir).daily_activity_syncs
    part = F.pmod(F.xxhash64("sync_id", "id"), F.lit(3))
    for batch_id in (2, 0, 1, 2):
        history.merge_uploads(uploads.where(part == batch_id), out_dir, batch_id, buckets=2)
    versions = history.history(spark, out_dir)
    assert_matches_sql(versions, reference_sql("daily_activity_history"), odd_dir)
    moment = datetime.datetime(2031, 3, 16, 12, 0)
    assert_matches_sql(history.days_as_of(versions, moment), f"""
        SELECT id, activity_date, total_steps, active_minutes, calories FROM ({reference_sql("daily_activity_history")})
        WHERE valid_from <= '{moment}' AND coalesce(valid_to > '{moment}', true)""", odd_dir)


# ---------------------------------------------------------------- weight phases

def cheapest(x, y):
    """The best division among all there are."""
    def distances(i, j):
        line = np.stack([np.ones(j - i), x[i:j] - x[i]], axis=1)
        rest = y[i:j] - line @ np.linalg.lstsq(line, y[i:j], rcond=None)[0]
        return rest @ rest

    divisions = []
    for n in range(1, len(x) // 3 + 1):
        for cut in itertools.combinations(range(3, len(x) - 2), n - 1):
            bounds = (0, *cut, len(x))
            if min(np.diff(bounds)) >= 3:
                cost = sum(distances(i, j) for i, j in itertools.pairwise(bounds)) + 10 * n
                divisions.append((round(cost, 5), n, tuple(-np.diff(bounds)), bounds))
    return min(divisions)[-1]


def test_weight_phases_are_the_cheapest_division():
    rng = np.random.default_rng(1)
    for trial in range(40):
        n = int(rng.integers(3, 14))
        days = np.cumsum(rng.integers(1, 5, n)) + 22000.0
        turn = np.where(np.arange(n) < n // 2, 2 * (days - days[0]), 150 - 1.5 * (days - days[0]))
        pounds = np.full(n, 170.0) if trial % 5 == 0 else turn + rng.normal(0, rng.choice([0, 0.5, 3]), n)
        assert (0, *[end for _, end, _, _ in phases.phases_of(days, pounds)]) == cheapest(days, pounds)


def test_planted_change_points_are_found_and_none_on_a_flat_line(spark):
    days = [datetime.datetime(2031, 1, 1, 7) + datetime.timedelta(days=d) for d in range(60)]
    rows = [(1, t, 80.0 + (d if d < 30 else 60 - d) * 0.3) for d, t in enumerate(days)] + [(2, t, 70.0) for t in days]
    rows += [(3, t, 70.0) for t in days[:2]] + [(None, t, 70.0) for t in days]
    log = spark.createDataFrame([(i, t, kg, i) for i, t, kg in rows], "id long, ts timestamp_ntz, weight_kg float, log_id long")
    found = {(r["id"], r["phase"]): r for r in phases.weight_phases_of(log).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1)}
    assert abs((found[1, 1]["end_day"] - days[30].date()).days) <= 1
    assert found[2, 1]["start_pounds"] == pytest.approx(70 * 2.20462262185)


# ---------------------------------------------------------------- similar users

def test_most_similar_users_without_comparing_all(spark):
    rng = np.random.default_rng(2)
    weeks = np.abs(np.repeat(rng.normal(1, 0.6, (30, 168)), 50, axis=0) + rng.normal(0, 0.5, (1500, 168)))
    weeks /= np.linalg.norm(weeks, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, week.tolist()) for i, week in enumerate(weeks)], "id long, week array<double>")
    rows = cohorts.most_similar(frame, around=50, visits=10).collect()
    likeness = weeks @ weeks.T
    np.fill_diagonal(likeness, -1)
    tenth = np.sort(likeness, axis=1)[:, -10]
    assert all(r["similarity"] == pytest.approx(likeness[r["id"], r["similar_id"]]) for r in rows)
    assert sum(r["similarity"] >= tenth[r["id"]] - 1e-12 for r in rows) >= 0.9 * 15_000
