"""Hand-computed cases for the semantics of the reports, on invented rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegrid.functions import rate_of_change, speed_kmh, weekday_name, weekday_number
from pulsegrid.operators.merge import merge_minutes_reference
from pulsegrid.operators.sequence import previous_row
from pulsegrid.plans.reports import activity_beside, between_weigh_ins, sleep_spans
from pulsegrid.plans.weight import clear_manual_times, enrich_weight_log, split_weigh_in_time
from pulsegrid.plans.weight import weigh_in_intervals_of
from pulsegrid.schemas import INPUT_SCHEMAS

D = dt.datetime
U = 1001  # an invented user id


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def merged(spark, calories=(), intensities=(), mets=(), steps=(), sleep=(), heart=()):
    return merge_minutes_reference(
        frame(spark, "minute_calories", list(calories)),
        frame(spark, "minute_intensities", list(intensities)),
        frame(spark, "minute_mets", list(mets)), frame(spark, "minute_steps", list(steps)),
        frame(spark, "minute_sleep", list(sleep)), frame(spark, "heart_rate_seconds", list(heart)))


def daily_row(day, steps=0, very=0, fairly=0, lightly=0, calories=0, distance=0.0,
              very_d=0.0, moderate_d=0.0, light_d=0.0, user=U):
    return (user, day, steps, distance, very_d, moderate_d, light_d, very, fairly, lightly,
            calories)


def weigh_in(ts, pounds=150.0, log_id=None, user=U, manual=False):
    return (user, ts, pounds / 2.2, pounds, None, 25.0, manual,
            log_id if log_id is not None else int(ts.timestamp()))


def test_heart_rate_pools_twelve_hour_keys_and_truncates(spark):
    rows = merged(spark, calories=[(U, D(2024, 1, 1, 3, 7), 1.0), (U, D(2024, 1, 1, 15, 7), 1.0)],
                  heart=[(U, D(2024, 1, 1, 3, 7, 5), 60), (U, D(2024, 1, 1, 15, 7, 40), 91)])
    got = {r["ts"]: r["heart_rate"] for r in rows.collect()}
    assert got == {D(2024, 1, 1, 3, 7): 75.0, D(2024, 1, 1, 15, 7): None}


def test_sleep_after_midnight_joins_the_noon_minute(spark):
    rows = merged(spark, calories=[(U, D(2024, 1, 1, 0, 7), 1.0), (U, D(2024, 1, 1, 0, 8), 1.0),
                                   (U, D(2024, 1, 1, 12, 7), 1.0)],
                  sleep=[(U, D(2024, 1, 1, 0, 7, 40), 2)])
    got = {r["ts"]: r["sleep_score"] for r in rows.collect()}
    assert got == {D(2024, 1, 1, 0, 7): None, D(2024, 1, 1, 0, 8): None,
                   D(2024, 1, 1, 12, 7): 2}


def test_two_sleep_readings_duplicate_the_minute(spark):
    rows = merged(spark, calories=[(U, D(2024, 1, 1, 2, 0), 1.0)],
                  sleep=[(U, D(2024, 1, 1, 2, 0, 0), 1), (U, D(2024, 1, 1, 2, 0, 30), 3)])
    assert sorted(r["sleep_score"] for r in rows.collect()) == [1, 3]


def test_readings_without_calorie_minute_and_null_ids_are_lost(spark):
    rows = merged(spark, calories=[(None, D(2024, 1, 1, 5, 0), 1.0), (U, D(2024, 1, 1, 5, 1), 2.0)],
                  steps=[(U, D(2024, 1, 1, 5, 2), 40)])
    assert [(r["ts"], r["num_of_steps"]) for r in rows.collect()] == [(D(2024, 1, 1, 5, 1), None)]


def test_merged_minutes_keep_their_number_in_fewer_columns(spark):
    at = D(2024, 1, 1, 2, 0)
    # Repeated rows, several values in one minute, missing values and a missing user.
    feeds = {"calories": [(U, at, 1.0), (U, at, 1.0), (None, at, 1.0), (U, D(2024, 1, 1, 2, 1), 1.0)],
             "intensities": [(U, at, 2), (U, at, 2), (U, at, 0), (U, at, None)], "mets": [(U, at, 10), (U, at, 12), (U, at, 12)],
             "steps": [(U, at, None), (U, at, 5)], "sleep": [(U, at, 1), (U, D(2024, 1, 1, 2, 0, 30), None), (U, at, 1)]}
    frames = [frame(spark, name, feeds.get(feed, [])) for feed, name in [
        ("calories", "minute_calories"), ("intensities", "minute_intensities"), ("mets", "minute_mets"),
        ("steps", "minute_steps"), ("sleep", "minute_sleep"), ("heart", "heart_rate_seconds")]]
    for columns in (["intensity"], ["ts", "sleep_score"], ["id"]):
        few, whole = merge_minutes_reference(*frames, columns=columns), merge_minutes_reference(*frames).select(columns)
        assert few.columns == columns and few.count() == whole.count() == 2 * 4 * 3 * 2 * 3 + 1
        assert few.exceptAll(whole).isEmpty()


def _report(spark, weigh_ins, daily=(), minutes=None, corrected=False):
    log = frame(spark, "weight_log_info", list(weigh_ins))
    minutes = minutes if minutes is not None else spark.createDataFrame(
        [], "id bigint, ts timestamp_ntz, intensity smallint, mets smallint, heart_rate double")
    return between_weigh_ins(weigh_in_intervals_of(log), frame(spark, "daily_activity",
                                                                list(daily)),
                             minutes, corrected=corrected).collect()


def three_weigh_ins(days):
    return [weigh_in(D(2024, 1, d, 8, 0), 150.0 + i) for i, d in enumerate(days)]


def test_steps_per_day_include_both_boundary_days(spark):
    daily = [daily_row(dt.date(2024, 1, d), steps=s) for d, s in
             [(1, 100), (2, 200), (3, 301), (4, 400)]]
    rows = _report(spark, three_weigh_ins([1, 3, 4]), daily)
    assert [r["daily_steps"] for r in rows] == [None, 300, 701]


def _minutes(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, ts timestamp_ntz, intensity smallint, mets smallint, heart_rate double")


def test_integer_mean_of_active_intensity(spark):
    mins = _minutes(spark, [(U, D(2024, 1, 1, 9, m), i, 10, 60.0) for m, i in enumerate([0, 1, 2, 2])])
    rows = _report(spark, three_weigh_ins([1, 2, 3]), minutes=mins)
    assert rows[1]["avg_daily_intensity"] == 1


def test_mean_heart_rate_is_divided_by_interval_length(spark):
    mins = _minutes(spark, [(U, D(2024, 1, d, 9, 0), 1, 10, 70.0) for d in range(1, 9)])
    rows = _report(spark, three_weigh_ins([1, 8, 9]), minutes=mins)
    assert rows[1]["avg_daily_heart_rate"] == 10.0


def test_midnight_minute_of_weigh_in_day_counts(spark):
    mins = _minutes(spark, [(U, D(2024, 1, 1, 12, 0), 1, 10, None),
                            (U, D(2024, 1, 2, 0, 0), 1, 30, None),
                            (U, D(2024, 1, 2, 0, 1), 1, 90, None)])
    rows = _report(spark, three_weigh_ins([1, 2, 3]), minutes=mins)
    assert rows[1]["avg_daily_mets"] == 20


def test_same_day_weigh_ins_leave_measures_empty(spark):
    log = [weigh_in(D(2024, 1, 1, 8, 0), 150.0), weigh_in(D(2024, 1, 3, 8, 0), 151.0),
           weigh_in(D(2024, 1, 3, 20, 0), 152.0)]
    daily = [daily_row(dt.date(2024, 1, d), steps=100, calories=2000) for d in (1, 2, 3)]
    last = _report(spark, log, daily)[2]
    assert all(last[c] is None for c in last.asDict() if c not in ("id", "date"))


def test_interval_without_activity_rows_keeps_null_measures(spark):
    rows = _report(spark, three_weigh_ins([1, 5, 9]),
                   [daily_row(dt.date(2024, 1, 2), steps=10)])
    # 10 steps over the 4-day interval 1-5 January; nothing from 5 to 9 January.
    assert rows[1]["daily_steps"] == 2 and rows[2]["daily_steps"] is None
    assert rows[2]["daily_calories"] is None and rows[2]["daily_activity_minutes"] is None


def test_active_minutes_sum_per_column(spark):
    daily = [(U, dt.date(2024, 1, 2), 0, 0.0, 0.0, 0.0, 0.0, 10, None, 5, 0),
             (U, dt.date(2024, 1, 2), 0, 0.0, 0.0, 0.0, 0.0, 20, 4, 5, 0)]
    rows = _report(spark, three_weigh_ins([1, 2, 3]), daily)
    # (10 + 20) + (4) + (5 + 5) over the 1-day interval 1-2 January.
    assert rows[1]["daily_activity_minutes"] == 44


def test_sleep_span_minutes(spark):
    mins = spark.createDataFrame([(U, D(2024, 1, 1, 1, 0), 1), (U, D(2024, 1, 1, 11, 30), 2)],
                                 "id bigint, ts timestamp_ntz, sleep_score smallint")
    assert sleep_spans(mins).collect()[0]["sleep_span_minutes"] == 630


def test_tied_weigh_ins_are_ordered_by_log_id(spark):
    ts = D(2024, 1, 1, 7, 0)
    log = frame(spark, "weight_log_info", [weigh_in(ts, 151.0, log_id=2),
                                           weigh_in(ts, 150.0, log_id=1)])
    rows = sorted(enrich_weight_log(log).collect(), key=lambda r: r["weight_pounds"])
    assert [r["weight_loss_pounds"] for r in rows] == [None, 1.0]


def test_weigh_in_without_user_is_not_enriched(spark):
    log = frame(spark, "weight_log_info", [weigh_in(D(2024, 1, 1, 7, 0), user=None)])
    row = enrich_weight_log(log).collect()[0]
    assert row["number_of_logs"] is None and row["weight_loss_pounds"] is None


def test_weight_change_uses_32_bit_weights(spark):
    log = frame(spark, "weight_log_info", [weigh_in(D(2024, 1, 1, 7, 0), 149.1),
                                           weigh_in(D(2024, 1, 2, 7, 0), 150.3)])
    rows = sorted(enrich_weight_log(log).collect(), key=lambda r: r["ts"])
    assert rows[1]["weight_loss_pounds"] == 1.1999969482421875
    assert rows[1]["number_of_logs"] == 2


def test_manual_flag_clears_the_time(spark):
    log = frame(spark, "weight_log_info", [
        weigh_in(D(2024, 1, 1, 8, 0, 0), manual=True),
        weigh_in(D(2024, 1, 2, 23, 59, 59), manual=False),
        (U, D(2024, 1, 3, 9, 0, 0), 68.0, 150.0, None, 25.0, None, 3)])
    rows = sorted(clear_manual_times(split_weigh_in_time(enrich_weight_log(log))).collect(),
                  key=lambda r: r["ts"])
    assert [r["time_of_day"] for r in rows] == [None, "23:59:59", "09:00:00"]
    assert rows[0]["ts"] == D(2024, 1, 1)


def test_weekday_name_and_number(spark):
    row = spark.createDataFrame([(dt.date(2024, 3, 10),)], "d date").select(
        weekday_name("d").alias("n"), weekday_number("d").alias("k")).collect()[0]
    assert (row["n"], row["k"]) == ("Sunday", 1)


def test_identical_users_give_identical_rows(spark):
    daily = frame(spark, "daily_activity", [daily_row(dt.date(2024, 1, 1), steps=5, user=1),
                                            daily_row(dt.date(2024, 1, 1), steps=5, user=2)])
    sleep = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.5), (2, dt.date(2024, 1, 1), 1.5)],
                                  "id bigint, day date, sleep_score double")
    rows = activity_beside(daily, sleep, "sleep_score").collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_speeds_and_rate_of_change(spark):
    df = spark.createDataFrame([(2, 3.0), (0, 3.0), (-2, 3.0), (None, 3.0), (24, 1.5)],
                               "t int, v double")
    rows = df.select(rate_of_change("t", "v").alias("r"), speed_kmh("t", "v").alias("s")).collect()
    assert [r["r"] for r in rows[:4]] == [1.5, None, None, None]
    assert rows[4]["s"] == pytest.approx(3.75)


def test_two_level_lag_equals_a_plain_window(spark):
    # Invented sequences with several rows per user-day, ties and NULL values.
    rng = random.Random(5)
    rows = [(rng.randint(1, 4), D(2024, 1, rng.randint(1, 6), rng.randint(0, 23), rng.choice([0, 30])),
             rng.randint(1, 3), rng.choice([None, 1.0, 2.0, 3.5])) for _ in range(300)]
    df = spark.createDataFrame(rows, "u bigint, ts timestamp_ntz, k int, v double")
    order = ["ts", "k", "v"]
    got = previous_row(df, "u", F.to_date("ts"), order, ["v", "ts"])
    w = Window.partitionBy("u").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"))
    key = ["u", "ts", "k", "v", "prev_v", "prev_ts"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == \
        sorted(map(tuple, want.select(*key).collect()), key=repr)


def test_corrected_merge_sleep_pick(spark):
    from pulsegrid.operators.merge import merge_minutes_corrected
    # Invented readings: minute 1 has an earlier reading; minute 2 ties at one
    # time with a NULL and two values; minute 3's earliest reading is NULL.
    sleep = frame(spark, "minute_sleep", [
        (U, D(2024, 1, 1, 1, 1, 40), 1), (U, D(2024, 1, 1, 1, 1, 10, 500), 3),
        (U, D(2024, 1, 1, 1, 2, 5), None), (U, D(2024, 1, 1, 1, 2, 5), 3),
        (U, D(2024, 1, 1, 1, 2, 5), 2), (U, D(2024, 1, 1, 1, 3, 0), None),
        (U, D(2024, 1, 1, 1, 3, 20), 1)])
    empty = {n: frame(spark, n, []) for n in ["minute_calories", "minute_intensities",
                                               "minute_mets", "minute_steps",
                                               "heart_rate_seconds"]}
    rows = merge_minutes_corrected(empty["minute_calories"], empty["minute_intensities"],
                                   empty["minute_mets"], empty["minute_steps"], sleep,
                                   empty["heart_rate_seconds"]).collect()
    got = {r["ts"].minute: r["sleep_score"] for r in rows}
    assert got == {1: 3, 2: 2, 3: None}


def test_copies_in_feeds_multiply_merged_rows(spark):
    # Invented feed rows: one intensity reading copied 50 times, a sleep
    # reading copied 3 times and a second sleep value in the same minute.
    t = D(2024, 1, 1, 4, 0)
    rows = merged(spark, calories=[(U, t, 1.0), (U, t, 1.0)],
                  intensities=[(U, t, 2)] * 50,
                  sleep=[(U, D(2024, 1, 1, 4, 0, 10), 1)] * 3 + [(U, D(2024, 1, 1, 4, 0, 40), 3)])
    got = rows.groupBy("sleep_score").count().collect()
    # 2 calorie rows x 50 intensity rows x (3 + 1) sleep rows.
    assert {r["sleep_score"]: r["count"] for r in got} == {1: 2 * 50 * 3, 3: 2 * 50}


def test_copied_weigh_ins_follow_each_other(spark):
    copies = [weigh_in(D(2024, 1, 2, 7, 0), 152.0, log_id=2)] * 3
    log = frame(spark, "weight_log_info", [weigh_in(D(2024, 1, 1, 7, 0), 150.0, log_id=1)]
                + copies + [weigh_in(D(2024, 1, 3, 7, 0), 151.0, log_id=3)])
    rows = sorted(enrich_weight_log(log).collect(),
                  key=lambda r: (r["ts"], r["weight_loss_pounds"] is not None,
                                 r["weight_loss_pounds"] or 0))
    assert [r["weight_loss_pounds"] for r in rows] == [None, 0.0, 0.0, 2.0, -1.0]
    assert {r["number_of_logs"] for r in rows} == {5}
