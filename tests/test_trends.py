"""Sleep sessions and weekly trends on small hand-built inputs, and against
their DuckDB statements on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import reference_sql, trends
from pulsegrid.schemas import INPUT_SCHEMAS
from tests.compare import assert_matches_sql


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def sleep_frame(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["minute_sleep"])


def test_session_crosses_midnight_and_splits_after_long_pause(spark):
    rows = [
        # Night one: 23:58:30 to 00:01:30, one session across midnight.
        (1, ts("2031-03-01 23:58:30"), 1), (1, ts("2031-03-01 23:59:30"), 2),
        (1, ts("2031-03-02 00:00:30"), 1), (1, ts("2031-03-02 00:01:30"), 3),
        # Exactly 60 minutes later: same session.
        (1, ts("2031-03-02 01:01:30"), 1),
        # 61 minutes later: a new session.
        (1, ts("2031-03-02 02:02:30"), 1),
        # Two readings in one minute: the earlier one counts; a NULL value
        # loses to a value at the same time.
        (2, ts("2031-03-05 22:00:10"), None), (2, ts("2031-03-05 22:00:10"), 2),
        (2, ts("2031-03-05 22:00:40"), 3),
        (2, ts("2031-03-05 22:01:10"), None),
        # No id or no time: dropped.
        (None, ts("2031-03-05 22:00:10"), 1), (2, None, 1),
        # Exact copy of a reading: counted once.
        (1, ts("2031-03-02 02:02:30"), 1),
    ]
    got = {(r.id, r.session_start): r for r in
           trends.sleep_sessions_of(sleep_frame(spark, rows)).collect()}
    assert set(got) == {(1, ts("2031-03-01 23:58:00")), (1, ts("2031-03-02 02:02:00")),
                        (2, ts("2031-03-05 22:00:00"))}
    night = got[(1, ts("2031-03-01 23:58:00"))]
    assert night.session_end == ts("2031-03-02 01:01:00")
    assert (night.minutes, night.minutes_asleep, night.minutes_restless,
            night.minutes_awake, night.minutes_unscored) == (5, 3, 1, 1, 0)
    second = got[(1, ts("2031-03-02 02:02:00"))]
    assert (second.minutes, second.minutes_asleep) == (1, 1)
    other = got[(2, ts("2031-03-05 22:00:00"))]
    assert (other.minutes, other.minutes_restless, other.minutes_unscored) == (2, 1, 1)


def test_session_spanning_days_without_readings_keeps_its_start(spark):
    # A reading every 50 minutes for three days: one session, although most
    # days' first rows are not session starts.
    start = ts("2031-04-01 20:00:00")
    rows = [(7, start + dt.timedelta(minutes=50 * i), 1) for i in range(90)]
    out = trends.sleep_sessions_of(sleep_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].session_start == start and out[0].minutes == 90
    assert out[0].session_end == start + dt.timedelta(minutes=50 * 89)


def test_gap_parameter(spark):
    rows = [(1, ts("2031-03-01 01:00:00"), 1), (1, ts("2031-03-01 01:10:00"), 1)]
    df = sleep_frame(spark, rows)
    assert trends.sleep_sessions_of(df, gap_minutes=10).count() == 1
    assert trends.sleep_sessions_of(df, gap_minutes=9).count() == 2


def daily_frame(spark, rows):
    schema = INPUT_SCHEMAS["daily_activity"]
    full = []
    for uid, day, steps, very, fairly, lightly, cal in rows:
        full.append((uid, day, steps, None, None, None, None, very, fairly, lightly, cal))
    return spark.createDataFrame(full, schema)


def test_weekly_trend_restated_days_year_boundary_and_gaps(spark):
    d = dt.date.fromisoformat
    rows = [
        # ISO week 53 of 2020 runs Monday 2020-12-28 to Sunday 2021-01-03.
        (1, d("2020-12-28"), 1000, 10, 5, 20, 2000),
        (1, d("2021-01-03"), 500, 1, 1, 1, 1500),
        # Restated: the version with more steps counts.
        (1, d("2021-01-03"), 700, 0, 0, 0, 1400),
        # Exact copy of a day counts once.
        (1, d("2020-12-28"), 1000, 10, 5, 20, 2000),
        # Next week: change against week 53.
        (1, d("2021-01-04"), 4000, 30, None, 10, 2500),
        # Two weeks later: the previous week has no report.
        (1, d("2021-01-20"), 100, 1, 1, 1, 1000),
        # NULL id: dropped.
        (None, d("2021-01-04"), 9, 9, 9, 9, 9),
    ]
    got = {r.week_start: r for r in
           trends.weekly_activity_trend_of(daily_frame(spark, rows)).collect()}
    assert sorted(got) == [d("2020-12-28"), d("2021-01-04"), d("2021-01-18")]
    w53 = got[d("2020-12-28")]
    assert (w53.iso_year, w53.iso_week, w53.days, w53.total_steps, w53.active_minutes,
            w53.calories) == (2020, 53, 2, 1700, 35, 3400)
    assert w53.steps_change is None
    w1 = got[d("2021-01-04")]
    assert (w1.iso_year, w1.iso_week, w1.total_steps, w1.steps_change) == (2021, 1, 4000, 2300)
    # The day with a NULL part has no active total, so the week has none.
    assert w1.active_minutes is None and w1.active_minutes_change is None
    w3 = got[d("2021-01-18")]
    assert (w3.iso_week, w3.steps_change) == (3, None)


def test_weekly_trend_has_one_row_per_user_week(spark, small_dir):
    df = trends.weekly_activity_trend(spark, small_dir)
    assert df.groupBy("id", "week_start").count().where(F.col("count") > 1).count() == 0


def test_user_activity_level_bands_and_restated_days(spark):
    d = dt.date.fromisoformat
    rows = [
        # Mean of 5,000 exactly: the lightly active band starts there.
        (1, d("2031-03-01"), 4000, 10, 10, 10, 2000),
        (1, d("2031-03-02"), 6000, 20, 20, 20, 2200),
        # Restated day: the version with more steps counts, once.
        (2, d("2031-03-01"), 9999, 1, 1, 1, 1000),
        (2, d("2031-03-01"), 3000, 1, 1, 1, 1000),
        # Exact copies of a day count once.
        (3, d("2031-03-01"), 12000, 60, 0, 0, 3000),
        (3, d("2031-03-01"), 12000, 60, 0, 0, 3000),
        # A day without steps: counted as a day, left out of the mean.
        (4, d("2031-03-01"), None, 0, 0, 0, 1500),
        (4, d("2031-03-02"), 100, 0, None, 0, 1600),
        # Only a day without steps: no level.
        (5, d("2031-03-01"), None, 0, 0, 0, 1500),
        # NULL id or day: dropped.
        (None, d("2031-03-01"), 50000, 0, 0, 0, 0),
        (6, None, 50000, 0, 0, 0, 0),
    ]
    got = {r.id: r for r in
           trends.user_activity_level_of(daily_frame(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1].days, got[1].mean_daily_steps, got[1].activity_level) == (
        2, 5000.0, "lightly active")
    assert got[1].mean_active_minutes == 45.0 and got[1].mean_calories == 2100.0
    assert (got[2].days, got[2].mean_daily_steps, got[2].activity_level) == (
        1, 9999.0, "fairly active")
    assert (got[3].days, got[3].activity_level) == (1, "very active")
    assert (got[4].days, got[4].mean_daily_steps, got[4].activity_level) == (
        2, 100.0, "sedentary")
    # The day with a NULL part has no active total and is left out of that mean.
    assert got[4].mean_active_minutes == 0.0
    assert got[5].mean_daily_steps is None and got[5].activity_level is None


def test_sedentary_bouts_break_at_activity_gaps_and_midnight(spark):
    base = ts("2031-03-01 08:00:00")

    def at(minutes: int, seconds: int = 0) -> dt.datetime:
        return base + dt.timedelta(minutes=minutes, seconds=seconds)

    rows = []
    # 08:00-08:29: a 30-minute sedentary run, a long bout.
    rows += [(1, at(i), 0) for i in range(30)]
    # 08:30 active, then 08:31-08:33 sedentary: a bout of three.
    rows += [(1, at(30), 2)] + [(1, at(i), 0) for i in range(31, 34)]
    # 08:34 missing, 08:35-08:36 sedentary: the gap starts a new bout.
    rows += [(1, at(35), 0), (1, at(36), 0)]
    # 08:37 has no intensity: it ends the run; 08:38 is a bout of one.
    rows += [(1, at(37), None), (1, at(38), 0)]
    # Two readings in 08:39: the smallest (0) counts, extending 08:38 to two.
    rows += [(1, at(39, 20), 1), (1, at(39, 40), 0)]
    # An exact copy of a reading changes nothing.
    rows += [(1, at(0), 0)]
    # 23:59 and the next day's 00:00 and 00:01: midnight splits the run.
    rows += [(1, ts("2031-03-01 23:59:00"), 0), (1, ts("2031-03-02 00:00:00"), 0),
             (1, ts("2031-03-02 00:01:00"), 0)]
    # A day with only active minutes: zeros.
    rows += [(2, at(0), 1), (2, at(1), 3)]
    # No id: dropped.
    rows += [(None, at(0), 0)]
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["minute_intensities"])
    got = {(r.id, r.day): r for r in trends.sedentary_bouts_of(df).collect()}
    d = dt.date.fromisoformat
    assert sorted(got) == [(1, d("2031-03-01")), (1, d("2031-03-02")), (2, d("2031-03-01"))]
    first = got[(1, d("2031-03-01"))]
    # Minutes: 08:00-08:33 (34), 08:35, 08:36, 08:38, 08:39 and 23:59; 08:37 has no value.
    assert first.minutes_with_intensity == 39
    # Bouts: 30, 3, 2, 2 (08:38-08:39) and 1 (23:59).
    assert (first.sedentary_minutes, first.sedentary_bouts, first.longest_sedentary_bout,
            first.long_sedentary_bouts, first.minutes_in_long_bouts) == (38, 5, 30, 1, 30)
    second = got[(1, d("2031-03-02"))]
    assert (second.sedentary_bouts, second.longest_sedentary_bout) == (1, 2)
    active = got[(2, d("2031-03-01"))]
    assert (active.minutes_with_intensity, active.sedentary_minutes, active.sedentary_bouts,
            active.longest_sedentary_bout, active.minutes_in_long_bouts) == (2, 0, 0, 0, 0)


def test_sedentary_long_bout_parameter(spark):
    rows = [(1, ts("2031-03-01 10:00:00") + dt.timedelta(minutes=i), 0) for i in range(5)]
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["minute_intensities"])
    assert trends.sedentary_bouts_of(df, long_bout_minutes=5).first().long_sedentary_bouts == 1
    assert trends.sedentary_bouts_of(df, long_bout_minutes=6).first().long_sedentary_bouts == 0


@pytest.mark.parametrize("name", ["sleep_sessions", "weekly_activity_trend",
                                  "user_activity_level", "sedentary_bouts_per_day"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_trend_jobs_match_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(trends, name)(spark, tables_dir)
    assert_matches_sql(df, reference_sql(name), tables_dir, f"{name} on {which}")
