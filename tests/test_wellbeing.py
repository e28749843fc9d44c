"""Heart-rate zones, sleep and exercise on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pulsegrid.plans import wellbeing
from pulsegrid.schemas import INPUT_SCHEMAS, MINUTE_TABLE

NOON = dt.datetime(2031, 3, 4, 12)


def test_zone_limits_follow_the_age_on_the_day(spark):
    day = dt.timedelta(days=1)
    heart = [(1, NOON, 133), (1, NOON + dt.timedelta(minutes=1), 132), (1, NOON + day, 133),
             (2, NOON, 90), (4, NOON, None)]
    # Two readings of a minute, with a mean of 94.5.
    heart += [(3, dt.datetime(2031, month, day_of_month, 9, 0, second), 94 + second)
              for month, day_of_month in [(2, 28), (3, 1)] for second in (0, 1)]
    saved = dt.datetime(2030, 1, 1)
    profiles = [(1, dt.date(2001, 3, 4), saved), (1, dt.date(1950, 1, 1), saved - day), (1, None, saved + day),
                (2, None, saved), (3, dt.date(2000, 2, 29), saved)]
    rows = wellbeing.heart_rate_zones_of(
        spark.createDataFrame(heart, INPUT_SCHEMAS["heart_rate_seconds"]),
        spark.createDataFrame(profiles, INPUT_SCHEMAS["user_profiles"])).collect()
    assert sorted(map(tuple, rows)) == [
        (1, dt.date(2031, 3, 4), 2, 0, 1, 1, 0),  # 30 years old: cardio from 133
        (1, dt.date(2031, 3, 5), 1, 0, 0, 1, 0),
        (2, dt.date(2031, 3, 4), 1, None, None, None, None),
        (3, dt.date(2031, 2, 28), 1, 1, 0, 0, 0),  # still 30: fat-burn from 95
        (3, dt.date(2031, 3, 1), 1, 0, 1, 0, 0),  # 31: from 94.5
    ]


def test_sessions_bridge_short_pauses_and_midnight(spark):
    start = dt.datetime(2031, 3, 4, 23, 55)

    def minute(after, intensity):
        return (1, start + dt.timedelta(minutes=after), 2.0, intensity, 10, None, 7, None)

    active = [0, 1, 2, 3, 4, 9, 10, 11, 12, 13]  # a pause of five minutes, over midnight
    rows = ([minute(m, 3 if m == 0 else 2) for m in active] + [minute(6, 0), minute(14, 1), minute(-1, 0)]
            + [minute(m, 2) for m in range(19, 28)])  # six minutes later, nine minutes long
    got = wellbeing.exercise_sessions_of(spark.createDataFrame(rows, MINUTE_TABLE)).collect()
    assert [tuple(r) for r in got] == [
        (1, start, start + dt.timedelta(minutes=13), 10, 1, 77, 22.0, None, None)]
