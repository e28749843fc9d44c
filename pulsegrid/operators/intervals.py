"""Matching of daily and per-minute rows to weigh-in intervals.

A range join on ``id`` with ``day BETWEEN previous AND current`` compares
every interval of a user with every row of that user.  Here each distinct
interval is instead spread over the days it covers (``explode(sequence())``),
the rows are reduced to partial sums per (id, day) first, and the two meet in
an equi-join on (id, day).  The work is linear in the covered days, and a
user with many rows is spread over its (id, day) keys.

Intervals are keyed by (id, previous, current) rather than by row, so copies
of one weigh-in share their measures and nothing depends on row identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVAL_KEY = ["id", "previous_weigh_in", "weigh_in"]


def covered_days(intervals: DataFrame, include_end: bool) -> DataFrame:
    """One row per distinct interval and each day it covers.

    With ``include_end`` the interval is [previous, current], so a boundary
    day belongs to both neighbours; otherwise [previous, current).
    """
    keys = (intervals.where(F.col("previous_weigh_in").isNotNull() & F.col("id").isNotNull())
            .select(*INTERVAL_KEY).distinct())
    start = F.col("previous_weigh_in")
    last = F.col("weigh_in") if include_end else F.date_sub(F.col("weigh_in"), 1)
    days = F.when(last >= start, F.sequence(start, last)).otherwise(
        F.array().cast("array<date>"))
    return keys.select(*INTERVAL_KEY, F.explode(days).alias("day"))


def daily_partials(daily: DataFrame) -> DataFrame:
    """daily_activity reduced to one row of sums per (id, day)."""
    return (daily.where(F.col("id").isNotNull())
            .groupBy("id", F.col("activity_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("calories").alias("calories"),
                 F.sum("total_steps").alias("steps"),
                 F.sum("total_distance").alias("distance"),
                 F.sum("very_active_minutes").alias("very"),
                 F.sum("fairly_active_minutes").alias("fairly"),
                 F.sum("lightly_active_minutes").alias("lightly")))


def interval_day_sums(intervals: DataFrame, daily: DataFrame, include_end: bool) -> DataFrame:
    """Per interval key: matched rows and the sums of the daily measures.

    Sums skip NULLs and are NULL when nothing was summed; the three active
    minute sums are kept apart so the caller can apply its NULL rule.
    """
    joined = covered_days(intervals, include_end).join(daily_partials(daily), ["id", "day"])
    return (joined.groupBy(*INTERVAL_KEY)
            .agg(F.sum("rows").alias("days_matched"),
                 F.sum("calories").alias("calories"),
                 F.sum("steps").alias("steps"),
                 F.sum("distance").alias("distance"),
                 F.sum("very").alias("very"),
                 F.sum("fairly").alias("fairly"),
                 F.sum("lightly").alias("lightly")))


def minute_partials(minutes: DataFrame) -> DataFrame:
    """Merged minutes reduced per (id, day, is-midnight) to sums and counts of
    positive intensity, METs and heart rate."""
    ts = F.col("ts")
    midnight = (F.hour(ts) == 0) & (F.minute(ts) == 0) & (F.second(ts) == 0)
    active = F.when(F.col("intensity") > 0, F.col("intensity"))
    return (minutes.where(F.col("id").isNotNull())
            .groupBy("id", F.to_date(ts).alias("day"), midnight.alias("at_midnight"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(active).alias("int_sum"), F.count(active).alias("int_n"),
                 F.sum("mets").alias("mets_sum"), F.count("mets").alias("mets_n"),
                 F.sum("heart_rate").alias("hr_sum"), F.count("heart_rate").alias("hr_n")))


def interval_minute_sums(intervals: DataFrame, minutes: DataFrame,
                         include_end: bool) -> DataFrame:
    """Per interval key: matched minutes and the sums and counts of their values.

    With ``include_end`` minutes run from previous 00:00 to current 00:00 both
    included, so the weigh-in day contributes only its 00:00 minute; otherwise
    they stop before current 00:00.
    """
    joined = covered_days(intervals, include_end).join(minute_partials(minutes), ["id", "day"])
    if include_end:
        joined = joined.where((F.col("day") < F.col("weigh_in")) | F.col("at_midnight"))
    return (joined.groupBy(*INTERVAL_KEY)
            .agg(F.sum("rows").alias("minutes_matched"),
                 F.sum("int_sum").alias("int_sum"), F.sum("int_n").alias("int_n"),
                 F.sum("mets_sum").alias("mets_sum"), F.sum("mets_n").alias("mets_n"),
                 F.sum("hr_sum").alias("hr_sum"), F.sum("hr_n").alias("hr_n")))
