"""Trend lines of the dashboard, fitted with least squares on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators.fit import least_squares_line
from pulsegrid.plans.reports import (
    activity_between_weigh_ins_corrected,
    sleep_score_vs_activity,
)


def weight_change_activity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weight change against daily steps across weigh-in intervals."""
    report = activity_between_weigh_ins_corrected(spark, tables_dir)
    return least_squares_line(report, "daily_weight_loss_lbs", "daily_steps")


def sleep_activity_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distance against the daily sleep value."""
    return least_squares_line(sleep_score_vs_activity(spark, tables_dir), "distance_km",
                              "sleep_score")
