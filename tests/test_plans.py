"""Physical-plan checks: the jobs stay in built-in operators, never pair rows
without a key, never funnel data through one partition, and reach the Parquet
scans with pruned columns and pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from pulsegrid.plans import daily, fits, heart_rate, ingest, minutes, reports, sketches, trends, weight
from pulsegrid.plans.weight import enrich_weight_log, weigh_in_intervals_of
from pulsegrid.sources import TableSource

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]

LAZY_JOBS = {
    "minute_table": minutes.minute_table,
    "corrected_minute_table": minutes.corrected_minute_table,
    "heart_rate_per_minute": minutes.heart_rate_per_minute,
    "feed_orphan_counts": minutes.feed_orphan_counts,
    "heart_rate_pooled_keys": minutes.heart_rate_pooled_keys,
    "weigh_in_intervals": weight.weigh_in_intervals,
    "weight_log_split": weight.weight_log_split,
    "same_day_weigh_ins": weight.same_day_weigh_ins,
    "weight_change_per_user": weight.weight_change_per_user,
    "activity_by_weekday": reports.activity_by_weekday,
    "sleep_score_vs_activity": reports.sleep_score_vs_activity,
    "sleep_span_vs_activity": reports.sleep_span_vs_activity,
    "interval_daily_sums": reports.interval_daily_sums,
    "interval_minute_averages": reports.interval_minute_averages,
    "activity_between_weigh_ins_corrected": reports.activity_between_weigh_ins_corrected,
    "daily_totals_from_minutes": daily.daily_totals_from_minutes,
    "hourly_activity_from_minutes": daily.hourly_activity_from_minutes,
    "user_daily_summary": daily.user_daily_summary,
    "feed_coverage_per_user": daily.feed_coverage_per_user,
    "duplicate_row_report": daily.duplicate_row_report,
    "export_line_rejects": ingest.export_line_rejects,
    "export_vs_daily_activity": ingest.export_vs_daily_activity,
    "heart_rate_quantiles_approx": sketches.heart_rate_quantiles_approx,
    "active_users_per_day_approx": sketches.active_users_per_day_approx,
    "weight_change_activity_fit": fits.weight_change_activity_fit,
    "sleep_sessions": trends.sleep_sessions,
    "weekly_activity_trend": trends.weekly_activity_trend,
}


# Jobs ending in one global aggregate: only one partial row per task crosses
# their single-partition exchange.
GLOBAL_AGGREGATES = {"duplicate_row_report", "weight_change_activity_fit"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree_of(plan: str) -> str:
    """The operator tree of a formatted plan, without the per-node details."""
    return plan.split("\n\n")[0]


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_uses_keyed_built_in_operators(spark, small_dir, name):
    plan = plan_of(LAZY_JOBS[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    if name not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan, f"{name} funnels rows into one partition"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(reports.activity_by_weekday(spark, small_dir))
    assert "total_steps" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(reports.daily_sleep_score(spark, small_dir))
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_corrected_merge_is_one_hash_aggregation(spark, small_dir):
    plan = tree_of(plan_of(minutes.corrected_minute_table(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert "SortAggregate" not in plan


def test_original_merge_keeps_calorie_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tree_of(plan_of(minutes.minute_table(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Calorie side once, each of four feeds twice (copy collapse, then join),
    # heart rate once: the calorie side is never exchanged again between joins.
    assert plan.count("SortMergeJoin") == 5
    assert plan.count("Exchange") <= 10


def test_feeds_that_only_multiply_rows_are_joined_at_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tree_of(plan_of(minutes.active_intensities(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Calories once, intensities twice, METs, sleep and steps together once; heart rate changes no row.
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange") == 4


def test_weight_sequence_has_no_unpartitioned_window(spark, small_dir):
    log = TableSource(spark, small_dir).weight_log_info
    for df in (enrich_weight_log(log), weigh_in_intervals_of(log)):
        plan = plan_of(df)
        assert "SinglePartition" not in plan and "Window" in plan


def test_resting_heart_rate_reads_once_and_hashes_no_readings(spark, small_dir):
    tree = tree_of(plan_of(heart_rate.resting_heart_rate_per_day(spark, small_dir)))
    assert tree.count("Scan parquet") == 1
    assert "HashAggregate" not in tree.rsplit("Exchange", 1)[1]
