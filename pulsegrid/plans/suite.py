"""The whole reporting run: merge, weight cleaning and every report, in order.

The merged minute table is built and stored once, and the reports that need
it read the stored table instead of recomputing the six-feed merge.  Every
table is written atomically (staging folder, then rename), so a restarted
run with the same output folder skips the tables that are complete and
never exposes a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.plans.minutes import active_intensities_of, minute_table
from pulsegrid.plans.reports import (
    activity_beside,
    between_weigh_ins,
    daily_activity_export_of,
    daily_sleep_scores,
    sleep_spans,
    weekday_activity_profile,
)
from pulsegrid.plans.weight import (
    weigh_in_intervals_of,
    weight_log_clean_of,
    weight_loss_tracker_of,
)
from pulsegrid.schemas import DISPLAY_LABELS
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_csv_atomic, write_table_atomic

SUITE_TABLES = ["all_minute_data", "daily_activity_temp", "weight_log_clean",
                "weight_loss_tracker", "activity_by_weekday", "sleep_score_vs_activity",
                "activity_between_weigh_ins", "active_intensities", "sleep_span_vs_activity"]


def run_report_suite(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Build every report table below ``output_dir``; returns the stored tables."""
    src = TableSource(spark, tables_dir)
    daily, log = src.daily_activity, src.weight_log_info
    t = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        t[name] = write_table_atomic(df, f"{output_dir}/{name}")
        return t[name]

    minutes = store("all_minute_data", minute_table(spark, tables_dir))
    write_csv_atomic(minutes.orderBy("id", "ts"), f"{output_dir}/exports/all_minute_data")
    store("daily_activity_temp", daily_activity_export_of(daily))
    store("weight_log_clean", weight_log_clean_of(log))
    tracker = store("weight_loss_tracker", weight_loss_tracker_of(log))
    write_csv_atomic(tracker.orderBy(tracker["log_count"].desc(), "id", "ts"),
                     f"{output_dir}/exports/weight_loss_tracker",
                     DISPLAY_LABELS["weight_loss_tracker"])
    store("activity_by_weekday", weekday_activity_profile(daily))
    store("sleep_score_vs_activity",
          activity_beside(daily, daily_sleep_scores(src.minute_sleep), "sleep_score"))
    store("activity_between_weigh_ins",
          between_weigh_ins(weigh_in_intervals_of(log), daily, minutes, corrected=False,
                            keep_log_count=True).drop("number_of_logs"))
    store("active_intensities", active_intensities_of(minutes))
    store("sleep_span_vs_activity", activity_beside(daily, sleep_spans(minutes),
                                                    "sleep_span_minutes"))
    return t


def report_suite_run(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Run the suite and return its manifest: one row per table with its rows."""
    out = output_dir or new_run_dir(spark, "report_suite")
    tables = run_report_suite(spark, tables_dir, out)
    counts = [(name, tables[name].count()) for name in SUITE_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
