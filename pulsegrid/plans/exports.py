"""The dashboard's reports as CSV files under the column labels it expects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans import reports
from pulsegrid.plans.minutes import active_intensities_of, minute_table
from pulsegrid.schemas import DISPLAY_LABELS
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_csv, write_table


def describe_csv(spark: SparkSession, path: str, report: str, labels: list[str]) -> DataFrame:
    """One row per column of an exported file: position, label, rows, missing values."""
    names = [f"c{position}" for position in range(1, len(labels) + 1)]
    data = (spark.read.schema(", ".join(f"{name} string" for name in names))
            .option("header", True).option("nullValue", "NULL").option("enforceSchema", True)
            .csv(path))
    counts = data.agg(F.count(F.lit(1)).alias("rows"), *[F.count(name).alias(name) for name in names])
    columns = F.array(*[F.struct(F.lit(position).alias("position"), F.lit(label).alias("label"),
                                 (F.col("rows") - F.col(name)).alias("missing"))
                        for position, (name, label) in enumerate(zip(names, labels), 1)])
    return (counts.select("rows", F.explode(columns).alias("column"))
            .select(F.lit(report).alias("report"), "column.position", "column.label", "rows",
                    "column.missing"))


def dashboard_report_exports(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Export the five dashboard reports and list what each file's columns hold.

    Each report goes to ``<output_dir>/<report>`` in its own row order, with NULL for
    missing values; the counts come from the written files.  The merged minutes are
    stored once for the two reports that need those of all users.
    """
    out = output_dir or new_run_dir(spark, "dashboard_report_exports")
    daily = TableSource(spark, tables_dir).daily_activity
    minutes = write_table(minute_table(spark, tables_dir), f"{out}/_minutes")
    exports = {
        "activity_by_weekday": reports.activity_by_weekday(spark, tables_dir),
        "sleep_score_vs_activity": reports.sleep_score_vs_activity(spark, tables_dir),
        "sleep_span_vs_activity": reports.activity_beside(daily, reports.sleep_spans(minutes),
                                                          "sleep_span_minutes"),
        "activity_between_weigh_ins": reports.activity_between_weigh_ins(
            spark, tables_dir, f"{out}/_between_weigh_ins"),
        "active_intensities": active_intensities_of(minutes),
    }
    for report, rows in exports.items():
        write_csv(rows, f"{out}/{report}", DISPLAY_LABELS[report])
    return reduce(DataFrame.unionByName, [
        describe_csv(spark, f"{out}/{report}", report, DISPLAY_LABELS[report]) for report in exports])
