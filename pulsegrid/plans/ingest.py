"""Ingestion of the raw CSV exports: typed tables, quarantine, deduplication
and reconciliation with the daily activity table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.duplicates import with_copies
from pulsegrid.schemas import DAILY_TABLE
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.declared import filled_table
from pulsegrid.sources.export_lines import EXPORT_KINDS, judge_lines, read_export_files, rejected_lines
from pulsegrid.sources.sinks import write_table


def ingest_kind(lines: DataFrame, kind_name: str, output_dir: str) -> DataFrame:
    """Write the valid records of one export kind as a typed table and its
    rejected lines (file name, line number, reason, text) to a quarantine
    table; return the typed table.

    The lines are judged once and the result is stored, so both outputs come
    from the same pass over the raw text.
    """
    kind = EXPORT_KINDS[kind_name]
    judged = write_table(judge_lines(lines, kind), f"{output_dir}/judged")
    write_table(judged.where(F.col("status") == "rejected")
                .select("line_id", "file_name", "line_no", "reason", "line"),
                f"{output_dir}/quarantine")
    return write_table(judged.where(F.col("status") == "valid")
                       .select("file_name", "line_no", *kind.columns),
                       f"{output_dir}/{kind_name}")


def daily_figures(spark: SparkSession, files_dir: str) -> DataFrame:
    """Every record of the export files as a row of one wide layout, and every rejected line.

    Each kind of file fills its own columns: calories, steps, minutes_asleep and
    minutes_in_bed, or weighed (the weigh-in's time, log id and pounds).
    """
    day_and_values = {
        "daily_calories": ("activity_day", {"calories": F.col("calories")}),
        "daily_steps": ("activity_day", {"steps": F.col("step_total")}),
        "sleep_day": ("sleep_day", {"minutes_asleep": F.col("total_minutes_asleep"),
                                    "minutes_in_bed": F.col("total_time_in_bed")}),
        "weight_log": ("ts", {"weighed": F.when(F.col("weight_pounds").isNotNull(),
                                                F.struct("ts", "log_id", "weight_pounds"))}),
    }
    parts = []
    for name, (time, values) in day_and_values.items():
        kind = EXPORT_KINDS[name]
        judged = judge_lines(read_export_files(spark, files_dir, kind), kind).where("status <> 'skipped'")
        rejected = F.col("status") == "rejected"
        parts.append(judged.select(
            "status", F.when(rejected, F.col("file_name")).alias("file_name"), "reason",
            F.when(rejected, F.col("line")).alias("line"), "id", F.to_date(time).alias("day"),
            *[value.alias(column) for column, value in values.items()]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def daily_table_from_files(spark: SparkSession, files_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed table with a row per user and day from all CSV export files below a folder.

    Takes the largest figure of a day's records, and the weight of its latest
    weigh-in, so files may come in any order and more than once. Lines that are
    no records go to ``<output_dir>/quarantine`` with their file's name. Every line is
    parsed once.
    """
    out = output_dir or new_run_dir(spark, "daily_table_from_csv_files")
    lines = write_table(daily_figures(spark, files_dir), f"{out}/lines", ["status"])
    write_table(lines.where("status = 'rejected'").select("file_name", "reason", "line"), f"{out}/quarantine")
    figures = ["calories", "steps", "minutes_asleep", "minutes_in_bed"]
    days = (lines.where("status = 'valid'").groupBy("id", "day")
            .agg(*[F.max(c).alias(c) for c in figures], F.max("weighed").alias("weighed"))
            .select("id", "day", *figures, "weighed.weight_pounds"))
    return filled_table(days, DAILY_TABLE, f"{out}/daily")


def _ingest(spark: SparkSession, tables_dir: str, kind_name: str,
            output_dir: str | None) -> DataFrame:
    out = output_dir or new_run_dir(spark, f"ingest_{kind_name}")
    return ingest_kind(TableSource(spark, tables_dir).export_lines, kind_name, out)


def ingest_daily_calories(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Daily-calorie export lines as a typed table; bad lines quarantined."""
    return _ingest(spark, tables_dir, "daily_calories", output_dir)


def ingest_daily_steps(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Daily-step export lines as a typed table; bad lines quarantined."""
    return _ingest(spark, tables_dir, "daily_steps", output_dir)


def ingest_sleep_day(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Daily sleep-record export lines as a typed table, duplicates kept."""
    return _ingest(spark, tables_dir, "sleep_day", output_dir)


def ingest_weight_log_export(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Weight-log export lines in the weight-log schema; bad lines quarantined."""
    return _ingest(spark, tables_dir, "weight_log", output_dir)


def export_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line that is not blank, not a header and not a valid record."""
    return rejected_lines(TableSource(spark, tables_dir).export_lines)


def sleep_day_dedup_of(records: DataFrame) -> DataFrame:
    return with_copies(records.select("id", "sleep_day", "total_sleep_records",
                                      "total_minutes_asleep", "total_time_in_bed"))


def sleep_day_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct daily sleep records with their number of copies."""
    lines = TableSource(spark, tables_dir).export_lines
    records = (judge_lines(lines, EXPORT_KINDS["sleep_day"])
               .where(F.col("status") == "valid"))
    return sleep_day_dedup_of(records)


def export_vs_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily step and calorie exports beside daily_activity per user and day.

    The three sources are projected to one wide row and grouped once on
    (id, day), taking the largest figure of each source.
    """
    src = TableSource(spark, tables_dir)
    lines = src.export_lines
    steps = (judge_lines(lines, EXPORT_KINDS["daily_steps"]).where(F.col("status") == "valid"))
    cals = (judge_lines(lines, EXPORT_KINDS["daily_calories"]).where(F.col("status") == "valid"))
    none = F.lit(None).cast("int")
    union = (steps.select("id", F.col("activity_day").alias("day"),
                          F.col("step_total").alias("export_steps"), none.alias("table_steps"),
                          none.alias("export_calories"), none.alias("table_calories"))
             .unionByName(cals.select("id", F.col("activity_day").alias("day"),
                                      none.alias("export_steps"), none.alias("table_steps"),
                                      F.col("calories").alias("export_calories"),
                                      none.alias("table_calories")))
             .unionByName(src.daily_activity.select(
                 "id", F.col("activity_date").alias("day"), none.alias("export_steps"),
                 F.col("total_steps").alias("table_steps"), none.alias("export_calories"),
                 F.col("calories").alias("table_calories"))))
    agg = (union.where(F.col("id").isNotNull()).groupBy("id", "day")
           .agg(*[F.max(c).alias(c) for c in
                  ["export_steps", "table_steps", "export_calories", "table_calories"]]))
    matches = F.coalesce((F.col("export_steps") == F.col("table_steps"))
                         & (F.col("export_calories") == F.col("table_calories")), F.lit(False))
    return agg.select("id", "day", "export_steps", "table_steps", "export_calories",
                      "table_calories", matches.alias("matches"))
