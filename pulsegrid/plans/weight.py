"""Weight-log jobs: enrichment with log counts and changes, the split and
cleaned logs, the saved extract, weigh-in intervals and log diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import midnight_of, time_of_day
from pulsegrid.operators.sequence import previous_row, rows_per_user
from pulsegrid.schemas import DISPLAY_LABELS
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_csv, write_table

# Order of a user's weigh-ins: by time and log id, then by the remaining
# columns so that the order is total over distinct rows (exact copies are
# interchangeable).
WEIGH_IN_ORDER = ["ts", "log_id", "weight_pounds", "weight_kg", "bmi", "fat", "is_manual_report"]

ENRICHED_COLUMNS = ["id", "ts", "weight_pounds", "bmi", "is_manual_report", "number_of_logs",
                    "weight_loss_pounds"]

# Pounds per kilogram.
POUNDS_PER_KG = 2.20462262185


def weigh_in_sequence(log: DataFrame) -> DataFrame:
    """Weigh-ins of known users with the previous weigh-in's time and weight
    and the user's number of logs (duplicates counted).

    Exact copies are collapsed to one row with a count first, so a weigh-in
    copied many times costs one row in the per-user sequence.  Copies are
    adjacent in the order, so each later copy's previous weigh-in is the
    identical row itself; the copies are expanded again at the end.
    """
    known = log.where(F.col("id").isNotNull())
    distinct = known.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    seq = previous_row(distinct, "id", F.to_date("ts"), WEIGH_IN_ORDER, ["ts", "weight_pounds"])
    seq = rows_per_user(seq, "id", "logs", weight="_copies")
    expanded = seq.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"),
                                                            F.col("_copies"))))
    later = F.col("_copy") > 1
    return (expanded
            .withColumn("prev_ts", F.when(later, F.col("ts")).otherwise(F.col("prev_ts")))
            .withColumn("prev_weight_pounds", F.when(later, F.col("weight_pounds"))
                        .otherwise(F.col("prev_weight_pounds")))
            .drop("_copies", "_copy"))


def enrich_weight_log(log: DataFrame) -> DataFrame:
    """Add number_of_logs and weight_loss_pounds (positive is a gain).

    The change is this weigh-in's pounds minus the previous one's, both
    widened from 32-bit float to double first.  Weigh-ins without a user keep
    both columns NULL.
    """
    seq = weigh_in_sequence(log)
    change = F.col("weight_pounds").cast("double") - F.col("prev_weight_pounds").cast("double")
    known = seq.select("id", "ts", "weight_pounds", "bmi", "is_manual_report",
                       F.col("logs").cast("smallint").alias("number_of_logs"),
                       change.alias("weight_loss_pounds"), "log_id")
    unknown = (log.where(F.col("id").isNull())
               .select("id", "ts", "weight_pounds", "bmi", "is_manual_report",
                       F.lit(None).cast("smallint").alias("number_of_logs"),
                       F.lit(None).cast("double").alias("weight_loss_pounds"), "log_id"))
    return known.unionByName(unknown)


def _most_logs_first(df: DataFrame, count_col: str = "number_of_logs") -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), F.col("id").asc(), F.col("ts").asc())


def split_weigh_in_time(enriched: DataFrame) -> DataFrame:
    """``ts`` becomes its day's midnight and ``time_of_day`` keeps the clock time."""
    return (enriched.withColumn("time_of_day", time_of_day("ts"))
            .withColumn("ts", midnight_of("ts")))


def clear_manual_times(split: DataFrame) -> DataFrame:
    """Manual entries carry no real time of day: set it to NULL for them."""
    manual = F.coalesce(F.col("is_manual_report"), F.lit(False))
    return split.withColumn("time_of_day",
                            F.when(manual, F.lit(None).cast("string"))
                            .otherwise(F.col("time_of_day")))


def weight_log_enriched(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """The enriched weight log, stored as a table, most frequent loggers first."""
    out = output_dir or new_run_dir(spark, "weight_log_enriched")
    enriched = enrich_weight_log(TableSource(spark, tables_dir).weight_log_info)
    stored = write_table(enriched, f"{out}/table")
    return _most_logs_first(stored.select(*ENRICHED_COLUMNS))


def weight_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched weigh-ins with a midnight date-time and a separate time of day."""
    enriched = enrich_weight_log(TableSource(spark, tables_dir).weight_log_info)
    # Ordered before the split, which cuts ``ts`` to midnight.
    return split_weigh_in_time(_most_logs_first(enriched)).select(*ENRICHED_COLUMNS, "time_of_day")


def weight_log_clean_of(log: DataFrame) -> DataFrame:
    enriched = enrich_weight_log(log)
    return clear_manual_times(split_weigh_in_time(enriched)).select(*ENRICHED_COLUMNS,
                                                                   "time_of_day")


def weight_log_clean(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """The final cleaned weight log, stored as a table."""
    out = output_dir or new_run_dir(spark, "weight_log_clean")
    stored = write_table(weight_log_clean_of(TableSource(spark, tables_dir).weight_log_info),
                         f"{out}/table")
    return _most_logs_first(stored)


def weight_loss_tracker_of(log: DataFrame) -> DataFrame:
    enriched = enrich_weight_log(log)
    return _most_logs_first(enriched.select(
        "id", "ts",
        F.col("weight_pounds").cast("double").alias("weight_pounds"),
        F.col("bmi").cast("double").alias("bmi"),
        F.col("number_of_logs").cast("int").alias("log_count"),
        "weight_loss_pounds"), "log_count")


def weight_loss_tracker(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """The saved weight-loss extract, also exported as CSV with the dashboard's
    header, NULL for missing values and millisecond timestamps."""
    out = output_dir or new_run_dir(spark, "weight_loss_tracker")
    tracker = weight_loss_tracker_of(TableSource(spark, tables_dir).weight_log_info)
    write_csv(tracker, f"{out}/csv",
              DISPLAY_LABELS["weight_loss_tracker"])
    return tracker


def weigh_in_intervals_of(log: DataFrame) -> DataFrame:
    """Each weigh-in as an interval from the previous weigh-in's day to its own."""
    seq = weigh_in_sequence(log)
    change = F.col("weight_pounds").cast("double") - F.col("prev_weight_pounds").cast("double")
    return seq.select(
        "id", "log_id", "ts",
        F.to_date("ts").alias("weigh_in"),
        F.to_date("prev_ts").alias("previous_weigh_in"),
        F.datediff(F.to_date("ts"), F.to_date("prev_ts")).alias("interval_days"),
        change.alias("weight_loss_pounds"),
        F.col("logs").alias("number_of_logs"))


def weigh_in_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals between consecutive weigh-ins of each user."""
    return weigh_in_intervals_of(TableSource(spark, tables_dir).weight_log_info)


def same_day_weigh_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days with several weigh-ins (zero-day intervals in the reports)."""
    log = TableSource(spark, tables_dir).weight_log_info.where(F.col("id").isNotNull())
    return (log.groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("weigh_ins"),
                 F.countDistinct("log_id").alias("distinct_log_ids"),
                 F.countDistinct("ts").alias("_distinct_ts"),
                 F.min("weight_pounds").cast("double").alias("min_pounds"),
                 F.max("weight_pounds").cast("double").alias("max_pounds"))
            .where(F.col("weigh_ins") >= 2)
            .select("id", "day", "weigh_ins", "distinct_log_ids",
                    (F.col("_distinct_ts") < F.col("weigh_ins")).alias("tied_timestamps"),
                    "min_pounds", "max_pounds"))


def weight_log_dedup(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Distinct weigh-ins of known users with their number of copies, stored.

    Grouping on every column treats NULL as equal to NULL; partial
    aggregation collapses copies inside each task before the shuffle.
    """
    log = TableSource(spark, tables_dir).weight_log_info
    cols = log.columns
    dedup = (log.where(F.col("id").isNotNull()).groupBy(*cols)
             .agg(F.count(F.lit(1)).alias("copies")))
    out = output_dir or new_run_dir(spark, "weight_log_dedup")
    return write_table(dedup, f"{out}/table")


def weight_change_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: logs, first and last weigh-in and the total change in pounds."""
    log = TableSource(spark, tables_dir).weight_log_info.where(F.col("id").isNotNull())
    key = F.struct(*[F.col(c).alias(c) for c in WEIGH_IN_ORDER])
    agg = (log.groupBy("id")
           .agg(F.count(F.lit(1)).alias("logs"), F.min(key).alias("_first"),
                F.max(key).alias("_last")))
    first_w = F.col("_first.weight_pounds").cast("double")
    last_w = F.col("_last.weight_pounds").cast("double")
    return agg.select(
        "id", "logs",
        F.col("_first.ts").alias("first_ts"), F.col("_last.ts").alias("last_ts"),
        first_w.alias("first_weight_pounds"), last_w.alias("last_weight_pounds"),
        (last_w - first_w).alias("total_change_pounds"),
        F.datediff(F.to_date("_last.ts"), F.to_date("_first.ts")).alias("days"))


def weight_unit_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh-ins whose pound figure disagrees with the kilogram figure by > 0.05 lb."""
    log = TableSource(spark, tables_dir).weight_log_info
    kg = F.col("weight_kg").cast("double")
    lb = F.col("weight_pounds").cast("double")
    expected = kg * F.lit(POUNDS_PER_KG)
    return (log.where(kg.isNotNull() & lb.isNotNull() & (F.abs(lb - expected) > 0.05))
            .select("id", "ts", "log_id", kg.alias("weight_kg"), lb.alias("weight_pounds"),
                    expected.alias("expected_pounds")))
