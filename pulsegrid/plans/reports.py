"""Dashboard reports: activity by weekday, sleep against activity, activity
between weigh-ins, and the daily building blocks they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import (
    active_minutes_total,
    int_div,
    int_mean,
    midnight_string,
    minutes_between,
    safe_ratio,
    speed_kmh,
    weekday_name,
    weekday_number,
)
from pulsegrid.operators.intervals import INTERVAL_KEY, interval_day_sums, interval_minute_sums
from pulsegrid.plans.minutes import corrected_minute_table, minute_table
from pulsegrid.plans.weight import weigh_in_intervals_of
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_csv, write_table


# ---------------------------------------------------------------- weekday

def weekday_activity_profile(daily: DataFrame) -> DataFrame:
    """Mean distance and minutes at three activity levels per day of the week.

    Seven groups at most: partial aggregation leaves one row per weekday and
    task, so the shuffle is tiny whatever the input size.
    """
    d = F.col("activity_date")
    return (daily.groupBy(weekday_name(d).alias("day_of_week"),
                          weekday_number(d).alias("day_num"))
            .agg(F.avg("very_active_distance").alias("very_active_distance"),
                 F.avg("moderately_active_distance").alias("moderately_active_distance"),
                 F.avg("light_active_distance").alias("lightly_active_distance"),
                 F.avg(F.col("very_active_minutes").cast("double")).alias("very_active_minutes"),
                 F.avg(F.col("fairly_active_minutes").cast("double"))
                 .alias("moderately_active_minutes"),
                 F.avg(F.col("lightly_active_minutes").cast("double"))
                 .alias("lightly_active_minutes"))
            .orderBy("day_num"))


def activity_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance and minutes at three activity levels per day of the week."""
    return weekday_activity_profile(TableSource(spark, tables_dir).daily_activity)


# ---------------------------------------------------------------- daily blocks

def with_active_speeds(daily: DataFrame) -> DataFrame:
    """Add total active minutes and the mean speed at each activity level."""
    return daily.select(
        "*",
        active_minutes_total("very_active_minutes", "fairly_active_minutes",
                             "lightly_active_minutes").alias("activity_minutes"),
        speed_kmh("very_active_minutes", "very_active_distance").alias("very_active_kmh"),
        speed_kmh("fairly_active_minutes", "moderately_active_distance")
        .alias("moderately_active_kmh"),
        speed_kmh("lightly_active_minutes", "light_active_distance").alias("lightly_active_kmh"))


def daily_active_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user-day total active minutes and mean speed at each activity level."""
    daily = with_active_speeds(TableSource(spark, tables_dir).daily_activity)
    return daily.select("id", "activity_date", "activity_minutes", "very_active_kmh",
                        "moderately_active_kmh", "lightly_active_kmh")


def daily_sleep_scores(sleep: DataFrame) -> DataFrame:
    """Mean raw sleep value per user and calendar day (a night splits at midnight)."""
    return (sleep.where(F.col("value").isNotNull())
            .groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.avg(F.col("value").cast("double")).alias("sleep_score"),
                 F.count(F.lit(1)).alias("readings")))


def daily_sleep_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw sleep value per user and calendar day."""
    return daily_sleep_scores(TableSource(spark, tables_dir).minute_sleep)


def sleep_spans(minutes: DataFrame) -> DataFrame:
    """First and last sleep-scored minute per user and day, and the minutes between."""
    return (minutes.where(F.col("sleep_score").isNotNull())
            .groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("scored_rows"))
            .select("id", "day", "first_ts", "last_ts",
                    minutes_between("first_ts", "last_ts").alias("sleep_span_minutes"),
                    "scored_rows"))


def daily_sleep_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sleep span per user and day on the merged minute table."""
    return sleep_spans(minute_table(spark, tables_dir))


def activity_beside(daily: DataFrame, per_day: DataFrame, measure: str) -> DataFrame:
    """Daily totals and speeds beside a per-(id, day) measure of the same day.

    Inner join on (id, day); the user id is not part of the output, so
    identical rows of different users all stay.
    """
    d = with_active_speeds(daily.where(F.col("id").isNotNull()))
    m = per_day.select(F.col("id"), F.col("day").alias("activity_date"), F.col(measure))
    return (d.join(m, ["id", "activity_date"])
            .select(F.col("activity_date").alias("date"),
                    F.col("total_distance").alias("distance_km"),
                    "activity_minutes",
                    F.col("total_steps").alias("steps"),
                    "calories", measure,
                    "very_active_kmh", "moderately_active_kmh", "lightly_active_kmh"))


def sleep_score_vs_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity beside that day's mean raw sleep value."""
    src = TableSource(spark, tables_dir)
    return activity_beside(src.daily_activity, daily_sleep_scores(src.minute_sleep),
                           "sleep_score")


def sleep_span_vs_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity beside the first-to-last sleep span of the merged minutes."""
    src = TableSource(spark, tables_dir)
    return activity_beside(src.daily_activity, sleep_spans(minute_table(spark, tables_dir)),
                           "sleep_span_minutes")


def sleep_hours(minutes: DataFrame) -> DataFrame:
    """Hours of recorded sleep per user and day: sleep-scored minutes / 60."""
    return (minutes.where(F.col("sleep_score").isNotNull())
            .groupBy("id", F.to_date("ts").alias("day"))
            .agg((F.count(F.lit(1)) / F.lit(60.0)).alias("sleep_hours")))


def sleep_span_vs_activity_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity beside hours of sleep counted on the corrected minute table."""
    src = TableSource(spark, tables_dir)
    return activity_beside(src.daily_activity,
                           sleep_hours(corrected_minute_table(spark, tables_dir)), "sleep_hours")


# ---------------------------------------------------------------- weigh-in intervals

def weighing_users(log: DataFrame, logs: int) -> DataFrame:
    """Ids of the users with at least ``logs`` weigh-ins, the only ones whose
    minutes an interval report needs to merge."""
    return log.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") >= logs).select("id")


def interval_daily_sums_of(intervals: DataFrame, daily: DataFrame) -> DataFrame:
    sums = interval_day_sums(intervals, daily, include_end=True)
    rows = intervals.where(F.col("previous_weigh_in").isNotNull())
    active = F.col("very") + F.col("fairly") + F.col("lightly")
    return (rows.join(sums, INTERVAL_KEY, "left")
            .select("id", "log_id", "ts", "previous_weigh_in", "weigh_in",
                    F.coalesce("days_matched", F.lit(0)).cast("long").alias("days_matched"),
                    F.col("calories").cast("long").alias("calories"),
                    F.col("steps").cast("long").alias("steps"),
                    "distance", active.cast("long").alias("active_minutes")))


def interval_daily_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity totals per weigh-in interval, both boundary days included."""
    src = TableSource(spark, tables_dir)
    return interval_daily_sums_of(weigh_in_intervals_of(src.weight_log_info), src.daily_activity)


def interval_minute_averages_of(intervals: DataFrame, minutes: DataFrame) -> DataFrame:
    sums = interval_minute_sums(intervals, minutes, include_end=True)
    rows = intervals.where(F.col("previous_weigh_in").isNotNull())
    return (rows.join(sums, INTERVAL_KEY, "left")
            .select("id", "log_id", "ts", "previous_weigh_in", "weigh_in",
                    F.coalesce("minutes_matched", F.lit(0)).cast("long").alias("minutes_matched"),
                    int_mean("int_sum", "int_n").alias("avg_intensity"),
                    int_mean("mets_sum", "mets_n").alias("avg_mets"),
                    safe_ratio("hr_sum", "hr_n").alias("avg_heart_rate")))


def interval_minute_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged-minute averages per weigh-in interval, midnight to midnight inclusive."""
    src = TableSource(spark, tables_dir)
    return interval_minute_averages_of(
        weigh_in_intervals_of(src.weight_log_info),
        minute_table(spark, tables_dir, weighing_users(src.weight_log_info, 2)))


def between_weigh_ins(intervals: DataFrame, daily: DataFrame, minutes: DataFrame,
                      corrected: bool, keep_log_count: bool = False) -> DataFrame:
    """Per weigh-in of users with more than two logs: weight change and activity
    per day of the interval since the previous weigh-in.

    The original arithmetic (``corrected=False``) includes both boundary days,
    truncates integer sums and means with integer division, and divides the
    three minute means by the interval length again.  The corrected form uses
    half-open intervals, exact division and plain means.  With
    ``keep_log_count`` the result is unordered and keeps ``number_of_logs``,
    for storing; ``most_logs_first`` then gives the report's order.
    """
    rows = intervals.where(F.col("number_of_logs") > 2)
    days = interval_day_sums(rows, daily, include_end=not corrected)
    mins = interval_minute_sums(rows, minutes, include_end=not corrected)
    j = rows.join(days, INTERVAL_KEY, "left").join(mins, INTERVAL_KEY, "left")
    n = F.when(F.col("interval_days") > 0, F.col("interval_days"))
    active = F.col("very") + F.col("fairly") + F.col("lightly")
    measured = n.isNotNull()
    if corrected:
        cols = [
            safe_ratio("calories", n).alias("daily_calories"),
            safe_ratio("steps", n).alias("daily_steps"),
            safe_ratio("distance", n).alias("daily_distance"),
            safe_ratio(active, n).alias("daily_activity_minutes"),
            F.when(measured, safe_ratio("int_sum", "int_n")).alias("avg_daily_intensity"),
            F.when(measured, safe_ratio("mets_sum", "mets_n")).alias("avg_daily_mets"),
            F.when(measured, safe_ratio("hr_sum", "hr_n")).alias("avg_daily_heart_rate"),
        ]
    else:
        cols = [
            int_div("calories", n).alias("daily_calories"),
            int_div("steps", n).alias("daily_steps"),
            safe_ratio("distance", n).alias("daily_distance"),
            int_div(active, n).alias("daily_activity_minutes"),
            int_div(int_mean("int_sum", "int_n"), n).alias("avg_daily_intensity"),
            int_div(int_mean("mets_sum", "mets_n"), n).alias("avg_daily_mets"),
            safe_ratio(safe_ratio("hr_sum", "hr_n"), n).alias("avg_daily_heart_rate"),
        ]
    report = j.select("id", F.col("weigh_in").alias("date"), "number_of_logs",
                      safe_ratio("weight_loss_pounds", n).alias("daily_weight_loss_lbs"), *cols)
    return report if keep_log_count else most_logs_first(report)


def most_logs_first(report: DataFrame) -> DataFrame:
    """Order a between-weigh-ins report by log count (descending), user and date,
    and drop the log count."""
    return (report.orderBy(F.col("number_of_logs").desc(), "id", "date")
            .drop("number_of_logs"))


def activity_between_weigh_ins(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The between-weigh-ins report with the original arithmetic, stored."""
    src = TableSource(spark, tables_dir)
    report = between_weigh_ins(weigh_in_intervals_of(src.weight_log_info), src.daily_activity,
                               minute_table(spark, tables_dir, weighing_users(src.weight_log_info, 3)),
                               corrected=False,
                               keep_log_count=True)
    out = output_dir or new_run_dir(spark, "activity_between_weigh_ins")
    return most_logs_first(write_table(report, f"{out}/table"))


def activity_between_weigh_ins_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The between-weigh-ins report as intended, on the corrected minute table."""
    src = TableSource(spark, tables_dir)
    return between_weigh_ins(weigh_in_intervals_of(src.weight_log_info), src.daily_activity,
                             corrected_minute_table(spark, tables_dir,
                                                    weighing_users(src.weight_log_info, 3)),
                             corrected=True)


# ---------------------------------------------------------------- export

def daily_activity_export_of(daily: DataFrame) -> DataFrame:
    """daily_activity with its date moved to a trailing midnight string column."""
    cols = [c for c in daily.columns if c != "activity_date"]
    return daily.select(*cols, midnight_string("activity_date").alias("date"))


def daily_activity_export(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Store daily activity with a midnight date string and export it as CSV."""
    out = output_dir or new_run_dir(spark, "daily_activity_temp")
    stored = write_table(daily_activity_export_of(TableSource(spark, tables_dir).daily_activity),
                         f"{out}/daily_activity_temp")
    write_csv(stored, f"{out}/csv")
    return stored
