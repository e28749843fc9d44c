"""Daily and hourly rollups, per-user profiles and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import (
    active_minutes_total,
    hour_key,
    midnight_of,
    weekday_name,
    weekday_number,
)
from pulsegrid.operators.duplicates import duplicate_summary
from pulsegrid.operators.quality import CHECKS, check_feed
from pulsegrid.plans.reports import daily_sleep_scores
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_table

# Possible value ranges of the sensor feeds, both ends included: calories per
# minute, intensity level, METs times ten, steps per minute, sleep state,
# heart rate in beats per minute.
FEED_RANGES = {
    "calories": (0, 100),
    "intensities": (0, 3),
    "mets": (0, 300),
    "steps": (0, 300),
    "sleep": (1, 3),
    "heart_rate": (30, 220),
}


# ---------------------------------------------------------------- rollups

def _distinct_known(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.col("id").isNotNull()).select(*cols).distinct()


def daily_totals_of(calories: DataFrame, intensities: DataFrame, steps: DataFrame) -> DataFrame:
    """Per (id, day) sums of minute calories and steps and the number of minutes
    at each intensity level, exact duplicate rows counted once.

    Each feed is deduplicated on its own (a shuffle on its full row), then the
    three are projected to one wide row and grouped once on (id, day).
    """
    cal = _distinct_known(calories, ["id", "activity_minute", "calories"])
    inten = _distinct_known(intensities, ["id", "activity_minute", "intensity"])
    stp = _distinct_known(steps, ["id", "activity_minute", "steps"])
    none_d, none_i, none_s = (F.lit(None).cast("double"), F.lit(None).cast("smallint"),
                              F.lit(None).cast("smallint"))
    day = F.to_date("activity_minute").alias("day")
    union = (cal.select("id", day, F.col("calories"), none_i.alias("intensity"),
                        none_s.alias("steps"))
             .unionByName(inten.select("id", day, none_d.alias("calories"), "intensity",
                                       none_s.alias("steps")))
             .unionByName(stp.select("id", day, none_d.alias("calories"),
                                     none_i.alias("intensity"), "steps")))
    level = F.col("intensity")
    return (union.groupBy("id", "day")
            .agg(F.sum("calories").alias("calories"),
                 F.sum("steps").cast("long").alias("steps"),
                 F.count(F.when(level == 0, 1)).alias("sedentary_minutes"),
                 F.count(F.when(level == 1, 1)).alias("lightly_active_minutes"),
                 F.count(F.when(level == 2, 1)).alias("fairly_active_minutes"),
                 F.count(F.when(level == 3, 1)).alias("very_active_minutes")))


def daily_totals_from_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per user derived from the minute feeds."""
    src = TableSource(spark, tables_dir)
    return daily_totals_of(src.minute_calories, src.minute_intensities, src.minute_steps)


def hourly_activity_from_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly calories, steps, mean intensity and mean heart rate per user."""
    src = TableSource(spark, tables_dir)
    cal = _distinct_known(src.minute_calories, ["id", "activity_minute", "calories"])
    inten = _distinct_known(src.minute_intensities, ["id", "activity_minute", "intensity"])
    stp = _distinct_known(src.minute_steps, ["id", "activity_minute", "steps"])
    hr = src.heart_rate_seconds.where(F.col("id").isNotNull())
    empty = {"calories": F.lit(None).cast("double"), "intensity": F.lit(None).cast("smallint"),
             "steps": F.lit(None).cast("smallint"), "hr": F.lit(None).cast("int")}

    def part(df, time_col, values):
        cols = {**empty, **values}
        return df.select("id", hour_key(time_col).alias("hour"),
                         *[c.alias(n) for n, c in cols.items()])

    union = (part(cal, "activity_minute", {"calories": F.col("calories")})
             .unionByName(part(inten, "activity_minute", {"intensity": F.col("intensity")}))
             .unionByName(part(stp, "activity_minute", {"steps": F.col("steps")}))
             .unionByName(part(hr, "ts", {"hr": F.col("value")})))
    return (union.groupBy("id", "hour")
            .agg(F.sum("calories").alias("calories"),
                 F.sum("steps").cast("long").alias("steps"),
                 F.avg("intensity").alias("avg_intensity"),
                 F.avg("hr").alias("avg_heart_rate")))


def user_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per user and day: activity, sleep score, heart rate, weight.

    Every source is first reduced to one row per (id, day) with partial
    aggregation; the four then meet in left joins on the same key, so the
    partitioning of the first exchange is reused by the others.
    """
    src = TableSource(spark, tables_dir)
    pick = F.struct(F.col("total_steps").alias("steps"),
                    F.col("total_distance").alias("distance_km"),
                    F.col("calories").alias("calories"))
    days = (src.daily_activity.where(F.col("id").isNotNull())
            .groupBy("id", "activity_date").agg(F.max(pick).alias("_d")))
    sleep = (daily_sleep_scores(src.minute_sleep)
             .select("id", F.col("day").alias("activity_date"), "sleep_score"))
    hr = (src.heart_rate_seconds.where(F.col("id").isNotNull())
          .groupBy("id", F.to_date("ts").alias("activity_date"))
          .agg(F.avg("value").alias("avg_heart_rate"),
               F.count("value").alias("heart_rate_readings")))
    latest = F.struct("ts", "log_id", F.col("weight_pounds").cast("double").alias("w"))
    weight = (src.weight_log_info.where(F.col("id").isNotNull())
              .groupBy("id", F.to_date("ts").alias("activity_date"))
              .agg(F.max(latest).alias("_w")))
    key = ["id", "activity_date"]
    return (days.join(sleep, key, "left").join(hr, key, "left").join(weight, key, "left")
            .select("id", "activity_date",
                    F.col("_d.steps").alias("steps"), F.col("_d.distance_km").alias("distance_km"),
                    F.col("_d.calories").alias("calories"), "sleep_score", "avg_heart_rate",
                    "heart_rate_readings", F.col("_w.w").alias("weight_pounds")))


# ---------------------------------------------------------------- profiles

def weekday_sleep_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily sleep value and number of sleep user-days per weekday."""
    days = daily_sleep_scores(TableSource(spark, tables_dir).minute_sleep) \
        .where(F.col("id").isNotNull())
    return (days.groupBy(weekday_name("day").alias("day_of_week"),
                         weekday_number("day").alias("day_num"))
            .agg(F.count(F.lit(1)).alias("user_days"),
                 F.avg("sleep_score").alias("mean_sleep_score"),
                 F.sum("readings").alias("readings"))
            .orderBy("day_num"))


def weekday_activity_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and weekday: mean steps, active minutes and calories."""
    daily = TableSource(spark, tables_dir).daily_activity.where(F.col("id").isNotNull())
    d = F.col("activity_date")
    active = active_minutes_total("very_active_minutes", "fairly_active_minutes",
                                  "lightly_active_minutes")
    return (daily.groupBy("id", weekday_number(d).alias("day_num"),
                          weekday_name(d).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("total_steps").alias("mean_steps"),
                 F.avg(active).alias("mean_active_minutes"),
                 F.avg("calories").alias("mean_calories")))


def heart_rate_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: readings, mean, minimum and maximum heart rate."""
    hr = TableSource(spark, tables_dir).heart_rate_seconds
    return (hr.groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.count("value").alias("readings"), F.avg("value").alias("mean_bpm"),
                 F.min("value").alias("min_bpm"), F.max("value").alias("max_bpm")))


def heart_rate_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean heart rate and distinct users per hour of the day, all days pooled."""
    hr = TableSource(spark, tables_dir).heart_rate_seconds
    valued = F.col("value").isNotNull()
    return (hr.groupBy(F.hour("ts").alias("hour_of_day"))
            .agg(F.count("value").alias("readings"), F.avg("value").alias("mean_bpm"),
                 F.countDistinct(F.when(valued, F.col("id"))).alias("users")))


def daily_vs_minute_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily summary beside totals recomputed from the minute feeds."""
    src = TableSource(spark, tables_dir)
    totals = daily_totals_of(src.minute_calories, src.minute_intensities, src.minute_steps)
    daily = src.daily_activity.where(F.col("id").isNotNull())
    t = totals.select("id", F.col("day").alias("activity_date"),
                      F.col("steps").alias("minute_steps"),
                      (F.col("lightly_active_minutes") + F.col("fairly_active_minutes")
                       + F.col("very_active_minutes")).alias("minute_active_minutes"))
    daily_active = active_minutes_total("very_active_minutes", "fairly_active_minutes",
                                        "lightly_active_minutes")
    return (daily.join(t, ["id", "activity_date"], "left")
            .select("id", "activity_date", F.col("total_steps").alias("daily_steps"),
                    "minute_steps",
                    (F.col("total_steps").cast("long") - F.col("minute_steps")).alias("step_gap"),
                    daily_active.alias("daily_active_minutes"), "minute_active_minutes",
                    (daily_active - F.col("minute_active_minutes")).alias("active_gap")))


def feed_coverage_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: days with data in each feed and the number of weigh-ins."""
    src = TableSource(spark, tables_dir)
    null_day = F.lit(None).cast("date")
    parts = [
        src.daily_activity.select("id", F.lit("daily").alias("src"),
                                  F.col("activity_date").alias("day")),
        src.minute_calories.select("id", F.lit("minute").alias("src"),
                                   F.to_date("activity_minute").alias("day")),
        src.minute_sleep.select("id", F.lit("sleep").alias("src"), F.to_date("ts").alias("day")),
        src.heart_rate_seconds.select("id", F.lit("heart_rate").alias("src"),
                                      F.to_date("ts").alias("day")),
        src.weight_log_info.select("id", F.lit("weight").alias("src"), null_day.alias("day")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_day = (union.where(F.col("id").isNotNull())
               .groupBy("id", "src", "day").agg(F.count(F.lit(1)).alias("n")))

    def days_of(name):
        return F.count(F.when((F.col("src") == name) & F.col("day").isNotNull(), 1))

    return (per_day.groupBy("id")
            .agg(days_of("daily").alias("daily_days"), days_of("minute").alias("minute_days"),
                 days_of("sleep").alias("sleep_days"),
                 days_of("heart_rate").alias("heart_rate_days"),
                 F.coalesce(F.sum(F.when(F.col("src") == "weight", F.col("n"))), F.lit(0))
                 .alias("weigh_ins")))


# ---------------------------------------------------------------- data quality

INPUT_TABLES = ["daily_activity", "minute_calories", "minute_intensities", "minute_mets",
                "minute_steps", "minute_sleep", "heart_rate_seconds", "weight_log_info"]


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows in each input table."""
    src = TableSource(spark, tables_dir)
    out = None
    for name in INPUT_TABLES:
        part = duplicate_summary(getattr(src, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def daily_activity_restated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days reported more than once with different figures."""
    daily = TableSource(spark, tables_dir).daily_activity.where(F.col("id").isNotNull())
    versions = daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("id", "activity_date")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("total_steps").alias("min_steps"), F.max("total_steps").alias("max_steps"),
                 F.min("calories").alias("min_calories"), F.max("calories").alias("max_calories"))
            .where(F.col("versions") >= 2))


def _feeds(src: TableSource) -> list[tuple[str, DataFrame, str, str]]:
    return [
        ("calories", src.minute_calories, "activity_minute", "calories"),
        ("intensities", src.minute_intensities, "activity_minute", "intensity"),
        ("mets", src.minute_mets, "activity_minute", "mets"),
        ("steps", src.minute_steps, "activity_minute", "steps"),
        ("sleep", src.minute_sleep, "ts", "value"),
        ("heart_rate", src.heart_rate_seconds, "ts", "value"),
    ]


def validate_minute_feeds(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Check the six feeds; write passing rows to clean tables and failing rows,
    with the checks they fail, to one quarantine table; return failures per
    feed and check (always 24 rows)."""
    out = output_dir or new_run_dir(spark, "validate_minute_feeds")
    src = TableSource(spark, tables_dir)
    quarantined = None
    for feed, df, time_col, value_col in _feeds(src):
        low, high = FEED_RANGES[feed]
        checked = check_feed(df, time_col, value_col, low, high)
        write_table(checked.where(F.size("failed_checks") == 0).drop("failed_checks"),
                    f"{out}/clean/{feed}")
        bad = (checked.where(F.size("failed_checks") > 0)
               .select(F.lit(feed).alias("feed"), F.col("id"),
                       F.col(time_col).alias("ts"),
                       F.col(value_col).cast("double").alias("value"), "failed_checks"))
        quarantined = bad if quarantined is None else quarantined.unionByName(bad)
    stored = write_table(quarantined, f"{out}/quarantine")
    counts = (stored.select("feed", F.explode("failed_checks").alias("check"))
              .groupBy("feed", "check").agg(F.count(F.lit(1)).alias("failed_rows")))
    grid = spark.createDataFrame([(f, c) for f, *_ in _feeds(src) for c in CHECKS],
                                 "feed string, check string")
    return (grid.join(counts, ["feed", "check"], "left")
            .select("feed", "check",
                    F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows")))


def source_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled sample row (id and time) from each of the eight inputs."""
    src = TableSource(spark, tables_dir)
    times = {"daily_activity": midnight_of("activity_date"), "minute_calories": "activity_minute",
             "minute_intensities": "activity_minute", "minute_mets": "activity_minute",
             "minute_sleep": "ts", "minute_steps": "activity_minute",
             "heart_rate_seconds": "ts", "weight_log_info": "ts"}
    out = None
    for name, t in times.items():
        t = F.col(t) if isinstance(t, str) else t
        one = getattr(src, name).select(F.lit(name).alias("table_name"), "id",
                                        t.alias("ts")).limit(1)
        out = one if out is None else out.unionByName(one)
    return out
