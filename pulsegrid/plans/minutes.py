"""Minute-level jobs: the merged minute table, heart-rate downsampling and the
diagnostics of what the original merge pools, multiplies or loses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions import minute_key, minute_key_12h
from pulsegrid.operators.downsample import heart_rate_per_minute_12h, heart_rate_per_minute_24h
from pulsegrid.operators.merge import MINUTE_COLUMNS, merge_minutes_corrected, merge_minutes_reference
from pulsegrid.schemas import MINUTE_TABLE
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.declared import filled_table
from pulsegrid.sources.sinks import write_csv, write_table


FEEDS = ["minute_calories", "minute_intensities", "minute_mets", "minute_steps",
         "minute_sleep", "heart_rate_seconds"]


def _feeds(spark: SparkSession, tables_dir: str, users: DataFrame | None) -> list[DataFrame]:
    """The six feeds, of the users in ``users`` (id) only if it is given."""
    src = TableSource(spark, tables_dir)
    feeds = [getattr(src, name) for name in FEEDS]
    return feeds if users is None else [f.join(users, "id", "left_semi") for f in feeds]


def minute_table(spark: SparkSession, tables_dir: str, users: DataFrame | None = None,
                 columns: Sequence[str] = MINUTE_COLUMNS) -> DataFrame:
    """The merged minute table with the original merge's semantics: all its rows, in the given columns."""
    return merge_minutes_reference(*_feeds(spark, tables_dir, users), columns=columns)


def corrected_minute_table(spark: SparkSession, tables_dir: str,
                           users: DataFrame | None = None) -> DataFrame:
    """The merged minute table as intended: one row per (id, minute)."""
    return merge_minutes_corrected(*_feeds(spark, tables_dir, users))


def all_minute_data(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """Attach intensity, METs, sleep, steps and heart rate to every calorie minute.

    Fills the declared eight-column table (NULL ids already removed) by column
    position and exports it as CSV with a header, sorted by id then ts; returns the
    stored table.
    """
    out = output_dir or new_run_dir(spark, "all_minute_data")
    stored = filled_table(minute_table(spark, tables_dir), MINUTE_TABLE, f"{out}/table")
    write_csv(stored.orderBy("id", "ts"), f"{out}/csv")
    return stored


def all_minute_data_corrected(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Corrected minute merge, stored partitioned by calendar day."""
    out = output_dir or new_run_dir(spark, "all_minute_data_corrected")
    merged = corrected_minute_table(spark, tables_dir).withColumn("day", F.to_date("ts"))
    stored = write_table(merged, f"{out}/table", partition_by=["day"], cluster_by=["id", "ts"])
    return stored.drop("day")


def heart_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated integer mean heart rate per user and 12-hour minute key."""
    return heart_rate_per_minute_12h(TableSource(spark, tables_dir).heart_rate_seconds)


def heart_rate_per_minute_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact heart-rate statistics per user and clock minute."""
    return heart_rate_per_minute_24h(TableSource(spark, tables_dir).heart_rate_seconds)


def active_intensities_of(minutes: DataFrame) -> DataFrame:
    """The intensity of every active minute, duplicates kept."""
    return minutes.where(F.col("intensity") > 0).select("intensity")


def active_intensities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intensity of every active minute of the merged table (histogram input)."""
    return active_intensities_of(minute_table(spark, tables_dir, columns=["intensity"]))


def active_intensity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active minutes per intensity level and each level's share of them."""
    counts = (active_intensities_of(minute_table(spark, tables_dir, columns=["intensity"]))
              .groupBy("intensity").agg(F.count(F.lit(1)).alias("minutes")))
    # After the groupBy there is one row per level (a handful), so this
    # unpartitioned window only ever sees those few rows.
    total = F.sum("minutes").over(Window.partitionBy())
    return counts.select("intensity", "minutes",
                         (F.col("minutes") / total).cast("double").alias("share"))


def feed_orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, readings the merge loses because their minute has no calorie row.

    Each feed is reduced to counts per (id, minute) before it meets the
    distinct calorie keys, so the anti-match is one left join of partial
    aggregates.
    """
    src = TableSource(spark, tables_dir)
    cal_keys = (src.minute_calories.where(F.col("id").isNotNull())
                .select("id", F.col("activity_minute").alias("minute"))
                .distinct().withColumn("_has_calories", F.lit(True)))
    feeds = [
        ("intensities", src.minute_intensities, "activity_minute"),
        ("mets", src.minute_mets, "activity_minute"),
        ("steps", src.minute_steps, "activity_minute"),
        ("sleep", src.minute_sleep, "ts"),
        ("heart_rate", src.heart_rate_seconds, "ts"),
    ]
    per_key = None
    for name, df, time_col in feeds:
        part = (df.where(F.col("id").isNotNull())
                .select(F.lit(name).alias("feed"), "id", minute_key(time_col).alias("minute")))
        per_key = part if per_key is None else per_key.unionByName(part)
    per_key = per_key.groupBy("feed", "id", "minute").agg(F.count(F.lit(1)).alias("_n"))
    matched = per_key.join(cal_keys, ["id", "minute"], "left")
    agg = (matched.groupBy("feed")
           .agg(F.sum("_n").alias("total_rows"),
                F.sum(F.when(F.col("_has_calories").isNull(), F.col("_n")).otherwise(0))
                .alias("orphan_rows")))
    names = spark.createDataFrame([(n,) for n, _, _ in feeds], "feed string")
    return (names.join(agg, ["feed"], "left")
            .select("feed",
                    F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"))
            .withColumn("orphan_share",
                        F.when(F.col("total_rows") > 0,
                               F.col("orphan_rows") / F.col("total_rows"))))


def heart_rate_pooled_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12-hour minute keys that pool morning and afternoon readings of one day."""
    hr = TableSource(spark, tables_dir).heart_rate_seconds.where(F.col("id").isNotNull())
    am = F.hour("ts") < 12
    return (hr.groupBy("id", minute_key_12h("ts").alias("minute"))
            .agg(F.count(F.when(am, 1)).alias("am_readings"),
                 F.count(F.when(~am, 1)).alias("pm_readings"),
                 F.sum("value").alias("_sum"), F.count("value").alias("_n"),
                 F.avg(F.when(am, F.col("value"))).alias("am_mean"),
                 F.avg(F.when(~am, F.col("value"))).alias("pm_mean"))
            .where((F.col("am_readings") > 0) & (F.col("pm_readings") > 0))
            .select("id", "minute", "am_readings", "pm_readings",
                    F.when(F.col("_n") > 0, F.call_function("div", "_sum", "_n"))
                    .cast("double").alias("pooled_mean"),
                    "am_mean", "pm_mean"))


def sleep_multi_reading_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-minutes holding two or more sleep readings (they multiply merged rows)."""
    sleep = TableSource(spark, tables_dir).minute_sleep.where(F.col("id").isNotNull())
    return (sleep.groupBy("id", minute_key("ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("readings") >= 2))
