"""Incremental builds of stored tables: the merged minute table one day per
run, late sleep and heart-rate readings merged into the corrected table, and
later weigh-ins merged into the enriched weight log.

Stored tables are partitioned (by day, or by a hash bucket of the user), and
every run rewrites only the partitions it touches.  A rerun therefore replaces its
own output instead of adding to it.  Merges write new versions of their partitions
and switch to them last (:mod:`pulsegrid.sources.versions`), so a merge that stops
at any moment loses nothing and can be repeated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.operators.merge import (
    MINUTE_COLUMNS,
    finish_minutes,
    merge_minutes_reference,
    minute_feed_rows,
    minute_state,
)
from pulsegrid.plans.weight import ENRICHED_COLUMNS, enrich_weight_log
from pulsegrid.schemas import MINUTE_TABLE, STORED_WEIGHT_LOG
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import path_exists, write_batch, write_table
from pulsegrid.sources.tables import load_table
from pulsegrid.sources.versions import current_rows, write_version

# The stored corrected minute table, with its partition column.
MINUTES_BY_DAY = T.StructType([*MINUTE_TABLE.fields, T.StructField("day", T.DateType())])

# Number of hash buckets the stored weight log is partitioned into; a merge
# rewrites the buckets of the users it touches.
USER_BUCKETS = 32


# ---------------------------------------------------------------- minute table by day

# The feeds of the minute merge, in its order, with their time columns.
FEEDS = {"minute_calories": "activity_minute", "minute_intensities": "activity_minute", "minute_mets": "activity_minute",
         "minute_steps": "activity_minute", "minute_sleep": "ts", "heart_rate_seconds": "ts"}


def _on_day(df: DataFrame, time_col: str, day: datetime.date) -> DataFrame:
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + datetime.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def store_feeds_by_day(spark: SparkSession, tables_dir: str, by_day: str) -> dict[str, DataFrame]:
    """Store the six feeds with a folder for each calendar day, named by the column ``day``.

    A build of many days then reads each reading twice, not once for every day. The minutes
    of the hour spread a day over several tasks and files.
    """
    stored = {}
    for name, time_col in FEEDS.items():
        rows = load_table(spark, tables_dir, name).withColumn("day", F.to_date(time_col))
        stored[name] = write_table(rows.repartition("day", F.minute(time_col)), f"{by_day}/{name}", ["day"])
    return stored


def build_minute_day(spark: SparkSession, tables_dir: str, day: datetime.date,
                     table_path: str, by_day: dict[str, DataFrame] | None = None) -> None:
    """Merge one calendar day's calorie minutes with that day's readings and
    replace that day's partition of the stored minute table.

    The 12-hour key keeps the date, so a day's rows depend only on readings
    of the same day; the time-range filters reach the Parquet scans. With the feeds
    of :func:`store_feeds_by_day`, only the day's folders are read.
    """
    if by_day:
        feeds = [by_day[name].where(F.col("day") == F.lit(day)).drop("day") for name in FEEDS]
    else:
        feeds = [_on_day(load_table(spark, tables_dir, name), time_col, day) for name, time_col in FEEDS.items()]
    (merge_minutes_reference(*feeds).withColumn("day", F.lit(day.isoformat()).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))


def calorie_days(spark: SparkSession, tables_dir: str) -> list[datetime.date]:
    """The calendar days present in minute_calories (a list bounded by the
    calendar span, not by the data size)."""
    cal = TableSource(spark, tables_dir).minute_calories
    rows = cal.select(F.to_date("activity_minute").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def all_minute_data_daily_increment(spark: SparkSession, tables_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Build the merged minute table with one run per calendar day."""
    table = f"{output_dir or new_run_dir(spark, 'all_minute_data_daily')}/table"
    by_day = store_feeds_by_day(spark, tables_dir, new_run_dir(spark, "feeds-by-day"))
    for day in calorie_days(spark, tables_dir):
        build_minute_day(spark, tables_dir, day, table, by_day)
    return spark.read.schema(MINUTES_BY_DAY).parquet(table) if path_exists(spark, table) else (
        spark.createDataFrame([], MINUTES_BY_DAY))


# ---------------------------------------------------------------- late readings

def store_minute_feeds(calories: DataFrame, intensities: DataFrame, mets: DataFrame,
                       steps: DataFrame, table_dir: str) -> None:
    """Store the corrected minute table of the four minute feeds, by day."""
    minutes = finish_minutes(minute_state(minute_feed_rows(calories, intensities, mets, steps)))
    _store_days(minutes, table_dir)


def _store_days(minutes: DataFrame, table_dir: str) -> None:
    """New versions of the days in ``minutes``; each task writes a run of days."""
    write_version(minutes.withColumn("day", F.to_date("ts")).repartitionByRange("day", "id", "ts"),
                  f"{table_dir}/minutes", "day")


def merge_late_readings(sleep: DataFrame, heart_rate: DataFrame, table_dir: str,
                        batch_id: int) -> None:
    """Upsert late sleep and heart-rate readings into the stored minute table.

    The batch's readings are reduced to mergeable per-minute state and stored
    under ``batch_id``; a repeated batch replaces itself.  The days it touches
    then get sleep and heart rate from the state of all batches, so repeating a
    batch, or finishing one that broke off, gives the same table.
    """
    spark = sleep.sparkSession
    state = ["_sleep", "_hr_sum", "_hr_n"]
    late = minute_state(minute_feed_rows(sleep=sleep, heart_rate=heart_rate))
    write_batch(late.select("id", "ts", *state), f"{table_dir}/late", batch_id)
    received = spark.read.parquet(f"{table_dir}/late").withColumn("day", F.to_date("ts"))
    # A short list: the calendar days of one batch.
    days = [r[0] for r in received.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    if not days:
        return
    readings = (received.where(F.col("day").isin(days)).groupBy("id", "ts", "day")
                .agg(F.min("_sleep").alias("_sleep"), F.sum("_hr_sum").alias("_hr_sum"),
                     F.sum("_hr_n").alias("_hr_n")))
    stored = (current_rows(spark, f"{table_dir}/minutes", MINUTES_BY_DAY, [f"day={day}" for day in days])
              .drop("sleep_score", "heart_rate"))
    _store_days(finish_minutes(stored.join(readings, ["id", "ts", "day"], "full")), table_dir)


def stored_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored minute table."""
    return current_rows(spark, f"{table_dir}/minutes", MINUTES_BY_DAY).select(*MINUTE_COLUMNS)


def all_minute_data_late_merge(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Store the minute feeds first, then merge sleep and heart rate as a late
    batch; the result equals the corrected minute table of all six feeds."""
    out = output_dir or new_run_dir(spark, "all_minute_data_late_merge")
    src = TableSource(spark, tables_dir)
    store_minute_feeds(src.minute_calories, src.minute_intensities, src.minute_mets,
                       src.minute_steps, out)
    merge_late_readings(src.minute_sleep, src.heart_rate_seconds, out, batch_id=1)
    return stored_minutes(spark, out)


# ---------------------------------------------------------------- weight log merges

def user_bucket(id_col: Column | str, buckets: int = USER_BUCKETS) -> Column:
    """Stable hash bucket of a user id (NULL ids share one bucket)."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _enriched_with_bucket(log: DataFrame, buckets: int) -> DataFrame:
    return enrich_weight_log(log).withColumn("bucket", user_bucket("id", buckets))


def store_weight_log(log: DataFrame, table_dir: str, buckets: int = USER_BUCKETS) -> None:
    """Store weigh-ins as batch 0 and their enrichment by user bucket."""
    write_batch(log, f"{table_dir}/weigh_ins", 0)
    write_version(_enriched_with_bucket(log, buckets), f"{table_dir}/enriched", "bucket")


def merge_weight_log(batch: DataFrame, table_dir: str, batch_id: int,
                     buckets: int = USER_BUCKETS) -> None:
    """Add a batch of weigh-ins and recompute the enrichment of the users in it.

    A user's counts and changes depend on all their weigh-ins, including earlier
    ones whose successor changed, so affected users are enriched from their
    complete history; the rows of other users stay as stored.  The batch is kept
    under its own id (1 or more), so a repeated batch replaces itself.
    """
    spark = batch.sparkSession
    write_batch(batch, f"{table_dir}/weigh_ins", batch_id)
    received = spark.read.schema(batch.schema).parquet(f"{table_dir}/weigh_ins")
    users = received.where(F.col("batch_id") == batch_id).select(F.col("id").alias("_user")).distinct()
    touched = [r[0] for r in users.select(user_bucket("_user", buckets)).distinct().collect()]
    if not touched:
        return
    same = F.col("id").eqNullSafe(F.col("_user"))
    history = received.join(users, same, "left_semi").select(*batch.columns)
    stored = current_rows(spark, f"{table_dir}/enriched", STORED_WEIGHT_LOG, [f"bucket={b}" for b in touched])
    write_version(stored.join(users, same, "left_anti").unionByName(_enriched_with_bucket(history, buckets)),
                  f"{table_dir}/enriched", "bucket")


def enriched_weight_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored enriched weight log."""
    return current_rows(spark, f"{table_dir}/enriched", STORED_WEIGHT_LOG).select(*ENRICHED_COLUMNS)


def weight_log_upsert_of(spark: SparkSession, first_load: DataFrame, batch: DataFrame,
                         output_dir: str | None = None) -> DataFrame:
    """Store the enriched first load, merge the later batch, return the table."""
    out = output_dir or new_run_dir(spark, "weight_log_upsert")
    store_weight_log(first_load, out)
    merge_weight_log(batch, out, batch_id=1)
    return enriched_weight_log(spark, out)
