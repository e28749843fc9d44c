"""Streaming minute tables: per-minute heart rate, daily calories and the
corrected merged minute table, all kept current as late rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import minute_key
from pulsegrid.operators.merge import merge_minutes_corrected
from pulsegrid.session import new_run_dir
from pulsegrid.sources.sinks import newest_rows, write_batch
from pulsegrid.streaming.sources import run_until_caught_up, stream_table


def _appending(table: str):
    """Store each batch's updated rows under the batch's id."""
    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return append


def heart_rate_minute_stream(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute heart-rate statistics maintained from a stream of readings.

    No watermark is set, so no reading is ever dropped for arriving late: the
    state keeps every (id, minute), and a late reading re-emits its minute
    with updated statistics, which replace the stored row.
    """
    out = output_dir or new_run_dir(spark, "heart_rate_minute_stream")
    readings = stream_table(spark, tables_dir, "heart_rate_seconds", max_files_per_trigger)
    stats = (readings.groupBy("id", minute_key("ts").alias("minute"))
             .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"),
                  F.count(F.lit(1)).alias("readings"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value"))
             .select("id", "minute",
                     F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("heart_rate"),
                     "readings", "min_value", "max_value"))
    table = f"{out}/table"
    run_until_caught_up(stats.writeStream.outputMode("update")
                        .foreachBatch(_appending(table)),
                        f"{out}/checkpoint")
    return newest_rows(spark, table, ["id", "minute"])


def minute_calories_daily_stream(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running daily calorie totals per user from a stream of minute rows."""
    out = output_dir or new_run_dir(spark, "minute_calories_daily_stream")
    rows = (stream_table(spark, tables_dir, "minute_calories", max_files_per_trigger)
            .where(F.col("id").isNotNull()))
    totals = (rows.groupBy("id", F.to_date("activity_minute").alias("day"))
              .agg(F.sum("calories").alias("calories"), F.count(F.lit(1)).alias("minutes")))
    table = f"{out}/table"
    run_until_caught_up(totals.writeStream.outputMode("update")
                        .foreachBatch(_appending(table)),
                        f"{out}/checkpoint")
    return newest_rows(spark, table, ["id", "day"]).select("id", "day", "calories", "minutes")


def all_minute_data_stream(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The corrected merged minute table, built while all six feeds stream in.

    The corrected merge is a union of the feeds grouped on (id, minute), so
    the same plan runs as one streaming aggregation: each late row updates
    its minute's state and appends the minute's new version.
    """
    out = output_dir or new_run_dir(spark, "all_minute_data_stream")
    feeds = {name: stream_table(spark, tables_dir, name, max_files_per_trigger) for name in
             ["minute_calories", "minute_intensities", "minute_mets", "minute_steps",
              "minute_sleep", "heart_rate_seconds"]}
    merged = merge_minutes_corrected(feeds["minute_calories"], feeds["minute_intensities"],
                                     feeds["minute_mets"], feeds["minute_steps"],
                                     feeds["minute_sleep"], feeds["heart_rate_seconds"])
    table = f"{out}/table"
    run_until_caught_up(merged.writeStream.outputMode("update")
                        .foreachBatch(_appending(table)),
                        f"{out}/checkpoint")
    return newest_rows(spark, table, ["id", "ts"])
