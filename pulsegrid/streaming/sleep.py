"""Reports on every sleep, kept up to date while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions import minute_key, minutes_between
from pulsegrid.operators.merge import sleep_pick_code, sleep_pick_value
from pulsegrid.operators.sequence import last_known, previous_row
from pulsegrid.plans.incremental import USER_BUCKETS
from pulsegrid.plans.user_tables import merge_batch, stored_rows
from pulsegrid.schemas import SLEEP_REPORTS
from pulsegrid.session import new_run_dir
from pulsegrid.streaming.sources import run_until_caught_up, stream_table

PAUSE = 60  # minutes without a reading that a sleep can have
ASLEEP, AWAKE = 1, 3


def sleep_minutes(readings: DataFrame) -> DataFrame:
    """(id, minute, code): each minute's first reading, in a form that later readings can be merged into."""
    return (readings.groupBy("id", minute_key("ts").alias("minute"))
            .agg(F.min(sleep_pick_code(F.col("ts"), F.col("value"))).alias("code")))


def sleep_reports(minutes: DataFrame) -> DataFrame:
    """One row per sleep, from the minutes of ``sleep_minutes``; a minute may occur several times.

    A user's minutes are put in order day by day only; a sleep is gathered once its first
    minute is known.
    """
    values = minutes.groupBy("id", "minute").agg(F.min("code").alias("code")).select(
        "id", "minute", sleep_pick_value(F.col("code")).alias("value"))
    day = F.to_date("minute")
    gap = minutes_between("prev_minute", "minute")
    begins = previous_row(values, "id", day, ["minute"], ["minute"]).withColumn(
        "begins", F.when(F.col("prev_minute").isNull() | (gap > PAUSE), F.col("minute")))
    sleeps = last_known(begins, "id", day, ["minute"], "begins", "first_minute")
    in_order = Window.partitionBy("id", "first_minute").orderBy("minute")
    changed = F.lag("minute").over(in_order).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(in_order))
    runs = (sleeps.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_order))
            .groupBy("id", "first_minute", "run")
            .agg(F.first("value").alias("value"), F.min("minute").alias("start"), F.max("minute").alias("end"), F.count("*").alias("n")))
    asleep, awake = F.col("value") == ASLEEP, F.col("value") == AWAKE
    return (runs.groupBy("id", "first_minute")
            .agg(F.max("end").alias("last_minute"), F.sum("n").alias("minutes"),
                 F.coalesce(F.sum(F.when(asleep, F.col("n"))), F.lit(0)).alias("asleep_minutes"),
                 F.coalesce(F.max(F.when(asleep, F.col("n"))), F.lit(0)).alias("longest_sleep_minutes"),
                 F.min(F.when(asleep, F.col("start"))).alias("fell_asleep"), F.max(F.when(asleep, F.col("start"))).alias("slept_last"),
                 F.collect_list(F.when(awake, F.col("start"))).alias("awake"))
            .select("id", "first_minute", "last_minute", "minutes", "asleep_minutes",
                    minutes_between("first_minute", "fell_asleep").alias("minutes_to_sleep"), "longest_sleep_minutes",
                    F.size(F.filter("awake", lambda a: (a > F.col("fell_asleep")) & (a < F.col("slept_last"))))
                    .cast("long").alias("awakenings")))


def sleep_reports_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None, buckets: int = USER_BUCKETS) -> DataFrame:
    """Time to fall asleep, awakenings and longest unbroken sleep of every sleep, from a stream of readings.

    Every micro-batch is merged into the stored reports: its users' sleeps are derived
    anew from all their minutes, so a late reading that closes a pause joins two sleeps. No reading is
    too late. A restarted stream goes on from its checkpoint, and a repeated batch replaces itself.
    """
    out = output_dir or new_run_dir(spark, "sleep_reports_stream")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(sleep_minutes(batch), out, batch_id, SLEEP_REPORTS, sleep_reports, buckets)

    readings = stream_table(spark, tables_dir, "minute_sleep", max_files_per_trigger)
    run_until_caught_up(readings.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return stored_rows(spark, out, SLEEP_REPORTS)
