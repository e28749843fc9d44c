"""The history of users' daily figures: every version with the time it was valid.

Devices upload a day again and again until its totals are final, restate some days
later and delete others. The history keeps what was known at any moment.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.plans.incremental import USER_BUCKETS
from pulsegrid.plans.user_tables import merge_batch, stored_rows
from pulsegrid.schemas import DAILY_HISTORY
from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource

FIGURES = ["total_steps", "active_minutes", "calories"]


def versions_of(uploads: DataFrame) -> DataFrame:
    """The versions of each user's day, from all uploads of it.

    Of uploads at one moment the one with the largest number counts, of equal ones a deletion and
    then the one with the largest figures. Figures sent again unchanged prolong a version.
    """
    day = ["id", "activity_date"]
    # A struct's largest value follows its fields in order, with NULL smallest.
    known = (uploads.groupBy(*day, "synced_at").agg(F.max(F.struct("sync_id", "is_deleted", *FIGURES)).alias("upload"))
             .select(*day, "synced_at", F.when(~F.col("upload.is_deleted"), F.struct(*[f"upload.{c}" for c in FIGURES])).alias("figures")))
    in_order = Window.partitionBy(*day).orderBy("synced_at")
    changes = (known.withColumn("before", F.lag("figures").over(in_order))
               .where(~F.col("figures").eqNullSafe(F.col("before"))))
    return (changes.withColumn("valid_to", F.lead("synced_at").over(in_order)).where("figures is not null")
            .select(*day, "figures.*", F.col("synced_at").alias("valid_from"), "valid_to"))


def merge_uploads(uploads: DataFrame, table_dir: str, batch_id: int, buckets: int = USER_BUCKETS) -> None:
    """Merge a batch of uploads into the stored history; batches may come in any order and again."""
    merge_batch(uploads, table_dir, batch_id, DAILY_HISTORY, versions_of, buckets)


def history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored history."""
    return stored_rows(spark, table_dir, DAILY_HISTORY)


def days_as_of(versions: DataFrame, moment: datetime.datetime) -> DataFrame:
    """All days with the figures known at ``moment``."""
    at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    return (versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("id", "activity_date", *FIGURES))


def daily_activity_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of users' daily figures, merged from the uploads and stored."""
    out = output_dir or new_run_dir(spark, "daily_activity_history")
    merge_uploads(TableSource(spark, tables_dir).daily_activity_syncs, out, batch_id=0)
    return history(spark, out)
