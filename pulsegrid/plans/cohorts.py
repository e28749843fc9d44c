"""Users as groups: how long they keep wearing the device, and who walks alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.session import new_run_dir
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import write_table

# ---------------------------------------------------------------- retention


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def retention_of(daily: DataFrame) -> DataFrame:
    """Per starting week and week since: how many of its users wore the device.

    Days are reduced to weeks of a user before anything is joined or counted.
    """
    weeks = (daily.where("id is not null and total_steps > 0").select("id", _monday(F.col("activity_date")).alias("week")).distinct())
    starts = weeks.groupBy("id").agg(F.min("week").alias("start_week"))
    users = starts.groupBy("start_week").agg(F.count("*").alias("users"))
    active = weeks.join(starts, "id").groupBy("start_week", "week").agg(F.count("*").alias("active_users"))
    return active.join(users, "start_week").select(
        "start_week", (F.datediff("week", "start_week") / 7).cast("int").alias("weeks_later"), "users", "active_users",
        (F.col("active_users") / F.col("users")).alias("share"))


def device_use_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users still wear the device in the weeks after they began, by starting week."""
    return retention_of(TableSource(spark, tables_dir).daily_activity)


# ---------------------------------------------------------------- similar users

HOURS = 168  # of a week
MOST_LANDMARKS = 4096


def walking_weeks(steps: DataFrame) -> DataFrame:
    """(id, week): each user's steps in the 168 hours of a week, scaled to length 1. Users without steps are left out."""
    hour = F.weekday("activity_minute") * 24 + F.hour("activity_minute")
    sums = (steps.where("id is not null and steps is not null").groupBy("id", "activity_minute").agg(F.min("steps").alias("steps"))
            .groupBy("id", hour.alias("hour")).agg(F.sum("steps").alias("steps")).where("steps <> 0"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "steps")))
    length = F.sqrt(F.sum(F.col("steps").cast("double") * F.col("steps")))
    return sums.groupBy("id").agg(by_hour.alias("by_hour"), length.alias("length")).select("id", F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0)) / F.col("length")).alias("week"))


def most_similar(weeks: DataFrame, top: int = 10, around: int = 2000, visits: int = 12) -> DataFrame:
    """(id, similar_id, rank, similarity): for each user the ``top`` users with the largest cosine.

    One user in ``around``, MOST_LANDMARKS at most, is a landmark. Everyone belongs to the landmark
    most like them and is compared with the users of the ``visits`` landmarks most like
    them, not with all. Large neighbourhoods are cut into blocks of about ``around`` users, and so are
    their visitors, so no group outgrows a task. With up to ``visits`` landmarks the result is exact.
    """
    n = weeks.count()
    wanted = min(max(n // around, 1), MOST_LANDMARKS)
    # A bounded sample; the hash makes it the same in every run.
    chosen = weeks.orderBy(F.xxhash64("id"), "id").limit(wanted).toPandas()["week"]
    landmarks = np.stack(chosen) if len(chosen) else np.zeros((1, HOURS))

    @F.pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        likeness = np.stack(batch) @ landmarks.T
        return pd.Series(list(np.argsort(-likeness, axis=1, kind="stable")[:, :visits].astype(np.int32)))

    placed = weeks.select("id", "week", nearest("week").alias("places"))
    # New columns, so that both sides can meet in one cogroup.
    members = placed.select((F.col("id") + 0).alias("id"), F.slice("week", 1, HOURS).alias("week"), F.col("places")[0].alias("place"))
    visitors = placed.select("id", "week", F.explode("places").alias("place"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("place").agg(F.ceil(F.count("*") / around).cast("int").alias(name))

    # One row per landmark.
    cuts = F.broadcast(blocks(members, "member_blocks").join(blocks(visitors, "visitor_blocks"), "place"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        return rows.join(cuts, "place").select("id", "week", "place", block.alias(f"{own}_block"),
                                               F.explode(F.sequence(F.lit(1), F.col(f"{other}_blocks"))).alias("_block")).withColumn(
            f"{other}_block", F.col("_block") - 1).drop("_block")

    def compared(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or asked.empty:
            return pd.DataFrame({"id": [], "similar_id": [], "similarity": []})
        asked = asked.sort_values("id")
        ids, others = asking["id"].to_numpy(), asked["id"].to_numpy()
        likeness = np.stack(asking["week"]) @ np.stack(asked["week"]).T
        likeness[ids[:, None] == others] = -1  # nobody is their own peer
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :top]
        found = pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "similar_id": others[best].ravel(),
                              "similarity": np.take_along_axis(likeness, best, axis=1).ravel()})
        return found[found["similarity"] >= 0]

    key = ["place", "member_block", "visitor_block"]
    found = (dealt(visitors, "visitor", "member").groupBy(*key).cogroup(dealt(members, "member", "visitor").groupBy(*key))
             .applyInPandas(compared, "id long, similar_id long, similarity double"))
    in_order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return (found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
            .select("id", "similar_id", "rank", "similarity"))


def similar_users(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each user the ten users whose week of walking is most like theirs."""
    out = output_dir or new_run_dir(spark, "similar_users")
    return most_similar(write_table(walking_weeks(TableSource(spark, tables_dir).minute_steps), f"{out}/weeks"))
