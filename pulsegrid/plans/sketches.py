"""Approximate distribution and cardinality reports.

``percentile_approx`` and the HLL sketch aggregates are mergeable summaries:
each task builds a bounded-size sketch per group and only the sketches are
shuffled, so a group holding a large share of all rows costs no more memory
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import weekday_number
from pulsegrid.sources import TableSource

# Rank accuracy of the quantile summaries: the relative rank error is at most
# 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000
# log2 of the number of HLL buckets; 2^14 buckets give about 0.8% relative
# standard error, and small counts stay exact in the sketch's list mode.
HLL_LG_K = 14


def heart_rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of heart rate per user and day."""
    hr = TableSource(spark, tables_dir).heart_rate_seconds.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (hr.groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "day", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def active_users_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct users with heart-rate readings per day."""
    hr = TableSource(spark, tables_dir).heart_rate_seconds
    return (hr.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.hll_sketch_agg("id", HLL_LG_K).alias("_sketch"))
            .select("day", "readings", F.hll_sketch_estimate("_sketch").alias("users")))


def steps_quantiles_by_weekday_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of daily step totals per day of the week."""
    daily = TableSource(spark, tables_dir).daily_activity.where(F.col("total_steps").isNotNull())
    q = F.percentile_approx("total_steps", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (daily.groupBy(weekday_number("activity_date").alias("day_num"))
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("day_num", "days", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
