"""Downsampling of second-level heart rate to minutes and hours.

All of these are one ``groupBy`` with partial aggregation, so each task
reduces its rows before the shuffle.  A user with a large share of all
readings is spread over as many reducers as it has distinct minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import int_mean, minute_key, minute_key_12h


def heart_rate_per_minute_12h(heart_rate: DataFrame) -> DataFrame:
    """One row per (id, 12-hour minute key): the truncated integer mean.

    Readings at 03:07 and 15:07 of one day share the key 03:07.  NULL ids form
    one group.  ``heart_rate`` is the mean of the non-NULL values truncated
    toward zero, as double; ``readings`` counts rows including NULL values.
    """
    return (heart_rate
            .groupBy("id", minute_key_12h("ts").alias("minute"))
            .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"),
                 F.count(F.lit(1)).alias("readings"))
            .select("id", "minute",
                    int_mean("_sum", "_n").cast("double").alias("heart_rate"),
                    "readings"))


def heart_rate_per_minute_24h(heart_rate: DataFrame) -> DataFrame:
    """One row per (id, clock minute): exact mean, row count, minimum, maximum."""
    return (heart_rate
            .groupBy("id", minute_key("ts").alias("minute"))
            .agg(F.avg("value").alias("heart_rate"),
                 F.count(F.lit(1)).alias("readings"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))
