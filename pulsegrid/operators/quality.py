"""Row checks of the sensor feeds: missing ids, times and values, and values
outside their possible range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKS = ["null_id", "null_time", "null_value", "out_of_range"]


def failed_checks(id_col: Column, time_col: Column, value_col: Column, low, high) -> Column:
    """Array of the names of the checks a row fails (empty when it passes)."""
    out_of_range = value_col.isNotNull() & ((value_col < low) | (value_col > high))
    return F.array_compact(F.array(
        F.when(id_col.isNull(), F.lit("null_id")),
        F.when(time_col.isNull(), F.lit("null_time")),
        F.when(value_col.isNull(), F.lit("null_value")),
        F.when(out_of_range, F.lit("out_of_range"))))


def check_feed(df: DataFrame, time_col: str, value_col: str, low, high) -> DataFrame:
    """``df`` with a ``failed_checks`` array column."""
    return df.withColumn("failed_checks", failed_checks(F.col("id"), F.col(time_col),
                                                        F.col(value_col), low, high))
