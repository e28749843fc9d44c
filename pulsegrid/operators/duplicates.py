"""Exact-duplicate accounting.

Grouping on every column treats NULL as equal to NULL.  Partial aggregation
collapses copies inside each task, so a group of copies holding a large share
of the table reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of identical rows of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """One row: total, distinct and duplicate rows and the largest copy count."""
    return (with_copies(df, "_copies")
            .agg(F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("_copies").alias("max_copies"))
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    F.col("distinct_rows").cast("long").alias("distinct_rows"),
                    (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows"))
                    .cast("long").alias("duplicate_rows"),
                    F.coalesce("max_copies", F.lit(0)).cast("long").alias("max_copies")))
