"""Ordinary least-squares line fits as one distributed aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares_line(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: n, slope, intercept and r2 of the line ``y = intercept + slope * x``.

    Rows where either value is NULL are left out.  slope, intercept and r2
    are NULL when fewer than two rows remain or x has no variance.  The
    regression aggregates keep running moments, so the fit is a single
    partially aggregated pass.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.regr_sxx(y, x).alias("_sxx"),
                   F.regr_slope(y, x).alias("_slope"),
                   F.regr_intercept(y, x).alias("_intercept"),
                   F.regr_r2(y, x).alias("_r2"))
    fitted = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    return agg.select("n",
                      F.when(fitted, F.col("_slope")).alias("slope"),
                      F.when(fitted, F.col("_intercept")).alias("intercept"),
                      F.when(fitted, F.col("_r2")).alias("r2"))
