"""Phases of steady gain, loss or standstill in users' weight histories."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans.weight import POUNDS_PER_KG
from pulsegrid.sources import TableSource

SHORTEST = 3  # days with weigh-ins
PER_PHASE = 10.0  # square pounds that one more phase must save
_SAME = 1e-7  # costs that differ by less are equal


def phases_of(days: np.ndarray, pounds: np.ndarray) -> list[tuple[int, int, float, float]]:
    """(first, end, slope, intercept) of the cheapest division of a weight history into lines.

    From the last day back to the first, the cheapest division of the rest of the history is known
    for every later day, so each step tries all lengths of one phase. Running sums give the
    squared distances from any phase's line at once.
    """
    n = len(days)
    x, y = days - days.mean(), pounds - pounds.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def lines(first: int, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        size = ends - first
        sx, sy, sxx, sxy, syy = sums[:, ends] - sums[:, first:first + 1]
        sxx, sxy, syy = sxx - sx * sx / size, sxy - sx * sy / size, syy - sy * sy / size
        slope = sxy / sxx
        return np.maximum(syy - slope * sxy, 0), slope, (sy - slope * sx) / size

    cost, count, next_ = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for first in range(n - SHORTEST, -1, -1):
        ends = np.arange(first + SHORTEST, n + 1)
        total = lines(first, ends)[0] + PER_PHASE + cost[ends]
        ends = ends[total <= total.min() + _SAME]
        end = ends[np.lexsort((-ends, count[ends]))[0]]
        cost[first], count[first], next_[first] = total.min(), count[end] + 1, end
    found, first = [], 0
    while first < n:
        end = int(next_[first])
        _, slope, middle = (v[0] for v in lines(first, np.array([end])))
        found.append((first, end, slope, middle + pounds.mean() - slope * days.mean()))
        first = end
    return found


def weight_phases_of(log: DataFrame) -> DataFrame:
    """id, phase, start_day, end_day, weigh_in_days, start_pounds and end_pounds of every phase.

    A day counts with its last weigh-in, so what reaches one task is at most one row
    for each day of a user's life. Users with fewer than three such days are left out.
    """

    def divided(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day")
        days, pounds = history["day"].to_numpy(np.float64), history["pounds"].to_numpy()
        rows = []
        if len(days) >= SHORTEST:
            for phase, (first, end, slope, intercept) in enumerate(phases_of(days, pounds), 1):
                start, stop = days[first], days[end - 1]
                rows.append((key[0], phase, int(start), int(stop), end - first, intercept + slope * start, intercept + slope * stop))
        return pd.DataFrame(rows, columns=["id", "phase", "start", "stop", "weigh_in_days", "start_pounds", "end_pounds"])

    latest = F.max(F.struct("ts", "log_id", "weight_kg"))
    days = (log.where("id is not null").groupBy("id", F.unix_date(F.to_date("ts")).alias("day")).agg(latest.alias("latest"))
            .select("id", "day", (F.col("latest.weight_kg").cast("double") * POUNDS_PER_KG).alias("pounds")))
    found = days.groupBy("id").applyInPandas(
        divided, "id long, phase int, start int, stop int, weigh_in_days long, start_pounds double, end_pounds double")
    return found.select("id", "phase", F.date_from_unix_date("start").alias("start_day"), F.date_from_unix_date("stop").alias("end_day"),
                        "weigh_in_days", "start_pounds", "end_pounds")


def weight_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's weight history as phases, and so the days on which the trend changed."""
    return weight_phases_of(TableSource(spark, tables_dir).weight_log_info)
