"""Alignment of the six sensor feeds into one per-user, per-minute table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import minute_key, minute_key_12h
from pulsegrid.operators.downsample import heart_rate_per_minute_12h

MINUTE_COLUMNS = ["id", "ts", "calories", "intensity", "mets", "sleep_score",
                  "num_of_steps", "heart_rate"]


def merge_minutes_reference(calories: DataFrame, intensities: DataFrame, mets: DataFrame,
                            steps: DataFrame, sleep: DataFrame, heart_rate: DataFrame,
                            columns: Sequence[str] = MINUTE_COLUMNS) -> DataFrame:
    """The original minute merge, quirks included, with the given columns.

    Rows come from the calorie feed (NULL ids removed, duplicates kept).  The
    intensity, METs and step feeds match on (id, minute) and every matching
    row yields its own output row.  Sleep readings match when their 12-hour
    minute key equals the calorie minute, again one row per reading, and heart
    rate is first reduced to one truncated mean per 12-hour key.  So minutes at
    00:xx and 13:00-23:59 never get sleep or heart rate, and readings without
    a calorie minute are lost.

    Exact copies in a feed are collapsed to one row with a count before the
    joins (a partial aggregate, so copies are combined before the shuffle);
    the joins then see distinct rows only, and the output multiplicity, the
    product of the matched counts, is restored at the end.  A group of copies
    holding a large share of a feed therefore never reaches a join buffer.
    All five joins are left joins on the calorie side's (id, ts), so the
    calorie side is exchanged once and AQE can split a skewed calorie key.
    Feeds whose values are not among ``columns`` only multiply rows, so they are
    counted together per (id, minute) and joined once.
    """
    cal = (calories.where(F.col("id").isNotNull())
           .select("id", F.col("activity_minute").alias("ts"), "calories"))

    def feed(df: DataFrame, value: str, alias: str, key=None) -> DataFrame:
        key = F.col("activity_minute") if key is None else key
        return (df.where(F.col("id").isNotNull())
                .select(F.col("id").alias("_id"), key.alias("_ts"), F.col(value).alias(alias)))

    feeds = {
        "intensity": feed(intensities, "intensity", "intensity"),
        "mets": feed(mets, "mets", "mets"),
        "sleep_score": feed(sleep, "value", "sleep_score", minute_key_12h("ts")),
        "num_of_steps": feed(steps, "steps", "num_of_steps"),
    }
    counts = [f.groupBy("_id", "_ts", alias).agg(F.count(F.lit(1)).alias("_n"))
              for alias, f in feeds.items() if alias in columns]
    if others := [alias for alias in feeds if alias not in columns]:
        rows = reduce(DataFrame.union, [feeds[alias].select("_id", "_ts", F.lit(alias).alias("_feed")) for alias in others])
        matches = [F.greatest(F.count_if(F.col("_feed") == alias), F.lit(1)) for alias in others]
        counts.append(rows.groupBy("_id", "_ts").agg(reduce(mul, matches).alias("_n")))
    out = cal.withColumn("_copies", F.lit(1).cast("long"))
    for f in counts:
        out = (out.join(f, (cal["id"] == f["_id"]) & (cal["ts"] == f["_ts"]), "left")
               .withColumn("_copies", F.col("_copies") * F.coalesce("_n", F.lit(1))).drop("_id", "_ts", "_n"))
    hr = heart_rate_per_minute_12h(heart_rate).select(
        F.col("id").alias("_heart_rate_id"), F.col("minute").alias("_heart_rate_ts"), "heart_rate")
    out = out.join(hr, (cal["id"] == hr["_heart_rate_id"]) & (cal["ts"] == hr["_heart_rate_ts"]),
                   "left")
    expanded = out.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
    return expanded.select(*columns)


def sleep_pick_code(ts: Column, value: Column) -> Column:
    """A sortable code of a sleep reading within its minute.

    The bits hold, from high to low, the reading's offset within the minute
    in microseconds (26 bits), a NULL-value flag and the value shifted to
    unsigned 16 bits.  The smallest code of a minute is therefore its earliest
    reading, a non-NULL value before NULL on equal times, then the smallest
    value.  A plain ``min`` over a long stays in hash aggregation, where a
    ``min`` over a struct would force a sort of all rows.
    """
    offset = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    missing = F.when(value.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    shifted = F.coalesce(value.cast("long"), F.lit(0)) + F.lit(32768)
    return offset * F.lit(1 << 17) + missing * F.lit(1 << 16) + shifted


def sleep_pick_value(code: Column) -> Column:
    """The sleep value held by a code of ``sleep_pick_code`` (NULL if none)."""
    is_null = F.shiftright(code, 16).bitwiseAND(F.lit(1)) == 1
    return F.when(code.isNotNull() & ~is_null,
                  (code.bitwiseAND(F.lit(0xFFFF)) - F.lit(32768)).cast("smallint"))


_EMPTY_FEED_VALUES = {
    "calories": "double", "intensity": "smallint", "mets": "smallint",
    "num_of_steps": "smallint", "_sleep": "long", "_hr": "int",
}


def minute_feed_rows(calories: DataFrame | None = None, intensities: DataFrame | None = None,
                     mets: DataFrame | None = None, steps: DataFrame | None = None,
                     sleep: DataFrame | None = None,
                     heart_rate: DataFrame | None = None) -> DataFrame:
    """The given feeds projected to one wide row per reading, keyed by
    (id, clock minute), with NULL in the columns of the other feeds.  Rows
    without an id are dropped."""
    def part(df: DataFrame, time_col: str, values: dict) -> DataFrame:
        cols = {name: F.lit(None).cast(t) for name, t in _EMPTY_FEED_VALUES.items()}
        cols.update(values)
        return (df.where(F.col("id").isNotNull())
                .select("id", minute_key(time_col).alias("ts"),
                        *[c.alias(name) for name, c in cols.items()]))

    parts = []
    if calories is not None:
        parts.append(part(calories, "activity_minute", {"calories": F.col("calories")}))
    if intensities is not None:
        parts.append(part(intensities, "activity_minute", {"intensity": F.col("intensity")}))
    if mets is not None:
        parts.append(part(mets, "activity_minute", {"mets": F.col("mets")}))
    if steps is not None:
        parts.append(part(steps, "activity_minute", {"num_of_steps": F.col("steps")}))
    if sleep is not None:
        parts.append(part(sleep, "ts", {"_sleep": sleep_pick_code(F.col("ts"), F.col("value"))}))
    if heart_rate is not None:
        parts.append(part(heart_rate, "ts", {"_hr": F.col("value")}))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def minute_state(rows: DataFrame) -> DataFrame:
    """Group feed rows on (id, minute) into mergeable per-minute state: the
    smallest value of each minute feed, the earliest sleep reading (ties to
    the smallest value, NULL last), and the heart-rate sum and count."""
    return (rows.groupBy("id", "ts")
            .agg(F.min("calories").alias("calories"),
                 F.min("intensity").alias("intensity"),
                 F.min("mets").alias("mets"),
                 F.min("num_of_steps").alias("num_of_steps"),
                 F.min("_sleep").alias("_sleep"),
                 F.sum("_hr").alias("_hr_sum"),
                 F.count("_hr").alias("_hr_n")))


def finish_minutes(state: DataFrame) -> DataFrame:
    """The merged minute columns from per-minute state."""
    return state.select(
        "id", "ts", "calories", "intensity", "mets",
        sleep_pick_value(F.col("_sleep")).alias("sleep_score"), "num_of_steps",
        F.when(F.col("_hr_n") > 0, F.col("_hr_sum") / F.col("_hr_n")).alias("heart_rate"))


def merge_minutes_corrected(calories: DataFrame, intensities: DataFrame, mets: DataFrame,
                            steps: DataFrame, sleep: DataFrame,
                            heart_rate: DataFrame) -> DataFrame:
    """The minute merge as intended: one row per (id, minute) seen in any feed.

    Minutes are on a 24-hour clock.  A minute feed holding several values in
    one minute gives its smallest non-NULL value; sleep gives the reading with
    the earliest time (ties to the smallest value, NULL last); heart rate is
    the exact mean of all non-NULL readings of the minute.

    Instead of five full outer joins, every feed is projected to the same wide
    row and the union is grouped once on (id, minute): a single shuffle, with
    partial aggregation before it.  The same plan also runs as a streaming
    aggregation.
    """
    rows = minute_feed_rows(calories, intensities, mets, steps, sleep, heart_rate)
    return finish_minutes(minute_state(rows))
