"""Sleep sessions and week-over-week activity trends per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions import active_minutes_total, minute_key, minutes_between
from pulsegrid.operators.merge import sleep_pick_code, sleep_pick_value
from pulsegrid.sources import TableSource

# A pause between two sleep readings longer than this many minutes ends a
# session; the readings of one night come once a minute.
SESSION_GAP_MINUTES = 60


# ---------------------------------------------------------------- sleep sessions

def sleep_minutes(sleep: DataFrame) -> DataFrame:
    """One sleep reading per (id, clock minute): the earliest reading of the
    minute, a non-NULL value before NULL on equal times, then the smallest
    value.  Rows without an id or time are dropped.

    A minute holds at most one row afterwards, so a (user, day) group of the
    result is bounded by 1,440 rows however many readings a shared id sends.
    """
    return (sleep.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("id", minute_key("ts").alias("minute"))
            .agg(F.min(sleep_pick_code(F.col("ts"), F.col("value"))).alias("_code"))
            .select("id", "minute", sleep_pick_value(F.col("_code")).alias("value")))


def _after_gap(prev: Column, cur: Column, gap_minutes: int) -> Column:
    return minutes_between(prev, cur) > F.lit(gap_minutes)


def sleep_sessions_of(sleep: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group each user's sleep minutes into sessions.

    A session starts at a user's first minute and at every minute more than
    ``gap_minutes`` after the previous one, so a night that crosses midnight
    stays one session.  Per session: first and last minute, the minutes with a
    reading, and how many of them were asleep (1), restless (2), awake (3) or
    without a value.

    The minutes are first cut into segments inside each (user, day), a window
    of at most 1,440 rows: a segment starts at a day's first minute or after a
    pause.  Each segment is reduced to one row of partial counts.  Only the
    segment table, which grows with the number of nights rather than readings,
    is then ordered per user to decide which segments open a session (a day's
    first segment may continue the night before) and summed per session.
    """
    minutes = sleep_minutes(sleep).withColumn("_day", F.to_date("minute"))
    in_day = Window.partitionBy("id", "_day").orderBy("minute")
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("minute").over(in_day)
    opens = prev.isNull() | _after_gap(prev, F.col("minute"), gap_minutes)
    value = F.col("value")
    segments = (minutes.withColumn("_opens", F.when(opens, F.col("minute")))
                .withColumn("_segment", F.max("_opens").over(running))
                .groupBy("id", "_segment")
                .agg(F.max("minute").alias("_last"),
                     F.count(F.lit(1)).alias("minutes"),
                     F.count(F.when(value == 1, 1)).alias("minutes_asleep"),
                     F.count(F.when(value == 2, 1)).alias("minutes_restless"),
                     F.count(F.when(value == 3, 1)).alias("minutes_awake"),
                     F.count(F.when(value.isNull(), 1)).alias("minutes_unscored")))
    per_user = Window.partitionBy("id").orderBy("_segment")
    prev_last = F.lag("_last").over(per_user)
    starts = prev_last.isNull() | _after_gap(prev_last, F.col("_segment"), gap_minutes)
    counts = ["minutes", "minutes_asleep", "minutes_restless", "minutes_awake",
              "minutes_unscored"]
    return (segments.withColumn("_starts", F.when(starts, F.col("_segment")))
            .withColumn("session_start", F.max("_starts").over(
                per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("id", "session_start")
            .agg(F.max("_last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in counts]))


def sleep_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sleep sessions per user, split at pauses of more than an hour."""
    return sleep_sessions_of(TableSource(spark, tables_dir).minute_sleep)


# ---------------------------------------------------------------- weekly trend

def week_start(d: Column) -> Column:
    """The Monday that opens the ISO week of date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def daily_versions(daily: DataFrame) -> DataFrame:
    """One summary per (id, day) of the daily table: a restated day counts once,
    with its version of the most steps, then most active minutes, then most
    calories (a later sync only adds readings).  Rows without an id or day are
    dropped.  Columns: id, day, steps, active_minutes, calories."""
    active = active_minutes_total("very_active_minutes", "fairly_active_minutes",
                                  "lightly_active_minutes")
    rows = (daily.where(F.col("id").isNotNull() & F.col("activity_date").isNotNull())
            .select("id", F.col("activity_date").alias("day"),
                    F.col("total_steps").cast("long").alias("steps"),
                    active.alias("active_minutes"),
                    F.col("calories").cast("long").alias("calories")))
    # NULL measures rank below every reading, which is never negative.
    rank = F.struct(*[F.coalesce(c, F.lit(-1).cast("long")).alias(f"_k{i}")
                      for i, c in enumerate(["steps", "active_minutes", "calories"])],
                    "steps", "active_minutes", "calories")
    return (rows.groupBy("id", "day").agg(F.max(rank).alias("_v"))
            .select("id", "day", "_v.steps", "_v.active_minutes", "_v.calories"))


def weekly_activity_trend_of(daily: DataFrame) -> DataFrame:
    """Per user and ISO week: days reported, total steps, active minutes and
    calories, and the change of steps and active minutes from the user's
    previous calendar week (NULL when that week has no report).

    The previous week comes from a lag over each user's weekly rows, a
    window that holds one row per week of the user and so grows with the time
    span, not with the number of readings.
    """
    days = daily_versions(daily)
    weekly = (days.groupBy("id", week_start(F.col("day")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("days"),
                   F.sum("steps").alias("total_steps"),
                   F.sum("active_minutes").alias("active_minutes"),
                   F.sum("calories").alias("calories")))
    per_user = Window.partitionBy("id").orderBy("week_start")
    ws = F.col("week_start")
    adjacent = F.lag("week_start").over(per_user) == F.date_sub(ws, 7)

    def change(c: str) -> Column:
        return F.when(adjacent, F.col(c) - F.lag(c).over(per_user))

    return weekly.select("id", "week_start",
                         F.year(F.date_add(ws, 3)).alias("iso_year"),
                         F.weekofyear(ws).alias("iso_week"),
                         "days", "total_steps", "active_minutes", "calories",
                         change("total_steps").alias("steps_change"),
                         change("active_minutes").alias("active_minutes_change"))


def weekly_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly activity totals per user and their change from the week before."""
    return weekly_activity_trend_of(TableSource(spark, tables_dir).daily_activity)


# ---------------------------------------------------------------- activity level

# Mean daily steps that open each activity level (steps per day, the common
# pedometer bands): below 5,000 sedentary, then lightly, fairly and very active.
ACTIVITY_LEVELS = [(0, "sedentary"), (5000, "lightly active"), (7500, "fairly active"),
                   (10000, "very active")]


def activity_level(mean_steps: Column) -> Column:
    """The band of ``ACTIVITY_LEVELS`` holding a mean daily step count (NULL
    when the mean is NULL)."""
    level = F.lit(None).cast("string")
    for floor, name in ACTIVITY_LEVELS:
        level = F.when(mean_steps >= floor, F.lit(name)).otherwise(level)
    return level


def user_activity_level_of(daily: DataFrame) -> DataFrame:
    """Per user: days reported, mean daily steps, active minutes and calories
    over those days (a restated day counted once, as in the weekly trend),
    and the activity level of the mean steps.

    One partially aggregated ``groupBy`` per level of detail: the day
    versions per (id, day), then the means per id, so a user with many rows
    is combined map-side before either shuffle.
    """
    days = daily_versions(daily)
    per_user = days.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("steps").alias("mean_daily_steps"),
        F.avg("active_minutes").alias("mean_active_minutes"),
        F.avg("calories").alias("mean_calories"))
    return per_user.withColumn("activity_level", activity_level(F.col("mean_daily_steps")))


def user_activity_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean daily activity and the activity level it falls in."""
    return user_activity_level_of(TableSource(spark, tables_dir).daily_activity)


# ---------------------------------------------------------------- sedentary bouts

# A sedentary bout at least this many minutes long counts as a long bout.
LONG_BOUT_MINUTES = 30


def sedentary_bouts_of(intensities: DataFrame,
                       long_bout_minutes: int = LONG_BOUT_MINUTES) -> DataFrame:
    """Per user and day with intensity readings: minutes with an intensity,
    sedentary minutes (intensity 0), the number of sedentary bouts, the
    longest, and the bouts of at least ``long_bout_minutes`` minutes and the
    minutes in them.

    A bout is a run of consecutive clock minutes of one day, all sedentary; a
    minute that is active, has no intensity or has no reading ends it, and so
    does midnight.  A minute with several readings takes its smallest
    intensity, as the corrected merge does.

    Runs are found with the gaps-and-islands rule inside each (user, day): a
    sedentary minute's minute of the day minus the running count of the day's
    sedentary minutes up to it is constant along a run and changes after any
    break.  That window holds at most 1,440 rows whatever the number of
    readings (copies are combined map-side by the per-minute aggregate), and
    the two group-bys after it are on keys that extend (id, day), so they
    reuse the window's partitioning: two shuffles in all.
    """
    minutes = (intensities.where(F.col("id").isNotNull() & F.col("activity_minute").isNotNull())
               .groupBy("id", minute_key("activity_minute").alias("minute"))
               .agg(F.min("intensity").alias("intensity"))
               .withColumn("day", F.to_date("minute")))
    sedentary = F.col("intensity") == 0
    running = (Window.partitionBy("id", "day").orderBy("minute")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minute_of_day = F.hour("minute") * 60 + F.minute("minute")
    run = F.when(sedentary, minute_of_day - F.count(F.when(sedentary, 1)).over(running))
    runs = (minutes.withColumn("_run", run)
            .groupBy("id", "day", "_run")
            .agg(F.count("intensity").alias("_with_intensity"),
                 F.count(F.lit(1)).alias("_length")))
    is_bout = F.col("_run").isNotNull()
    length = F.when(is_bout, F.col("_length"))
    long_bout = is_bout & (F.col("_length") >= long_bout_minutes)
    zero = F.lit(0).cast("long")
    return runs.groupBy("id", "day").agg(
        F.sum("_with_intensity").alias("minutes_with_intensity"),
        F.coalesce(F.sum(length), zero).alias("sedentary_minutes"),
        F.count(length).alias("sedentary_bouts"),
        F.coalesce(F.max(length), zero).alias("longest_sedentary_bout"),
        F.count(F.when(long_bout, 1)).alias("long_sedentary_bouts"),
        F.coalesce(F.sum(F.when(long_bout, F.col("_length"))), zero)
        .alias("minutes_in_long_bouts"))


def sedentary_bouts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sedentary bouts per user and day, from the per-minute intensity feed."""
    return sedentary_bouts_of(TableSource(spark, tables_dir).minute_intensities)
