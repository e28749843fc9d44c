"""Heart-rate zones, activity after a night's sleep, and exercise sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions import active_minutes_total, minute_key, minutes_between
from pulsegrid.plans.minutes import corrected_minute_table
from pulsegrid.sources import TableSource

# Lower limit of each zone above resting, in percent of the maximum heart rate.
FAT_BURN, CARDIO, PEAK = 50, 70, 85

# Active minutes further apart than this belong to different exercise sessions.
EXERCISE_PAUSE_MINUTES = 5
# Sessions with fewer active minutes are not exercise.
LEAST_EXERCISE_MINUTES = 10


# ---------------------------------------------------------------- heart-rate zones

def birth_dates(profiles: DataFrame) -> DataFrame:
    """Each user's birth date: that of the latest save with one, ties to the latest date."""
    return (profiles.where(F.col("birth_date").isNotNull())
            .groupBy("id")
            .agg(F.max(F.struct("updated_at", "birth_date"))["birth_date"].alias("birth_date")))


def age_on(day: Column, birth: Column) -> Column:
    """Full years from ``birth`` to ``day``, NULL before birth.  Someone born on
    29 February turns a year older on 1 March in common years."""
    before_birthday = F.month(day) * 100 + F.dayofmonth(day) < F.month(birth) * 100 + F.dayofmonth(birth)
    return F.when(day >= birth, F.year(day) - F.year(birth) - before_birthday.cast("int"))


def heart_rate_zones_of(heart_rate: DataFrame, profiles: DataFrame) -> DataFrame:
    """Minutes with a heart rate per user and day, and how many lie in each zone.

    The maximum heart rate is 220 less the user's age on that day; the zones
    are NULL where the age is unknown.  A minute's mean is compared through its
    whole-number sum and count, so a mean exactly on a limit is never rounded
    below it.  Readings are reduced to minutes before they meet the profiles, so
    an id shared by many devices brings at most 1,440 rows a day to the join.
    """
    minutes = (heart_rate.groupBy("id", minute_key("ts").alias("minute"))
               .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
               .where("_n > 0")
               .withColumn("day", F.to_date("minute"))
               .join(birth_dates(profiles), "id", "left"))
    highest = 220 - age_on(F.col("day"), F.col("birth_date"))

    def reaches(percent: int) -> Column:
        return F.col("_sum") * 100 >= F.col("_n") * highest * percent

    def minutes_in(zone: Column) -> Column:
        return F.sum(zone.cast("long"))  # NULL for every minute of a day without an age

    return minutes.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        minutes_in(~reaches(FAT_BURN)).alias("resting_minutes"),
        minutes_in(reaches(FAT_BURN) & ~reaches(CARDIO)).alias("fat_burn_minutes"),
        minutes_in(reaches(CARDIO) & ~reaches(PEAK)).alias("cardio_minutes"),
        minutes_in(reaches(PEAK)).alias("peak_minutes"))


def heart_rate_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per user and day in each heart-rate zone, with limits by age."""
    src = TableSource(spark, tables_dir)
    return heart_rate_zones_of(src.heart_rate_seconds, src.user_profiles)


# ---------------------------------------------------------------- activity after sleep

def minutes_asleep_per_night(sleep: DataFrame) -> DataFrame:
    """Distinct clock minutes asleep per user and night.  The night before
    ``day`` runs from noon to noon, so midnight doesn't split it."""
    return (sleep.where("value IS NOT NULL")
            .groupBy("id", minute_key("ts").alias("minute"))
            .agg(F.max((F.col("value") == 1).cast("int")).alias("_asleep"))
            .groupBy("id", F.to_date(F.col("minute") + F.expr("INTERVAL 12 HOURS")).alias("day"))
            .agg(F.sum("_asleep").alias("minutes_asleep")))


def activity_after_sleep_of(sleep: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean activity on the day after a night, by full hours asleep.  A day
    reported several times counts once, with each measure's largest value."""
    days = (daily.groupBy("id", F.col("activity_date").alias("day"))
            .agg(F.max("total_steps").alias("steps"),
                 F.max(active_minutes_total("very_active_minutes", "fairly_active_minutes",
                                            "lightly_active_minutes")).alias("active_minutes"),
                 F.max("calories").alias("calories")))
    return (minutes_asleep_per_night(sleep).join(days, ["id", "day"])
            .groupBy(F.floor(F.col("minutes_asleep") / 60).cast("int").alias("hours_asleep"))
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.avg("steps").alias("mean_steps"),
                 F.avg("active_minutes").alias("mean_active_minutes"),
                 F.avg("calories").alias("mean_calories")))


def activity_after_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How active users are after a night's sleep, by hours asleep."""
    src = TableSource(spark, tables_dir)
    return activity_after_sleep_of(src.minute_sleep, src.daily_activity)


# ---------------------------------------------------------------- exercise sessions

def exercise_sessions_of(minutes: DataFrame) -> DataFrame:
    """Runs of moderately or very active minutes (intensity 2 or 3) in a merged
    minute table with one row per user and minute.

    Every minute looks at the nearest active minute on either side: it lies in
    a session if the two are at most ``EXERCISE_PAUSE_MINUTES`` apart.  The
    windows run over a user's clock minutes, whose number depends on the time
    covered and not on how many devices share the id.
    """
    by_time = Window.partitionBy("id").orderBy("ts")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    # Backwards in time, so that this frame grows by one row at a time as well.
    from_here = (Window.partitionBy("id").orderBy(F.col("ts").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = F.col("intensity").isin(2, 3)
    active_ts = F.when(active, F.col("ts"))
    last, following = F.col("_last"), F.col("_following")
    opens = active & (F.col("_earlier").isNull()
                      | (minutes_between(F.col("_earlier"), F.col("ts")) > EXERCISE_PAUSE_MINUTES))
    return (minutes.where("id IS NOT NULL")
            .withColumn("_following", F.min(active_ts).over(from_here))
            .withColumn("_last", F.max(active_ts).over(so_far))
            .withColumn("_earlier", F.max(active_ts).over(earlier))
            .withColumn("_session", F.count(F.when(opens, 1)).over(so_far))
            .where(minutes_between(last, following) <= EXERCISE_PAUSE_MINUTES)
            .groupBy("id", "_session")
            .agg(F.min("ts").alias("start_minute"), F.max("ts").alias("end_minute"),
                 F.count(active_ts).alias("active_minutes"),
                 F.count(F.when(F.col("intensity") == 3, 1)).alias("very_active_minutes"),
                 F.sum("num_of_steps").alias("steps"), F.sum("calories").alias("calories"),
                 F.avg("heart_rate").alias("avg_heart_rate"),
                 F.max("heart_rate").alias("peak_heart_rate"))
            .where(F.col("active_minutes") >= LEAST_EXERCISE_MINUTES)
            .drop("_session"))


def exercise_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's exercise sessions with their length, steps, calories and heart rate."""
    return exercise_sessions_of(corrected_minute_table(spark, tables_dir))
