"""What heart-rate readings say about a user: the reading at hand at each weigh-in,
the resting heart rate of each day and the rhythm of the day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions import minute_key, minutes_between
from pulsegrid.operators.merge import minute_feed_rows, minute_state
from pulsegrid.sources import TableSource

LOWEST, HIGHEST = 30, 220  # beats per minute of a person's heart


def _possible(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("value").between(LOWEST, HIGHEST))


# ---------------------------------------------------------------- before weigh-ins

def elapsed_minutes(start: str, end: str) -> Column:
    """Full minutes from ``start`` to ``end``, whatever the session's time zone."""
    seconds = [F.date_part(F.lit("SECOND"), F.col(c)) for c in (start, end)]
    return minutes_between(start, end) - F.when(seconds[1] < seconds[0], 1).otherwise(0)


def latest_reading_before(weigh_ins: DataFrame, readings: DataFrame) -> DataFrame:
    """(id, ts, reading): each distinct weigh-in time with the user's last reading up to then.

    ``reading`` is (reading_ts, lowest), the latest reading with its value negated; of
    several at that time the smallest value counts. Only readings of days with a weigh-in
    are put in order; all others are first reduced to the last one of their day. So no
    weigh-in is compared with every earlier reading, and a user with many readings is spread
    over as many tasks as days.
    """
    reading = F.struct(F.col("ts").alias("reading_ts"), (-F.col("value")).alias("lowest"))
    asked = weigh_ins.where("id is not null").select("id", "ts").distinct().withColumn("day", F.to_date("ts"))
    users, days = asked.select("id").distinct(), asked.select("id", "day").distinct()
    dated = readings.withColumn("day", F.to_date("ts"))
    none = F.lit(None).cast("struct<reading_ts: timestamp_ntz, lowest: int>")

    same_day = (dated.join(days, ["id", "day"], "left_semi").groupBy("id", "day", "ts").agg(F.max(reading).alias("reading"))
                .withColumn("asked", F.lit(False)).union(asked.select("id", "day", "ts", none, F.lit(True))))
    # At one time the reading comes first.
    upto = Window.partitionBy("id", "day").orderBy("ts", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = same_day.withColumn("today", F.last("reading", ignorenulls=True).over(upto)).where("asked")

    last_of_day = dated.join(users, "id", "left_semi").groupBy("id", "day").agg(F.max(reading).alias("reading"))
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (last_of_day.union(days.select("id", "day", none)).groupBy("id", "day").agg(F.max("reading").alias("reading"))
               .withColumn("earlier", F.last("reading", ignorenulls=True).over(before)).drop("reading"))
    return today.join(earlier, ["id", "day"]).select("id", "ts", F.coalesce("today", "earlier").alias("reading"))


def heart_rate_before_weigh_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weigh-in with the user's last possible heart-rate reading before it and its age."""
    src = TableSource(spark, tables_dir)
    log = src.weight_log_info
    latest = latest_reading_before(log, _possible(src.heart_rate_seconds))
    return (log.join(latest, ["id", "ts"], "left")
            .withColumns({"reading_ts": F.col("reading.reading_ts"), "heart_rate": -F.col("reading.lowest")})
            .select("id", "log_id", "ts", "weight_pounds", "reading_ts", "heart_rate",
                    elapsed_minutes("reading_ts", "ts").alias("minutes_before")))


# ---------------------------------------------------------------- resting heart rate

WINDOW = 30  # clock minutes
ENOUGH = 20  # of them with a heart rate


def resting_heart_rates(readings: DataFrame) -> DataFrame:
    """The lowest mean over WINDOW minutes in a row that ends on each user's day.

    Readings are put in order inside each user's minute, where exact copies follow one
    another, so that no task holds all its readings in a hash table. Windows are taken
    inside each (user, day), so that no task holds a user's whole history. The last minutes
    of a day go to the next day as well, where windows reach back over midnight.
    """
    reading = F.struct("ts", "value")
    before = F.lag(reading).over(Window.partitionBy("id", "minute").orderBy("ts", "value"))
    at, day = F.hour("minute") * 60 + F.minute("minute"), F.to_date("minute")
    own, next_ = F.struct(at.alias("at"), day.alias("day")), F.struct((at - 1440).alias("at"), F.date_add(day, 1).alias("day"))
    minutes = (readings.withColumn("minute", minute_key("ts")).withColumn("copy", reading.eqNullSafe(before)).where("not copy")
               .groupBy("id", "minute").agg(F.avg("value").alias("heart_rate"))
               .select("id", "minute", "heart_rate", F.inline(F.when(at > 1440 - WINDOW, F.array(own, next_)).otherwise(F.array(own)))))
    window = Window.partitionBy("id", "day").orderBy("at").rangeBetween(1 - WINDOW, 0)
    means = (minutes.withColumn("mean", F.avg("heart_rate").over(window))
             .withColumn("n", F.count("*").over(window)).where((F.col("at") >= 0) & (F.col("n") >= ENOUGH)))
    return (means.groupBy("id", "day").agg(F.min(F.struct("mean", "minute")).alias("lowest"))
            .select("id", "day", F.col("lowest.mean").alias("resting_heart_rate"), F.col("lowest.minute").alias("window_end")))


def resting_heart_rate_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's resting heart rate per day: the lowest mean over 30 minutes in a row."""
    return resting_heart_rates(_possible(TableSource(spark, tables_dir).heart_rate_seconds))


# ---------------------------------------------------------------- rhythm of the day

HOURS_NEEDED = 12  # different hours of the day


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def daily_rhythms(minutes: DataFrame) -> DataFrame:
    """Least-squares fit of heart_rate = level + a*cos(w) + b*sin(w) + c*steps per user.

    ``minutes`` has id, ts, heart_rate and steps. The fit needs only means and covariances,
    which are partially aggregated, so a user's minutes are never in one place. The three
    equations for a, b and c are solved by determinants.
    """
    w = (F.hour("ts") * 60 + F.minute("ts")) * (2 * math.pi / 1440)
    terms = ["cos", "sin", "steps"]
    rows = minutes.select("id", F.hour("ts").alias("hour"), F.cos(w).alias("cos"), F.sin(w).alias("sin"),
                          F.col("steps").cast("double").alias("steps"), "heart_rate")
    pairs = [(x, y) for i, x in enumerate(terms) for y in [*terms[i:], "heart_rate"]]
    sums = rows.groupBy("id").agg(
        F.count("*").alias("minutes"), F.min("steps").alias("least"), F.max("steps").alias("most"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour")))).alias("hours"),
        *[F.avg(c).alias(f"mean_{c}") for c in [*terms, "heart_rate"]],
        *[F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in pairs])
    matrix = [[F.col(f"{x}_{y}" if terms.index(x) <= terms.index(y) else f"{y}_{x}") for y in terms] for x in terms]
    heart = [F.col(f"{x}_heart_rate") for x in terms]
    whole = _determinant(matrix)
    solved = sums.where((F.col("hours") >= HOURS_NEEDED) & (F.col("least") < F.col("most"))).select("id", *[
        F.try_divide(_determinant([[heart[r] if k == column else matrix[r][k] for k in range(3)] for r in range(3)]), whole)
        .alias(f"by_{term}") for column, term in enumerate(terms)])
    level = F.col("mean_heart_rate") - sum((F.col(f"by_{t}") * F.col(f"mean_{t}") for t in terms), F.lit(0.0))
    swing = F.sqrt(F.col("by_cos") * F.col("by_cos") + F.col("by_sin") * F.col("by_sin"))
    peak = F.pmod(F.atan2("by_sin", "by_cos") * (12 / math.pi) + 24, F.lit(24.0))
    return sums.join(solved, "id", "left").select(
        "id", "minutes", level.alias("level_bpm"), swing.alias("swing_bpm"),
        F.when(swing >= 0.001, peak).alias("peak_hour"), (F.col("by_steps") * 100).alias("bpm_per_100_steps"))


def heart_rate_daily_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean heart rate, its swing over the day and the peak's hour, freed from walking.

    Heart rate and steps meet in one grouping by user and minute.
    """
    src = TableSource(spark, tables_dir)
    minutes = minute_state(minute_feed_rows(steps=src.minute_steps, heart_rate=src.heart_rate_seconds))
    return daily_rhythms(minutes.where("num_of_steps is not null and _hr_n > 0").select(
        "id", "ts", (F.col("_hr_sum") / F.col("_hr_n")).alias("heart_rate"), F.col("num_of_steps").alias("steps")))
