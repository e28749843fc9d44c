"""Readers for export files stored as CSV files.

Each reader declares the file's schema and its date or time pattern, checks
the header against the schema (``enforceSchema=False``) and fails on the
first malformed record (``mode=FAILFAST``); the columns are then renamed to
the library's snake_case names.  For exports that may hold dirty lines, load
the lines as text and use :mod:`pulsegrid.sources.export_lines`, which
quarantines bad lines instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsegrid.schemas import _schema

# Header names, column types and renamed columns of the four export files.
DAILY_CALORIES = (_schema("Id BIGINT, ActivityDay DATE, Calories INT"),
                  ["id", "activity_day", "calories"])
DAILY_STEPS = (_schema("Id BIGINT, ActivityDay DATE, StepTotal INT"),
               ["id", "activity_day", "step_total"])
SLEEP_DAY = (_schema("Id BIGINT, SleepDay TIMESTAMP_NTZ, TotalSleepRecords INT, "
                     "TotalMinutesAsleep INT, TotalTimeInBed INT"),
             ["id", "sleep_day", "total_sleep_records", "total_minutes_asleep",
              "total_time_in_bed"])
WEIGHT_LOG = (_schema("Id BIGINT, Date TIMESTAMP_NTZ, WeightKg FLOAT, WeightPounds FLOAT, "
                      "Fat INT, BMI FLOAT, IsManualReport BOOLEAN, LogId BIGINT"),
              ["id", "ts", "weight_kg", "weight_pounds", "fat", "bmi", "is_manual_report",
               "log_id"])
# The saved weight-loss extract, as written by the weight-loss tracker export.
WEIGHT_LOSS_TRACKER = (_schema("Id BIGINT, Date TIMESTAMP_NTZ, Weight_pounds DOUBLE, BMI DOUBLE, "
                               "Log_count INT, Weight_Loss_pounds DOUBLE"),
                       ["id", "ts", "weight_pounds", "bmi", "log_count", "weight_loss_pounds"])

# Date and time patterns of the exports: US dates without padding and a
# 12-hour clock with AM/PM.
US_DATE = "M/d/yyyy"
US_DATETIME_12H = "M/d/yyyy h:mm:ss a"


def _read(spark: SparkSession, path: str, layout: tuple[T.StructType, list[str]],
          date_format: str = US_DATE, time_format: str = US_DATETIME_12H,
          null_value: str = "") -> DataFrame:
    schema, names = layout
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .option("dateFormat", date_format).option("timestampNTZFormat", time_format)
          .option("nullValue", null_value)
          .csv(path))
    return df.toDF(*names)


def read_daily_calories(spark: SparkSession, path: str) -> DataFrame:
    """Daily calories per user (``Id,ActivityDay,Calories``)."""
    return _read(spark, path, DAILY_CALORIES)


def read_daily_steps(spark: SparkSession, path: str) -> DataFrame:
    """Daily step totals per user (``Id,ActivityDay,StepTotal``)."""
    return _read(spark, path, DAILY_STEPS)


def read_sleep_day(spark: SparkSession, path: str) -> DataFrame:
    """Daily sleep records with 12-hour timestamps; duplicate records are kept."""
    return _read(spark, path, SLEEP_DAY)


def read_weight_log(spark: SparkSession, path: str) -> DataFrame:
    """Weigh-ins with 12-hour timestamps, True/False flags and empty fields."""
    return _read(spark, path, WEIGHT_LOG)


def read_weight_loss_tracker(spark: SparkSession, path: str) -> DataFrame:
    """The weight-loss extract written by the tracker export (NULL as text)."""
    return _read(spark, path, WEIGHT_LOSS_TRACKER, time_format="yyyy-MM-dd HH:mm:ss.SSS",
                 null_value="NULL")
