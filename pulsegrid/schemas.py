"""Explicit schemas of the inputs and the display labels of the original dashboard tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "SMALLINT": T.ShortType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(), "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"``; every field nullable."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "heart_rate_seconds": _schema("id BIGINT, ts TIMESTAMP_NTZ, value INT"),
    "minute_calories": _schema("id BIGINT, activity_minute TIMESTAMP_NTZ, calories DOUBLE"),
    "minute_intensities": _schema("id BIGINT, activity_minute TIMESTAMP_NTZ, intensity SMALLINT"),
    "minute_mets": _schema("id BIGINT, activity_minute TIMESTAMP_NTZ, mets SMALLINT"),
    "minute_steps": _schema("id BIGINT, activity_minute TIMESTAMP_NTZ, steps SMALLINT"),
    "minute_sleep": _schema("id BIGINT, ts TIMESTAMP_NTZ, value SMALLINT"),
    "daily_activity": _schema(
        "id BIGINT, activity_date DATE, total_steps INT, total_distance DOUBLE, "
        "very_active_distance DOUBLE, moderately_active_distance DOUBLE, "
        "light_active_distance DOUBLE, very_active_minutes INT, fairly_active_minutes INT, "
        "lightly_active_minutes INT, calories INT"),
    "weight_log_info": _schema(
        "id BIGINT, ts TIMESTAMP_NTZ, weight_kg FLOAT, weight_pounds FLOAT, fat INT, "
        "bmi FLOAT, is_manual_report BOOLEAN, log_id BIGINT"),
    "export_lines": _schema("line_id BIGINT, file_name STRING, line_no INT, line STRING"),
    "daily_activity_syncs": _schema(
        "sync_id BIGINT, synced_at TIMESTAMP_NTZ, id BIGINT, activity_date DATE, total_steps INT, "
        "active_minutes INT, calories INT, is_deleted BOOLEAN"),
    "user_profiles": _schema("id BIGINT, birth_date DATE, updated_at TIMESTAMP_NTZ"),
}

# The merged per-minute table.
MINUTE_TABLE = _schema(
    "id BIGINT, ts TIMESTAMP_NTZ, calories DOUBLE, intensity SMALLINT, mets SMALLINT, "
    "sleep_score SMALLINT, num_of_steps SMALLINT, heart_rate DOUBLE")

# The enriched weight log as stored by user bucket.
STORED_WEIGHT_LOG = _schema(
    "id BIGINT, ts TIMESTAMP_NTZ, weight_pounds FLOAT, bmi FLOAT, is_manual_report BOOLEAN, "
    "number_of_logs SMALLINT, weight_loss_pounds DOUBLE, log_id BIGINT, bucket INT")

# One row per user and day, filled from the CSV export files.
DAILY_TABLE = _schema(
    "id BIGINT, day DATE, calories INT, steps INT, minutes_asleep INT, minutes_in_bed INT, "
    "weight_pounds FLOAT")

# Versions of users' daily figures and the time they were valid.
DAILY_HISTORY = _schema(
    "id BIGINT, activity_date DATE, total_steps INT, active_minutes INT, calories INT, "
    "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ")

# One row per sleep.
SLEEP_REPORTS = _schema(
    "id BIGINT, first_minute TIMESTAMP_NTZ, last_minute TIMESTAMP_NTZ, minutes BIGINT, "
    "asleep_minutes BIGINT, minutes_to_sleep BIGINT, longest_sleep_minutes BIGINT, awakenings BIGINT")

# Column labels of the original dashboard tables, in output order, for exports
# that must keep the names the dashboard expects.
DISPLAY_LABELS: dict[str, list[str]] = {
    "all_minute_data": ["ID", "Date", "Calories", "Intensity", "METs", "Sleep_Score",
                        "Num_of_Steps", "HeartRate"],
    "weight_log_enriched": ["Id", "Date", "WeightPounds", "BMI", "IsManualReport",
                            "Number_of_Logs", "WeightLoss_pounds"],
    "weight_log_clean": ["Id", "Date", "WeightPounds", "BMI", "IsManualReport",
                         "Number_of_Logs", "WeightLoss_pounds", "Time"],
    "weight_loss_tracker": ["Id", "Date", "Weight_pounds", "BMI", "Log_count",
                            "Weight_Loss_pounds"],
    "activity_by_weekday": ["Day of Week", "day_num", "Very Active Distance",
                            "Moderately Active Distance", "Lightly Active Distance",
                            "Very Active Minutes", "Moderately Active Minutes",
                            "Lightly Active Minutes"],
    "sleep_score_vs_activity": ["Date", "Distance [km]", "Activity Time [mins]", "Steps",
                                "Calories", "SleepScore", "Very Active Speed [km/hr]",
                                "Moderately Active Speed [km/hr]",
                                "Lightly Active Speed [km/hr]"],
    "sleep_span_vs_activity": ["Date", "Distance [km]", "Activity Time [mins]", "Steps",
                               "Calories", "Sleep Time [hrs]", "Very Active Speed [km/hr]",
                               "Moderately Active Speed [km/hr]",
                               "Lightly Active Speed [km/hr]"],
    "activity_between_weigh_ins": ["Id", "Date", "Daily Weight Loss [lbs]",
                                   "DailyCaloriesLost", "DailySteps",
                                   "DailyDistanceTravelled", "DailyActivityTime",
                                   "AverageDailyIntensity", "AverageDailyMETs",
                                   "AverageDailyHeartRate"],
    "active_intensities": ["Intensity"],
}
