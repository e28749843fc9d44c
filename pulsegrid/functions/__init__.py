"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation; none needs a Python worker."""

from pulsegrid.functions.arithmetic import (
    active_minutes_total,
    int_div,
    int_mean,
    rate_of_change,
    safe_ratio,
    speed_kmh,
)
from pulsegrid.functions.timekeys import (
    day_of,
    hour_key,
    midnight_of,
    midnight_string,
    minute_key,
    minute_key_12h,
    minutes_between,
    time_of_day,
    weekday_name,
    weekday_number,
)

__all__ = [
    "active_minutes_total", "int_div", "int_mean", "rate_of_change", "safe_ratio", "speed_kmh",
    "day_of", "hour_key", "midnight_of", "midnight_string", "minute_key", "minute_key_12h",
    "minutes_between", "time_of_day", "weekday_name", "weekday_number",
]
