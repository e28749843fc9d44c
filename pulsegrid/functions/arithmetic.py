"""Integer and rate arithmetic with the NULL rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a.cast("long"), b.cast("long")))


def int_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean from a sum and a count, truncated; NULL for no values."""
    return int_div(total, count)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double; NULL when ``b`` is 0 or NULL instead of an error."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def rate_of_change(time: Column | str, value: Column | str) -> Column:
    """``value / time`` when time is positive, else NULL (zero, negative or NULL)."""
    time, value = _col(time), _col(value)
    return F.when(time > 0, value.cast("double") / time.cast("double"))


def speed_kmh(minutes: Column | str, km: Column | str) -> Column:
    """Mean speed in km/h from km over minutes; divides first, then scales by 60."""
    return rate_of_change(minutes, km) * F.lit(60.0)


def active_minutes_total(very: Column | str, fairly: Column | str,
                         lightly: Column | str) -> Column:
    """Very + fairly + lightly active minutes as bigint; NULL if any part is NULL."""
    return (_col(very).cast("long") + _col(fairly).cast("long") + _col(lightly).cast("long"))
