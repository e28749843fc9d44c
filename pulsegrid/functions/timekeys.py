"""Time keys on zone-less timestamps.

Keys are rebuilt from date parts with ``make_timestamp_ntz`` instead of
``date_trunc``/``date_format``: those go through the session time zone and
shift wall-clock times that fall into a daylight-saving gap, while the inputs
are plain wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first, matching dayofweek's numbering
# (Sunday = 1 to Saturday = 7).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_key(ts: Column | str) -> Column:
    """The timestamp with seconds and fractions set to zero (24-hour clock)."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.lit(0))


def minute_key_12h(ts: Column | str) -> Column:
    """Minute key on a 12-hour clock with no AM/PM marker.

    The date and minute are kept, seconds dropped, and the hour replaced by
    ((hour + 11) mod 12) + 1: 00:07 and 12:07 both give 12:07 and 15:07 gives
    03:07.  This is what formatting with ``hh`` and parsing the text back
    yields, and it is the key the original minute merge joins on.
    """
    ts = _col(ts)
    hour12 = ((F.hour(ts) + 11) % 12) + 1
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                hour12, F.minute(ts), F.lit(0))


def hour_key(ts: Column | str) -> Column:
    """The timestamp truncated to its hour (24-hour clock)."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def midnight_of(ts: Column | str) -> Column:
    """00:00:00 of the timestamp's (or date's) day, as a zone-less timestamp."""
    d = F.to_date(_col(ts))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(0), F.lit(0), F.lit(0))


def midnight_string(d: Column | str) -> Column:
    """A date rendered as 'yyyy-MM-dd 00:00:00.000'; NULL stays NULL."""
    return F.concat(_col(d).cast("date").cast("string"), F.lit(" 00:00:00.000"))


def time_of_day(ts: Column | str) -> Column:
    """Time of day as 'HH:mm:ss' on a 24-hour clock, fractions dropped."""
    ts = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Counted from date and clock parts, so seconds are ignored and the result
    does not depend on any time zone; for whole-minute times it equals the
    elapsed minutes.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    clock = ((F.hour(end) * 60 + F.minute(end)) - (F.hour(start) * 60 + F.minute(start)))
    return days * 1440 + clock.cast("long")


def weekday_number(d: Column | str) -> Column:
    """Day of the week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, independent of locale settings."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(d)))
