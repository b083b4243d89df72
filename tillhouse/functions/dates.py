"""Date and time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, lit, make_dt_interval, to_date, trunc

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def make_hour_timestamp(date_col: Column, hour_col: Column) -> Column:
    """Build a ``timestamp_ntz`` for the start of the given hour on the given date."""
    return date_col.cast("timestamp_ntz") + make_dt_interval(lit(0), hour_col)


def to_micros(timestamp_col: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return ((timestamp_col - expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + micros * expr("interval '0.000001' second")


def age_in_days(date_col: Column | str, as_of: Column | date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for later dates."""
    return datediff(lit(as_of), date_col).cast("bigint")


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def same_day_previous_year(day: date) -> date:
    """Return the same date in the previous year, mapping 29 February to 28 February."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=day.day - is_leap_day)
