"""Wall-clock time arithmetic.

Meters record local time without a time zone. Spark's `date_trunc`, `date_format` and
`unix_timestamp` convert such values through the session time zone, shifting those that fall in a
daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# `dayofweek` values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for load and snapshot timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_sql(value: date) -> str:
    """Return a TIMESTAMP_NTZ SQL literal. A date is interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def timestamp_ntz_lit(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal column. A date is interpreted as midnight."""
    return F.expr(timestamp_ntz_sql(value))


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Return the number of whole `unit`s in an interval."""
    return F.call_function("div", interval, F.lit(unit))


def time_bucket(timestamp: ColumnOrName, unit: timedelta) -> Column:
    """Return the timestamp's bucket index: the number of whole `unit`s since 0001-01-01."""
    return count_whole_units(as_column(timestamp) - timestamp_ntz_lit(date.min), unit)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return time_bucket(end, SECOND) - time_bucket(start, SECOND)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.hour(timestamp) * F.lit(HOUR)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date. Cheaper to group by than `month_label`."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.dayofweek(day).isin(*WEEKEND_DAYS)


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from `start` (inclusive) to `end` (exclusive)."""
    if start >= end:
        raise ValueError(f"no days from {start} to {end}")
    return F.sequence(F.lit(start), F.lit(end - DAY))
