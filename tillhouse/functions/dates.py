"""Date keys and durations for wall-clock timestamps.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert their input to the session time zone, where
a DST transition would add or drop an hour. These expressions use only ``timestamp_ntz`` and ``date``.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    floor,
    format_string,
    lit,
    make_dt_interval,
    month,
    weekday,
)

from tillhouse.functions.numbers import rounded_quotient, truncated_quotient
from tillhouse.functions.values import ColumnOrName, any_of, column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1_440
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_date_range(year: int, first_month: int, last_month: int) -> DateRange:
    return date(year, first_month, 1), date(
        year, last_month, monthrange(year, last_month)[1]
    )


def in_date_ranges(timestamp_col: str, date_ranges: Iterable[DateRange]) -> Column:
    """Check whether a timestamp is in any of the ranges. Unlike filtering by month, this allows predicate pushdown."""
    bounds = (
        (timestamp_ntz_lit(start), timestamp_ntz_lit(datetime.combine(end, time.max)))
        for start, end in date_ranges
    )
    return any_of(col(timestamp_col).between(*pair) for pair in bounds)


def days_before(reference_time: date | datetime, days: int) -> Column:
    return timestamp_ntz_lit(reference_time - timedelta(days=days))


def hours(count: int) -> Column:
    return make_dt_interval(hours=lit(count))


def as_date(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(timestamp) * 100 + month(timestamp)


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)


def date_key_to_month_key(date_key: ColumnOrName) -> Column:
    """Convert a date key to a month key, aliased as ``month``."""
    return truncated_quotient(date_key, 100).alias("month")


def month_key_to_year(month_key: ColumnOrName) -> Column:
    return truncated_quotient(month_key, 100)


def month_label(month_key: ColumnOrName) -> Column:
    """Format a month key as yyyy-MM. Jobs group by the integer key and format it after aggregating."""
    return format_string(
        "%04d-%02d", month_key_to_year(month_key), column(month_key) % 100
    )


def month_key_diff(
    start_month_key: ColumnOrName, end_month_key: ColumnOrName
) -> Column:
    start = column(start_month_key)
    end = column(end_month_key)
    return (
        (month_key_to_year(end) - month_key_to_year(start)) * 12
        + end % 100
        - start % 100
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(timestamp_ntz_lit(date(1970, 1, 1)), timestamp)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (
        (column(timestamp) - timestamp_ntz_lit(date(1970, 1, 1))).cast("decimal(18,6)")
        * 1_000_000
    ).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes between two timestamps, each truncated to the minute: 10:00:50 to 10:01:10 is 1."""
    return floor(epoch_seconds(end) / 60) - floor(epoch_seconds(start) / 60)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed hours rounded to one decimal place, or null if either timestamp is null."""
    return _minutes_to_units(minutes_between(start, end), MINUTES_PER_HOUR)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days rounded to one decimal place, or null if either timestamp is null."""
    return _minutes_to_units(minutes_between(start, end), MINUTES_PER_DAY)


def _minutes_to_units(minutes: Column, minutes_per_unit: int) -> Column:
    tenths = rounded_quotient(minutes, minutes_per_unit // 10)
    return (tenths.cast("decimal(10,0)") * lit(Decimal("0.1"))).cast("decimal(10,1)")
