"""Business-day arithmetic without a calendar table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, datediff, floor, least, lit, when

from tillhouse.functions.values import ColumnOrName, column

_EPOCH_MONDAY = date(1970, 1, 5)


class BusinessCalendar:
    """Maps non-holiday weekdays to consecutive ordinals, so adding business days is integer addition."""

    def __init__(self, holidays: Iterable[date]):
        holiday_offsets = (
            divmod((holiday - _EPOCH_MONDAY).days, 7) for holiday in set(holidays)
        )
        self._closed = sorted(
            weeks * 5 + weekday for weeks, weekday in holiday_offsets if weekday < 5
        )

    def number(self, day: ColumnOrName) -> Column:
        """Return the ordinal of the first business day on or after ``day``."""
        weeks = floor(datediff(day, lit(_EPOCH_MONDAY)) / 7)
        weekdays = weeks * 5 + least(F.weekday(day), lit(5))
        return weekdays - _count_below(weekdays, self._closed)

    def day(self, ordinal: ColumnOrName) -> Column:
        """Return the date of the business day with the given ordinal."""
        pre_holiday_ordinals = [
            offset - prior_holidays - 1
            for prior_holidays, offset in enumerate(self._closed)
        ]
        weekdays = column(ordinal) + _count_below(column(ordinal), pre_holiday_ordinals)
        return date_add(
            lit(_EPOCH_MONDAY), (weekdays + floor(weekdays / 5) * 2).cast("int")
        )


def _count_below(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are less than ``value``."""
    cases = [
        when(value > threshold, count)
        for count, threshold in enumerate(sorted_values, start=1)
    ]
    return coalesce(*reversed(cases), lit(0))
