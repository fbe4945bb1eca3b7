"""Calendar period and date range helpers, all independent of the session time zone."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    lit,
    months_between,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def days_to(cls, end: date, days: int) -> "Period":
        """Return the period of ``days`` days ending on ``end``."""
        return cls(end - timedelta(days=days - 1), end)

    @classmethod
    def years_to(cls, end: date, years: int) -> "Period":
        """Return the period from the same date ``years`` years earlier through ``end``."""
        return cls(shift_months(end, -12 * years), end)

    @classmethod
    def month_to(cls, end: date) -> "Period":
        """Return the month-to-date period ending on ``end``."""
        return cls(end.replace(day=1), end)

    @property
    def days(self) -> int:
        """The number of calendar days."""
        return (self.last - self.first).days + 1

    def weekdays(self) -> list[date]:
        """Return the weekdays (Monday to Friday) in the period, in ascending order."""
        return [
            day
            for offset in range(self.days)
            if (day := self.first + timedelta(days=offset)).weekday() < 5
        ]

    def extended_back(self, days: int) -> "Period":
        """Return a copy of the period that starts ``days`` days earlier."""
        return Period(self.first - timedelta(days=days), self.last)

    def holds(self, column: str = "quote_date") -> Column:
        """Return a range filter on a date column, using literal bounds to allow predicate pushdown."""
        return col(column).between(date_literal(self.first), date_literal(self.last))


def shift_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def previous_month_end(day: date) -> date:
    """Return the last day of the previous month."""
    return day.replace(day=1) - timedelta(days=1)


def date_literal(day: date) -> Column:
    """Return a date as a literal column."""
    return lit(day.isoformat()).cast("date")


def to_calendar_date(column: str) -> Column:
    """Cast a local timestamp column to a date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or local timestamp column to the first day of the month."""
    return trunc(to_calendar_date(column), "month")


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null if ``end`` is before ``start``."""
    return when(start <= end, sequence(start, end))


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` through ``end``, or null if ``end`` is before ``start``."""
    offsets = sequence(lit(0), months_between(end, start).cast("int"))
    return when(
        start <= end, transform(offsets, lambda offset: add_months(start, offset))
    )


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return weekday(day) < 5
