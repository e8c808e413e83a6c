"""Date and time arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, make_dt_interval, trunc


def instant(moment: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), datetime.max.replace(year=year))

    @classmethod
    def at(cls, moment: datetime) -> Period:
        return cls(moment, moment)

    def holds(
        self, time_col: Column, convert_bound: Callable[[date], Column] = instant
    ) -> Column:
        """Build a pushdown-friendly range predicate. `convert_bound` may map bounds to an order-preserving unit, e.g. years."""
        start_condition = (
            time_col >= convert_bound(self.first)
            if self.first
            else time_col.isNotNull()
        )
        return (
            start_condition & (time_col <= convert_bound(self.last))
            if self.last
            else start_condition
        )


def in_year(time_col: Column, year: int) -> Column:
    """Return whether `time_col` falls in a calendar year, as a range predicate that supports pushdown."""
    return Period.year(year).holds(time_col)


def month_start(time_col: Column) -> Column:
    """Return the first day of the calendar month."""
    return trunc(time_col.cast("date"), "month")


def add_days(time_col: Column, days: Column) -> Column:
    """Add 24-hour days to `time_col`. Unlike `date_add`, this preserves the time of day."""
    return time_col + make_dt_interval(days)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncating fractional seconds."""
    return (end - start).cast("bigint")


def days_between_ceil(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to a later `end`, rounding partial days up."""
    full_days = extract(lit("DAY"), end - start)
    return full_days + (add_days(start, full_days) < end).cast("bigint")
