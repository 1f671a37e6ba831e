"""Business days as job parameters, and the filters and columns made from them."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, date_sub, expr

ONE_DAY = timedelta(days=1)


def _to_sql_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def date_literal(day: date) -> Column:
    """A date as a constant column."""
    return expr(_to_sql_literal(day))


def month_before(report_date: Column) -> list[Column]:
    """``Period.month_before`` as the columns ``from_date``, ``to_date`` and ``opening_day``."""
    first = add_months(report_date, -1)
    last = date_sub(report_date, 1)
    eve = date_sub(first, 1)
    return [first.alias("from_date"), last.alias("to_date"), eve.alias("opening_day")]


class DateSet:
    """A set of calendar days in order. The calendar bounds its size, not the data."""

    def __init__(self, dates: Iterable[date]) -> None:
        self._dates = tuple(sorted(set(dates)))
        self.first = min(self._dates, default=date.max)
        self.last = max(self._dates, default=date.min)

    @staticmethod
    def found_in(rows: DataFrame, column: str) -> DateSet:
        """The days that occur in a column. Runs a job that reads this column only."""
        return DateSet(
            day for (day,) in rows.select(column).dropna().distinct().collect()
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self._dates)

    def __len__(self) -> int:
        return len(self._dates)

    def holds(self, column: str) -> Column:
        """A filter for these days that prunes partitions and Parquet row groups."""
        within = f"{column} BETWEEN {_to_sql_literal(self.first)} AND {_to_sql_literal(self.last)}"
        if len(self) > (self.last - self.first).days:
            return expr(within)
        return expr(f"{within} AND {column} IN ({self._listed()})")

    def as_array(self) -> Column:
        """The days as a constant array."""
        return expr(f"CAST(array({self._listed()}) AS array<date>)")

    def _listed(self) -> str:
        return ", ".join(map(_to_sql_literal, self._dates))


class Period(DateSet):
    """Every day from ``first`` to ``last``, both included."""

    def __init__(self, first: date, last: date) -> None:
        if last < first:
            raise ValueError(f"the period ends on {last}, before it starts on {first}")
        super().__init__(
            first + offset * ONE_DAY for offset in range((last - first).days + 1)
        )

    @classmethod
    def month_of(cls, day: date) -> Period:
        """The calendar month that holds ``day``."""
        _, length = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=length))

    @classmethod
    def month_before(cls, report_date: date) -> Period:
        """The month that ends the day before ``report_date``, which need not be the first."""
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        first = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(first, report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day whose closing balances open the period."""
        return self.first - ONE_DAY

    def month_ends(self) -> DateSet:
        """The days of the period that end a calendar month."""
        return DateSet(day for day in self if (day + ONE_DAY).day == 1)

    def split(self, length: int) -> list[Period]:
        """Consecutive periods of at most ``length`` days that make up this one."""
        pieces = (
            self._dates[start : start + length] for start in range(0, len(self), length)
        )
        return [Period(piece[0], piece[-1]) for piece in pieces]

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"
