"""Tests for Period and DateSet."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.sources.literal import create_dataframe


@pytest.mark.parametrize(
    ("report_date", "first", "last"),
    [
        (date(2018, 2, 1), date(2018, 1, 1), date(2018, 1, 31)),
        (date(2018, 1, 15), date(2017, 12, 15), date(2018, 1, 14)),
        (date(2018, 3, 31), date(2018, 2, 28), date(2018, 3, 30)),
    ],
)
def test_month_before_accepts_any_report_date(report_date, first, last):
    period = Period.month_before(report_date)
    assert (period.first, period.last) == (first, last)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2018, 1, 2), date(2018, 1, 1))


def test_split_covers_period_without_gaps_or_overlaps():
    month = Period.month_of(date(2016, 2, 10))
    chunks = month.split(10)
    assert [len(chunk) for chunk in chunks] == [10, 10, 9]
    assert [day for chunk in chunks for day in chunk] == list(month)


@pytest.mark.parametrize("numbers", [[], [3], [3, 4, 5], [3, 5], [1, 31]])
def test_date_set_filter_matches_only_its_dates(spark, numbers):
    rows = [(None,), *((day,) for day in Period.month_of(date(2018, 1, 1)))]
    days = DateSet(date(2018, 1, number) for number in numbers)
    filtered_df = create_dataframe(spark, rows, "day date").where(days.holds("day"))
    assert list(DateSet.found_in(filtered_df, "day")) == list(days)
