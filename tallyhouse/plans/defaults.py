"""Default dates and periods for plans, based on the first quarter of 2018."""

from __future__ import annotations

from datetime import date

from tallyhouse.functions.dates import Period

REPORT_DATE = date(2018, 2, 1)
MONTH = Period.month_before(REPORT_DATE)
QUARTER = Period(MONTH.first, date(2018, 3, 31))
OPENING_DAY = MONTH.eve
MID_MONTH = date(2018, 1, 15)

HISTORY_PERIOD = Period(date(2017, 10, 1), QUARTER.last)
LOAN_PERIOD = Period(date(2016, 1, 1), QUARTER.last)
PORTFOLIO_DAY = date(2018, 3, 15)
