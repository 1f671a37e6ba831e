"""Populate the turnover, balance and interest marts from the detail layer.

Each step overwrites whole dates and logs the mart's resulting row count for each date. A date is
logged only after it is written, so the run log also serves as the checkpoint for resuming an
interrupted run.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.analytics.interest import (
    compute_account_accruals,
    compute_loan_accruals,
)
from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.ledger import balances
from tallyhouse.ledger.turnover import compute_account_turnover
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.warehouse import Warehouse, partition_filter
from tallyhouse.tables import (
    ACCOUNTS,
    ACCRUALS,
    AMBIGUOUS_ACCOUNTS,
    BALANCES,
    DEALS,
    LOAN_HOLIDAYS,
    LEDGER_INTEREST,
    POSTINGS,
    PRODUCT_INTEREST,
    RATES,
    RUN_LOG,
    SNAPSHOT,
    TURNOVER,
    Table,
)

MARTS_JOB = "fill_daily_marts"
LATE_POSTINGS_JOB = "absorb_late_postings"
INTEREST_JOB = "accrue_interest"
TURNOVER_STEP = "turnover"
OPENING_STEP = "opening"
BALANCE_STEP = "balance"


class BalanceGapError(ValueError):
    """Raised when the balance mart is missing the day before the requested period."""


def fill_turnover(warehouse: Warehouse, days: DateSet, log: RunLog) -> None:
    """Overwrite ``days`` in the turnover mart, clearing any day that has no postings."""
    postings, accounts, rates = map(warehouse.read, (POSTINGS, ACCOUNTS, RATES))
    turnover_df = compute_account_turnover(postings, accounts, rates, days)
    _replace_days(warehouse, TURNOVER, turnover_df, days, log, TURNOVER_STEP)


def open_balances(warehouse: Warehouse, day: date, log: RunLog) -> None:
    """Overwrite ``day`` in the balance mart with the balance snapshot."""
    opening_df = balances.get_opening_balances(
        warehouse.read(SNAPSHOT), warehouse.read(RATES), day
    )
    _replace_days(warehouse, BALANCES, opening_df, DateSet([day]), log, OPENING_STEP)


def fill_day_balances(warehouse: Warehouse, day: date, log: RunLog) -> None:
    """Overwrite one day in the balance mart using stored turnover and prior-day balances."""
    accounts, stored_balances, turnover = map(
        warehouse.read, (ACCOUNTS, BALANCES, TURNOVER)
    )
    balances_df = balances.roll_balances_forward(
        accounts, stored_balances, turnover, day
    )
    _replace_days(warehouse, BALANCES, balances_df, DateSet([day]), log, BALANCE_STEP)


def fill_balances(
    warehouse: Warehouse, period: Period, log: RunLog, opening_day: date | None = None
) -> None:
    """Overwrite a period in the balance mart, rolling forward from the day before it starts.

    Ambiguous accounts are excluded and written to a separate table. When continuing an earlier
    period, pass the mart's ``opening_day`` so that the same accounts remain excluded.
    """
    accounts, stored_balances, turnover = map(
        warehouse.read, (ACCOUNTS, BALANCES, TURNOVER)
    )
    openings = stored_balances.where(
        DateSet([opening_day or period.eve, period.eve]).holds("on_date")
    )
    warehouse.replace(
        AMBIGUOUS_ACCOUNTS, balances.find_ambiguous_accounts(accounts, openings)
    )
    ambiguous_accounts = warehouse.read(AMBIGUOUS_ACCOUNTS)
    spans = balances.compute_balance_spans(
        accounts, stored_balances, turnover, period, ambiguous_accounts
    )
    balances_df = balances.explode_balance_spans(
        balances.SPAN_VALIDITY.gathered_by_week(spans)
    )
    _replace_days(
        warehouse, BALANCES, balances_df, period, log, BALANCE_STEP, arranged=True
    )


def fill_daily_marts(
    warehouse: Warehouse,
    period: Period,
    *,
    opening_day: date | None = None,
    resume: bool = False,
    days_per_step: int = 31,
    stop_after: date | None = None,
) -> None:
    """Populate both marts for a period: turnover, then opening balances, then daily balances.

    Balances continue from the day before the period; ``BalanceGapError`` is raised if the mart
    ends earlier. If the mart has no earlier dates, or that day is passed as ``opening_day``, the
    balances for that day are initialized from the snapshot.

    Progress is checkpointed every ``days_per_step`` days, and ``stop_after`` ends the run once
    that day's balances are written. With ``resume``, dates logged as finished are skipped.
    Otherwise the log is cleared and every date is rewritten.
    """
    warehouse.create(TURNOVER, BALANCES, AMBIGUOUS_ACCOUNTS, RUN_LOG)
    opening_day = find_opening_day(warehouse, period, opening_day)
    with RunLog(warehouse, MARTS_JOB, resume) as log:
        for batch in _get_pending_periods(
            period, log.finished_days(TURNOVER_STEP), days_per_step
        ):
            fill_turnover(warehouse, batch, log)
            log.flush()
        if opening_day == period.eve and opening_day not in log.finished_days(
            OPENING_STEP
        ):
            open_balances(warehouse, opening_day, log)
        balance_period = Period(
            period.first, min(stop_after or period.last, period.last)
        )
        for batch in _get_pending_periods(
            balance_period, log.finished_days(BALANCE_STEP), days_per_step
        ):
            fill_balances(warehouse, batch, log, opening_day)
            log.flush()


def absorb_late_postings(
    warehouse: Warehouse, late_days: DateSet, last_day: date, opening_day: date
) -> None:
    """Update the marts after late-arriving postings for ``late_days`` reach the detail layer.

    Turnover changes only on those days. Balances are cumulative, so they are recomputed from the
    earliest affected day through ``last_day``. Opening balances never change.
    """
    with RunLog(warehouse, LATE_POSTINGS_JOB) as log:
        if late_days:
            fill_turnover(warehouse, late_days, log)
        affected_days = DateSet(
            day for day in late_days if opening_day < day <= last_day
        )
        if affected_days:
            fill_balances(
                warehouse, Period(affected_days.first, last_day), log, opening_day
            )


def accrue_interest(warehouse: Warehouse, period: Period) -> None:
    """Overwrite a period's daily interest accruals on stored balances and active loans.

    The mart is partitioned by month, so a partially covered month is rewritten with its rows
    outside the period preserved.
    """
    months = {day.replace(day=1) for day in period}
    partial_months = {
        month for month in months if not set(Period.month_of(month)) <= set(period)
    }
    in_period = period.holds("on_date")
    with RunLog(warehouse, INTEREST_JOB) as log:
        account_inputs = map(warehouse.read, (BALANCES, ACCOUNTS, LEDGER_INTEREST))
        loan_inputs = map(warehouse.read, (DEALS, LOAN_HOLIDAYS, PRODUCT_INTEREST))
        accruals_df = compute_account_accruals(*account_inputs, period).union(
            compute_loan_accruals(*loan_inputs, period)
        )
        preserved_df = warehouse.read(ACCRUALS).where(
            partition_filter(ACCRUALS, partial_months) & ~in_period
        )
        warehouse.replace_slices(
            ACCRUALS, accruals_df.union(preserved_df), months, arranged=True
        )
        written_df = warehouse.read(ACCRUALS).where(
            partition_filter(ACCRUALS, months) & in_period
        )
        counts = written_df.groupBy("on_date").count().collect()
        _log_daily_row_counts(
            log, "interest", period, Counter({str(day): count for day, count in counts})
        )


def find_opening_day(
    warehouse: Warehouse, period: Period, requested_day: date | None = None
) -> date:
    """Return the snapshot date from which the period's balances are rolled forward."""
    stored_days = map(date.fromisoformat, warehouse.slices(BALANCES))
    prior_days = DateSet(day for day in stored_days if day <= period.eve)
    opening_day = requested_day or min(prior_days.first, period.eve)
    if opening_day > period.eve:
        raise ValueError(
            f"the opening day {opening_day} is not before the period {period}"
        )
    if opening_day < period.eve and period.eve not in prior_days:
        raise BalanceGapError(
            f"there are no balances of {period.eve} to carry on; "
            "fill the days up to it first, or name it as the opening day"
        )
    return opening_day


def _get_pending_periods(
    period: Period, finished_days: set[date], days_per_step: int
) -> list[Period]:
    """Split the period into batches, starting from its first unfinished day."""
    resume_day = next((day for day in period if day not in finished_days), None)
    return Period(resume_day, period.last).split(days_per_step) if resume_day else []


def _replace_days(
    warehouse: Warehouse,
    mart: Table,
    df: DataFrame,
    days: DateSet,
    log: RunLog,
    step: str,
    arranged: bool = False,
) -> None:
    _log_daily_row_counts(
        log, step, days, warehouse.replace_slices(mart, df, days, arranged)
    )


def _log_daily_row_counts(
    log: RunLog, step: str, days: DateSet, row_counts: Counter[str]
) -> None:
    for day in days:
        row_count = row_counts[str(day)]
        log.record(step, f"Wrote {step} for {day}: {row_count} rows", day, row_count)
