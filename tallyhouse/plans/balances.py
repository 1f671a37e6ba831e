"""Reports on daily balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import balances
from tallyhouse.analytics.interest import (
    repartition_by_account,
    aggregate_monthly_interest,
)
from tallyhouse.functions.dates import Period
from tallyhouse.jobs.daily_marts import accrue_interest
from tallyhouse.ledger.balances import explode_balance_spans
from tallyhouse.plans.defaults import MONTH, QUARTER
from tallyhouse.plans.inputs import open_books
from tallyhouse.sources.dataset import SandboxWarehouse
from tallyhouse.tables import ACCRUALS, BALANCES


def daily_ledger_balances(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute daily rouble and foreign-currency balances per ledger prefix."""
    ledger = open_books(spark, data_dir, period)
    return balances.compute_daily_ledger_balances(ledger.spans, ledger.accounts, period)


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute each account's monthly average, min, max and last balance, for interest and fees."""
    return balances.compute_monthly_balance_stats(
        open_books(spark, data_dir, period).spans
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find each period of consecutive days in which an account was overdrawn."""
    return balances.find_negative_balance_periods(
        open_books(spark, data_dir, period).spans, period
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Revalue foreign-currency balances at the period-end rate and compare with book value."""
    ledger = open_books(spark, data_dir, period)
    return balances.revalue_balances(
        ledger.spans, ledger.accounts, ledger.rates, period.last
    )


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the bank's daily open position in each foreign currency."""
    ledger = open_books(spark, data_dir, period)
    return balances.compute_currency_position(
        ledger.spans, ledger.accounts, ledger.rates, period
    )


def balance_aging(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Break down each closing balance by origin date to show long-outstanding amounts."""
    ledger = open_books(spark, data_dir, period)
    return balances.compute_balance_aging(ledger.spans, ledger.openings, period)


def interest_accrual(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Run the daily accrual job and aggregate its output by month for each account and loan."""
    ledger = open_books(spark, data_dir, period)
    spans_df = repartition_by_account(ledger.spans, ledger.accounts, period)
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.assume(BALANCES, explode_balance_spans(spans_df))
        accrue_interest(warehouse, period)
        return aggregate_monthly_interest(warehouse.read(ACCRUALS))
