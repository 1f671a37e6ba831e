"""Plans for the loan-holiday mart and the loan and repayment holiday reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import loans
from tallyhouse.functions.dates import Period
from tallyhouse.jobs import wide_marts
from tallyhouse.plans.defaults import LOAN_PERIOD, PORTFOLIO_DAY
from tallyhouse.plans.inputs import unpack_delivery
from tallyhouse.sources.dataset import SandboxWarehouse, read_table, read_tables
from tallyhouse.sources.extracts import DEAL_EXTRACT, PRODUCT_EXTRACT
from tallyhouse.tables import DEALS, LOAN_HOLIDAYS, LOAN_MART, PRODUCTS


def loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan-holiday mart: every deal version joined to its holiday and product name."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        wide_marts.refresh_loan_mart(warehouse)
        return warehouse.read(LOAN_MART)


def reload_loan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan-holiday mart, then reload it after backfilling missing deals and products."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        wide_marts.refresh_loan_mart(warehouse)
        wide_marts.reload_loan_mart(
            warehouse, unpack_delivery(warehouse, DEAL_EXTRACT, PRODUCT_EXTRACT)
        )
        return warehouse.read(LOAN_MART)


def loan_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and orphaned rows in the loan tables per load date, to decide what to reload."""
    return loans.check_referential_integrity(
        *read_tables(spark, data_dir, DEALS, LOAN_HOLIDAYS, PRODUCTS)
    )


def loan_portfolio_as_of(
    spark: SparkSession, data_dir: str, day: date = PORTFOLIO_DAY
) -> DataFrame:
    """Return one row per loan as of ``day``, flagging those on a repayment holiday."""
    return loans.get_portfolio_as_of(
        *read_tables(spark, data_dir, DEALS, LOAN_HOLIDAYS, PRODUCTS), day
    )


def loan_holiday_exposure(
    spark: SparkSession, data_dir: str, period: Period = LOAN_PERIOD
) -> DataFrame:
    """Compute the portfolio's exposure to repayment holidays by month end and department."""
    return loans.compute_holiday_exposure(
        *read_tables(spark, data_dir, DEALS, LOAN_HOLIDAYS), period
    )


def loan_holiday_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holidays that have invalid dates, exceed their limit or overlap another holiday."""
    return loans.find_holiday_violations(
        *read_tables(spark, data_dir, DEALS, LOAN_HOLIDAYS)
    )


def loan_holiday_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual holiday durations by type and start quarter."""
    return loans.compute_holiday_durations(read_table(spark, data_dir, LOAN_HOLIDAYS))


def deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of each deal's amount, product and department."""
    return loans.find_deal_changes(read_table(spark, data_dir, DEALS))
