"""Plans that repair the balance history, build its mart and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.balances import compute_department_balances
from tallyhouse.functions.dates import Period
from tallyhouse.jobs import wide_marts
from tallyhouse.ledger import history
from tallyhouse.plans.defaults import HISTORY_PERIOD
from tallyhouse.plans.inputs import unpack_delivery
from tallyhouse.sources.dataset import SandboxWarehouse, read_table, read_tables
from tallyhouse.sources.extracts import CURRENCY_NAME_EXTRACT
from tallyhouse.tables import DEPARTMENT_ACCOUNTS, BALANCE_HISTORY, BALANCE_HISTORY_MART


def repair_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with each opening balance corrected to the previous closing balance."""
    corrected = history.with_corrected_opening(
        read_table(spark, data_dir, BALANCE_HISTORY)
    )
    return corrected.select(
        *BALANCE_HISTORY.key, "corrected_account_in_sum", "account_out_sum"
    )


def repair_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with each closing balance corrected to the next opening balance."""
    corrected = history.with_corrected_closing(
        read_table(spark, data_dir, BALANCE_HISTORY)
    )
    return corrected.select(
        *BALANCE_HISTORY.key, "account_in_sum", "corrected_account_out_sum"
    )


def repair_history_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stored copy of the balance history in place and return it."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.replace(BALANCE_HISTORY, read_table(spark, data_dir, BALANCE_HISTORY))
        wide_marts.repair_history(warehouse)
        return warehouse.read(BALANCE_HISTORY)


def account_balance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account balance mart: the history enriched with department and currency name."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        wide_marts.refresh_history_mart(warehouse)
        return warehouse.read(BALANCE_HISTORY_MART)


def repair_and_refresh_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import missing currencies, repair the history and return the refreshed balance mart."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        wide_marts.restore_history_mart(
            warehouse, unpack_delivery(warehouse, CURRENCY_NAME_EXTRACT)
        )
        return warehouse.read(BALANCE_HISTORY_MART)


def balance_history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total the mismatches between opening and previous closing balances per account."""
    return history.summarize_balance_breaks(
        read_table(spark, data_dir, BALANCE_HISTORY)
    )


def department_month_end_balances(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Sum the last known balances by department and currency as of each month end."""
    return compute_department_balances(
        *read_tables(spark, data_dir, DEPARTMENT_ACCOUNTS, BALANCE_HISTORY), period
    )
