"""Plans that load, backfill, resume and publish the turnover and balance marts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tallyhouse.analytics import controls
from tallyhouse.functions.dates import DateSet, Period, date_literal
from tallyhouse.jobs import daily_marts as job
from tallyhouse.jobs.loading import load_detail_layer
from tallyhouse.ledger import balances
from tallyhouse.ledger.turnover import get_leg_accounts, compute_point_in_time_turnover
from tallyhouse.plans.defaults import MID_MONTH, MONTH, OPENING_DAY, QUARTER
from tallyhouse.plans.inputs import open_books, unpack_delivery
from tallyhouse.sources.dataset import SandboxWarehouse, read_table, read_tables
from tallyhouse.sources.extracts import POSTING_EXTRACT
from tallyhouse.sources.jdbc import JDBC_URL_SETTING, JdbcDatabase, JdbcPartitionSpec
from tallyhouse.sources.run_log import RunLog, read_log
from tallyhouse.sources.scratch import ScratchScope, materialize
from tallyhouse.tables import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    BALANCES,
    POSTINGS,
    RATES,
    TURNOVER,
)


def account_turnover(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Load one business day into the turnover mart and return the mart."""
    return account_turnover_range(spark, data_dir, Period(day, day))


def account_turnover_range(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load every day of a period into the turnover mart and return the mart."""
    with SandboxWarehouse(spark, data_dir) as warehouse, RunLog(
        warehouse, "fill_turnover"
    ) as log:
        job.fill_turnover(warehouse, period, log)
        return warehouse.read(TURNOVER)


def opening_balance(
    spark: SparkSession, data_dir: str, day: date = OPENING_DAY
) -> DataFrame:
    """Initialize the balance mart from the snapshot and return the mart."""
    with SandboxWarehouse(spark, data_dir) as warehouse, RunLog(
        warehouse, "open_balances"
    ) as log:
        job.open_balances(warehouse, day, log)
        return warehouse.read(BALANCES)


def account_balance(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Compute one day's balances from its stored turnover and the previous day's snapshot."""
    period = Period(day, day)
    with SandboxWarehouse(spark, data_dir) as warehouse, RunLog(
        warehouse, "fill_day"
    ) as log:
        job.fill_turnover(warehouse, period, log)
        job.open_balances(warehouse, period.eve, log)
        job.fill_day_balances(warehouse, day, log)
        return warehouse.read(BALANCES).where(period.holds("on_date"))


def account_balance_range(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load the balance mart for a period and return that period's rows."""
    with SandboxWarehouse(spark, data_dir) as warehouse, RunLog(
        warehouse, "fill_balances"
    ) as log:
        warehouse.assume(TURNOVER, open_books(spark, data_dir, period).turnover, period)
        job.open_balances(warehouse, period.eve, log)
        job.fill_balances(warehouse, period, log)
        return warehouse.read(BALANCES).where(period.holds("on_date"))


def fill_daily_marts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Run the full mart job and return its log, with the row count for each step and date."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        job.fill_daily_marts(warehouse, period)
        log_df = read_log(warehouse, job.MARTS_JOB)
        return log_df.select("step", "on_date", "row_count", "specification")


def daily_marts_resume(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    stop_after: date = MID_MONTH,
) -> DataFrame:
    """Stop and resume the job, then return the balance mart with the run that wrote each date."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        job.fill_daily_marts(warehouse, period, resume=True, stop_after=stop_after)
        job.fill_daily_marts(warehouse, period, resume=True)
        is_balance_step = F.col("step").isin(job.OPENING_STEP, job.BALANCE_STEP)
        runs = (
            read_log(warehouse, job.MARTS_JOB)
            .where(is_balance_step)
            .select("on_date", "run_no")
        )
        return warehouse.read(BALANCES).join(runs, "on_date")


def replace_turnover_slice(
    spark: SparkSession, data_dir: str, filled: Period = QUARTER, rerun: Period = MONTH
) -> DataFrame:
    """Return the turnover mart after reloading postings and recomputing only ``rerun``."""
    with SandboxWarehouse(spark, data_dir) as warehouse, RunLog(
        warehouse, "fill_turnover"
    ) as log:
        job.fill_turnover(warehouse, filled, log)
        load_detail_layer(
            warehouse, unpack_delivery(warehouse, POSTING_EXTRACT), [POSTING_EXTRACT]
        )
        job.fill_turnover(warehouse, rerun, log)
        return warehouse.read(TURNOVER)


def late_posting_restatement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the balances restated by postings that arrived after the end of the period."""
    postings = read_table(spark, data_dir, ARRIVED_POSTINGS).where(
        period.holds("oper_date")
    )
    is_late = (to_date("arrived_at") > date_literal(period.last)).eqNullSafe(True)
    affected_accounts = (
        get_leg_accounts(postings.where(is_late)).select("account_rk").distinct()
    )
    join_keys = ["on_date", "account_rk"]
    amount_cols = ["balance_out", "balance_out_rub"]
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.assume(POSTINGS, postings.where(~is_late))
        job.fill_daily_marts(warehouse, period)
        on_time_balances = warehouse.read(BALANCES).where(period.holds("on_date"))
        old_balances = materialize(
            on_time_balances.join(affected_accounts, "account_rk", "semi")
        )

        warehouse.assume(POSTINGS, postings)
        affected_dates = DateSet.found_in(postings.where(is_late), "oper_date")
        job.absorb_late_postings(warehouse, affected_dates, period.last, period.eve)
        new_balances = warehouse.read(BALANCES)
    amount_exprs = [
        f"{alias}.{col} AS {alias}_{col}"
        for col in amount_cols
        for alias in ("old", "new")
    ]
    return (
        old_balances.alias("old")
        .join(new_balances.alias("new"), join_keys)
        .where(" OR ".join(f"old.{col} != new.{col}" for col in amount_cols))
        .selectExpr(*join_keys, *amount_exprs)
    )


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    database: JdbcDatabase | None = None,
    table: str = TURNOVER.name,
) -> DataFrame:
    """Write the turnover to a database table twice, overwriting it each time, and read it back.

    ``database`` defaults to the session's ``spark.tallyhouse.jdbcUrl``. If that is also unset,
    it falls back to an in-memory Derby database, which only works with a local session.
    """
    embedded_url = f"jdbc:derby:memory:tallyhouse_{uuid.uuid4().hex};create=true"
    database = database or JdbcDatabase(
        spark, spark.conf.get(JDBC_URL_SETTING, embedded_url)
    )
    with ScratchScope(spark):
        turnover = materialize(open_books(spark, data_dir, period).turnover)
        database.replace(table, turnover)
        database.replace(table, turnover)
    return database.read(table, JdbcPartitionSpec("on_date", period.first, period.last))


def turnover_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover with exactly one row per account and day, using the last known rate."""
    tables = read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    return compute_point_in_time_turnover(*tables).drop("ledger_prefix")


def turnover_misstatement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Measure the error in each account's booked turnover from duplicate rows and missing rates."""
    ledger_views = open_books(spark, data_dir, period)
    postings = ledger_views.postings.where(period.holds("oper_date"))
    point_in_time = compute_point_in_time_turnover(
        postings, ledger_views.accounts, ledger_views.rates
    )
    return controls.reconcile_turnover(ledger_views.turnover, point_in_time)


def ambiguous_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the accounts excluded from daily balances as ambiguous, with the reason for each."""
    ledger_views = open_books(spark, data_dir, period)
    return balances.find_ambiguous_accounts(
        ledger_views.accounts, ledger_views.openings
    )
