"""Data quality checks for the account dimension and its referential integrity with postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from tallyhouse.functions.accounts import (
    currency_class,
    parse_ledger_number,
    ledger_prefix,
)
from tallyhouse.functions.dates import Period, date_literal
from tallyhouse.ledger.accounts import ACCOUNT_VALIDITY
from tallyhouse.ledger.turnover import IS_CREDIT, IS_DEBIT, get_leg_accounts
from tallyhouse.operators.intervals import ValidityInterval, max_preceding_end
from tallyhouse.operators.sets import union_all
from tallyhouse.tables import ACCOUNTS

_CHART_VALIDITY = ValidityInterval("start_date", "end_date")
_TRACKED_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def count_accounts_by_source(
    postings: DataFrame, snapshot: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count each account's occurrences in the postings, snapshot and account dimension."""
    snapshot_keys = snapshot.selectExpr("account_rk", "true AS in_snapshot")
    dimension_keys = accounts.selectExpr("account_rk", "true AS in_dimension")
    occurrences = union_all([get_leg_accounts(postings), snapshot_keys, dimension_keys])
    return occurrences.groupBy("account_rk").agg(
        expr(f"count_if({IS_CREDIT}) AS credit_legs"),
        expr(f"count_if({IS_DEBIT}) AS debet_legs"),
        count("in_snapshot").alias("snapshot_rows"),
        count("in_dimension").alias("versions"),
        F.min("oper_date").alias("first_oper_date"),
        F.max("oper_date").alias("last_oper_date"),
    )


def get_accounts_as_of(
    accounts: DataFrame, chart: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the account versions valid on a date, with their currency class and ledger account."""
    ledger_accounts = _CHART_VALIDITY.latest_on(
        _CHART_VALIDITY.open_ended(chart), "ledger_account", as_of_date
    )
    return (
        accounts.where(ACCOUNT_VALIDITY.on(as_of_date))
        .join(
            ledger_accounts,
            parse_ledger_number(ledger_prefix()) == col("ledger_account"),
            "left",
        )
        .select(
            "account_rk",
            ACCOUNT_VALIDITY.start,
            "account_number",
            "char_type",
            currency_class().alias("currency_class"),
            ACCOUNT_VALIDITY.throughout(Period.month_of(as_of_date)).alias(
                "covers_month"
            ),
            "ledger_account",
            "ledger_account_name",
        )
    )


def find_version_errors(accounts: DataFrame) -> DataFrame:
    """Find account versions that are ``inverted``, ``overlap`` earlier ones or follow a ``gap``.

    Overlaps duplicate an account's turnover and gaps reset its balance. ``from_date`` and
    ``to_date`` give the affected date range.
    """
    start = ACCOUNT_VALIDITY.start
    end = ACCOUNT_VALIDITY.end
    account_window = Window.partitionBy("account_rk").orderBy(start)
    max_prev_end = max_preceding_end(
        when(ACCOUNT_VALIDITY.covers_a_day(), col(end)), account_window
    )
    error_sql = f"""CASE
        WHEN {end} < {start}
            THEN struct('inverted' AS issue, {start} AS from_date, {end} AS to_date)
        WHEN {start} <= reach
            THEN struct('overlap' AS issue, {start} AS from_date, least(reach, {end}) AS to_date)
        WHEN {start} > reach + 1
            THEN struct('gap' AS issue, reach + 1 AS from_date, {start} - 1 AS to_date)
    END"""
    return (
        accounts.withColumn("reach", max_prev_end)
        .withColumn("fault", expr(error_sql))
        .where("fault IS NOT NULL")
        .select("account_rk", start, "fault.*")
    )


def compact_versions(accounts: DataFrame) -> DataFrame:
    """Merge contiguous account versions with identical tracked attributes into a single row."""
    timeline = ACCOUNT_VALIDITY.timeline(accounts, "account_rk")
    return ACCOUNT_VALIDITY.merge_runs(
        timeline, "account_rk", _TRACKED_ATTRIBUTES
    ).selectExpr(*ACCOUNTS.columns)


def find_unmatched_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count legs with no valid account version on their posting date, by account and reason."""
    versions = accounts.where(ACCOUNT_VALIDITY.covers_a_day()).withColumnRenamed(
        "account_rk", "version_of"
    )
    lifetimes = versions.groupBy(col("version_of").alias("account_rk")).agg(
        F.min(ACCOUNT_VALIDITY.start).alias("opened"),
        F.max(ACCOUNT_VALIDITY.end).alias("closed"),
    )
    join_condition = expr("account_rk = version_of") & ACCOUNT_VALIDITY.on(
        col("oper_date")
    )
    reason_sql = """CASE
        WHEN opened IS NULL THEN 'unknown'
        WHEN oper_date < opened THEN 'not_yet_open'
        WHEN oper_date > closed THEN 'closed'
        ELSE 'gap'
    END AS reason"""
    return (
        get_leg_accounts(postings)
        .groupBy("account_rk", "oper_date")
        .count()
        .join(versions, join_condition, "anti")
        .join(lifetimes, "account_rk", "left")
        .groupBy("account_rk", expr(reason_sql))
        .agg(
            F.sum("count").alias("legs"),
            F.min("oper_date").alias("first_oper_date"),
            F.max("oper_date").alias("last_oper_date"),
        )
    )


def dormant_accounts(
    postings: DataFrame, accounts: DataFrame, as_of_date: date, min_idle_days: int = 60
) -> DataFrame:
    """Return accounts open on ``as_of_date`` and unused or idle for at least ``min_idle_days``."""
    as_of_lit = date_literal(as_of_date)
    last_activity = (
        get_leg_accounts(postings.where(col("oper_date") <= as_of_lit))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_oper_date"))
    )
    return (
        ACCOUNT_VALIDITY.latest_on(accounts, "account_rk", as_of_date)
        .select("account_rk", "account_number")
        .join(last_activity, "account_rk", "left")
        .withColumn("idle_days", datediff(as_of_lit, "last_oper_date"))
        .where(f"idle_days IS NULL OR idle_days >= {min_idle_days}")
    )
