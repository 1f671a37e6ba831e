"""Simple daily interest accruals on account balances and loans, in their original currencies.

Daily interest is the base amount times the annual rate, divided by 365 and rounded to eight decimal
places. If several rates are valid on a day, the non-null rate with the latest start date applies.
Signs are preserved and interest is not compounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, max_by, trunc, when

from tallyhouse.analytics.loans import get_active_deals
from tallyhouse.functions.accounts import parse_ledger_number, ledger_prefix
from tallyhouse.functions.dates import Period
from tallyhouse.functions.money import zero_if_null, to_money, total
from tallyhouse.ledger.accounts import build_account_timeline, with_account_attributes
from tallyhouse.ledger.balances import get_signed_versions
from tallyhouse.operators.intervals import ValidityInterval, estimate_daily_task_count
from tallyhouse.tables import ACCRUALS

DAYS_PER_YEAR = 365

_RATE_VALIDITY = ValidityInterval("start_date", "end_date")


def repartition_by_account(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Repartition by account, sizing the partitions for one row per account and day."""
    return df.repartition(estimate_daily_task_count(accounts, period), "account_rk")


def compute_account_accruals(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute interest on each daily balance at the rate of its ledger account on that day.

    Balances derived from spans partitioned with ``repartition_by_account`` need no further
    shuffle or sort.
    """
    versions = get_signed_versions(accounts).withColumn(
        "ledger_account", parse_ledger_number(ledger_prefix())
    )
    timeline = build_account_timeline(versions, period, "ledger_account")
    lookup = repartition_by_account(timeline, accounts, period).hint("shuffle_hash")
    daily_balances = with_account_attributes(
        balances.where(period.holds("on_date")), lookup
    ).selectExpr(
        "*", "'account' AS kind", "account_rk AS entity_rk", "balance_out AS base"
    )
    return _compute_accruals(
        daily_balances.withColumn("paused", lit(False)), rates, "ledger_account", period
    )


def compute_loan_accruals(
    deals: DataFrame, holidays: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute daily loan interest at the product rate. Repayment holidays pause accrual."""
    daily_loans = get_active_deals(deals, holidays, period).selectExpr(
        "*",
        "'loan' AS kind",
        "deal_rk AS entity_rk",
        "deal_sum AS base",
        "on_holiday AS paused",
    )
    return _compute_accruals(daily_loans, rates, "product_rk", period)


def aggregate_monthly_interest(accruals: DataFrame) -> DataFrame:
    """Sum monthly interest per account or loan, counting paused days and days with no rate."""
    month_start = trunc("on_date", "month").alias("month_start")
    return accruals.groupBy("kind", "entity_rk", month_start).agg(
        count("*").alias("days"),
        expr("count_if(paused) AS paused_days"),
        expr("count_if(NOT paused AND annual_rate IS NULL) AS unrated_days"),
        total("interest").alias("interest"),
    )


def daily_interest(base: Column, annual_rate: Column) -> Column:
    """Return one day's interest, rounded exactly with ties away from zero.

    Spark's decimal division also rounds, which could turn a value just below a tie into a tie.
    Any annual interest that produces an exact tie has nine decimal places, so truncating to nine
    places before dividing avoids this double rounding.
    """
    annual_interest = base * annual_rate
    abs_interest = to_money(floor(F.abs(annual_interest), 9) / DAYS_PER_YEAR)
    return when(annual_interest < 0, -abs_interest).otherwise(abs_interest)


def _compute_accruals(
    daily_df: DataFrame, rates: DataFrame, join_key: str, period: Period
) -> DataFrame:
    daily_rates = _RATE_VALIDITY.per_day(
        _RATE_VALIDITY.open_ended(rates.dropna(subset="annual_rate")), period
    )
    latest_rate = max_by("annual_rate", _RATE_VALIDITY.start).alias("annual_rate")
    accrued_interest = when(
        ~col("paused"), daily_interest(col("base"), col("annual_rate"))
    )
    return (
        daily_df.join(
            daily_rates.groupBy(join_key, "on_date").agg(latest_rate),
            [join_key, "on_date"],
            "left",
        )
        .withColumns(
            {"base": zero_if_null("base"), "interest": zero_if_null(accrued_interest)}
        )
        .withColumn("month_start", trunc("on_date", "month"))
        .select(*ACCRUALS.columns)
    )
