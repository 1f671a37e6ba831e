"""Daily turnover: credit and debit totals per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import DateSet
from tallyhouse.functions.money import to_roubles, total
from tallyhouse.ledger.accounts import build_account_timeline, with_account_attributes
from tallyhouse.ledger.rates import (
    forward_fill_rates,
    with_booking_rate,
    with_last_known_rate,
)
from tallyhouse.tables import TURNOVER

CREDIT, DEBIT = "C", "D"
IS_CREDIT = f"side = '{CREDIT}'"
IS_DEBIT = f"side = '{DEBIT}'"


def legs(postings: DataFrame, *carried: str) -> DataFrame:
    """Unpivot each posting into a credit leg and a debit leg in a single scan.

    Each row has ``oper_date``, the pass-through columns in ``carried``, ``side``, ``account_rk``,
    ``amount`` and ``other_account_rk``.
    """
    return postings.selectExpr(
        "oper_date",
        *carried,
        f"""stack(2,
            '{CREDIT}', credit_account_rk, credit_amount, debet_account_rk,
            '{DEBIT}', debet_account_rk, debet_amount, credit_account_rk
        ) AS (side, account_rk, amount, other_account_rk)""",
    )


def get_leg_accounts(postings: DataFrame) -> DataFrame:
    """Return ``oper_date``, ``side`` and ``account_rk`` per leg, without reading the amounts."""
    return postings.selectExpr(
        "oper_date",
        f"stack(2, '{CREDIT}', credit_account_rk, '{DEBIT}', debet_account_rk)"
        " AS (side, account_rk)",
    )


def aggregate_daily_totals(postings: DataFrame) -> DataFrame:
    """Sum ``credit_amount`` and ``debet_amount`` per ``on_date`` and account, in account currency.

    Partial aggregation reduces even a hot account to one row per day and partition before the shuffle.
    """
    return (
        legs(postings)
        .groupBy(col("oper_date").alias("on_date"), "account_rk")
        .agg(
            total(expr(f"IF({IS_CREDIT}, amount, NULL)")).alias("credit_amount"),
            total(expr(f"IF({IS_DEBIT}, amount, NULL)")).alias("debet_amount"),
        )
    )


def build_turnover_rows(
    totals: DataFrame, accounts: DataFrame, rates: DataFrame, dates: DateSet
) -> DataFrame:
    """Convert the daily totals for ``dates`` into turnover mart rows.

    The mart's business rule ignores account validity dates: each total is duplicated for every
    account version and every effective rate, and balances and reports sum those duplicates. Use
    ``compute_point_in_time_turnover`` for one row per account and day.
    """
    joined_df = totals.join(
        accounts.select("account_rk", "currency_rk"), "account_rk", "left"
    )
    return _convert_to_roubles(with_booking_rate(joined_df, rates, dates)).selectExpr(
        *TURNOVER.columns
    )


def compute_account_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, dates: DateSet
) -> DataFrame:
    """Compute the turnover mart rows for any number of dates in a single query plan."""
    return build_turnover_rows(
        aggregate_daily_totals(postings.where(dates.holds("oper_date"))),
        accounts,
        rates,
        dates,
    )


def compute_point_in_time_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return exactly one row per account and day, using that day's version and last known rate.

    The result has the mart's columns plus ``ledger_prefix``, ``currency_code`` and ``rate``. Rouble
    amounts are null when the account version or the rate is missing.
    """
    dates = DateSet.found_in(postings, "oper_date")
    timeline = build_account_timeline(
        accounts, dates, "ledger_prefix", "currency_rk", "currency_code"
    )
    enriched_df = with_account_attributes(aggregate_daily_totals(postings), timeline)
    return _convert_to_roubles(
        with_last_known_rate(enriched_df, forward_fill_rates(rates, dates))
    ).selectExpr(
        "on_date",
        "account_rk",
        "ledger_prefix",
        "currency_code",
        "rate",
        "credit_amount",
        "credit_amount_rub",
        "debet_amount",
        "debet_amount_rub",
    )


def _convert_to_roubles(totals: DataFrame) -> DataFrame:
    amount_cols = ("credit_amount", "debet_amount")
    return totals.withColumns(
        {f"{col_name}_rub": to_roubles(col_name) for col_name in amount_cols}
    )
