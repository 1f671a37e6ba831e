"""Data quality checks for postings and rates: duplicates, unbalanced legs, spikes and rate gaps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.functions.money import to_money, to_roubles, total
from tallyhouse.ledger.accounts import (
    build_account_timeline,
    with_leg_attributes,
    with_account_attributes,
)
from tallyhouse.ledger.rates import (
    forward_fill_rates,
    get_effective_rates,
    with_last_known_rate,
)
from tallyhouse.ledger.turnover import get_leg_accounts
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import filter_rare_groups
from tallyhouse.tables import POSTINGS


def with_rouble_amounts(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, *sides: str
) -> DataFrame:
    """Add ``<side>_rub``, the leg amount converted to roubles at the last known rate.

    The value is null if the amount, account version or rate is missing.
    """
    posting_dates = DateSet.found_in(postings, "oper_date")
    timeline = build_account_timeline(
        accounts, posting_dates, "currency_rk", "currency_code"
    )
    filled_rates = forward_fill_rates(rates, posting_dates)
    enriched = with_leg_attributes(postings, timeline, *sides)
    for side in sides:
        enriched = with_last_known_rate(
            enriched, filled_rates, "oper_date", prefix=f"{side}_"
        )
    rouble_cols = [
        to_roubles(f"{side}_amount", f"{side}_rate").alias(f"{side}_rub")
        for side in sides
    ]
    return enriched.select(*postings.columns, *rouble_cols)


def double_entry_check(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = Decimal(1),
) -> DataFrame:
    """Count the postings per day whose legs differ by more than ``tolerance`` roubles."""
    abs_diff = expr("abs(debet_rub - credit_rub)")
    has_both_amounts = expr("debet_rub IS NOT NULL AND credit_rub IS NOT NULL")
    return (
        with_rouble_amounts(postings, accounts, rates, "debet", "credit")
        .groupBy("oper_date")
        .agg(
            count("*").alias("postings"),
            count_if(~has_both_amounts).alias("unchecked"),
            count_if(abs_diff > tolerance).alias("unbalanced"),
            *(
                total(when(has_both_amounts, col(leg))).alias(leg)
                for leg in ("debet_rub", "credit_rub")
            ),
        )
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find duplicate postings. ``arrivals`` > 1 indicates redelivery, not in-batch duplication."""
    return (
        filter_rare_groups(postings, POSTINGS.columns, having=count("*") > 1)
        .groupBy(*POSTINGS.columns)
        .agg(
            count("*").alias("copies"),
            count_distinct("arrived_at").alias("arrivals"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where("copies > 1")
    )


def reconcile_postings(
    stored: DataFrame, delivered: DataFrame, period: Period
) -> DataFrame:
    """Return the period's postings whose stored and delivered row counts differ."""
    combined = stored.selectExpr(*POSTINGS.columns, "true AS is_stored").unionByName(
        delivered.selectExpr(*POSTINGS.columns, "false AS is_stored")
    )
    return (
        combined.where(period.holds("oper_date"))
        .groupBy(*POSTINGS.columns)
        .agg(
            expr("count_if(is_stored) AS stored_copies"),
            expr("count_if(NOT is_stored) AS delivered_copies"),
        )
        .where("stored_copies != delivered_copies")
    )


def reconcile_turnover(
    mart_turnover: DataFrame, point_in_time_turnover: DataFrame
) -> DataFrame:
    """Compare the turnover mart with ``compute_point_in_time_turnover`` by month and account.

    Only mismatches are returned. The mart duplicates a day's row for every account version and
    overlapping rate, and defaults to a rate of 1 when none is in effect. Days with no
    point-in-time rate cannot be compared and are excluded.
    """
    total_amount_sql = "credit_amount_rub + debet_amount_rub"
    combined = union_all(
        [
            mart_turnover.selectExpr(
                "account_rk", "on_date", f"{total_amount_sql} AS booked"
            ),
            point_in_time_turnover.selectExpr(
                "account_rk", "on_date", f"{total_amount_sql} AS fair"
            ),
        ]
    )
    return (
        combined.groupBy("account_rk", "on_date")
        .agg(
            expr("count(booked) - 1 AS repeats"),
            total("booked").alias("booked"),
            F.max("fair").alias("fair"),
        )
        .where("booked != fair")
        .groupBy(trunc("on_date", "month").alias("month_start"), "account_rk")
        .agg(
            count("*").alias("days"),
            F.sum("repeats").alias("repeated_rows"),
            total(expr("booked - fair")).alias("overstated_rub"),
        )
    )


def turnover_spikes(
    postings: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find days when an account's debits exceed ``factor`` times its mean on recent debit days."""
    lookback_window = (
        Window.partitionBy("account_rk")
        .orderBy(unix_date("oper_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        postings.groupBy(col("debet_account_rk").alias("account_rk"), "oper_date")
        .agg(total("debet_amount").alias("debet_amount"))
        .withColumns(
            {
                "history_days": count("*").over(lookback_window),
                "history_amount": to_money(F.sum("debet_amount").over(lookback_window)),
            }
        )
        .where(f"history_days >= {min_history_days} AND history_amount > 0")
        .where(f"debet_amount * int(history_days) > history_amount * {factor}")
    )


def compute_rate_coverage(
    rates: DataFrame, accounts: DataFrame, postings: DataFrame, period: Period
) -> DataFrame:
    """Report the exchange rate status and the number of affected legs per currency and day."""
    join_keys = ["currency_rk", "on_date"]
    rate_counts = (
        get_effective_rates(rates, period)
        .groupBy(*join_keys)
        .agg(count("*").alias("matching_rates"), count("rate").alias("quoted"))
    )
    daily_account_counts = (
        get_leg_accounts(postings.where(period.holds("oper_date")))
        .groupBy("account_rk", col("oper_date").alias("on_date"))
        .count()
    )
    leg_counts = (
        with_account_attributes(
            daily_account_counts,
            build_account_timeline(accounts, period, "currency_rk"),
        )
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("legs"))
    )
    status_sql = """CASE
        WHEN matching_rates = 0 THEN 'gap'
        WHEN matching_rates > 1 THEN 'overlap'
        WHEN quoted = 0 THEN 'null_rate'
        ELSE 'ok'
    END AS status"""
    currencies = (
        rates.select("currency_rk").union(accounts.select("currency_rk")).distinct()
    )
    return (
        currencies.withColumn("on_date", explode(period.as_array()))
        .join(rate_counts, join_keys, "left")
        .join(forward_fill_rates(rates, period), join_keys, "left")
        .join(leg_counts, join_keys, "left")
        .fillna(0, ["matching_rates", "legs"])
        .selectExpr(
            *join_keys,
            "matching_rates",
            status_sql,
            "rate AS carried_rate",
            "rate_date AS carried_from",
            "legs",
        )
    )
