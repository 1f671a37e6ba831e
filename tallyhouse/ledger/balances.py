"""Compute opening balances and roll them forward by a single day or over a whole period.

A day's balance is the previous calendar day's balance plus the day's movement: debit minus credit
for active accounts and the reverse for passive ones. The movement is applied once per valid
account version. After a day with no balance, an account restarts from zero. Rouble balances
accumulate each day's converted movement and are never revalued.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from tallyhouse.functions.accounts import debit_sign
from tallyhouse.functions.dates import ONE_DAY, DateSet, Period, date_literal
from tallyhouse.functions.money import zero_if_null, to_money, to_roubles, total
from tallyhouse.ledger.accounts import ACCOUNT_VALIDITY, get_latest_debit_signs
from tallyhouse.ledger.rates import with_booking_rate
from tallyhouse.operators.intervals import ValidityInterval
from tallyhouse.operators.sets import union_all
from tallyhouse.tables import BALANCES

SPAN_VALIDITY = ValidityInterval("from_date", "to_date")

_MOVEMENT_COLUMN_BY_BALANCE = {
    "balance_out": "movement",
    "balance_out_rub": "movement_rub",
}


def get_opening_balances(snapshot: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Return all snapshot rows, regardless of date, as balances for ``day`` at that day's rates."""
    dated_snapshot = snapshot.withColumn("on_date", date_literal(day))
    return (
        with_booking_rate(dated_snapshot, rates, DateSet([day]))
        .withColumn("balance_out_rub", to_roubles("balance_out"))
        .selectExpr(*BALANCES.columns)
    )


def get_opening_positions(
    snapshot: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Return each known account's latest ``debit_sign`` and its ``opening`` balance on ``day``."""
    day_balances = snapshot.where(DateSet([day]).holds("on_date")).select(
        "account_rk", "balance_out"
    )
    return (
        get_latest_debit_signs(accounts)
        .join(day_balances, "account_rk", "left")
        .select(
            "account_rk", "debit_sign", zero_if_null("balance_out").alias("opening")
        )
    )


def get_signed_versions(accounts: DataFrame) -> DataFrame:
    """Return active and passive versions with their ``debit_sign``; other types have no balance."""
    return accounts.withColumn("debit_sign", debit_sign()).dropna(subset="debit_sign")


def net_debits(turnover: DataFrame, days: DateSet) -> DataFrame:
    """Return debit minus credit for each turnover row, as ``movement`` and ``movement_rub``."""
    return turnover.where(days.holds("on_date")).select(
        "account_rk",
        "on_date",
        (zero_if_null("debet_amount") - zero_if_null("credit_amount")).alias(
            "movement"
        ),
        (zero_if_null("debet_amount_rub") - zero_if_null("credit_amount_rub")).alias(
            "movement_rub"
        ),
    )


def compute_debit_weights(accounts: DataFrame, day: date) -> DataFrame:
    """Compute ``weight`` per account and type: the debit sign times the valid version count."""
    valid_versions = get_signed_versions(accounts.where(ACCOUNT_VALIDITY.on(day)))
    return valid_versions.groupBy("account_rk", "char_type").agg(
        expr("int(sum(debit_sign)) AS weight")
    )


def compute_daily_movements(turnover: DataFrame, day: date) -> DataFrame:
    """Sum ``net_debits`` per account for ``day``."""
    agg_exprs = [
        total(movement).alias(movement)
        for movement in _MOVEMENT_COLUMN_BY_BALANCE.values()
    ]
    return net_debits(turnover, DateSet([day])).groupBy("account_rk").agg(*agg_exprs)


def get_previous_balances(balances: DataFrame, day: date) -> DataFrame:
    """Return the previous calendar day's distinct balances, with their row counts as ``copies``."""
    return (
        balances.where(DateSet([day - ONE_DAY]).holds("on_date"))
        .groupBy("account_rk", *_MOVEMENT_COLUMN_BY_BALANCE)
        .agg(expr("int(count(*)) AS copies"))
    )


def roll_balances_forward(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, day: date
) -> DataFrame:
    """Compute the balances for ``day`` from the previous day's, including ambiguous accounts.

    Returns one row per account, type valid on that day and distinct previous balance. The movement
    is multiplied by the number of valid versions of that type and of copies of that balance.
    """
    multiplier = expr("weight * coalesce(copies, 1)")
    closing_balances = [
        to_money(zero_if_null(balance) + zero_if_null(movement) * multiplier).alias(
            balance
        )
        for balance, movement in _MOVEMENT_COLUMN_BY_BALANCE.items()
    ]
    return (
        compute_debit_weights(accounts, day)
        .join(get_previous_balances(balances, day), "account_rk", "left")
        .join(compute_daily_movements(turnover, day), "account_rk", "left")
        .select(date_literal(day).alias("on_date"), "account_rk", *closing_balances)
    )


def find_ambiguous_accounts(accounts: DataFrame, openings: DataFrame) -> DataFrame:
    """Return accounts with no unique balance to roll forward, one row per ``reason``.

    An account is ambiguous if it has multiple opening rows for the same date, or if its active and
    passive versions overlap at any point in its history.
    """
    cumulative_window = Window.partitionBy("account_rk").orderBy(ACCOUNT_VALIDITY.start)
    type_covers_start = [
        F.max(expr(f"IF(debit_sign = {sign}, {ACCOUNT_VALIDITY.end}, NULL)")).over(
            cumulative_window
        )
        >= col(ACCOUNT_VALIDITY.start)
        for sign in (1, -1)
    ]
    conflicting_types = (
        get_signed_versions(accounts.where(ACCOUNT_VALIDITY.covers_a_day()))
        .withColumn("both", type_covers_start[0] & type_covers_start[1])
        .where(col("both"))
        .selectExpr("account_rk", "'conflicting_types' AS reason")
    )
    duplicate_openings = (
        openings.groupBy("account_rk", "on_date")
        .count()
        .where("count > 1")
        .selectExpr("account_rk", "'several_openings' AS reason")
    )
    return conflicting_types.distinct().unionByName(duplicate_openings.distinct())


def compute_balance_spans(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    period: Period,
    ambiguous_accounts: DataFrame | None = None,
) -> DataFrame:
    """Roll balances forward from the day before the period, as date spans of constant balance.

    Avoids both a loop over days and an account-by-day cross join. Version starts and ends, opening
    balances and turnover become dated events. These are shuffled once by account and sorted, and
    running sums give the balance after each event. Turnover is pre-aggregated by day, so rows per
    account are bounded by the number of days and versions, regardless of posting volume.

    Excludes ``ambiguous_accounts``, which are derived from the inputs by default.
    """
    openings = balances.where(DateSet([period.eve]).holds("on_date"))
    if ambiguous_accounts is None:
        ambiguous_accounts = find_ambiguous_accounts(accounts, openings)
    period_versions = get_signed_versions(ACCOUNT_VALIDITY.clipped(accounts, period))
    versions = period_versions.join(ambiguous_accounts, "account_rk", "anti")

    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    run_window = Window.partitionBy("account_rk", "run").orderBy("on_date")
    multiplier = expr("IF(is_opening, 1, int(weight))")
    closing_balances = {
        balance: zero_if_null(
            to_money(F.sum(col(movement) * multiplier).over(run_window))
        )
        for balance, movement in _MOVEMENT_COLUMN_BY_BALANCE.items()
    }
    return (
        _build_balance_events(versions, openings, turnover, period)
        # Signed count of valid versions. Zero means the account is closed, which ends the run.
        .withColumn("weight", F.sum("weight_change").over(account_window))
        .withColumn(
            SPAN_VALIDITY.end, date_sub(lead("on_date").over(account_window), 1)
        )
        .withColumn("run", count_if(expr("weight = 0")).over(account_window))
        .where("weight != 0")
        .withColumns(closing_balances)
        .withColumnRenamed("on_date", SPAN_VALIDITY.start)
        .where(SPAN_VALIDITY.covers_a_day())
        .select("account_rk", SPAN_VALIDITY.start, SPAN_VALIDITY.end, *closing_balances)
    )


def explode_balance_spans(spans: DataFrame, days: DateSet | None = None) -> DataFrame:
    """Explode spans into daily balance mart rows, optionally restricted to ``days``."""
    if days is None:
        daily_df = spans.withColumn(
            "on_date", explode(sequence(SPAN_VALIDITY.start, SPAN_VALIDITY.end))
        )
    else:
        daily_df = SPAN_VALIDITY.per_day(spans, days)
    return daily_df.selectExpr(*BALANCES.columns)


def _build_balance_events(
    versions: DataFrame, openings: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    validity_events = versions.selectExpr(
        "account_rk",
        f"stack(2, {ACCOUNT_VALIDITY.start}, debit_sign, date_add({ACCOUNT_VALIDITY.end}, 1), -debit_sign)"
        " AS (on_date, weight_change)",
    )
    opening_events = openings.select(
        "account_rk",
        date_literal(period.first).alias("on_date"),
        lit(True).alias("is_opening"),
        *(
            col(balance).alias(movement)
            for balance, movement in _MOVEMENT_COLUMN_BY_BALANCE.items()
        ),
    )
    return union_all([validity_events, opening_events, net_debits(turnover, period)])
