"""Accounting reports built from postings: account statements, ledger flows and top accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number, trunc

from tallyhouse.functions.dates import DateSet, date_literal
from tallyhouse.functions.money import total
from tallyhouse.ledger.accounts import build_account_timeline, with_leg_attributes
from tallyhouse.ledger.balances import get_opening_positions
from tallyhouse.ledger.turnover import IS_DEBIT, get_leg_accounts, legs
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import HotKeys

_ENTRY_ORDER = ["oper_date", "arrived_at", "side", "other_account_rk", "amount"]


def build_account_statements(
    postings: DataFrame, snapshot: DataFrame, accounts: DataFrame, opening_day: date
) -> DataFrame:
    """Return every leg after ``opening_day`` with its per-account entry number and running balance.

    The balance is null for accounts that are unknown or neither active nor passive. Each account's
    opening balance and sign are unioned in as a row before its first leg, so the running totals
    propagate them and the legs are shuffled once, with no join.
    """
    statement_postings = postings.where(col("oper_date") > date_literal(opening_day))
    entries = legs(statement_postings, "arrived_at").selectExpr(
        "*", "1L AS entry", f"IF({IS_DEBIT}, amount, -amount) AS net_debit"
    )
    opening_balances = get_opening_positions(snapshot, accounts, opening_day).select(
        "account_rk",
        "debit_sign",
        date_literal(opening_day).alias("oper_date"),
        expr("IF(debit_sign > 0, opening, -opening) AS net_debit"),
    )
    running_totals = with_running_totals(
        union_all([entries, opening_balances]),
        ["account_rk"],
        _ENTRY_ORDER,
        {"entry_no": "entry", "net_debits": "net_debit", "sign": "debit_sign"},
        hot=HotKeys.find(get_leg_accounts(statement_postings), ["account_rk"]),
    )
    return running_totals.where("entry_no > 0").selectExpr(
        "account_rk",
        "entry_no",
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
        "CASE sign WHEN 1 THEN net_debits WHEN -1 THEN -net_debits END AS running_balance",
    )


def aggregate_ledger_flows(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count and sum postings by month, debit and credit ledger prefix, and debit currency."""
    posting_days = DateSet.found_in(postings, "oper_date")
    timeline = build_account_timeline(
        accounts, posting_days, "ledger_prefix", "currency_code"
    )
    return (
        with_leg_attributes(postings, timeline, "debet", "credit")
        .groupBy(
            trunc("oper_date", "month").alias("month_start"),
            col("debet_ledger_prefix").alias("debet_prefix"),
            col("credit_ledger_prefix").alias("credit_prefix"),
            "debet_currency_code",
        )
        .agg(count("*").alias("postings"), total("debet_amount").alias("debet_amount"))
    )


def get_top_accounts(turnover: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by rouble turnover per month and ledger prefix.

    ``turnover`` is the output of ``compute_point_in_time_turnover``. Spark pushes the
    ``row_number`` limit into each task before the shuffle, so even a ledger with a large share of
    all accounts sends only a few rows to its window partition. Ledger totals are aggregated
    separately to preserve this optimization.
    """
    group_cols = ["month_start", "ledger_prefix"]
    monthly_turnover = (
        turnover.where("rate IS NOT NULL")
        .withColumn("month_start", trunc("on_date", "month"))
        .groupBy(*group_cols, "account_rk")
        .agg(total(expr("credit_amount_rub + debet_amount_rub")).alias("turnover_rub"))
    )
    ledger_totals = monthly_turnover.groupBy(*group_cols).agg(
        total("turnover_rub").alias("ledger_turnover_rub")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("turnover_rub"), "account_rk"
    )
    return (
        monthly_turnover.withColumn("place", row_number().over(rank_window))
        .where(f"place <= {top_n}")
        .join(ledger_totals, group_cols)
        .select(
            *group_cols, "place", "account_rk", "turnover_rub", "ledger_turnover_rub"
        )
    )
