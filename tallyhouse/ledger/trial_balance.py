"""The trial balance (Form 101): opening, debit, credit and closing amounts per ledger account.

All amounts are in roubles. ``_rub`` covers rouble accounts, ``_val`` foreign-currency accounts
and ``_total`` both. Only account versions valid for the whole period are counted, once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tallyhouse.functions.accounts import is_rouble, parse_ledger_number, ledger_prefix
from tallyhouse.functions.dates import DateSet, Period, date_literal
from tallyhouse.functions.money import to_money, total
from tallyhouse.ledger.accounts import ACCOUNT_VALIDITY
from tallyhouse.sources.scratch import materialize, materialize_and_count
from tallyhouse.tables import REPORT, REPORT_MEASURES


def get_report_balance_days(period: Period) -> DateSet:
    """Return the two balance dates the report reads: the day before the period and its last day."""
    return DateSet([period.eve, period.last])


def get_full_period_versions(accounts: DataFrame, period: Period) -> DataFrame:
    """Return ``account_rk``, ``prefix`` and ``is_rouble`` of versions valid for the whole period."""
    return accounts.where(ACCOUNT_VALIDITY.throughout(period)).select(
        "account_rk", ledger_prefix().alias("prefix"), is_rouble().alias("is_rouble")
    )


def account_measures(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Aggregate both marts into the four measures and ``has_turnover`` per account in one shuffle."""
    period_balances = balances.where(
        get_report_balance_days(period).holds("on_date")
    ).select(
        "account_rk",
        when(~period.holds("on_date"), col("balance_out_rub")).alias("balance_in"),
        when(period.holds("on_date"), col("balance_out_rub")).alias("balance_out"),
    )
    period_turnover = turnover.where(period.holds("on_date")).selectExpr(
        "account_rk",
        "debet_amount_rub AS turn_deb",
        "credit_amount_rub AS turn_cre",
        "true AS has_turnover",
    )
    return (
        period_balances.unionByName(period_turnover, allowMissingColumns=True)
        .groupBy("account_rk")
        .agg(
            *(total(measure).alias(measure) for measure in REPORT_MEASURES),
            expr("count(has_turnover) > 0 AS has_turnover"),
        )
    )


def prefix_totals(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return the twelve report amounts, ``ledger_account`` and ``has_turnover`` per ``prefix``."""
    subtotal_exprs = [
        total(expr(f"IF({condition}, {measure}, NULL)")).alias(f"{measure}_{suffix}")
        for measure in REPORT_MEASURES
        for suffix, condition in (("rub", "is_rouble"), ("val", "NOT is_rouble"))
    ]
    total_exprs = {
        f"{measure}_total": to_money(expr(f"{measure}_rub + {measure}_val"))
        for measure in REPORT_MEASURES
    }
    return (
        get_full_period_versions(accounts, period)
        .join(account_measures(balances, turnover, period), "account_rk", "left")
        .groupBy("prefix")
        .agg(*subtotal_exprs, expr("count_if(has_turnover) > 0 AS has_turnover"))
        .withColumns(
            {**total_exprs, "ledger_account": parse_ledger_number(col("prefix"))}
        )
    )


def drop_idle_accounts(
    versions: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Keep the versions whose account has turnover in the period, or no turnover at all."""
    idle_accounts = (
        turnover.join(versions, "account_rk", "semi")
        .groupBy("account_rk")
        .agg(bool_or(period.holds("on_date")).alias("is_within"))
        .where("NOT is_within")
    )
    return versions.join(idle_accounts, "account_rk", "anti")


def drop_idle_prefixes(
    totals: DataFrame, accounts: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Drop the prefixes whose accounts all have turnover, but only outside the period.

    ``turnover`` can span years, so it is rescanned only if some prefix has no turnover in the
    period, and then only to look up that prefix's accounts.
    """
    totals, candidate_count = materialize_and_count(totals, expr("NOT has_turnover"))
    if candidate_count == 0:
        return totals
    idle_candidates = totals.where("NOT has_turnover")
    versions = materialize(
        get_full_period_versions(accounts, period).join(
            idle_candidates, "prefix", "semi"
        )
    )
    retained_df = idle_candidates.join(
        drop_idle_accounts(versions, turnover, period), "prefix", "semi"
    )
    return totals.where("has_turnover").unionByName(retained_df)


def with_chart_versions(totals: DataFrame, chart: DataFrame) -> DataFrame:
    """Join each prefix to every version of its ledger account, dropping unmatched prefixes."""
    return totals.join(chart, "ledger_account")


def trial_balance(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    chart: DataFrame,
    period: Period,
    has_other_days: bool = True,
) -> DataFrame:
    """Build the report: one row per prefix and ledger account version, ignoring its validity dates.

    Idle prefixes and those missing from the chart of accounts are excluded. If ``turnover`` is known
    to lie within the period, no prefix can be idle; pass ``has_other_days=False`` to skip the check.
    """
    totals = prefix_totals(accounts, balances, turnover, period)
    if has_other_days:
        totals = drop_idle_prefixes(totals, accounts, turnover, period)
    label_exprs = {
        "from_date": date_literal(period.first),
        "to_date": date_literal(period.last),
        "ledger_account": col("ledger_account").cast("string"),
    }
    return (
        with_chart_versions(totals, chart)
        .withColumns(label_exprs)
        .selectExpr(*REPORT.columns)
    )


def ledger_coverage(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Return a one-row summary comparing the prefixes in use with the chart of accounts."""
    used_prefixes = accounts.select(ledger_prefix().alias("prefix")).distinct()
    combined_df = used_prefixes.select(
        parse_ledger_number(col("prefix")).alias("ledger_account"),
        lit(True).alias("is_prefix"),
    ).unionByName(chart.selectExpr("ledger_account", "false AS is_prefix"))
    return (
        combined_df.groupBy("ledger_account")
        .agg(
            expr("count_if(is_prefix) AS prefixes"),
            expr("bool_or(NOT is_prefix) AS listed"),
        )
        .selectExpr(
            "coalesce(sum(prefixes), 0) AS prefixes_in_use",
            "count_if(listed) AS ledger_accounts_defined",
            "coalesce(sum(prefixes) FILTER (WHERE NOT listed), 0) AS prefixes_unlisted",
            "count_if(prefixes = 0) AS ledger_accounts_unused",
        )
    )
