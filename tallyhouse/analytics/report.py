"""Trial balance subtotals and the reconciliation checks to run before filing the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.accounts import debit_sign, parse_ledger_number, ledger_prefix
from tallyhouse.functions.dates import Period
from tallyhouse.functions.money import to_money, total
from tallyhouse.ledger.accounts import ACCOUNT_VALIDITY
from tallyhouse.ledger.turnover import get_leg_accounts
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.upsert import get_latest_per_key
from tallyhouse.tables import REPORT_MEASURES

_TOTAL_COLUMNS = [f"{measure}_total" for measure in REPORT_MEASURES]
_HIERARCHY_COLUMNS = ["characteristic", "chapter", "section_number", "ledger1_account"]


def join_latest_chart_version(prefix_totals: DataFrame, chart: DataFrame) -> DataFrame:
    """Join each prefix's totals to the hierarchy of its latest chart of accounts version."""
    versions = chart.select("ledger_account", "start_date", *_HIERARCHY_COLUMNS)
    latest_versions = get_latest_per_key(versions, ["ledger_account"], "start_date")
    return prefix_totals.join(latest_versions, "ledger_account")


def rollup(ledger_totals: DataFrame) -> DataFrame:
    """Roll up ``join_latest_chart_version`` output, separately for active and passive accounts."""
    grouping_sets = [
        _HIERARCHY_COLUMNS[:depth] for depth in range(len(_HIERARCHY_COLUMNS), 0, -1)
    ]
    level_expr = """CASE
        WHEN grouping(chapter) = 1 THEN 'total'
        WHEN grouping(section_number) = 1 THEN 'chapter'
        WHEN grouping(ledger1_account) = 1 THEN 'section'
        ELSE 'ledger1'
    END AS level"""
    return (
        ledger_totals.groupingSets(grouping_sets, *_HIERARCHY_COLUMNS)
        .agg(
            F.expr(level_expr),
            count("*").alias("ledger_accounts"),
            *(total(column).alias(column) for column in _TOTAL_COLUMNS),
        )
        .select("level", *_HIERARCHY_COLUMNS, "ledger_accounts", *_TOTAL_COLUMNS)
    )


def reconcile_closing_balances(report: DataFrame) -> DataFrame:
    """Check that each report row's closing balance equals its opening balance plus net turnover."""
    net_turnover = F.expr("turn_deb_total - turn_cre_total") * debit_sign(
        "characteristic"
    )
    status_expr = """CASE
        WHEN difference = 0 THEN 'ok'
        WHEN difference != 0 THEN 'off'
        ELSE 'unchecked'
    END"""
    return (
        report.select(
            "ledger_account",
            "characteristic",
            "balance_out_total",
            to_money(col("balance_in_total") + net_turnover).alias(
                "expected_out_total"
            ),
        )
        .withColumn(
            "difference", to_money(F.expr("balance_out_total - expected_out_total"))
        )
        .withColumn("status", F.expr(status_expr))
    )


def find_unreconciled_accounts(
    accounts: DataFrame, measures: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Trace ``reconcile_closing_balances`` differences to accounts, using ``account_measures``.

    ``versions`` is the number of times the report counts the account under that ledger account.
    ``other_type`` is true if any of those versions differs in type from the ledger's chart entry.
    """
    typed_ledgers = chart.where(debit_sign("characteristic").isNotNull())
    ledgers = typed_ledgers.select("ledger_account", "characteristic").distinct()
    net_turnover = F.expr("turn_deb - turn_cre") * debit_sign("characteristic")
    return (
        accounts.where(ACCOUNT_VALIDITY.throughout(period))
        .join(ledgers, parse_ledger_number(ledger_prefix()) == col("ledger_account"))
        .join(measures, "account_rk")
        .groupBy("ledger_account", "characteristic", "account_rk")
        .agg(
            count("*").alias("versions"),
            F.expr("bool_or(char_type != characteristic) AS other_type"),
            total(F.expr("balance_out - balance_in") - net_turnover).alias(
                "difference"
            ),
        )
        .where("difference != 0")
    )


def find_omitted_accounts(
    postings: DataFrame,
    snapshot: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
) -> DataFrame:
    """Find accounts with a balance or ``legs`` in the period that the report omits, and why."""
    ledgers = chart.select("ledger_account").distinct()
    versions = accounts.join(
        ledgers, parse_ledger_number(ledger_prefix()) == col("ledger_account"), "left"
    ).select(
        "account_rk",
        "ledger_account",
        ACCOUNT_VALIDITY.throughout(period).alias("covers"),
    )
    leg_accounts = get_leg_accounts(postings.where(period.holds("oper_date")))
    snapshot_accounts = snapshot.selectExpr("account_rk", "true AS in_snapshot")
    reason_expr = """CASE
        WHEN count(covers) = 0 THEN 'unknown_account'
        WHEN count_if(covers) = 0 THEN 'not_valid_throughout'
        WHEN count_if(covers AND ledger_account IS NOT NULL) = 0 THEN 'unlisted_ledger'
    END AS reason"""
    return (
        union_all([leg_accounts, snapshot_accounts, versions])
        .groupBy("account_rk")
        .agg(
            F.expr(reason_expr),
            count("side").alias("legs"),
            F.expr("count(in_snapshot) > 0 AS has_snapshot"),
        )
        .where("reason IS NOT NULL AND (legs > 0 OR has_snapshot)")
    )


def diff_report_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``join_latest_chart_version`` results by ledger account, as new minus old."""
    combined = union_all(
        [old.withColumn("sign", lit(-1)), new.withColumn("sign", lit(1))]
    )
    change_expr = """CASE
        WHEN min(sign) > 0 THEN 'added'
        WHEN max(sign) < 0 THEN 'removed'
        ELSE 'changed'
    END"""
    delta_exprs = {
        f"{measure}_delta": f"{measure}_total * sign" for measure in REPORT_MEASURES
    }
    return (
        combined.groupBy(col("ledger_account").cast("string").alias("ledger_account"))
        .agg(
            F.expr(change_expr).alias("change"),
            *(total(F.expr(expr)).alias(name) for name, expr in delta_exprs.items()),
        )
        .where(
            " OR ".join(
                ["change != 'changed'", *(f"{name} != 0" for name in delta_exprs)]
            )
        )
    )
