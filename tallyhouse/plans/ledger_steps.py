"""Individual steps of the mart and report pipelines, each as a standalone query.

They expose the intermediate results of the accounting rules, for tracing a figure to its source.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.functions import accounts as account_rules
from tallyhouse.functions.dates import DateSet, Period, month_before
from tallyhouse.functions.money import to_roubles, total
from tallyhouse.jobs.daily_marts import fill_turnover
from tallyhouse.ledger import balances
from tallyhouse.ledger.accounts import ACCOUNT_VALIDITY
from tallyhouse.ledger.history import with_currency_name
from tallyhouse.ledger.loans import with_product_name
from tallyhouse.ledger.rates import with_booking_rate
from tallyhouse.ledger.trial_balance import (
    get_full_period_versions,
    drop_idle_accounts,
    with_chart_versions,
)
from tallyhouse.ledger.turnover import aggregate_daily_totals, get_leg_accounts, legs
from tallyhouse.operators.skew import salted_left_join
from tallyhouse.plans.defaults import MID_MONTH, MONTH, QUARTER
from tallyhouse.plans.inputs import open_books
from tallyhouse.sources.dataset import SandboxWarehouse, read_table, read_tables
from tallyhouse.sources.run_log import RunLog, read_log
from tallyhouse.tables import (
    ACCOUNTS,
    CHART,
    CURRENCY_NAMES,
    DEALS,
    DEPARTMENT_ACCOUNTS,
    BALANCE_HISTORY,
    POSTINGS,
    PRODUCTS,
    RATES,
    REPORT_MEASURES,
    SNAPSHOT,
)

_TOTALS = [f"{measure}_total" for measure in REPORT_MEASURES]


def date_slice(spark: SparkSession, data_dir: str, period: Period = MONTH) -> DataFrame:
    """Filter postings to a period."""
    return read_table(spark, data_dir, POSTINGS).where(period.holds("oper_date"))


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts per day and side (credit or debit)."""
    return get_leg_accounts(read_table(spark, data_dir, POSTINGS)).distinct()


def posted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts per day across both posting legs."""
    return (
        get_leg_accounts(read_table(spark, data_dir, POSTINGS)).drop("side").distinct()
    )


def leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum posting amounts by day, side and account."""
    grouped_legs = legs(read_table(spark, data_dir, POSTINGS)).groupBy(
        "oper_date", "side", "account_rk"
    )
    return grouped_legs.agg(total("amount").alias("amount"))


def align_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit and debit totals in one row per account and day, before currency conversion."""
    return aggregate_daily_totals(read_table(spark, data_dir, POSTINGS))


def rate_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot row to every rate valid on its date, defaulting to 1 if none matches."""
    snapshot, rates = read_tables(spark, data_dir, SNAPSHOT, RATES)
    snapshot_with_rates = with_booking_rate(
        snapshot, rates, DateSet.found_in(snapshot, "on_date")
    )
    return snapshot_with_rates.select(*SNAPSHOT.columns, "rate")


def to_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshot balances to roubles at the rates valid on each row's date."""
    snapshot_with_rates = rate_interval_join(spark, data_dir)
    return snapshot_with_rates.withColumn("balance_out_rub", to_roubles("balance_out"))


def to_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the converted snapshot by currency, both as booked (eight decimals) and unrounded."""
    return (
        to_base_currency(spark, data_dir)
        .groupBy("currency_rk")
        .agg(
            total("balance_out_rub").alias("booked_rub"),
            expr("sum(balance_out * rate) AS exact_rub"),
        )
    )


def slice_row_counts(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Count turnover rows per date, omitting dates with no rows."""
    turnover = open_books(spark, data_dir, period).turnover
    return turnover.groupBy("on_date").agg(count("*").alias("row_count"))


def audit_message(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the turnover job's log message for each date."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        with RunLog(warehouse, "fill_turnover") as log:
            fill_turnover(warehouse, period, log)
        return read_log(warehouse, "fill_turnover").select("on_date", "specification")


def valid_on(spark: SparkSession, data_dir: str, day: date = MID_MONTH) -> DataFrame:
    """Return the account versions valid on the given day."""
    return read_table(spark, data_dir, ACCOUNTS).where(ACCOUNT_VALIDITY.on(day))


def valid_throughout(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the account versions valid for the entire period; the report uses only these."""
    return read_table(spark, data_dir, ACCOUNTS).where(
        ACCOUNT_VALIDITY.throughout(period)
    )


def date_spine(spark: SparkSession, data_dir: str, period: Period = MONTH) -> DataFrame:
    """Explode each account version into one row per day of the period on which it is valid."""
    daily_versions = ACCOUNT_VALIDITY.per_day(
        read_table(spark, data_dir, ACCOUNTS), period
    )
    return daily_versions.select(*ACCOUNTS.key, "on_date")


def currency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account version as rouble or foreign currency for the report."""
    class_col = account_rules.currency_class().alias("currency_class")
    return read_table(spark, data_dir, ACCOUNTS).select(
        *ACCOUNTS.key, "currency_code", class_col
    )


def ledger_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version's prefix and the ledger account number parsed from it."""
    prefix = account_rules.ledger_prefix()
    ledger_account = account_rules.parse_ledger_number(prefix).alias("ledger_account")
    versions = read_table(spark, data_dir, ACCOUNTS)
    return versions.select(*ACCOUNTS.key, prefix.alias("prefix"), ledger_account)


def union_account_types(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Return the active and passive accounts valid on a day, with their debit weights."""
    return balances.compute_debit_weights(read_table(spark, data_dir, ACCOUNTS), day)


def net_movement(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Compute debits minus credits for each account with postings on the given day."""
    return balances.compute_daily_movements(
        open_books(spark, data_dir, Period(day, day)).turnover, day
    )


def dated_left_join(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Left join a day's open accounts to their net debits, which are null if nothing was posted."""
    movements = net_movement(spark, data_dir, day)
    return union_account_types(spark, data_dir, day).join(
        movements, "account_rk", "left"
    )


def signed_movement(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Compute the signed balance change of each open account on the given day."""
    agg_exprs = [
        total(expr(f"{col} * weight")).alias(col)
        for col in ("movement", "movement_rub")
    ]
    return (
        dated_left_join(spark, data_dir, day)
        .groupBy("account_rk", "char_type")
        .agg(*agg_exprs)
    )


def previous_day_join(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Left join the first day's open accounts to their opening balances."""
    ledger_views = open_books(spark, data_dir, Period(day, day))
    previous_balances = balances.get_previous_balances(ledger_views.openings, day)
    return balances.compute_debit_weights(ledger_views.accounts, day).join(
        previous_balances, "account_rk", "left"
    )


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting period and opening day, treating each business day as a report date."""
    report_dates = (
        read_table(spark, data_dir, POSTINGS)
        .selectExpr("oper_date AS report_date")
        .distinct()
    )
    return report_dates.select("report_date", *month_before(F.col("report_date")))


def period_or_idle_join(
    spark: SparkSession, data_dir: str, period: Period = MONTH, filled: Period = QUARTER
) -> DataFrame:
    """Return the account versions whose prefix is reported when the mart spans a longer period."""
    ledger_views = open_books(spark, data_dir, filled)
    return drop_idle_accounts(
        get_full_period_versions(ledger_views.accounts, period),
        ledger_views.turnover,
        period,
    )


def currency_split_sum(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the report measures for each prefix in use, split into rouble and foreign currency."""
    split_cols = [
        f"{measure}_{suffix}"
        for measure in REPORT_MEASURES
        for suffix in ("rub", "val")
    ]
    return (
        open_books(spark, data_dir, period)
        .prefix_totals()
        .select("prefix", *split_cols)
    )


def measure_total(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the report totals for each prefix in use, even if not in the chart of accounts."""
    return (
        open_books(spark, data_dir, period).prefix_totals().select("prefix", *_TOTALS)
    )


def ledger_join(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Join prefix totals to the chart of accounts, with one row per matching chart version."""
    totals = open_books(spark, data_dir, period).prefix_totals()
    totals_with_chart = with_chart_versions(totals, read_table(spark, data_dir, CHART))
    return totals_with_chart.select(
        "prefix", *CHART.key, "chapter", "characteristic", *_TOTALS
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the currency name for each department account."""
    enriched_accounts = with_currency_name(
        *read_tables(spark, data_dir, DEPARTMENT_ACCOUNTS, CURRENCY_NAMES)
    )
    return enriched_accounts.select(*DEPARTMENT_ACCOUNTS.columns, "currency_name")


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join department accounts to their balance history, with nulls for unmatched accounts."""
    accounts, history = read_tables(
        spark, data_dir, DEPARTMENT_ACCOUNTS, BALANCE_HISTORY
    )
    return salted_left_join(accounts, history, ["account_rk"])


def version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each deal version the name of the product version with the same start date."""
    enriched_deals = with_product_name(*read_tables(spark, data_dir, DEALS, PRODUCTS))
    return enriched_deals.select(
        "deal_rk", "effective_from_date", "product_rk", "product_name"
    )
