"""Plans that build, export, import, roll up and reconcile the trial balance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import report as checks
from tallyhouse.functions.dates import ONE_DAY, Period
from tallyhouse.jobs import report as job
from tallyhouse.jobs.loading import preview_load
from tallyhouse.jobs.month_end import close_month
from tallyhouse.ledger import trial_balance as rules
from tallyhouse.ledger.balances import compute_balance_spans, explode_balance_spans
from tallyhouse.ledger.books import LedgerViews
from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.plans.defaults import MONTH, QUARTER, REPORT_DATE
from tallyhouse.plans.inputs import open_books, open_delivery_archive, unpack_delivery
from tallyhouse.sources import extracts
from tallyhouse.sources.dataset import SandboxWarehouse, read_table, read_tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    EXTRACT_LINES,
    NEXT_EXTRACT_LINES,
    POSTINGS,
    REPORT,
    REPORT_COPY,
    SNAPSHOT,
    TURNOVER,
)


def trial_balance(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the trial balance (Form 101) for the month before the report date."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _build_report(warehouse, data_dir, report_date)
        return warehouse.read(REPORT)


def trial_balance_quarter(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Build a trial balance for each month from marts that cover the whole period."""
    ledger = open_books(spark, data_dir, period)
    turnover = materialize(ledger.turnover)
    spans = compute_balance_spans(ledger.accounts, ledger.openings, turnover, period)
    balances = materialize(
        ledger.openings.unionByName(explode_balance_spans(spans, period.month_ends()))
    )
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.assume(TURNOVER, turnover, period)
        warehouse.assume(BALANCES, balances)
        for month_end in period.month_ends():
            job.build_trial_balance(warehouse, month_end + ONE_DAY)
        return warehouse.read(REPORT)


def report_export(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the trial balance to CSV and read it back."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _build_report(warehouse, data_dir, report_date)
        path = job.export_report(warehouse, f"{warehouse.root}/export")
    separator = job.REPORT_FILE.separator
    return spark.read.csv(
        path, REPORT.schema, separator, header=True, escape='"', mode="FAILFAST"
    )


def report_import(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the report copy after importing the same export twice, which duplicates every row."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _build_report(warehouse, data_dir, report_date)
        path = job.export_report(warehouse, f"{warehouse.root}/export")
        job.import_report(warehouse, path)
        job.import_report(warehouse, path)
        return warehouse.read(REPORT_COPY)


def month_end_close(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Run the full close from the delivered files and return the re-imported trial balance."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        close_month(
            warehouse,
            unpack_delivery(warehouse, *extracts.DETAIL_EXTRACTS),
            report_date,
        )
        return warehouse.read(REPORT_COPY)


def next_month_close(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Close two consecutive months, carrying balances forward, and return both trial balances."""
    next_report_date = Period.month_of(report_date).last + ONE_DAY
    with SandboxWarehouse(spark, data_dir) as warehouse:
        for archive, day in (
            (EXTRACT_LINES, report_date),
            (NEXT_EXTRACT_LINES, next_report_date),
        ):
            delivery_dir = unpack_delivery(
                warehouse, *extracts.DETAIL_EXTRACTS, archive=archive
            )
            close_month(warehouse, delivery_dir, day)
        return warehouse.read(REPORT_COPY)


def ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger prefixes in use with the chart of accounts."""
    return rules.ledger_coverage(*read_tables(spark, data_dir, ACCOUNTS, CHART))


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Roll up the trial balance by first-order account, section and chapter."""
    totals = open_books(spark, data_dir, period).prefix_totals()
    return checks.rollup(
        checks.join_latest_chart_version(totals, read_table(spark, data_dir, CHART))
    )


def trial_balance_check(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Reconcile each report row's closing balance against its opening balance and turnover."""
    report = open_books(spark, data_dir, period).trial_balance(
        read_table(spark, data_dir, CHART)
    )
    return checks.reconcile_closing_balances(report)


def trial_balance_breaks(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Find the accounts that cause reconciliation breaks and their share of the difference."""
    ledger = open_books(spark, data_dir, period)
    chart = read_table(spark, data_dir, CHART)
    return checks.find_unreconciled_accounts(
        ledger.accounts, ledger.account_measures(), chart, period
    )


def report_omitted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with balances or postings that January's report omits, with the reason."""
    tables = read_tables(spark, data_dir, POSTINGS, SNAPSHOT, ACCOUNTS, CHART)
    return checks.find_omitted_accounts(*tables, MONTH).withColumnRenamed(
        "legs", "january_legs"
    )


def report_restatement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Preview how loading the delivered files would change the period's trial balance."""
    required_extracts = (
        extracts.POSTING_EXTRACT,
        extracts.SNAPSHOT_EXTRACT,
        extracts.ACCOUNT_EXTRACT,
        extracts.RATE_EXTRACT,
        extracts.CHART_EXTRACT,
    )
    delivery = open_delivery_archive(spark, data_dir, *required_extracts)

    def preview_table(extract: extracts.ExtractSpec) -> DataFrame:
        existing_df = read_table(spark, data_dir, extract.table)
        return materialize(preview_load(existing_df, delivery.checked(extract)))

    *detail_dfs, chart = run_concurrently(spark, preview_table, required_extracts)
    old_totals = open_books(spark, data_dir, period).prefix_totals()
    return checks.diff_report_totals(
        checks.join_latest_chart_version(
            old_totals, read_table(spark, data_dir, CHART)
        ),
        checks.join_latest_chart_version(
            LedgerViews(*detail_dfs, period).prefix_totals(), chart
        ),
    )


def _build_report(
    warehouse: SandboxWarehouse, data_dir: str, report_date: date
) -> None:
    """Run the report job on lazy marts, so balances are computed only for the two days it reads."""
    ledger = open_books(warehouse.spark, data_dir, Period.month_before(report_date))
    warehouse.assume(TURNOVER, ledger.turnover, ledger.period)
    warehouse.assume(BALANCES, ledger.report_balances)
    job.build_trial_balance(warehouse, report_date)
