"""Plans for accounting controls and reports on the postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import controls, statements
from tallyhouse.analytics.reversals import match_reversals
from tallyhouse.functions.dates import Period
from tallyhouse.ledger.turnover import compute_point_in_time_turnover
from tallyhouse.plans.defaults import OPENING_DAY, QUARTER
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.tables import ACCOUNTS, ARRIVED_POSTINGS, POSTINGS, RATES, SNAPSHOT


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per day, that the debit and credit legs of the postings balance in roubles."""
    return controls.double_entry_check(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings, distinguishing exact duplicates from later resends."""
    return controls.find_duplicate_postings(
        read_table(spark, data_dir, ARRIVED_POSTINGS)
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals in FIFO order."""
    return match_reversals(read_table(spark, data_dir, POSTINGS))


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an account's debit turnover far exceeds its trailing four-week average."""
    return controls.turnover_spikes(read_table(spark, data_dir, POSTINGS))


def rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Report daily exchange rate coverage, including gaps, overlaps and affected posting legs."""
    return controls.compute_rate_coverage(
        *read_tables(spark, data_dir, RATES, ACCOUNTS, POSTINGS), period
    )


def account_statement(
    spark: SparkSession, data_dir: str, opening_day: date = OPENING_DAY
) -> DataFrame:
    """Build each account's statement: its posting legs in order, with a running balance."""
    tables = read_tables(spark, data_dir, ARRIVED_POSTINGS, SNAPSHOT, ACCOUNTS)
    return statements.build_account_statements(*tables, opening_day)


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly posting amounts by debit and credit ledger account."""
    return statements.aggregate_ledger_flows(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def top_accounts_per_ledger(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` accounts by rouble turnover per ledger account and month."""
    turnover = compute_point_in_time_turnover(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )
    return statements.get_top_accounts(turnover, places)
