"""Plans for the account dimension and its consistency with the postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import accounts
from tallyhouse.plans.defaults import MID_MONTH, QUARTER
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.tables import ACCOUNTS, CHART, POSTINGS, SNAPSHOT


def account_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's occurrences in the postings, the snapshot and the dimension."""
    return accounts.count_accounts_by_source(
        *read_tables(spark, data_dir, POSTINGS, SNAPSHOT, ACCOUNTS)
    )


def account_register_as_of(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Return the account register as of a given day."""
    return accounts.get_accounts_as_of(
        *read_tables(spark, data_dir, ACCOUNTS, CHART), day
    )


def account_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that overlap, follow a gap or end before they start."""
    return accounts.find_version_errors(read_table(spark, data_dir, ACCOUNTS))


def account_version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account dimension by resolving overlaps and merging redundant versions."""
    return accounts.compact_versions(read_table(spark, data_dir, ACCOUNTS))


def postings_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings to accounts that were unknown, not yet open or closed on the posting date."""
    return accounts.find_unmatched_legs(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = QUARTER.last
) -> DataFrame:
    """Find open accounts with no postings in the 60 days up to a given day."""
    return accounts.dormant_accounts(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS), day
    )
