"""Plans for graph analytics on payments between accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import network
from tallyhouse.plans.defaults import QUARTER
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.tables import ACCOUNTS, DEALS, POSTINGS


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account payment cycles within a single business day."""
    return network.find_circular_flows(read_table(spark, data_dir, POSTINGS))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph between customer accounts."""
    return network.find_customer_components(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return network.compute_pagerank(read_table(spark, data_dir, POSTINGS))


def loan_funds_tracing(
    spark: SparkSession, data_dir: str, since: date = QUARTER.first
) -> DataFrame:
    """Find the customer accounts reachable by newly disbursed loans, with the earliest date."""
    return network.trace_loan_funds(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, DEALS), since
    )
