"""Sketch, sampling and model plans, validated against error bounds rather than exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import estimates, models
from tallyhouse.analytics.anomalies import add_anomaly_scores
from tallyhouse.analytics.forecast import forecast_volumes
from tallyhouse.functions.dates import Period
from tallyhouse.plans.defaults import QUARTER
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.tables import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    DEALS,
    LOAN_HOLIDAYS,
    POSTINGS,
    RATES,
)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts used per day and over trailing 7- and 30-day windows."""
    return estimates.estimate_active_accounts(read_table(spark, data_dir, POSTINGS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per ledger account and currency, for setting limits."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that appear in at least 1% of all credits or debits."""
    return estimates.find_frequent_accounts(read_table(spark, data_dir, POSTINGS))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% random sample of postings, stratified by business day."""
    return estimates.sample_postings_for_audit(
        read_table(spark, data_dir, ARRIVED_POSTINGS), seed=seed
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting activity."""
    return models.segment_accounts(read_table(spark, data_dir, POSTINGS))


def account_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account's type is active.

    Includes accounts that are missing from the dimension or have the wrong type in it.
    """
    return models.infer_account_types(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS))


def loan_holiday_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's probability of a repayment holiday from its earliest recorded terms."""
    return models.predict_holiday_propensity(
        *read_tables(spark, data_dir, DEALS, LOAN_HOLIDAYS)
    )


def ledger_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Forecast daily posting volume per ledger account for the period's last month.

    The earlier months of the period are used as training data.
    """
    horizon = Period.month_of(period.last)
    tables = read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    return forecast_volumes(*tables, Period(period.first, horizon.eve), horizon)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting for anomalies in amount, timing and counterparty."""
    return add_anomaly_scores(
        *read_tables(spark, data_dir, ARRIVED_POSTINGS, ACCOUNTS, RATES)
    )
