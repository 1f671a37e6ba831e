"""Plans that run each streaming job by replaying a stored table as micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.defaults import OPENING_DAY
from tallyhouse.sources.archive import ExtractArchive
from tallyhouse.sources.dataset import SandboxWarehouse
from tallyhouse.sources.extracts import ACCOUNT_EXTRACT, POSTING_EXTRACT, ExtractSpec
from tallyhouse.streaming import alerts, ingest, marts
from tallyhouse.streaming.feeds import split_into_batches, replay
from tallyhouse.tables import (
    ARRIVED_POSTINGS,
    EXTRACT_LINES,
    BALANCE_HISTORY,
    POSTINGS,
    Table,
)

REPLAY_BATCHES = 3

_Job = Callable[..., DataStreamWriter]


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of extract lines and return the postings with their line numbers."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_extract_lines(warehouse, POSTING_EXTRACT, ingest.ingest_postings)
        return ingest.INGESTED_POSTINGS.read(warehouse).select(
            "line_no", *POSTINGS.columns
        )


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after upserting a stream of out-of-order account versions."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_extract_lines(warehouse, ACCOUNT_EXTRACT, ingest.upsert_accounts)
        return ingest.LIVE_ACCOUNTS.read(warehouse).drop("bucket")


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of postings in which duplicates can arrive much later."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(warehouse, ingest.deduplicate_postings)
        return ingest.DISTINCT_POSTINGS.read(warehouse)


def stream_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the opening balances in an out-of-order stream of balance history rows."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        batches = split_into_batches(
            warehouse.read(BALANCE_HISTORY),
            F.hash(*BALANCE_HISTORY.columns),
            REPLAY_BATCHES,
        )
        _replay(warehouse, batches, BALANCE_HISTORY, ingest.repair_history)
        return ingest.LIVE_HISTORY.read(warehouse).drop(
            "bucket", *ingest.LIVE_HISTORY.key
        )


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart built from a stream of postings, including late arrivals."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(warehouse, marts.follow_turnover)
        return marts.LIVE_TURNOVER.read(warehouse)


def stream_account_balance(
    spark: SparkSession, data_dir: str, opening_day: date = OPENING_DAY
) -> DataFrame:
    """Return the live balance of each account with postings at the end of the stream."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(
            warehouse, partial(marts.follow_balances, opening_day=opening_day)
        )
        return marts.read_live_balances(warehouse)


def stream_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backdated posting counts per arrival date and the date to recompute balances from."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(warehouse, marts.monitor_late_postings)
        return warehouse.read(marts.LATE_POSTINGS)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour windows in which a customer account was debited at least ten times."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(warehouse, alerts.alert_on_velocity)
        return alerts.VELOCITY_ALERTS.read(warehouse).drop("arrival_date")


def stream_reversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that were reversed by an offsetting posting within 24 hours."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        _replay_postings(warehouse, alerts.alert_on_reversals)
        return alerts.REVERSAL_ALERTS.read(warehouse).drop("arrival_date")


def _replay_postings(warehouse: SandboxWarehouse, job: _Job) -> None:
    arrival_day = unix_date(to_date("arrived_at"))
    batches = split_into_batches(
        warehouse.read(ARRIVED_POSTINGS), arrival_day, REPLAY_BATCHES
    )
    _replay(warehouse, batches, ARRIVED_POSTINGS, job)


def _replay_extract_lines(
    warehouse: SandboxWarehouse, extract: ExtractSpec, job: _Job
) -> None:
    archive = ExtractArchive(warehouse.read(EXTRACT_LINES), [extract])
    batches = split_into_batches(
        archive.body(extract), F.hash("line_no"), REPLAY_BATCHES
    )
    _replay(
        warehouse, batches, EXTRACT_LINES, partial(job, layout=archive.layout(extract))
    )


def _replay(
    warehouse: SandboxWarehouse, batches: list[DataFrame], source: Table, job: _Job
) -> None:
    replay(
        batches, source, partial(job, warehouse=warehouse), f"{warehouse.root}/stream"
    )
