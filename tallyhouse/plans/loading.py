"""Plans that load, import and validate the delivered files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.controls import reconcile_postings
from tallyhouse.analytics.quality import (
    count_constraint_violations,
    profile_key_quality,
)
from tallyhouse.functions.dates import Period
from tallyhouse.jobs import loading
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.defaults import MONTH
from tallyhouse.plans.inputs import (
    read_checked_lines,
    open_delivery_archive,
    unpack_delivery,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.dataset import SandboxWarehouse, read_table
from tallyhouse.sources.extracts import ExtractSpec
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import (
    ACCOUNTS,
    CHART,
    POSTINGS,
    QUARANTINE,
    RATES,
    SNAPSHOT,
    UNCONSTRAINED_TABLES,
    Table,
)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six extracts and return per-table counts of lines read and rows changed."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        delivery_dir = unpack_delivery(warehouse, *extracts.DETAIL_EXTRACTS)
        results = loading.load_detail_layer(warehouse, delivery_dir)
    counts_ddl = ", ".join(f"{name} bigint" for name in loading.LoadResult._fields[1:])
    return create_dataframe(spark, results, f"table_name string, {counts_ddl}")


def load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load progress after an incomplete delivery, a killed load and a successful retry."""
    keyed_extracts = [
        extract for extract in extracts.DETAIL_EXTRACTS if extract.table.key
    ]
    with _FaultInjectingSandbox(spark, data_dir) as warehouse:
        delivery_dir = unpack_delivery(warehouse, *keyed_extracts)
        with suppress(FileNotFoundError):
            loading.load_detail_layer(warehouse, delivery_dir)
        incomplete_run = materialize(loading.get_load_progress(warehouse))

        unpack_delivery(warehouse, extracts.POSTING_EXTRACT)
        with warehouse.killed_before_writing(POSTINGS):
            loading.load_detail_layer(warehouse, delivery_dir)
        killed_run = materialize(loading.get_load_progress(warehouse))

        loading.load_detail_layer(warehouse, delivery_dir)
        runs = enumerate(
            (incomplete_run, killed_run, loading.get_load_progress(warehouse)), start=1
        )
        return union_all(
            df.selectExpr(f"{run_no} AS run_no", "*") for run_no, df in runs
        )


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the postings with the delivered extract and return the table."""
    return _load_extract(spark, data_dir, extracts.POSTING_EXTRACT)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the balance snapshot extract and return the table."""
    return _load_extract(spark, data_dir, extracts.SNAPSHOT_EXTRACT)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account extract and return the account dimension."""
    return _load_extract(spark, data_dir, extracts.ACCOUNT_EXTRACT)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned currency dimension after an initial load of its Windows-1252 extract."""
    return _load_extract(spark, data_dir, extracts.CURRENCY_EXTRACT)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and upsert the exchange rate extract, then return the table."""
    return _load_extract(spark, data_dir, extracts.RATE_EXTRACT)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the chart of accounts; columns not in the extract keep their values."""
    return _load_extract(spark, data_dir, extracts.CHART_EXTRACT)


def import_currency_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered file to the currency dictionary and return the table."""
    return _import_file(spark, data_dir, extracts.CURRENCY_NAME_EXTRACT)


def import_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backfill file to the deal versions and return the table."""
    return _import_file(spark, data_dir, extracts.DEAL_EXTRACT)


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid delivered line with its reject reason, without loading any data."""
    delivery = open_delivery_archive(spark, data_dir, *extracts.ALL_EXTRACTS)
    rejected = union_all(
        delivery.checked(extract).bad() for extract in extracts.ALL_EXTRACTS
    )
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.replace(QUARANTINE, rejected)
        return warehouse.read(QUARANTINE).drop("raw_line")


def posting_delivery_diff(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the postings that differ between the redelivered file and the stored table."""
    delivered = read_checked_lines(spark, data_dir, extracts.POSTING_EXTRACT).good()
    return reconcile_postings(read_table(spark, data_dir, POSTINGS), delivered, period)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows and key conflicts in tables with no source constraints."""
    return union_all(
        profile_key_quality(read_table(spark, data_dir, table), table)
        for table in UNCONSTRAINED_TABLES
    )


def check_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored detail-layer rows that violate each declared constraint."""
    return union_all(
        count_constraint_violations(read_table(spark, data_dir, table), table)
        for table in (POSTINGS, SNAPSHOT, ACCOUNTS, RATES, CHART)
    )


class _FaultInjectingSandbox(SandboxWarehouse):
    """Sandbox warehouse that can kill a job before a table write, to test failure recovery."""

    _fatal: Table | None = None

    @contextmanager
    def killed_before_writing(self, table: Table) -> Iterator[None]:
        self._fatal = table
        with suppress(SystemExit):
            yield
        self._fatal = None

    def replace(self, table: Table, rows: DataFrame) -> int:
        if table == self._fatal:
            raise SystemExit(f"killed before writing {table.name}")
        return super().replace(table, rows)


def _load_extract(
    spark: SparkSession, data_dir: str, extract: ExtractSpec
) -> DataFrame:
    with SandboxWarehouse(spark, data_dir) as warehouse:
        loading.load_detail_layer(
            warehouse, unpack_delivery(warehouse, extract), [extract]
        )
        return warehouse.read(extract.table)


def _import_file(spark: SparkSession, data_dir: str, file: ExtractSpec) -> DataFrame:
    with SandboxWarehouse(spark, data_dir) as warehouse:
        path = f"{unpack_delivery(warehouse, file)}/{file.file_name}"
        loading.import_file(warehouse, path, file.table)
        return warehouse.read(file.table)
