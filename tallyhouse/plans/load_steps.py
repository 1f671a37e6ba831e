"""Individual steps of reading, cleaning and writing a delivery, each as a standalone query.

They expose the data at each stage of a load, which helps when debugging a bad delivery.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.analytics.accounts import compact_versions
from tallyhouse.functions import text
from tallyhouse.functions.dates import Period
from tallyhouse.jobs.loading import (
    LOAD_JOB,
    import_file,
    load_detail_layer,
    preview_load,
)
from tallyhouse.jobs.setup import copy_table, create_table_like, create_warehouse
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.upsert import deduplicate_changes
from tallyhouse.plans.defaults import MONTH
from tallyhouse.plans.inputs import (
    read_checked_lines,
    open_delivery_archive,
    unpack_delivery,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.archive import ExtractArchive
from tallyhouse.sources.dataset import SandboxWarehouse, read_table
from tallyhouse.sources.extracts import (
    ACCOUNT_EXTRACT,
    POSTING_EXTRACT,
    SNAPSHOT_EXTRACT,
    ExtractSpec,
)
from tallyhouse.sources.files import read_extract
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.run_log import read_log
from tallyhouse.tables import ACCOUNTS, DEALS, EXTRACT_LINES, BALANCE_HISTORY, POSTINGS


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the account extract from its files, numbered in file order."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        inbox_dir = unpack_delivery(warehouse, ACCOUNT_EXTRACT)
    return read_extract(
        spark, f"{inbox_dir}/{ACCOUNT_EXTRACT.file_name}", ACCOUNT_EXTRACT
    ).good()


def csv_scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered line using its file's encoding; undecodable lines become null."""
    lines = read_table(spark, data_dir, EXTRACT_LINES)

    def decode_lines(encoding: str) -> DataFrame:
        file_names = [
            spec.file_name
            for spec in extracts.ALL_EXTRACTS
            if spec.encoding == encoding
        ]
        line = text.decode(col("raw_line"), encoding).alias("line")
        return lines.where(col("file_name").isin(file_names)).select(
            "file_name", "line_no", line
        )

    return union_all(
        map(decode_lines, sorted({spec.encoding for spec in extracts.ALL_EXTRACTS}))
    )


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account extract's fields as strings, mapping its mixed-case header to columns."""
    return _read_text_fields(
        open_delivery_archive(spark, data_dir, ACCOUNT_EXTRACT), ACCOUNT_EXTRACT
    )


def replace_junk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of the six extracts, reading the currency file's placeholder as missing."""
    specs = [replace(extract, defaults={}) for extract in extracts.DETAIL_EXTRACTS]
    return _fields(spark, data_dir, *specs)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance extract's valid lines cast to its schema, before deduplication by key."""
    return read_checked_lines(spark, data_dir, SNAPSHOT_EXTRACT).good()


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of the six extracts before casting, with defaults for empty values."""
    return _fields(spark, data_dir, *extracts.DETAIL_EXTRACTS)


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account version's currency code to match the currency dimension."""
    normalized = text.normalize_code(col("currency_code")).alias("normalized_code")
    return read_table(spark, data_dir, ACCOUNTS).select(
        *ACCOUNTS.key, "currency_code", normalized
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivered postings, keeping the line number of each first occurrence."""
    return deduplicate_changes(
        read_checked_lines(spark, data_dir, POSTING_EXTRACT).good(), "line_no"
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions that the delivery would insert or update, without writing."""
    existing = read_table(spark, data_dir, ACCOUNTS)
    return preview_load(
        existing, read_checked_lines(spark, data_dir, ACCOUNT_EXTRACT)
    ).subtract(existing)


def csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the delivered deal file into an empty table for inspection before the real import."""
    staging_table = DEALS.extended(name=f"{DEALS.name}_trial")
    with SandboxWarehouse(spark, data_dir) as warehouse:
        inbox_dir = unpack_delivery(warehouse, extracts.DEAL_EXTRACT)
        import_file(
            warehouse, f"{inbox_dir}/{extracts.DEAL_EXTRACT.file_name}", staging_table
        )
        return warehouse.read(staging_table)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the balance snapshot with the valid delivered lines and return it."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        table_copy = copy_table(warehouse, SNAPSHOT_EXTRACT.table, "refreshed_snapshot")
        warehouse.replace(
            table_copy, read_checked_lines(spark, data_dir, SNAPSHOT_EXTRACT).good()
        )
        return warehouse.read(table_copy)


def replace_slice(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return a copy of the postings with a period's daily partitions replaced from the delivery."""
    delivered_postings = read_checked_lines(spark, data_dir, POSTING_EXTRACT).good()
    with SandboxWarehouse(spark, data_dir) as warehouse:
        table_copy = copy_table(warehouse, POSTINGS, "redelivered_posting")
        warehouse.replace_slices(
            table_copy, delivered_postings.where(period.holds("oper_date")), period
        )
        return warehouse.read(table_copy)


def rewrite_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the versions in a copy of the account dimension in place and return it."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        table_copy = copy_table(warehouse, ACCOUNTS, "compacted_account")
        warehouse.replace(table_copy, compact_versions(warehouse.read(table_copy)))
        return warehouse.read(table_copy)


def clone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the balance history to a schema-only clone; cloning again leaves the data intact."""
    backup_name = f"{BALANCE_HISTORY.name}_backup"
    with SandboxWarehouse(spark, data_dir) as warehouse:
        warehouse.append(
            create_table_like(warehouse, BALANCE_HISTORY, backup_name),
            warehouse.read(BALANCE_HISTORY),
        )
        return warehouse.read(
            create_table_like(warehouse, BALANCE_HISTORY, backup_name)
        )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the dataset and return the copied tables with their row counts."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        row_counts = create_warehouse(warehouse, data_dir)
    rows = [
        (table.layer, table.name, row_count) for table, row_count in row_counts.items()
    ]
    return create_dataframe(
        spark, rows, "layer string, table_name string, row_count bigint"
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account extract and return its run log entries, without timestamps."""
    with SandboxWarehouse(spark, data_dir) as warehouse:
        load_detail_layer(
            warehouse, unpack_delivery(warehouse, ACCOUNT_EXTRACT), [ACCOUNT_EXTRACT]
        )
        log_df = read_log(warehouse, LOAD_JOB)
        return log_df.select("entry_no", "step", "row_count", "specification")


def _fields(spark: SparkSession, data_dir: str, *files: ExtractSpec) -> DataFrame:
    archive = open_delivery_archive(spark, data_dir, *files)
    return union_all(
        _read_text_fields(archive, spec)
        .withColumn("file_name", lit(spec.file_name))
        .unpivot(["file_name", "line_no"], spec.table.columns, "column_name", "field")
        for spec in files
    )


def _read_text_fields(archive: ExtractArchive, extract: ExtractSpec) -> DataFrame:
    split_lines = archive.layout(extract).split(
        archive.body(extract).where("length(raw_line) > 0")
    )
    select_exprs = [f"{column}_text AS {column}" for column in extract.table.columns]
    return split_lines.selectExpr("line_no", *select_exprs)
