"""Load extract files into warehouse tables.

Invalid lines never fail a load: they overwrite the file's previous rejects in the quarantine
table. Each table is updated in a single write, so an interrupted run can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.upsert import deduplicate_changes, get_latest_per_key, upsert
from tallyhouse.sources.extracts import (
    DETAIL_EXTRACTS,
    ValidatedLines,
    ExtractSpec,
    build_positional_extract,
)
from tallyhouse.sources.files import ValidatedFile, read_extract
from tallyhouse.sources.paths import path_exists
from tallyhouse.sources.run_log import RunLog, read_log
from tallyhouse.sources.scratch import ScratchScope, materialize_and_count
from tallyhouse.sources.warehouse import (
    Warehouse,
    partition_filter,
    collect_partition_names,
)
from tallyhouse.tables import DETAIL_TABLES, QUARANTINE, Table

LOAD_JOB = "load_detail_layer"


class LoadResult(NamedTuple):
    """Metrics for one load. ``rows_updated`` counts existing keys that appear in the file."""

    table_name: str
    lines_read: int
    lines_rejected: int
    rows_before: int
    rows_inserted: int
    rows_updated: int
    rows_after: int


def load_detail_layer(
    warehouse: Warehouse, folder: str, extracts: Sequence[ExtractSpec] = DETAIL_EXTRACTS
) -> list[LoadResult]:
    """Load the extracts in ``folder`` concurrently.

    Keyed tables are upserted. Postings have no key and are fully overwritten. If a file is missing,
    the load fails before anything is written, including the log. All files are read and validated
    before the first table is written.
    """
    spark = warehouse.spark
    missing_files = [
        e.file_name
        for e in extracts
        if not path_exists(spark, f"{folder}/{e.file_name}")
    ]
    if missing_files:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing_files)}")
    start_messages = {
        extract.table: f"Loading {extract.table.name}" for extract in extracts
    }
    with RunLog(warehouse, LOAD_JOB, starts=start_messages) as log, ScratchScope(spark):

        def prepare_load(extract: ExtractSpec) -> _LoadPlan:
            read_file = partial(
                read_extract, spark, f"{folder}/{extract.file_name}", extract
            )
            count_rows = partial(_slice_sizes, warehouse, extract.table)
            return _LoadPlan(
                warehouse, *run_concurrently(spark, call, [read_file, count_rows])
            )

        def execute_load(plan: _LoadPlan) -> LoadResult:
            result = plan.write()
            message = (
                f"Loaded {result.table_name}: {result.rows_inserted} rows inserted, "
                f"{result.rows_updated} updated, {result.lines_rejected} lines rejected"
            )
            log.record("finish", message, row_count=result.rows_after, table=plan.table)
            log.flush()
            return result

        plans = run_concurrently(spark, prepare_load, extracts)
        write_rejects = partial(
            _quarantine_rejects, warehouse, [plan.file for plan in plans]
        )
        write_tasks = [*(partial(execute_load, plan) for plan in plans), write_rejects]
        return run_concurrently(spark, call, write_tasks)[: len(plans)]


def get_load_progress(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and its logged ``starts`` and ``finishes`` in the last load."""
    row_counts = [
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in DETAIL_TABLES
    ]
    logged_steps = read_log(warehouse, LOAD_JOB).select("table_name", "step").dropna()
    return (
        union_all([*row_counts, logged_steps])
        .groupBy("table_name")
        .agg(
            expr("count_if(step = 'start') AS starts"),
            expr("count_if(step = 'finish') AS finishes"),
            F.sum("row_count").alias("row_count"),
        )
    )


def import_file(warehouse: Warehouse, path: str, table: Table) -> int:
    """Append a CSV file to a table by column position; return the number of rows appended.

    This is not idempotent: importing the same file again duplicates its rows.
    """
    run_log = RunLog(
        warehouse, f"import_{table.name}", starts={table: f"Importing {path}"}
    )
    with run_log as log, ScratchScope(warehouse.spark):
        file = read_extract(
            warehouse.spark,
            path,
            build_positional_extract(basename(path.rstrip("/")), table),
        )
        _quarantine_rejects(warehouse, [file])
        row_count = warehouse.append(table, file.good())
        message = f"Appended {row_count} rows to {table.name}, {file.lines_rejected} lines rejected"
        log.record("finish", message, row_count=row_count, table=table)
        return row_count


def get_latest_valid_lines(validated: ValidatedLines) -> DataFrame:
    """Return the last valid line in the file for each key of a keyed table."""
    lines = validated.good()
    if validated.extract.drop_repeats:
        lines = deduplicate_changes(lines, "line_no")
    return get_latest_per_key(lines, validated.extract.table.key, "line_no")


def preview_load(existing_df: DataFrame, validated: ValidatedLines) -> DataFrame:
    """Return the rows the table would contain after the load, without writing anything."""
    table = validated.extract.table
    if not table.key:
        return validated.good().drop("line_no")
    return upsert(
        existing_df,
        get_latest_valid_lines(validated),
        table.key,
        keep=validated.layout.absent_columns,
    )


class _LoadPlan:
    """A prepared load of one file. The target table is not modified until ``write`` is called."""

    def __init__(
        self, warehouse: Warehouse, file: ValidatedFile, partition_counts: dict
    ) -> None:
        self._warehouse = warehouse
        self.file, self.table = file, file.extract.table
        self._stored = warehouse.read(self.table)
        self._slice_sizes = partition_counts
        if self.table.key:
            self._changes, self._named_keys = materialize_and_count(
                get_latest_valid_lines(file)
            )

    def write(self) -> LoadResult:
        rows_before = sum(self._slice_sizes.values())
        if self.table.key:
            rows_inserted = self._upsert() if self._named_keys else 0
            row_counts = (
                rows_inserted,
                self._named_keys - rows_inserted,
                rows_before + rows_inserted,
            )
        else:
            rows_inserted = self._warehouse.replace(self.table, self.file.good())
            row_counts = rows_inserted, 0, rows_inserted
        line_counts = self.file.lines_read, self.file.lines_rejected
        return LoadResult(self.table.name, *line_counts, rows_before, *row_counts)

    def _upsert(self) -> int:
        """Upsert the changes, rewriting only affected partitions; return the net rows added."""
        table = self.table
        preserved_columns = self.file.layout.absent_columns
        merged_df = upsert(self._stored, self._changes, table.key, preserved_columns)
        if not table.sliced_by:
            return self._warehouse.replace(table, merged_df) - sum(
                self._slice_sizes.values()
            )
        partitions = collect_partition_names(table, self._changes)
        rows_replaced = sum(
            count
            for value, count in self._slice_sizes.items()
            if str(value) in partitions
        )
        affected_df = merged_df.where(partition_filter(table, partitions))
        return (
            self._warehouse.replace_slices(table, affected_df, partitions).total()
            - rows_replaced
        )


def _slice_sizes(warehouse: Warehouse, table: Table) -> dict[object, int]:
    """Return row counts per partition, or a single total if a load overwrites the whole table."""
    warehouse.create(table)
    existing_df = warehouse.read(table)
    if table.key and table.sliced_by:
        return dict(existing_df.groupBy(table.sliced_by).count().collect())
    return {None: existing_df.count()}


def _quarantine_rejects(warehouse: Warehouse, files: Sequence[ValidatedFile]) -> None:
    """Overwrite all files' rejects in one write, since the table supports only a single writer."""
    file_names = [file.extract.file_name for file in files]
    if rejects := [file.bad() for file in files if file.lines_rejected]:
        rebalanced_df = union_all(rejects).hint("rebalance", QUARANTINE.sliced_by)
        warehouse.replace_slices(QUARANTINE, rebalanced_df, file_names, arranged=True)
    else:
        warehouse.clear_slices(QUARANTINE, file_names)
