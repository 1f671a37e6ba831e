"""Parquet tables in Spark's catalog, protected against partial writes from failed jobs.

A static overwrite truncates a table before the new rows are computed. A dynamic partition overwrite
stages the new files and commits them only after every task has succeeded, and it may read the table
that it overwrites. Every table is therefore partitioned: by its ``sliced_by`` column if it has one,
and otherwise into the single partition ``edition=current``. Concurrent writes to the same table are
not supported.
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.sources.paths import make_dirs, path_exists, qualify_path
from tallyhouse.tables import Table

# Spark's name for the partition of rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION = "edition"
_CURRENT = "current"
# Writes count rows per partition with a sketch that is exact for up to this many partitions.
_MAX_PARTITIONS = 500_000


def to_partition_names(values: Iterable[object]) -> set[str]:
    """Convert partition values to catalog partition names. Empty strings are stored as null."""
    return {NULL_PARTITION if value in (None, "") else str(value) for value in values}


def partition_filter(table: Table, values: Iterable[object]) -> Column:
    """Build a predicate that selects the given partitions and prunes the others."""
    names = to_partition_names(values)
    column = col(table.sliced_by)
    (data_type,) = (
        field.type for field in table.fields if field.name == table.sliced_by
    )
    in_list = ", ".join(
        f"CAST({_quote_literal(name)} AS {data_type})"
        for name in sorted(names - {NULL_PARTITION})
    )
    predicate = expr(f"{table.sliced_by} IN ({in_list})") if in_list else lit(False)
    return (
        predicate | column.isNull()
        if NULL_PARTITION in names
        else predicate & column.isNotNull()
    )


def collect_partition_names(table: Table, rows: DataFrame) -> set[str]:
    """Return the partitions that ``rows`` belong to. Triggers a Spark job that scans one column."""
    return to_partition_names(
        value for (value,) in rows.select(table.sliced_by).distinct().collect()
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance to write few files per partition while splitting skewed partitions across tasks."""
    if not table.sliced_by:
        return rows
    return rows.selectExpr(*table.columns).hint("rebalance", table.sliced_by)


class Warehouse:
    """Manages the tables under ``root``, with one catalog namespace per layer.

    The tables are external, so a session without a persistent metastore can recover them from
    ``root`` alone. Warehouses that share a catalog need different ``namespace_prefix`` values.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace_prefix: str = ""
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._namespace_prefix = namespace_prefix
        self._created: set[Table] = set()
        self._catalog_lock = threading.Lock()

    def namespace(self, table: Table) -> str:
        return self._namespace_prefix + table.layer

    def name(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.namespace(table)}.{table.name}"

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create the tables and their namespaces if they do not exist."""
        with self._catalog_lock:
            for table in tables:
                if table not in self._created:
                    self._declare(table)
                    self._created.add(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in schema order."""
        self.create(table)
        return self.spark.table(self.name(table)).selectExpr(*table.columns)

    def slices(self, table: Table) -> set[str]:
        """Return the table's partition values as strings. Only queries the catalog."""
        self.create(table)
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {unquote(spec.partition("=")[2]) for (spec,) in partition_rows}

    def append(self, table: Table, rows: DataFrame, arranged: bool = False) -> int:
        """Append ``rows`` and return the row count. See ``replace_slices`` for ``arranged``."""
        output_df = rows if arranged else _rebalance_for_write(table, rows)
        return self._insert(table, output_df, overwrite=False).total()

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the whole table with ``rows`` and return the row count."""
        row_counts = self._insert(
            table, _rebalance_for_write(table, rows), overwrite=True
        )
        if table.sliced_by or not row_counts:
            self._empty(table, self.slices(table) - set(row_counts))
        return row_counts.total()

    def replace_slices(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[object],
        arranged: bool = False,
    ) -> Counter[str]:
        """Overwrite the given partitions with ``rows`` and return the row count per partition.

        Listed partitions that receive no rows are dropped. Partitions that are neither listed nor
        present in ``rows`` are left unchanged. Set ``arranged`` to skip the rebalance shuffle when
        ``rows`` is already distributed so that each task writes to few partitions.
        """
        partition_names = to_partition_names(partitions)
        output_df = (
            rows
            if arranged or len(partition_names) == 1
            else _rebalance_for_write(table, rows)
        )
        row_counts = self._insert(table, output_df, overwrite=True)
        self.clear_slices(table, partition_names - set(row_counts))
        return row_counts

    def clear_slices(self, table: Table, partitions: Iterable[object]) -> None:
        """Drop the given partitions and their data, in ascending order for numbers and dates."""
        if partition_names := to_partition_names(partitions):
            self._empty(table, self.slices(table) & partition_names)

    def _declare(self, table: Table) -> None:
        if self.spark.catalog.tableExists(self.name(table)):
            self._check_location(table)
            return
        # Tables are stored outside the namespace directory, so dropping a namespace deletes no data.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace(table)} "
            f"LOCATION {_quote_literal(f'{self.root}/_namespaces/{table.layer}')}"
        )
        has_files = path_exists(self.spark, self.location(table))
        make_dirs(self.spark, self.location(table))
        columns_ddl = (
            table.schema if table.sliced_by else f"{table.schema}, {_VERSION} string"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({table.sliced_by or _VERSION}) "
            f"LOCATION {_quote_literal(self.location(table))}"
        )
        if has_files:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _check_location(self, table: Table) -> None:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name(table)} AS JSON"
        ).first()
        actual_location = qualify_path(
            self.spark, json.loads(metadata_json)["location"]
        )
        if actual_location != self.location(table):
            raise ValueError(
                f"{self.name(table)} already lies in {actual_location}, not under {self.root}"
            )

    def _insert(self, table: Table, rows: DataFrame, overwrite: bool) -> Counter[str]:
        self.create(table)
        partition_col = table.sliced_by or _VERSION
        data_cols = [column for column in table.columns if column != partition_col]
        output_df = rows.selectExpr(
            *data_cols, table.sliced_by or f"'{_CURRENT}' AS {_VERSION}"
        )
        top_k_sql = (
            f"approx_top_k({partition_col}, {_MAX_PARTITIONS}, {_MAX_PARTITIONS})"
        )
        counts_sql = (
            top_k_sql if table.sliced_by else f"array(struct('{_CURRENT}', count(1)))"
        )
        counts_expr = expr(counts_sql).cast(
            "array<struct<slice: string, rows: bigint>>"
        )
        observation = Observation()
        output_df = output_df.observe(observation, counts_expr.alias("slices"))
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(partition_col, *table.sorted_by)
        output_df.write.insertInto(self.name(table), overwrite)
        self.spark.catalog.refreshTable(self.name(table))
        row_counts: Counter[str] = Counter()
        for value, row_count in observation.get["slices"]:
            row_counts[value or NULL_PARTITION] += row_count
        return +row_counts

    def _empty(self, table: Table, partitions: set[str]) -> None:
        if not partitions:
            return
        name = self.name(table)
        partition_col = table.sliced_by or _VERSION
        nulls = ", ".join("NULL" for column in table.columns if column != partition_col)
        specs = [
            f"PARTITION ({partition_col} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)})"
            for value in sorted(partitions, key=lambda value: (len(value), value))
        ]
        # Overwrite first: DROP PARTITION alone leaves the files, which a new catalog would recover.
        overwrites = " ".join(
            f"INSERT OVERWRITE {name} {spec} SELECT {nulls}" for spec in specs
        )
        self.spark.sql(f"FROM (SELECT 1 LIMIT 0) {overwrites}")
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")
