"""Dataset readers and a sandbox warehouse for running jobs against a dataset.

A dataset is a read-only directory that stores each source table as ``<table name>.parquet``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.paths import path_exists
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.warehouse import Warehouse, partition_filter, to_partition_names
from tallyhouse.tables import Table


def _table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists in the dataset."""
    return path_exists(spark, _table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(table.schema).parquet(_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from a dataset, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


class SandboxWarehouse(Warehouse):
    """An isolated, copy-on-write warehouse backed by a read-only dataset.

    Nothing is copied up front: a table is read from the dataset until a job first writes to it.
    Exiting the ``with`` block drops the sandbox's catalog entries. Its files stay in the shared
    checkpoint directory, so DataFrames that were read from it remain usable.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(
            spark, new_folder(spark, "sandbox"), f"sandbox_{uuid.uuid4().hex}_"
        )
        self._data_dir = data_dir
        self._assumed: dict[Table, tuple[DataFrame, set[str]]] = {}
        self._written: set[Table] = set()

    def __enter__(self) -> SandboxWarehouse:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for namespace in {self.namespace(table) for table in self._created}:
            self.spark.sql(f"DROP DATABASE {namespace} CASCADE")

    def assume(
        self, table: Table, df: DataFrame, partitions: Iterable[object] = ()
    ) -> None:
        """Register ``df`` as a read-only override for the table, without writing it to storage."""
        self._assumed[table] = df, set(map(str, partitions))

    def read(self, table: Table) -> DataFrame:
        if table in self._assumed:
            df, _ = self._assumed[table]
        elif table in self._written:
            df = self.spark.read.schema(table.schema).parquet(self.location(table))
        elif has_table(self.spark, self._data_dir, table):
            df = read_table(self.spark, self._data_dir, table)
        else:
            df = create_dataframe(self.spark, [], table.schema)
        return df.selectExpr(*table.columns)

    def slices(self, table: Table) -> set[str]:
        return (
            self._assumed[table][1] if table in self._assumed else super().slices(table)
        )

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> int:
        if self._is_borrowed(table):
            self.replace(table, self.read(table))
        return super().append(table, df, arranged)

    def replace_slices(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[object],
        arranged: bool = False,
    ) -> Counter[str]:
        if not self._is_borrowed(table):
            return super().replace_slices(table, df, partitions, arranged)
        partition_names = to_partition_names(partitions)
        unchanged_df = self.read(table).where(~partition_filter(table, partition_names))
        combined_df = unchanged_df.unionByName(df.select(*table.columns))
        row_counts = super().replace_slices(
            table, combined_df, partition_names, arranged
        )
        return Counter({name: row_counts[name] for name in partition_names})

    def _is_borrowed(self, table: Table) -> bool:
        return table not in self._written and has_table(
            self.spark, self._data_dir, table
        )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> Counter[str]:
        if table in self._assumed:
            raise ValueError(f"{table.name} is assumed and cannot be written")
        row_counts = super()._insert(table, df, overwrite)
        self._written.add(table)
        return row_counts
