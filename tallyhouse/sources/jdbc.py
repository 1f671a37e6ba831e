"""Read and write database tables over JDBC. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType

JDBC_URL_SETTING = "spark.tallyhouse.jdbcUrl"

_FETCH_SIZE = "10000"
_PARTITION_COLUMN_TYPES = DateType | NumericType


class JdbcPartitionSpec(NamedTuple):
    """A date or numeric partition column and its bounds, used to parallelize a JDBC read.

    The bounds only determine the partition stride; rows outside them are still read.
    """

    column: str
    low: object
    high: object


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC client with a URL, connection properties and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, table: str, partition_spec: JdbcPartitionSpec | None = None
    ) -> DataFrame:
        """Read a full table, using a single connection unless ``partition_spec`` is given."""
        properties = {"fetchsize": _FETCH_SIZE, **self.properties}
        if partition_spec:
            properties |= {
                "partitionColumn": partition_spec.column,
                "lowerBound": str(partition_spec.low),
                "upperBound": str(partition_spec.high),
                "numPartitions": str(self.connections),
            }
        return self.spark.read.jdbc(self.url, table, properties=properties)

    def find_split(self, table: str) -> JdbcPartitionSpec | None:
        """Find the first date or numeric column whose range allows one partition per connection.

        Runs one MIN/MAX query against the database to get the bounds.
        """
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        schema = self.read(table).schema
        candidates = [
            column.name
            for column in schema
            if isinstance(column.dataType, _PARTITION_COLUMN_TYPES)
        ]
        bounds_sql = ", ".join(
            f"{agg_func}({dialect.quoteIdentifier(name)}) AS {agg_func}_{index}"
            for index, name in enumerate(candidates)
            for agg_func in ("MIN", "MAX")
        )
        bounds = (
            self.read(f"(SELECT {bounds_sql} FROM {table}) bounds").first()
            if candidates
            else ()
        )
        for name, low, high in zip(candidates, bounds[::2], bounds[1::2], strict=True):
            if isinstance(low, date):
                if (high - low).days >= self.connections:
                    return JdbcPartitionSpec(name, low, high)
            elif low is not None and high - low >= self.connections:
                return JdbcPartitionSpec(name, int(low), int(high))
        return None

    def replace(self, table: str, rows: DataFrame) -> int:
        """Atomically overwrite the table with ``rows``, creating the table if it does not exist.

        Each task commits independently, so a failed write would leave partial data and a retried
        task could insert duplicates. The rows are therefore written to a staging table, verified
        by row count, and copied to the target in one transaction. ``rows`` is evaluated twice.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        self._append(table, rows.limit(0))
        rows = rows.select(*self.read(table).columns)
        self._append(staging_table, rows.limit(0))
        try:
            self._append(staging_table, rows)
            expected_count = rows.count()
            (staged_count,) = self.read(
                f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
            ).first()
            if staged_count != expected_count:
                raise RuntimeError(
                    f"staged {staged_count} rows for {table} instead of {expected_count}"
                )
            self._transact(
                f"DELETE FROM {table}",
                f"INSERT INTO {table} SELECT * FROM {staging_table}",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")
        return expected_count

    def _append(self, table: str, rows: DataFrame) -> None:
        write_options = {
            "batchsize": _FETCH_SIZE,
            "numPartitions": str(self.connections),
        }
        rows.write.jdbc(
            self.url,
            table,
            mode="append",
            properties={**write_options, **self.properties},
        )

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
