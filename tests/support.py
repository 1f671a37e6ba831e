"""Helpers for building test inputs and comparing Spark results with DuckDB queries."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_dataframe
from tallyhouse.tables import Table

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def cast_row(table: Table, row: tuple) -> tuple:
    """Cast a row's ISO date/time strings and plain numeric amounts to the table's column types."""

    def cast_value(value: object, data_type: str) -> object:
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and data_type == "date":
            return date.fromisoformat(value)
        if isinstance(value, str) and data_type == "timestamp_ntz":
            return datetime.fromisoformat(value)
        return value

    return tuple(
        cast_value(value, field.type)
        for value, field in zip(row, table.fields, strict=True)
    )


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return create_dataframe(spark, [cast_row(table, row) for row in rows], table.schema)


def expected_row_multiset(table: Table, rows: Iterable[tuple]) -> Counter:
    """Build a multiset of expected rows to compare with ``collect_row_multiset``."""
    return Counter(cast_row(table, row) for row in rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def describe_mismatch(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> str | None:
    """Describe how a DataFrame's schema or rows differ from a DuckDB query result.

    Return None if they match. Only doubles are compared with a tolerance.
    """
    result = connection.sql(sql)
    schema = [
        (name, _DUCKDB_TYPES.get(data_type, data_type.upper()))
        for name, data_type in df.dtypes
    ]
    expected_schema = list(zip(result.columns, map(str, result.types), strict=True))
    if schema != expected_schema:
        return f"schema {schema} instead of {expected_schema}"
    actual = collect_row_multiset(df)
    expected = Counter(result.fetchall())
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return None
    return f"{len(extra)} surplus rows {extra[:3]}; {len(missing)} lacking rows {missing[:3]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
        for a, b in zip(row, other, strict=True)
    )
