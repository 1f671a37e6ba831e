"""Transfer full tables between the warehouse and a relational database over JDBC."""

from __future__ import annotations

from tallyhouse.sources.jdbc import JdbcDatabase, JdbcPartitionSpec
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import Table


def export_to_database(
    warehouse: Warehouse, database: JdbcDatabase, table: Table, db_table: str
) -> int:
    """Overwrite ``db_table`` in the database with a warehouse table; return the row count."""
    start_messages = {table: f"Publishing {table.name} as {db_table}"}
    with RunLog(warehouse, f"publish_{table.name}", starts=start_messages) as log:
        row_count = database.replace(db_table, warehouse.read(table))
        log.record(
            "finish", f"Published {row_count} rows", row_count=row_count, table=table
        )
        return row_count


def import_from_database(
    warehouse: Warehouse,
    database: JdbcDatabase,
    table: Table,
    db_table: str,
    partition_spec: JdbcPartitionSpec | None = None,
) -> int:
    """Overwrite a warehouse table with ``db_table`` from the database; return the row count.

    Columns are matched by name and cast to their declared types. If ``partition_spec`` is omitted,
    the database is queried for a column to partition the read on.
    """
    cast_exprs = [
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    ]
    start_messages = {table: f"Fetching {db_table} into {table.name}"}
    with RunLog(warehouse, f"fetch_{table.name}", starts=start_messages) as log:
        partition_spec = partition_spec or database.find_split(db_table)
        row_count = warehouse.replace(
            table, database.read(db_table, partition_spec).selectExpr(*cast_exprs)
        )
        log.record(
            "finish", f"Fetched {row_count} rows", row_count=row_count, table=table
        )
        return row_count
