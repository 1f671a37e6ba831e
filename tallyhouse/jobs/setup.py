"""Initialize a warehouse and copy tables within it."""

from __future__ import annotations

from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.sources.dataset import has_table, read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import ALL_TABLES, Table


def create_warehouse(
    warehouse: Warehouse, data_dir: str | None = None
) -> dict[Table, int]:
    """Create missing tables and, if ``data_dir`` is given, seed any that were never written.

    Returns the number of rows copied into each seeded table.
    """
    spark = warehouse.spark
    warehouse.create(*ALL_TABLES)
    if data_dir is None:
        return {}
    tables_to_seed = [
        table
        for table in ALL_TABLES
        if has_table(spark, data_dir, table) and not warehouse.slices(table)
    ]

    def seed_table(table: Table) -> int:
        return warehouse.replace(table, read_table(spark, data_dir, table))

    return dict(
        zip(
            tables_to_seed,
            run_concurrently(spark, seed_table, tables_to_seed),
            strict=True,
        )
    )


def create_table_like(warehouse: Warehouse, table: Table, name: str) -> Table:
    """Create an empty table ``name`` with the same schema and layout, if it does not exist."""
    clone = table.extended(name=name)
    warehouse.create(clone)
    return clone


def copy_table(warehouse: Warehouse, table: Table, name: str) -> Table:
    """Copy a table's schema, layout and data to ``name``, for example as a backup."""
    target = create_table_like(warehouse, table, name)
    warehouse.replace(target, warehouse.read(table))
    return target
