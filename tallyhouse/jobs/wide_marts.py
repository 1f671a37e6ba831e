"""Jobs that repair the raw layer and fully refresh the marts built from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.jobs.loading import import_file
from tallyhouse.ledger.history import history_mart, repaired_history
from tallyhouse.ledger.loans import loan_mart
from tallyhouse.sources.extracts import (
    CURRENCY_NAME_EXTRACT,
    DEAL_EXTRACT,
    PRODUCT_EXTRACT,
)
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.scratch import ScratchScope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    CURRENCY_NAMES,
    DEALS,
    DEPARTMENT_ACCOUNTS,
    BALANCE_HISTORY,
    BALANCE_HISTORY_MART,
    LOAN_HOLIDAYS,
    LOAN_MART,
    PRODUCTS,
    Table,
)


def refresh_loan_mart(warehouse: Warehouse) -> int:
    """Rebuild the loan-holiday mart; return the row count."""
    return _rebuild_mart(
        warehouse, LOAN_MART, loan_mart, DEALS, LOAN_HOLIDAYS, PRODUCTS
    )


def refresh_history_mart(warehouse: Warehouse) -> int:
    """Rebuild the account balance mart; return the row count."""
    sources = DEPARTMENT_ACCOUNTS, BALANCE_HISTORY, CURRENCY_NAMES
    return _rebuild_mart(warehouse, BALANCE_HISTORY_MART, history_mart, *sources)


def repair_history(warehouse: Warehouse) -> int:
    """Repair the balance history table in place; return the row count."""
    return _rebuild_mart(warehouse, BALANCE_HISTORY, repaired_history, BALANCE_HISTORY)


def reload_loan_mart(warehouse: Warehouse, folder: str) -> int:
    """Backfill missing deals and products from ``folder``, then rebuild the loan mart."""
    for extract in (DEAL_EXTRACT, PRODUCT_EXTRACT):
        import_file(warehouse, f"{folder}/{extract.file_name}", extract.table)
    return refresh_loan_mart(warehouse)


def restore_history_mart(warehouse: Warehouse, folder: str) -> int:
    """Backfill missing currencies from ``folder``, repair the history and rebuild its mart."""
    import_file(
        warehouse, f"{folder}/{CURRENCY_NAME_EXTRACT.file_name}", CURRENCY_NAMES
    )
    repair_history(warehouse)
    return refresh_history_mart(warehouse)


def _rebuild_mart(
    warehouse: Warehouse,
    target: Table,
    transform: Callable[..., DataFrame],
    *sources: Table,
) -> int:
    start_messages = {target: f"Rebuilding {target.name}"}
    run_log = RunLog(warehouse, f"rebuild_{target.name}", starts=start_messages)
    with run_log as log, ScratchScope(warehouse.spark):
        row_count = warehouse.replace(target, transform(*map(warehouse.read, sources)))
        message = f"Rebuilt {target.name}: {row_count} rows"
        log.record("finish", message, row_count=row_count, table=target)
        return row_count
