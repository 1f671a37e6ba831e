"""Registry of plans by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    accounts,
    balances,
    daily_marts,
    estimates,
    history,
    ledger_steps,
    load_steps,
    loading,
    loans,
    network,
    postings,
    report,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    daily_marts,
    report,
    history,
    loans,
    accounts,
    balances,
    postings,
    network,
    streams,
    estimates,
    load_steps,
    ledger_steps,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's DuckDB reference SQL, or None for the estimate plans, which have none."""
    module_name = f"{plan.__module__}_sql"
    return (
        getattr(import_module(module_name), plan.__name__.upper())
        if find_spec(module_name)
        else None
    )
