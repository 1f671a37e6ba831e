"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result needs more than 38 digits of precision. An amount
times a rate needs exactly 38, so every sum is cast back to ``MONEY_TYPE`` before further use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

MONEY_TYPE = "decimal(23,8)"
RATE_TYPE = "decimal(14,8)"


def to_money(value: Column) -> Column:
    """Cast to ``MONEY_TYPE``, rounding to eight decimal places with ties away from zero."""
    return value.cast(MONEY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, expr(f"CAST(0 AS {MONEY_TYPE})"))


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls; return zero if there are no non-null values."""
    return zero_if_null(to_money(F.sum(amount)))


def unit_rate() -> Column:
    """Return 1 as ``RATE_TYPE``. An untyped literal would widen the rate and lose precision."""
    return expr(f"CAST(1 AS {RATE_TYPE})")


def to_roubles(amount_col: str, rate_col: str = "rate") -> Column:
    """Convert an amount to roubles; return null if the amount or the rate is null."""
    return to_money(col(amount_col) * col(rate_col))
