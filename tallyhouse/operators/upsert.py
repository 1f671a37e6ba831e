"""Deduplicate a batch of keyed changes and upsert it into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def deduplicate_changes(changes_df: DataFrame, sequence_col: str) -> DataFrame:
    """Deduplicate rows that differ only in ``sequence_col``, keeping the earliest."""
    value_cols = [column for column in changes_df.columns if column != sequence_col]
    return changes_df.groupBy(*value_cols).agg(F.min(sequence_col).alias(sequence_col))


def get_latest_per_key(
    changes_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key.

    Unlike a ranking window, ``max_by`` partially aggregates hot keys before the shuffle.
    """
    value_cols = [column for column in changes_df.columns if column not in keys]
    latest = max_by(struct(*value_cols), sequence_col).alias("_latest")
    return changes_df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``target_df`` with ``changes_df`` upserted; both must have one row per key.

    A change overwrites every column, even with null, except the columns in ``keep``, which retain
    their values from the target. Unlike a full outer join, the anti join lets Spark broadcast a
    small batch and avoid shuffling the target.
    """
    keys = list(keys)
    unchanged_df = target_df.join(changes_df, keys, "anti")
    preserved_cols = [column for column in keep if column not in keys]
    if preserved_cols:
        changes_df = changes_df.drop(*preserved_cols).join(
            target_df.select(*keys, *preserved_cols), keys, "left"
        )
    return unchanged_df.select(*target_df.columns).unionByName(
        changes_df.select(*target_df.columns)
    )
