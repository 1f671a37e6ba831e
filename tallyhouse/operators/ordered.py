"""Skew-resistant lag, lead and running totals within groups of any size.

A window function processes each group in a single task, so only non-skewed groups use a plain
window. Rows with hot keys are range-partitioned into consecutive *chunks*; the window runs within
each chunk, and a summary with one row per chunk carries values across chunk boundaries.

Rows are sorted ascending with nulls last, and null keys form a group like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.skew import HotKeys, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null for a group's first row."""
    return _with_offset_value(df, keys, order_by, value_col, output_col, offset=-1)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``; null for a group's last row."""
    return _with_offset_value(df, keys, order_by, value_col, output_col, offset=1)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` in ``totals``.

    Each total has the type of its source column and treats nulls as zero. Summing a column of ones
    yields row numbers. Pass ``hot`` if the hot keys are already known.
    """
    types = {name: df.schema[column].dataType for name, column in totals.items()}

    def running_sum(
        name: str, column: str, window: WindowSpec, frame_end: int
    ) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return coalesce(F.sum(column).over(frame), lit(0)).cast(types[name])

    def add_totals(subset_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = _ordered_window(partition_by, order_by)
        return subset_df.withColumns(
            {name: running_sum(name, totals[name], window, 0) for name in totals}
        )

    regular_df, hot_df = _split_hot_groups(df, keys, order_by, hot)
    if hot_df is None:
        return add_totals(regular_df, keys)
    chunks_df = hot_df.groupBy(*keys, _CHUNK_COLUMN).agg(
        *(F.sum(totals[name]).alias(name) for name in totals)
    )
    cross_chunk_window = _ordered_window(keys, [_CHUNK_COLUMN])
    carryover = {
        f"_before_{name}": running_sum(name, name, cross_chunk_window, -1)
        for name in totals
    }
    partial_df = add_totals(_repartition_by_chunk(hot_df), [*keys, _CHUNK_COLUMN])
    hot_result_df = _join_chunk_carryover(
        partial_df, chunks_df, keys, carryover
    ).withColumns(
        {name: expr(f"{name} + _before_{name}").cast(types[name]) for name in totals}
    )
    return add_totals(regular_df, keys).unionByName(
        hot_result_df.drop(_CHUNK_COLUMN, *carryover)
    )


def _with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    offset: int,
) -> DataFrame:
    regular_df, hot_df = _split_hot_groups(df, keys, order_by)
    result_df = regular_df.withColumn(
        output_col, lead(value_col, offset).over(_ordered_window(keys, order_by))
    )
    if hot_df is None:
        return result_df
    sort_key = struct(
        *(field for column in order_by for field in (isnull(column), col(column)))
    )
    boundary_agg = max_by if offset < 0 else min_by
    chunks_df = hot_df.groupBy(*keys, _CHUNK_COLUMN).agg(
        boundary_agg(value_col, sort_key).alias("_edge")
    )
    carryover = {
        "_across": lead("_edge", offset).over(_ordered_window(keys, [_CHUNK_COLUMN]))
    }
    # Wrap the value in a struct to distinguish a null value from no adjacent row in the chunk.
    adjacent = lead(struct(value_col), offset).over(
        _ordered_window([*keys, _CHUNK_COLUMN], order_by)
    )
    partial_df = _repartition_by_chunk(hot_df).withColumn("_within", adjacent)
    hot_result_df = _join_chunk_carryover(
        partial_df, chunks_df, keys, carryover
    ).withColumn(output_col, expr(f"IF(_within IS NULL, _across, _within.{value_col})"))
    return result_df.unionByName(
        hot_result_df.drop(_CHUNK_COLUMN, "_within", "_across")
    )


def _ordered_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))


def _split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows, adding a chunk ID to the latter.

    Range bounds are resampled on every run, so the chunks are materialized before two query plans
    read them. The source partition ID breaks ties, so identical rows can span several chunks.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    if not hot:
        return df, None
    # Set the count explicitly: duplicates compress so well that Spark would coalesce their chunks.
    chunk_count = min(sum(hot.lanes.values()), get_shuffle_partitions(df.sparkSession))
    chunked_df = (
        df.where(hot.holds(keys))
        .withColumn("_source", spark_partition_id())
        .repartitionByRange(
            chunk_count, *map(asc_nulls_last, [*keys, *order_by, "_source"])
        )
        .select(*df.columns, spark_partition_id().alias(_CHUNK_COLUMN))
    )
    return df.where(~hot.holds(keys)), materialize(chunked_df)


def _repartition_by_chunk(hot_df: DataFrame) -> DataFrame:
    """Put each chunk in its own partition; hash partitioning would distribute them unevenly."""
    return hot_df.repartitionById(
        get_shuffle_partitions(hot_df.sparkSession), _CHUNK_COLUMN
    )


def _join_chunk_carryover(
    hot_df: DataFrame,
    chunks_df: DataFrame,
    keys: Sequence[str],
    carryover: Mapping[str, Column],
) -> DataFrame:
    """Join each row to the values carried over into its chunk from the other chunks.

    The summary is safe to broadcast: it has at most one row per shuffle partition plus one per
    hot key.
    """
    chunk_id = struct(*keys, _CHUNK_COLUMN)
    summary_df = chunks_df.select(
        chunk_id.alias("_id"), *(carryover[name].alias(name) for name in carryover)
    )
    return hot_df.join(broadcast(summary_df), chunk_id == col("_id")).drop("_id")
