"""Helpers for writing micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.scratch import ScratchScope, materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import Table


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID, then delete its scratch tables.

    In ``update`` and ``complete`` modes the batch is materialized first: a stateful plan must run
    to completion exactly once, whereas ``process_batch`` may evaluate the batch several times.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(warehouse.spark):
            process_batch(
                batch_df if output_mode == "append" else materialize(batch_df), batch_id
            )

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_in_scope)


def write_batch_partition(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int
) -> None:
    """Overwrite the batch's partition with ``df``. The table must be partitioned by ``batch_no``."""
    warehouse.replace_slices(
        table, df.withColumn("batch_no", lit(batch_id)), [batch_id]
    )
