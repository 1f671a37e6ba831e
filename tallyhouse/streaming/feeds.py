"""Helpers to stream from landing directories and replay stored tables through streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.tables import Table

StreamingJob = Callable[[DataFrame], DataStreamWriter]

_STREAM_DEFAULTS = {
    # State grows with the number of accounts, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    table: Table,
    folder: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the table's schema."""
    reader = spark.readStream.schema(table.schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query, using defaults for any state store settings the session has not set.

    A query copies the session config on startup, so the session is restored afterwards.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STREAM_DEFAULTS[key])
        try:
            return writer.option("checkpointLocation", checkpoint).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def catch_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    query = start(spark, writer.trigger(availableNow=True), checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_into_batches(
    rows: DataFrame, split_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into equal-width ranges of the integer ``split_col``. Nulls go in the first batch."""
    low, high = rows.agg(F.min(split_col), F.max(split_col)).first()
    if low is None:
        return [rows]
    boundaries = sorted(
        {low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)}
    )
    split_value = coalesce(split_col, lit(low))
    return [
        rows.where(split_value.between(lower, upper - 1))
        for lower, upper in pairwise(boundaries)
    ]


def replay(
    batches: Iterable[DataFrame], table: Table, job: StreamingJob, folder: str
) -> None:
    """Write each batch to a landing directory under ``folder`` and process it before the next one.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    Calling this again with the same folder continues the same stream.
    """
    landing_dir = f"{folder}/landing"
    for batch_df in batches:
        spark = batch_df.sparkSession
        batch_df.selectExpr(*table.columns).write.parquet(landing_dir, mode="append")
        catch_up(
            spark,
            job(read_file_stream(spark, table, landing_dir)),
            f"{folder}/checkpoint",
        )
