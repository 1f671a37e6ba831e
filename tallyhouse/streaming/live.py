"""Merge-on-read tables whose update cost scales with batch size rather than table size.

Each batch writes only its own rows, as one partition of a change table (``recent``), which a replay
overwrites. Readers see the base table (``settled``) with those changes applied. Once enough change
partitions have accumulated they are compacted into the base table, so their number stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull

from tallyhouse.operators.skew import NO_HOT_KEYS, salted_join
from tallyhouse.sources.scratch import materialize_and_count
from tallyhouse.sources.warehouse import (
    Warehouse,
    partition_filter,
    collect_partition_names,
)
from tallyhouse.streaming.sinks import write_batch_partition
from tallyhouse.tables import Field, Table

COMPACTION_INTERVAL_SETTING = "spark.tallyhouse.settleEveryBatches"
DEFAULT_COMPACTION_INTERVAL = 50
BATCH_NO = Field("batch_no", "bigint")
BUCKET = Field("bucket", "int")

_ACCOUNT_BUCKETS = 16
_MAX_IN_LIST_KEYS = 200
_MAX_BROADCAST_KEYS = 1_000_000

_Filter = Callable[[DataFrame], DataFrame]


def account_bucket() -> Column:
    """Return the account's hash ``BUCKET``, for tables that have no date to partition by."""
    return expr(f"int(pmod(xxhash64(account_rk), {_ACCOUNT_BUCKETS})) AS {BUCKET.name}")


@dataclass(frozen=True)
class LiveTable:
    """A base table (``settled``) and its uncompacted changes (``recent``).

    With a ``key``, which must be non-null and determine a row's partition, a batch's rows replace
    all earlier rows with the same key. Without one, the table is append-only, and only then does
    the base table have the ``BATCH_NO`` column.
    """

    settled: Table
    key: tuple[str, ...] = ()

    @property
    def recent(self) -> Table:
        extra_fields = (BATCH_NO,) if self.key else ()
        name = f"{self.settled.name}_recent"
        return self.settled.extended(*extra_fields, name=name, sliced_by=BATCH_NO.name)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the base table with all changes applied."""
        return self._current(warehouse, self._recent_batches(warehouse), lambda df: df)

    def earlier(
        self, warehouse: Warehouse, batch_id: int, lookup_keys: DataFrame
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys``, as they were before batch ``batch_id``.

        ``lookup_keys`` must have the table's partition and sort columns. Other partitions are
        pruned, and a small set of keys is also pushed down to skip row groups that cannot match.
        """
        batch_ids = [
            recent_id
            for recent_id in self._recent_batches(warehouse)
            if recent_id < batch_id
        ]
        if not batch_ids and not warehouse.slices(self.settled):
            return self._current(warehouse, [], lambda df: df.limit(0))
        keys_df, key_count = materialize_and_count(lookup_keys.distinct())
        predicate = partition_filter(
            self.settled, collect_partition_names(self.settled, keys_df)
        )
        if key_count <= _MAX_IN_LIST_KEYS:
            for column, values in (
                keys_df.drop(self.settled.sliced_by).toArrow().to_pydict().items()
            ):
                predicate &= col(column).isin(values) | isnull(column)
        can_broadcast = key_count <= _MAX_BROADCAST_KEYS
        lookup_df, hot_keys = (
            (broadcast(keys_df), NO_HOT_KEYS) if can_broadcast else (keys_df, None)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            pruned_df = df.where(predicate)
            return salted_join(
                pruned_df,
                lookup_df,
                keys_df.columns,
                "semi",
                hot=hot_keys,
                match_nulls=True,
            )

        return self._current(warehouse, batch_ids, filter_by_keys)

    def store(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the batch's changes. Only earlier, committed batches are compacted."""
        write_batch_partition(warehouse, self.recent, df, batch_id)
        committed_ids = [
            recent_id
            for recent_id in self._recent_batches(warehouse)
            if recent_id < batch_id
        ]
        if len(committed_ids) >= int(
            warehouse.spark.conf.get(
                COMPACTION_INTERVAL_SETTING, str(DEFAULT_COMPACTION_INTERVAL)
            )
        ):
            self._settle(warehouse, committed_ids)

    def store_unseen(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Deduplicate ``df`` within the batch and against earlier batches, then store the result."""
        lookup_keys = df.select(self.settled.sliced_by, *self.settled.sorted_by)
        existing_df = self.earlier(warehouse, batch_id, lookup_keys)
        distinct_df = df.select(*existing_df.columns).distinct()
        new_df = salted_join(
            distinct_df,
            existing_df,
            existing_df.columns,
            "anti",
            hot=NO_HOT_KEYS,
            match_nulls=True,
        )
        self.store(warehouse, new_df, batch_id)

    def settle(self, warehouse: Warehouse) -> None:
        """Compact all changes. The stream must have stopped cleanly, so that no batch is replayed."""
        self._settle(warehouse, self._recent_batches(warehouse))

    def _recent_batches(self, warehouse: Warehouse) -> list[int]:
        return sorted(map(int, warehouse.slices(self.recent)))

    def _changes(self, warehouse: Warehouse, batch_ids: Iterable[int]) -> DataFrame:
        return warehouse.read(self.recent).where(
            partition_filter(self.recent, batch_ids)
        )

    def _current(
        self, warehouse: Warehouse, batch_ids: list[int], filter_fn: _Filter
    ) -> DataFrame:
        """Merge the base table with the changes from the given batches.

        An interrupted ``_settle`` can leave a batch in both tables; it must be counted only once.
        """
        df = filter_fn(warehouse.read(self.settled))
        if batch_ids:
            changes_df = filter_fn(self._changes(warehouse, batch_ids))
            if self.key:
                df = df.join(changes_df, list(self.key), "anti")
                latest_batch_id = F.max("batch_no").over(Window.partitionBy(*self.key))
                changes_df = changes_df.withColumn("_latest", latest_batch_id).where(
                    "batch_no = _latest"
                )
            else:
                df = df.where(col("batch_no") < batch_ids[0])
            df = df.unionByName(changes_df.select(*df.columns))
        return df.select(*self.settled.columns).drop("batch_no")

    def _settle(self, warehouse: Warehouse, batch_ids: list[int]) -> None:
        if not batch_ids:
            return
        changes_df = self._changes(warehouse, batch_ids)
        if self.key:
            affected_partitions = collect_partition_names(self.settled, changes_df)
            is_affected = partition_filter(self.settled, affected_partitions)
            merged_df = self._current(
                warehouse, batch_ids, lambda df: df.where(is_affected)
            )
            warehouse.replace_slices(self.settled, merged_df, affected_partitions)
        else:
            compacted_df = warehouse.read(self.settled).where(
                col("batch_no") >= batch_ids[0]
            )
            pending_df = changes_df.join(
                compacted_df.select("batch_no").distinct(), "batch_no", "anti"
            )
            warehouse.append(self.settled, pending_df)
        warehouse.clear_slices(self.recent, batch_ids)
