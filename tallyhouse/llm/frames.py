"""Shared DataFrame helpers: surrogate keys, size-aware joins, tiling and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from tallyhouse.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import ScratchScope, materialize

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
TILE_KEYS = ("bucket", "tile_row", "tile_column")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 32
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope in which Spark also cleans up shuffle files after each step.

    This is safe because every step materializes its output, so later steps never need those files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with ScratchScope(spark) as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of scalar columns, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns))
        for field in rows.schema:
            if isinstance(field.dataType, StringType | BinaryType):
                row_bytes += coalesce(octet_length(field.name), lit(0))
        observation = Observation()
        materialized = materialize(
            rows.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return cls(materialized, (observation.get["bytes"] or 0) <= int(limit))

    def select(self, *expressions: str) -> LookupTable:
        return LookupTable(self.rows.selectExpr(*expressions), self.is_small)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | LookupTable,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a lookup table of scalar columns to ``facts``, avoiding a shuffle if the lookup is small.

    The lookup is materialized and measured first, and is broadcast if it fits within the broadcast
    limit. Otherwise both sides are shuffled and the hot keys of ``facts`` are salted.
    """
    lookup = lookup if isinstance(lookup, LookupTable) else LookupTable.of(lookup)
    lookup_df, hot = (
        (broadcast(lookup.rows), NO_HOT_KEYS) if lookup.is_small else (lookup.rows, hot)
    )
    return salted_join(facts, lookup_df, keys, how, hot=hot, match_nulls=match_nulls)


def join_on_key(facts: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Run ``join_lookup`` on the ``key`` column, which is assumed to have no hot keys."""
    return join_lookup(facts, lookup, ["key"], how, hot=NO_HOT_KEYS)


def with_row_index(rows: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a zero-based row index in the given order, without moving all rows to one partition."""
    source_col, part_col, offset_col = (
        unique_column_name(rows, f"{name}_{suffix}")
        for suffix in ("from", "part", "base")
    )
    # Break ties by source partition id, so that many equal rows can be split across partitions.
    partitioned = rows.withColumn(source_col, spark_partition_id()).repartitionByRange(
        *order_by, source_col
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        name, monotonically_increasing_id()
    )
    indexed = materialize(indexed.drop(source_col)).withColumn(
        part_col, shiftright(name, _ROW_NUMBER_BITS)
    )
    sizes = dict(
        sorted(indexed.groupBy(part_col).count().collect())
    )  # One row per partition.
    starts = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    offsets = [
        (partition_id, start - (partition_id << _ROW_NUMBER_BITS))
        for partition_id, start in starts
    ]
    offsets_df = broadcast(
        create_dataframe(
            rows.sparkSession, offsets, f"{part_col} long, {offset_col} long"
        )
    )
    return (
        indexed.join(offsets_df, part_col)
        .withColumn(name, col(name) + col(offset_col))
        .drop(part_col, offset_col)
    )


class KeyedFrame:
    """A DataFrame with a unique integer key per row that preserves id order.

    Unique, non-null integer ids are used as keys directly. Otherwise surrogate keys are assigned in
    order of id and then content hash, so rows with null or duplicate ids remain separate documents.
    """

    def __init__(
        self, rows: DataFrame, id_column: str, *, nulls_first: bool = False
    ) -> None:
        id_col = rows[id_column]
        self._id_column = id_column
        self._id_type = rows.select(id_col).schema[0].dataType
        self.key_column = unique_column_name(rows, "_key")
        self._ids_are_keys = isinstance(self._id_type, IntegralType) and (
            rows.groupBy(id_col.alias("id"))
            .count()
            .where("id IS NULL OR count > 1")
            .isEmpty()
        )
        if self._ids_are_keys:
            self.rows = rows.withColumn(self.key_column, id_col.cast("long"))
        else:
            id_order = (
                id_col.asc_nulls_first() if nulls_first else id_col.asc_nulls_last()
            )
            hash_col = unique_column_name(rows, "_content")
            hashed = rows.withColumn(hash_col, xxhash64(to_json(struct("*"))))
            self.rows = with_row_index(
                hashed, [id_order, col(hash_col)], self.key_column
            ).drop(hash_col)

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given columns."""
        aliased = (column.alias(name) for name, column in columns.items())
        return self.rows.select(col(self.key_column).alias("key"), *aliased)

    def texts(self, text_column: str) -> DataFrame:
        """Select ``key`` and ``text``, which is ``text_column`` cast to string."""
        return self.select(text=col(text_column).cast("string"))

    def join(self, lookup: DataFrame, how: str) -> DataFrame:
        """Join the original rows to a narrow lookup table on its ``key`` column."""
        lookup = lookup.withColumnRenamed("key", self.key_column)
        joined = join_lookup(self.rows, lookup, [self.key_column], how, hot=NO_HOT_KEYS)
        return joined.drop(self.key_column)

    def with_ids(self, result: DataFrame, renames: Mapping[str, str]) -> DataFrame:
        """Map the key columns listed in ``renames`` back to the original ids and rename them."""
        ids = self.select(_id=col(self._id_column))
        column_order = result.columns
        for column in renames:
            if self._ids_are_keys:
                result = result.withColumn(column, col(column).cast(self._id_type))
            else:
                result = join_lookup(result, ids.toDF(column, "_id"), [column])
                result = result.withColumn(column, col("_id")).drop("_id")
        return result.select(
            *(col(name).alias(renames.get(name, name)) for name in column_order)
        )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Split each bucket's cross join into tiles of bounded size, identified by ``TILE_KEYS``.

    ``members`` has the columns ``bucket``, ``key``, ``weight`` and ``visitor``, a flag that marks
    the side of the join. Each side of a bucket is hashed into sub-buckets with a total weight of
    about ``capacity``, and a tile pairs one sub-bucket from each side. Every pair of rows from
    opposite sides of a bucket appears in exactly one tile.
    """
    is_visitor = col("visitor")
    splits = members.groupBy("bucket").agg(
        ceil(F.sum(when(is_visitor, col("weight"))) / capacity).alias("visitor_lanes"),
        ceil(F.sum(when(~is_visitor, col("weight"))) / capacity).alias(
            "resident_lanes"
        ),
    )
    replicated = join_lookup(members, splits.dropna(), ["bucket"]).selectExpr(
        *members.columns,
        "pmod(xxhash64(bucket, key), IF(visitor, visitor_lanes, resident_lanes)) AS own",
        "explode(sequence(0, IF(visitor, resident_lanes, visitor_lanes) - 1)) AS other",
    )
    return replicated.selectExpr(
        *members.columns,
        "IF(visitor, own, other) AS tile_row",
        "IF(visitor, other, own) AS tile_column",
    )


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each non-root ``key`` of a ``src``-``dst`` edge list to the smallest key in its component.

    Each node is hooked to its smallest neighbour, and the resulting trees are flattened by pointer
    jumping. If edges remain, the trees are contracted and the step is repeated; the number of trees
    halves at least every two rounds. The operators emit star graphs, which need one or two rounds.
    """
    oriented = edges.selectExpr("greatest(src, dst) AS key", "least(src, dst) AS lower")
    oriented = materialize(oriented.where("key != lower"))
    min_neighbours = oriented.groupBy("key").agg(
        expr("min(lower) AS component"), expr("min(lower) != max(lower) AS flag")
    )
    labels, has_remaining_edges = _extract_labels_and_flag(min_neighbours)
    changed = True
    while (
        changed
    ):  # Pointer jumping: each iteration doubles the distance a pointer spans.
        parents = labels.select("key AS component", "component AS onward")
        updated = join_lookup(labels.rows, parents, ["component"], "left").selectExpr(
            "key",
            "coalesce(onward, component) AS component",
            "onward IS NOT NULL AS flag",
        )
        labels, changed = _extract_labels_and_flag(updated)
    if not has_remaining_edges:
        return labels
    contracted = relabel(relabel(oriented, "key", labels), "lower", labels)
    root_labels = connected_components(contracted.toDF("src", "dst").distinct())
    return LookupTable.of(
        relabel(labels.rows, "component", root_labels).union(root_labels.rows)
    )


def relabel(rows: DataFrame, column: str, labels: LookupTable) -> DataFrame:
    """Replace each key in ``column`` with its component, leaving keys not in ``labels`` unchanged."""
    renamed = labels.select(f"key AS {column}", "component AS _label")
    joined = join_lookup(rows, renamed, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _extract_labels_and_flag(rows: DataFrame) -> tuple[LookupTable, bool]:
    """Return the materialized ``key`` and ``component``, and whether any row has ``flag`` set."""
    observation = Observation()
    labels = LookupTable.of(
        rows.observe(observation, bool_or("flag").alias("any")).drop("flag")
    )
    return labels, bool(observation.get["any"])
