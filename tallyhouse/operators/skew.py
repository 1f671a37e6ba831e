"""Skew-resistant joins and explodes for data in which one key has a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never on the nullable side of an outer join. These operators detect hot keys themselves and
salt each one into several buckets (``lanes`` in ``HotKeys``). Detection is approximate, but it
only affects partitioning: the result is always the same as that of the unsalted join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.tallyhouse.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000
SALT_COLUMN = "_lane"

_SAMPLED_ROWS_AT_LIMIT = 100
# Salt buckets are hash-partitioned, so keep them small enough for several to share a task.
_SALTS_PER_TASK = 8


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, each mapped to the number of salt buckets it needs."""

    lanes: Mapping[int, int]
    key_types: Sequence[str] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Estimate hot keys from a small sample, unless a known ``row_count`` rules them out.

        A key is hot if it exceeds both the group limit and half the average shuffle partition
        size. There are therefore fewer than two hot keys per partition, regardless of input size.
        """
        limit = get_group_limit(df.sparkSession)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        if row_count is not None and row_count <= limit:
            return cls({})
        sampled_limit = min(limit, _SAMPLED_ROWS_AT_LIMIT)
        keys_df = df.select(*keys)
        top_counts = dict(
            keys_df.sample(sampled_limit / limit, seed=0)
            .rollup(xxhash64(*keys))
            .count()
            .where(f"count > {sampled_limit}")
            .orderBy(desc("count"))
            .take(2 * num_partitions)
        )
        rows_per_task = top_counts.pop(None, 0) / num_partitions
        rows_per_salt = max(sampled_limit, rows_per_task / _SALTS_PER_TASK)
        hot = {
            key: count for key, count in top_counts.items() if count > rows_per_task / 2
        }
        salt_counts = {
            key: math.ceil(count / rows_per_salt) for key, count in hot.items()
        }
        return cls(salt_counts, [key_type for _, key_type in keys_df.dtypes])

    @classmethod
    def of_join(
        cls, left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> list[HotKeys]:
        """Find the left and right hot keys of a many-to-many join, based on output row counts.

        A key can be rare on both sides and still produce enough rows to fill a task. Sampling
        would miss it, so all key hashes are counted. Each hot key is salted on the side where it
        has more rows.
        """
        limit = get_group_limit(left_df.sparkSession)
        num_partitions = get_shuffle_partitions(left_df.sparkSession)
        keys_df = left_df.selectExpr(*keys, "true AS _left").union(
            right_df.selectExpr(*keys, "false")
        )
        sizes_df = keys_df.groupBy(xxhash64(*keys).alias("key")).agg(
            expr(
                "greatest(count_if(_left), 1) * greatest(count_if(NOT _left), 1D) AS work"
            ),
            expr("count_if(_left) >= count_if(NOT _left) AS on_left"),
        )
        # Keys within the limit collapse into one null group, which only contributes to the total.
        candidate_key = expr(f"IF(work > {limit}, struct(key, on_left), NULL) AS heavy")
        totals_df = sizes_df.groupBy(candidate_key).agg(F.sum("work").alias("work"))
        top_counts = totals_df.orderBy(desc("work")).take(2 * num_partitions + 1)
        rows_per_task = (
            sum(output_rows for _, output_rows in top_counts) / num_partitions
        )
        rows_per_salt = max(limit, rows_per_task / _SALTS_PER_TASK)
        salt_counts_by_side: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for candidate, output_rows in top_counts:
            if candidate and output_rows > rows_per_task / 2:
                salt_counts_by_side[candidate.on_left][candidate.key] = math.ceil(
                    output_rows / rows_per_salt
                )
        key_types = [key_type for _, key_type in keys_df.select(*keys).dtypes]
        return [
            cls(salt_counts, key_types) for salt_counts in salt_counts_by_side.values()
        ]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a non-null predicate for rows with a hot key. Requires at least one hot key."""
        hashes = ", ".join(f"{key}L" for key in self.lanes)
        return expr(f"{self._hash(keys)} IN ({hashes})")

    def lane_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        map_entries = ", ".join(f"{key}L, {count}" for key, count in self.lanes.items())
        return when(
            self.holds(keys), expr(f"map({map_entries})[{self._hash(keys)}]")
        ).otherwise(1)

    def _hash(self, keys: Sequence[str]) -> str:
        """Build the SQL expression that hashes the keys after casting them to ``key_types``.

        Hashes are type-dependent, and equal keys must have the same hash on both sides of a join.
        """
        typed_keys = zip(keys, self.key_types, strict=True)
        return f"xxhash64({', '.join(f'try_cast({key} AS {dtype})' for key, dtype in typed_keys)})"


NO_HOT_KEYS = HotKeys({})


def replicate_per_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt value."""
    return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), salt_count - 1)))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
    multiplies: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, salting the hot keys of ``fact_df``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The two sides must share no column names
    other than the join keys. Pass ``hot`` if the hot keys are known or ``fact_df`` is expensive to
    scan twice. Spark still broadcasts the lookup if it is small enough. Set ``multiplies`` if the
    join fans out: Spark sizes tasks by their input, so the salted rows are then repartitioned
    explicitly.

    The salt is derived from a row's values and its input partition ID. Unlike a random salt, it
    stays the same when a task is retried.
    """
    hot = HotKeys.find(fact_df, keys) if hot is None else hot
    join_keys = list(keys)
    if hot:
        salt_count = hot.lane_count(keys)
        hashable_cols = [
            fact_df[name] for name, dtype in fact_df.dtypes if "map<" not in dtype
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_cols), salt_count)
        fact_df = fact_df.withColumn(
            SALT_COLUMN, when(hot.holds(keys), salt).otherwise(0)
        )
        lookup_df = replicate_per_salt(lookup_df, salt_count)
        join_keys.append(SALT_COLUMN)
        if multiplies:
            fact_df = fact_df.repartition(
                get_shuffle_partitions(fact_df.sparkSession), *join_keys
            ).hint("merge")
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    equality_op = "<=>" if match_nulls else "="
    join_condition = expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    joined_df = fact_df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how)
    return joined_df.drop(*join_keys[len(keys) :], *aliases.values())


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many left join, salting hot keys on either side.

    Salting the right side replicates left rows per salt value, and an outer join would emit a
    null-padded row for every unmatched replica. In that case, matched and unmatched rows are
    computed separately with an inner join and an anti join.
    """
    right_df = right_df.dropna(subset=list(keys))
    left_hot_keys, right_hot_keys = HotKeys.of_join(left_df, right_df, keys)
    if not right_hot_keys:
        return salted_join(left_df, right_df, keys, hot=left_hot_keys, multiplies=True)
    is_hot_on_right = right_hot_keys.holds(keys)
    hot_left_df = left_df.where(is_hot_on_right)
    hot_right_df = right_df.where(is_hot_on_right)
    regular_left_df = left_df.where(~is_hot_on_right)
    regular_right_df = right_df.where(~is_hot_on_right)
    regular_df = salted_join(
        regular_left_df, regular_right_df, keys, hot=left_hot_keys, multiplies=True
    )
    matched_df = salted_join(
        hot_right_df, hot_left_df, keys, "inner", hot=right_hot_keys, multiplies=True
    )
    right_keys_df = hot_right_df.select(*keys).distinct()
    unmatched_df = salted_join(
        hot_left_df, right_keys_df, keys, "anti", hot=left_hot_keys
    )
    return regular_df.unionByName(matched_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_rare_groups(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Filter to the groups that satisfy an aggregate condition, assuming that few groups do.

    The aggregation shuffles one hash per group instead of the full key. Groups with colliding
    hashes are evaluated together, so ``having`` must be monotonic (adding rows never makes it
    false), and the result may include a few false positives.
    """
    hashed_df = df.withColumn("_group", xxhash64(*keys))
    matching_groups_df = materialize(
        hashed_df.groupBy("_group").agg(having.alias("_holds")).where("_holds")
    )
    return salted_join(hashed_df, matching_groups_df, ["_group"], "semi").drop("_group")


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Emit a row for each integer from ``start_col`` to ``end_col`` inclusive, as ``output_col``.

    Ranges are split into blocks that are repartitioned before being exploded, so even a very long
    range avoids building a large array and is distributed across tasks.
    """
    block_size = get_group_limit(df.sparkSession)
    blocks_df = df.where(f"{start_col} <= {end_col}").withColumn(
        "_block",
        expr(
            f"explode(sequence(bigint({start_col}), bigint({end_col}), {block_size}L))"
        ),
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks_df.columns
    )
    range_values = expr(
        f"explode(sequence(_block, least(_block + {block_size - 1}, {end_col})))"
    )
    return repartitioned_df.withColumn(output_col, range_values).drop("_block")
