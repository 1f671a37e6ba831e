"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.skew import explode_range, filter_rare_groups
from tallyhouse.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int = 0, margin: float = 8.0
) -> DataFrame:
    """Sample one row in ``one_in``, rounded up, per non-null stratum, and add ``stratum_size``.

    Each row gets a pseudo-random draw from a hash of its values and its index among duplicates,
    and the rows with the lowest draws are selected. The sample therefore depends only on the data
    and ``seed``, not on partitioning, and duplicate rows are sampled independently.

    Only rows whose draw is at most ``margin`` standard deviations above the expected threshold are
    ranked (Meng, "Scalable simple random sampling and stratified sampling", 2013). If that leaves
    a stratum with too few candidates, all rows are ranked instead, with the same result.
    """
    sizes_df = materialize(
        df.dropna(subset=stratum_col)
        .groupBy(stratum_col)
        .agg(count("*").alias("stratum_size"))
        .withColumn("_quota", expr(f"(stratum_size + {one_in - 1}) div {one_in}"))
    )
    draws_df = _with_random_draws(df, seed).join(sizes_df, stratum_col)
    threshold = f"(_quota + {margin}D * (sqrt(_quota) + {margin}D)) / stratum_size"
    candidates_df = materialize(
        draws_df.where(f"_draw / power(2, 64) + 0.5 <= {threshold}").distinct()
    )
    candidate_counts_df = sizes_df.join(
        candidates_df.groupBy(stratum_col).count(), stratum_col, "left"
    )
    if not candidate_counts_df.where("coalesce(count, 0) < _quota").isEmpty():
        candidates_df = materialize(draws_df.distinct())
    rank_input_df = candidates_df.selectExpr("*", "1L AS _one")
    ranked_df = with_running_totals(
        rank_input_df, [stratum_col], ["_draw"], {"_place": "_one"}
    )
    return ranked_df.where("_place <= _quota").select(*df.columns, "stratum_size")


def _with_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add a hash-based ``_draw`` column, with a separate draw for each copy of a duplicate row.

    Every input row is emitted as copy 1, and duplicates, detected by hash, add copies 2 to n.
    First copies are not deduplicated here, so that they can be filtered before any shuffle.
    """
    possible_duplicates_df = filter_rare_groups(df, df.columns, having=count("*") > 1)
    counts_df = possible_duplicates_df.groupBy(*df.columns).agg(
        expr("count(*) AS _copies")
    )
    extra_copies_df = explode_range(
        counts_df.selectExpr("*", "2L AS _copy"), "_copy", "_copies", "_copy"
    )
    # xxhash64 skips nulls, so the flags distinguish rows that differ only in which column is null.
    null_flags = [isnull(column) for column in df.columns]
    draw = xxhash64(lit(seed), *df.columns, *null_flags, "_copy").alias("_draw")
    copies_df = df.selectExpr("*", "1L AS _copy").unionByName(
        extra_copies_df.drop("_copies")
    )
    return copies_df.select(*df.columns, draw)
