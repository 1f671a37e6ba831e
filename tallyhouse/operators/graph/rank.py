"""Weighted PageRank.

*Sinks* (dangling nodes, with no outgoing edges) distribute their score to all nodes. Summing it
would need a separate job in every iteration. Instead a virtual node, the *pool*, holds that sum:
each edge into a sink is duplicated as an edge into the pool, and the pool has an edge to every
node. An iteration is then one join and one aggregation against cached, pre-partitioned edges.

The pool's key is null. The edges of a high-degree node, such as the pool, are spread across salt
buckets (counted in the ``lanes`` column), and the node's score is replicated to each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tallyhouse.operators.graph.links import find_hubs, join_node_attributes
from tallyhouse.operators.skew import (
    SALT_COLUMN,
    get_group_limit,
    replicate_per_salt,
    get_shuffle_partitions,
)
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_and_count

_ITERATIONS_PER_CHECKPOINT = 4
_SOURCE_KEYS = ["src", "from_pool", SALT_COLUMN]


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return the PageRank ``score`` of every ``node``, given distinct edges with a ``weight``."""
    spark = edges.sparkSession
    group_limit = get_group_limit(spark)
    num_partitions = get_shuffle_partitions(spark)
    with ScratchScope(spark) as scratch:
        edges, edge_count = materialize_and_count(edges)
        if edge_count == 0:
            return create_dataframe(spark, [], "node bigint, score double")
        nodes, sink_count = materialize_and_count(
            _build_nodes(edges, group_limit, num_partitions), isnull("sends")
        )
        node_count = nodes.count()
        num_pool_salts = min(node_count // group_limit + 1, num_partitions)
        pool_rows = [(None, num_pool_salts, sink_count / node_count)]
        scores = nodes.selectExpr(
            "node", "lanes", f"1 / {node_count} AS score"
        ).unionByName(
            create_dataframe(spark, pool_rows, "node bigint, lanes int, score double")
        )
        enriched_edges = join_node_attributes(
            edges, nodes, find_hubs(edges, edge_count)
        )
        shares = materialize(
            _compute_edge_shares(enriched_edges, scores, num_pool_salts)
        )
        shares = shares.repartition(
            min(edge_count // group_limit + 1, num_partitions), *_SOURCE_KEYS
        ).persist()
        try:
            for iteration in range(iterations):
                if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    scores = materialize(scores)
                scores = _propagate_scores(scores, shares, damping)
            return scratch.keep(scores.dropna(subset="node").select("node", "score"))
        finally:
            shares.unpersist()


def _build_nodes(edges: DataFrame, edges_per_salt: int, max_salts: int) -> DataFrame:
    """Return each node's outgoing weight (``sends``, null for a sink) and salt count (``lanes``)."""
    out_weights = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    num_salts_sql = (
        f"int(least(count(weight) div {edges_per_salt} + 1, {max_salts})) AS lanes"
    )
    return out_weights.groupBy("node").agg(
        F.sum("weight").alias("sends"), expr(num_salts_sql)
    )


def _compute_edge_shares(
    edges: DataFrame, initial_scores: DataFrame, num_pool_salts: int
) -> DataFrame:
    """Compute the ``share`` of its source's score that each edge passes to its target ``node``."""
    node_edges = edges.selectExpr(
        "src",
        "false AS from_pool",
        f"pmod(hash(dst), src_lanes) AS {SALT_COLUMN}",
        "weight / src_sends AS share",
        "dst_sends IS NULL AS into_sink",
        f"stack(2, dst, dst_lanes, NULL, {num_pool_salts}) AS (node, lanes)",
    )
    pool_edges = initial_scores.selectExpr(
        "0L AS src",
        "true AS from_pool",
        f"pmod(hash(node), {num_pool_salts}) AS {SALT_COLUMN}",
        "score AS share",
        "node",
        "lanes",
    )
    filtered_edges = node_edges.where("node IS NOT NULL OR into_sink").drop("into_sink")
    return filtered_edges.unionByName(pool_edges)


def _propagate_scores(
    scores: DataFrame, shares: DataFrame, damping: float
) -> DataFrame:
    # The pool also distributes the teleport probability, since it links uniformly to every node.
    contributions = replicate_per_salt(scores, col("lanes")).selectExpr(
        "coalesce(node, 0) AS src",
        "node IS NULL AS from_pool",
        SALT_COLUMN,
        f"{damping}D * score + IF(node IS NULL, 1 - {damping}D, 0) AS amount",
    )
    return (
        shares.join(contributions.hint("shuffle_hash"), _SOURCE_KEYS)
        .groupBy("node", "lanes")
        .agg(expr("sum(amount * share) AS score"))
    )
