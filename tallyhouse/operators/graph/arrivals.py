"""Earliest-arrival search in a temporal graph where each edge is traversable on a single day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_and_count

_MAX_BROADCAST_NODES = 1_000_000
_HOPS_BEFORE_PRUNING = 4
_HOPS_BEFORE_SHORTCUTS = 16


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest ``day`` on which each ``node`` is reachable from ``sources``.

    An edge can be traversed on its ``day`` if its source node was reached by then; any number of
    edges can be traversed on one day. Each iteration relaxes only the edges of the frontier (the
    nodes that just improved), and edges that cannot improve any node are pruned periodically. In
    long searches, pointer jumping adds shortcuts that double in length every iteration. Shortcuts
    represent real paths, so they affect the iteration count but not the result.
    """
    with ScratchScope(edges.sparkSession) as scratch:
        edges = materialize(
            edges.selectExpr("src", "day AS leaves", "dst", "day AS arrives")
        )
        reached, frontier_size = materialize_and_count(
            sources.groupBy("node").agg(
                F.min("day").alias("day"), lit(True).alias("improved")
            )
        )
        hops, shortcuts, shortcut_count = 0, None, 0
        while frontier_size:
            hops += 1
            if hops % _HOPS_BEFORE_PRUNING == 0:
                edges = materialize(_prune_edges(edges, reached))
            candidate_edges = _join_frontier(edges, reached, frontier_size)
            if hops % _HOPS_BEFORE_SHORTCUTS == 0:
                shortcuts, shortcut_count = materialize_and_count(_entries(edges))
            if shortcut_count:
                shortcuts, shortcut_count = materialize_and_count(
                    _double_shortcuts(shortcuts, shortcut_count)
                )
                src_arrivals = reached.selectExpr("node AS src", "day")
                candidate_edges = candidate_edges.unionByName(
                    _join_on_source(shortcuts, shortcut_count, src_arrivals)
                )
            relaxed = _relaxed(reached, candidate_edges)
            reached, frontier_size = materialize_and_count(relaxed, col("improved"))
            scratch.release_all_but(edges, reached, shortcuts)
        return scratch.keep(reached.select("node", "day"))


def _join_frontier(
    edges: DataFrame, reached: DataFrame, frontier_size: int
) -> DataFrame:
    frontier = reached.where("improved").selectExpr("node AS src", "day")
    if frontier_size <= _MAX_BROADCAST_NODES:
        return edges.join(broadcast(frontier), "src")
    return salted_join(edges, frontier, ["src"], "inner")


def _join_on_source(
    edges: DataFrame, edge_count: int, src_attributes: DataFrame
) -> DataFrame:
    hubs = HotKeys.find(edges, ["src"], edge_count)
    return salted_join(edges, src_attributes, ["src"], "inner", hot=hubs)


def _prune_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep only the edges that could still improve their destination's arrival day."""
    joined = salted_join(edges, reached.selectExpr("node AS dst", "day"), ["dst"])
    return joined.where("day IS NULL OR arrives < day").drop("day")


def _entries(edges: DataFrame) -> DataFrame:
    """Return the earliest incoming edge of each node."""
    earliest_edge = F.min(struct("arrives", "src", "leaves")).alias("entry")
    return edges.groupBy("dst").agg(earliest_edge).select("dst", "entry.*")


def _double_shortcuts(shortcuts: DataFrame, shortcut_count: int) -> DataFrame:
    """Compose each shortcut with its predecessor, provided the predecessor arrives in time."""
    predecessors = shortcuts.selectExpr(
        "dst AS src", "src AS origin", "leaves AS origin_leaves", "arrives AS ready"
    )
    return (
        _join_on_source(shortcuts, shortcut_count, predecessors)
        .where("ready <= leaves AND origin != dst")
        .selectExpr("origin AS src", "origin_leaves AS leaves", "dst", "arrives")
    )


def _relaxed(reached: DataFrame, tried: DataFrame) -> DataFrame:
    candidate_arrivals = tried.where("day <= leaves").selectExpr(
        "dst AS node", "arrives AS day"
    )
    return (
        union_all(
            [reached.selectExpr("node", "day", "day AS known"), candidate_arrivals]
        )
        .groupBy("node")
        .agg(
            F.min("day").alias("day"),
            expr("min(day) IS DISTINCT FROM min(known) AS improved"),
        )
    )
