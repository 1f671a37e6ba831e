"""Skew-safe helpers for joining node attributes to edges, spreading a hub's edges across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.skew import HotKeys, salted_join


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per edge endpoint, with ``extra_cols`` and the endpoint as ``node``."""
    return edges.selectExpr(*extra_cols, "stack(2, src, dst) AS node")


def find_hubs(edges: DataFrame, edge_count: int) -> HotKeys:
    """Return the high-degree nodes as hot keys."""
    return HotKeys.find(explode_endpoints(edges), ["node"], edge_count)


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add each attribute column of ``nodes`` as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        aliases = [
            endpoint if column == "node" else f"{endpoint}_{column}"
            for column in nodes.columns
        ]
        edges = salted_join(edges, nodes.toDF(*aliases), [endpoint], "inner", hot=hubs)
    return edges
