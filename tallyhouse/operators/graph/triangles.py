"""Directed triangle enumeration using degree ordering.

Based on Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer" (2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.graph.links import (
    find_hubs,
    explode_endpoints,
    join_node_attributes,
)
from tallyhouse.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_and_count

_CANONICAL_ROTATION_SQL = """CASE least(low, src, dst)
    WHEN low THEN struct(low AS a, src AS b, dst AS c)
    WHEN src THEN struct(src AS a, dst AS b, low AS c)
    ELSE struct(dst AS a, low AS b, src AS c)
END"""


def directed_triangles(edges: DataFrame, within: str) -> DataFrame:
    """Return every cycle ``a -> b -> c -> a`` among edges with the same value in column ``within``.

    Edges must be distinct, contain no self-loops and have a ``weight``, which is summed per cycle.
    ``a`` is the cycle's smallest node.

    Wedges (two-edge paths) are built only at a cycle's lowest-degree node. This avoids pairing all
    of a hub's neighbours: with m edges, no node has more than about sqrt(2m) neighbours to pair.
    Degrees are counted over all edges, which keeps the degree table to one row per node.
    """
    with ScratchScope(edges.sparkSession) as scratch:
        edges, edge_count = materialize_and_count(edges)
        degrees = materialize(explode_endpoints(edges).groupBy("node").count())
        hubs = find_hubs(edges, edge_count)
        ranked = join_node_attributes(edges, degrees, hubs)
        degree_order_sql = "(src_count, src) < (dst_count, dst) AS rises"
        ranked = materialize(
            ranked.selectExpr(within, "src", "dst", "weight", degree_order_sql)
        )
        out_edges = (
            ranked.where("rises").drop("rises").toDF(within, "low", "src", "first")
        )
        in_edges = (
            ranked.where("NOT rises").drop("rises").toDF(within, "dst", "low", "last")
        )
        wedges = out_edges.join(in_edges, [within, "low"])
        join_keys, hot_keys = [within, "src", "dst"], NO_HOT_KEYS
        # A closing edge can only be a hot join key if it connects two hubs.
        if len(hubs.lanes) > 1:
            hot_keys = HotKeys.find(
                wedges.where(hubs.holds(["src"]) & hubs.holds(["dst"])), join_keys
            )
        return scratch.keep(
            salted_join(wedges, edges, join_keys, "inner", hot=hot_keys)
            .selectExpr(
                within,
                f"{_CANONICAL_ROTATION_SQL} AS cycle",
                "first + weight + last AS weight",
            )
            .select(within, "cycle.*", "weight")
        )
