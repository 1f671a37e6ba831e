"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.graph.links import (
    find_hubs,
    explode_endpoints,
    join_node_attributes,
)
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import ScratchScope, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` connected to another, ignoring direction.

    Each node points to the node with the lowest hash among itself and its neighbours, and is merged
    into that node's own target, its *leader*. The graph of leaders is then contracted again. It
    shrinks by a constant factor per iteration regardless of topology, so even a long chain takes a
    logarithmic number of iterations. Replaying the contractions in reverse labels the input nodes.
    """
    with ScratchScope(edges.sparkSession) as scratch:
        edges, edge_count = materialize_and_count(_to_undirected_edges(edges))
        contractions = []
        while edge_count:
            hubs = find_hubs(edges, edge_count)
            leaders, node_count = materialize_and_count(
                _assign_leaders(edges, hubs, seed=len(contractions))
            )
            contractions.append((leaders, node_count))
            contracted = join_node_attributes(edges, leaders, hubs).select(
                "src_leader", "dst_leader"
            )
            edges, edge_count = materialize_and_count(
                _to_undirected_edges(contracted.toDF("src", "dst"))
            )

        labels = explode_endpoints(edges).selectExpr("node", "node AS component")
        for leaders, node_count in reversed(contractions):
            hot_keys = HotKeys.find(leaders, ["leader"], node_count)
            labelled = salted_join(
                leaders, labels.toDF("leader", "label"), ["leader"], hot=hot_keys
            )
            labels = labelled.selectExpr("node", "coalesce(label, leader) AS component")
        return scratch.keep(labels)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.where("src != dst").distinct()


def _assign_leaders(edges: DataFrame, hubs: HotKeys, seed: int) -> DataFrame:
    min_hash_endpoint = expr(
        f"IF(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst)"
    )
    candidates = explode_endpoints(
        edges.withColumn("candidate", min_hash_endpoint), "candidate"
    )
    min_hash_candidate = expr(
        f"min_by(candidate, xxhash64({seed}, candidate)) AS lowest"
    )
    pointers = candidates.groupBy("node").agg(min_hash_candidate)
    next_pointers = pointers.toDF("lowest", "leader")
    return salted_join(pointers, next_pointers, ["lowest"], "inner", hot=hubs).select(
        "node", "leader"
    )
