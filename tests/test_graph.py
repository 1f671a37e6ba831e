"""Compare graph algorithms with brute-force results on graphs with hubs and long chains."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from tallyhouse.operators import graph
from tallyhouse.sources.literal import create_dataframe
from tests.support import collect_row_multiset


def _generate_graph_with_hub(rng, num_nodes, num_edges):
    edges = {tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_edges)}
    return sorted(
        edges | {edge for n in range(1, num_nodes, 2) for edge in ((0, n), (n, 0))}
    )


def _find_reachable_nodes(edges, sources):
    arrival_days = dict(sources)
    for _ in edges:
        for src, dst, day in edges:
            if arrival_days.get(src, np.inf) <= day < arrival_days.get(dst, np.inf):
                arrival_days[dst] = day
    return arrival_days


@pytest.mark.usefixtures("small_groups")
def test_connected_components_of_chain_star_and_pair(spark):
    chain = Random(0).sample(range(100), 100)
    star = [(200, leaf) for leaf in range(201, 260)]
    edges_df = create_dataframe(
        spark, [*pairwise(chain), *star, (-1, -2), (-2, -1)], "src long, dst long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(graph.connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(100)),
        list(range(200, 260)),
    ]


@pytest.mark.usefixtures("small_groups")
def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = Random(1), 60
    edges = [
        (src, dst, rng.randint(1, 5))
        for src, dst in _generate_graph_with_hub(rng, num_nodes, 60)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    assert (weights.sum(axis=1) == 0).any()
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.3 / len(nodes) + 0.7 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = graph.page_rank(
        create_dataframe(spark, edges, "src long, dst long, weight long"), 0.7, 7
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(zip(nodes, scores, strict=True)), rel=1e-12
    )


@pytest.mark.usefixtures("small_groups")
def test_directed_triangles_match_brute_force(spark):
    rng = Random(2)
    weights = {
        (day, *edge): rng.randint(1, 3)
        for day in (1, 2)
        for edge in _generate_graph_with_hub(rng, 24, 90)
    }
    weights |= {
        (1, *edge): 1 for node in range(23) for edge in ((23, node), (node, 23))
    }
    expected = Counter()
    for day in (1, 2):
        for a, b, c in permutations(range(24), 3):
            cycle_weights = [
                weights.get((day, *edge)) for edge in ((a, b), (b, c), (c, a))
            ]
            if a < min(b, c) and all(cycle_weights):
                expected[day, a, b, c, sum(cycle_weights)] += 1
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_dataframe(spark, rows, "day int, src long, dst long, weight long")
    assert expected
    assert collect_row_multiset(graph.directed_triangles(edges_df, "day")) == expected


def test_earliest_arrivals_respects_time_order_and_converges_quickly_on_long_chain(
    spark, monkeypatch
):
    chain = [(node, node + 1, 5 + node // 100) for node in range(400)]
    early_branch = [(350, 500, 7), (500, 501, 9)]
    cycle = [(600, 601, 9), (601, 602, 9), (602, 600, 9)]
    late_shortcut = [(0, 250, 9), (250, 700, 8)]
    edges = chain + early_branch + cycle + late_shortcut
    sources = [(0, 5), (800, 1)]
    relax_calls = []
    original_relax = graph.arrivals._relaxed
    monkeypatch.setattr(
        graph.arrivals,
        "_relaxed",
        lambda *args: relax_calls.append(1) or original_relax(*args),
    )
    arrivals_df = graph.earliest_arrivals(
        create_dataframe(spark, edges, "src long, dst long, day int"),
        create_dataframe(spark, sources, "node long, day int"),
    )
    assert dict(arrivals_df.collect()) == _find_reachable_nodes(edges, sources)
    assert len(relax_calls) < 40


@pytest.mark.usefixtures("small_groups")
def test_earliest_arrivals_is_correct_when_frontier_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rng = Random(3)
    edges = [
        (*edge, rng.randrange(6)) for edge in _generate_graph_with_hub(rng, 80, 120)
    ]
    monkeypatch.setattr(graph.arrivals, "_MAX_BROADCAST_NODES", 0)
    arrivals_df = graph.earliest_arrivals(
        create_dataframe(spark, edges, "src long, dst long, day int"),
        create_dataframe(spark, [(0, 2)], "node long, day int"),
    )
    assert dict(arrivals_df.collect()) == _find_reachable_nodes(edges, [(0, 2)])
