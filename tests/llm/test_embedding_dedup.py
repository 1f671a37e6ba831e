"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tallyhouse.llm.workers import map_groups
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import (
    collect_multiset,
    reference_component_labels,
    with_conflicting_columns,
)


def _make_embeddings_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_dataframe(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def _generate_clusters(n_vectors, centres):
    """Return vectors with intra-cluster cosine similarity near 0.9, and their adjacency matrix."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(centres, 32))[rng.integers(centres, size=n_vectors)]
    vectors = (vectors + rng.normal(0, 0.36, vectors.shape)).astype(np.float32)
    vectors[: n_vectors // 10] = vectors[-1]
    return vectors.tolist(), _build_adjacency_matrix(vectors)


def _build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def _expected_dedup_rows(adjacency):
    labels = reference_component_labels(len(adjacency), lambda *pair: adjacency[pair])
    return [
        (vec_id, adjacency[vec_id].sum(), label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]


def test_finds_links_with_high_recall_and_no_false_positives(spark):
    vectors, adjacency = _generate_clusters(3000, centres=300)
    rows = sorted(
        find_near_duplicate_vectors(
            _make_embeddings_df(spark, enumerate(vectors), "float")
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = adjacency.sum(axis=1)
    assert (actual <= expected).all()
    assert actual[expected < 100].sum() >= 0.99 * expected[expected < 100].sum() > 1000


def test_oversized_buckets_are_tiled_without_double_counting_pairs(spark, as_if_large):
    vectors, adjacency = _generate_clusters(400, centres=3)
    config = LshConfig(recall=1 - 1e-7, bucket_vectors=8)
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(spark, enumerate(vectors), "float"), config
    )
    assert sorted(result_df.collect()) == _expected_dedup_rows(adjacency)


def test_dense_clusters_keep_links_to_outliers_and_other_clusters(spark):
    rng = np.random.default_rng(2)
    centres = np.pad([[1, 0], [0.89, np.sqrt(1 - 0.89**2)]], [(0, 0), (0, 30)])
    noise_scales = rng.choice([0.01, 0.035, 0.07], (500, 1), p=[0.8, 0.1, 0.1])
    vectors_32d = centres[rng.integers(2, size=500)] + noise_scales * rng.normal(
        size=(500, 32)
    )
    vectors_32d[:40] = vectors_32d[40:80]
    vectors_5d = 1 + rng.normal(0, 0.02, (100, 5))
    adjacency = np.zeros((600, 600), bool)
    adjacency[:500, :500], adjacency[500:, 500:] = _build_adjacency_matrix(
        vectors_32d
    ), _build_adjacency_matrix(vectors_5d)

    embeddings_df = _make_embeddings_df(
        spark, enumerate(vectors_32d.tolist() + vectors_5d.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, LshConfig(recall=1 - 1e-7, bucket_vectors=16)
    )
    assert sorted(result_df.collect()) == _expected_dedup_rows(adjacency)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    vectors = 1 + np.random.default_rng(3).normal(0, 0.05, (5000, 32))
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert collect_multiset(result_df, "n_links", "component_id") == {(4999, 0): 5000}
    assert tile_row_counts == [0, 0]


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (21, [1, 1, 0]),
    ]
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(spark, [*enumerate(invalid_vectors), *rows])
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 21)
    ]
    expected_duplicates = [(20, 2, 20, True), (20, 2, 20, False), (None, 2, 20, False)]
    assert collect_multiset(result_df) == Counter(
        expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(_make_embeddings_df(spark, [])).isEmpty()


def test_hash_code_length_grows_with_input_size():
    assert (
        LshConfig().shape(0)[1]
        < LshConfig().shape(10**6)[1]
        < LshConfig().shape(10**10)[1]
    )


@pytest.mark.parametrize(
    ("threshold", "n_vectors"), [(0.9, 10**3), (0.9, 10**8), (0.6, 10**5)]
)
def test_candidate_recall_at_threshold_matches_configured_recall(threshold, n_vectors):
    config = LshConfig(threshold, recall=0.95)
    bases, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(10_000, 200, 2)))
    rotated = bases @ [threshold, np.sqrt(1 - threshold**2)]
    differing_bits = config.sketches(bases[:, :, 0]) ^ config.sketches(rotated)
    within_max_distance = (
        np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
        <= config.max_distance
    )
    shares_bucket = np.any(
        [~(differing_bits & mask).any(axis=1) for mask in config.masks(n_vectors)],
        axis=0,
    )
    assert 0.94 < (within_max_distance & shares_bucket).mean() < 0.975


def test_threshold_of_one_links_only_parallel_vectors(spark):
    rows = [(1, [3.0, 4.0]), (2, [6.0, 8.0]), (3, [3.0, 4.01])]
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(spark, rows), LshConfig(threshold=1)
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
