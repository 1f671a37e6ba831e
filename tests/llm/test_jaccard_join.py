"""Tests for the Jaccard join and its T-occurrence search against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.divide_skip import ShardIndex, merge_skip
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_words,
    reference_shingles,
    reference_component_labels,
)


def _expected(texts, config):
    shingle_sets = [reference_shingles(text, config.width) for text in texts]

    def are_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and overlap >= config.ratio * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    labels = reference_component_labels(len(shingle_sets), are_similar)
    return Counter(
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels, strict=True)
    )


def _generate_near_duplicates(rng):
    """Generate near-duplicates around the threshold, chains, a large cluster and boilerplate."""
    texts = []
    for length in rng.choices([6, 20, 45, 90, 200], k=40):
        base = generate_words(rng, length)
        for _ in range(rng.randrange(1, 7)):
            variant = apply_random_edits(rng, base, rng.randrange(2 + length // 40))
            texts.append(variant[rng.randrange(1 + length // 10) :])
    chain_words = generate_words(rng, 300)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 5)]
    boilerplate = generate_words(rng, 150)
    texts += [
        apply_random_edits(rng, boilerplate, rng.randrange(6)) for _ in range(200)
    ]
    texts += [
        boilerplate[:120] + generate_words(rng, rng.randrange(40)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 30)), max_size=9), st.integers(1, 5))
def test_merge_skip_matches_naive_counting(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= min_count)
    assert list(merge_skip([sorted(values) for values in sets], min_count)) == expected


@pytest.mark.parametrize("density", [0.2, 0.6, 0.93])
@pytest.mark.parametrize(
    "threshold", [Fraction(numerator, 20) for numerator in (4, 10, 17, 20)]
)
def test_index_search_matches_brute_force(density, threshold):
    membership = np.random.default_rng(0).random((90, 40)) < density
    rows = RaggedArray.of_lengths(
        np.nonzero(membership[:60])[1], membership[:60].sum(axis=1)
    )
    index = ShardIndex(rows, threshold)
    for query in membership[50:]:
        matches = np.concatenate(
            list(index.search(np.flatnonzero(query), np.ones(60, bool)))
        )
        overlap = (membership[:60] & query).sum(axis=1)
        union_size = (membership[:60] | query).sum(axis=1)
        is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
        assert sorted(matches) == np.flatnonzero(is_similar).tolist()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5, 300)], ids=str
)
def test_clusters_match_brute_force(spark, similarity):
    texts = [
        *_generate_near_duplicates(Random(1)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    result = cluster_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert collect_multiset(result) == _expected(texts, similarity)


def test_clusters_match_brute_force_with_small_shards_and_shuffle_joins(
    spark, as_if_large
):
    texts = _generate_near_duplicates(Random(2))
    config = SimilarityConfig(shard_shingles=400)
    result = cluster_near_duplicates(documents(spark, enumerate(texts)), config)
    assert collect_multiset(result) == _expected(texts, config)


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(Random(3), 23)
    words_b = generate_words(Random(4), 23)
    texts = map(" ".join, [words_a, words_a[:20], words_b, words_b[:19]])
    result = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(4, 0.85)
    )
    assert sorted(result.collect()) == [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (7, "c"),
        (None, "d"),
        (8, None),
        (8, None),
    ]
    expected = [(7, "A b"), (7, "c"), (None, "d"), (8, None), (8, None)]
    assert collect_multiset(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_multiset(documents(spark, expected))


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = [
        *_generate_near_duplicates(Random(5)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected_pairs, n_links = Counter(), Counter()
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        if overlap and 5 * overlap >= 4 * union_size:
            n_links.update((i, j))
            if (canonical_ids[i], canonical_ids[j]) == (i, j):
                expected_pairs[i, j, overlap / union_size] = 1

    result = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(shard_shingles=40_000)
    )
    assert (
        collect_multiset(result.pairs) == expected_pairs and len(expected_pairs) > 1000
    )
    assert sorted(result.members.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), canonical_id, n_links[doc_id])
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


def test_link_counts_include_rows_with_duplicate_or_null_ids(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d e"), (8, None), (8, None)]
    result = find_similar_pairs(documents(spark, rows), SimilarityConfig(width=1))
    assert result.pairs.collect() == [(7, None, 0.8)]
    assert collect_multiset(result.members) == {
        (7, 4, 7, 2): 2,
        (None, 5, None, 2): 1,
        (8, 0, 8, 0): 2,
    }


def test_empty_input_returns_no_clusters_or_pairs(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    result = find_similar_pairs(documents(spark, []))
    assert result.members.isEmpty() and result.pairs.isEmpty()
