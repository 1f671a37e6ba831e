"""Tests for source mixing: hand-computed targets and pivotal sampling invariants."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.mixing import MixConfig, mix_sources, pivotal_sample, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_words,
)


def _collect_targets(plan_df):
    return {row.source: row.target for row in plan_df.collect()}


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    sizes = [50, 9, 9, 4, 2, 1]
    probabilities = [0.3, 0.9, 0.5, 0.5, 0.1, 0.7]
    all_draws = np.random.default_rng(0).random((20_000, len(sizes)))
    rounded = np.array(
        [pivotal_sample(sizes, probabilities, draws) for draws in all_draws]
    )
    assert (((rounded > 0) & (rounded < 1)).sum(axis=1) <= 1).all()
    assert rounded @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights are 1, 2, 3, 1, 2 in code point order. Capping "a" pushes "é" over its cap too.
    sizes = {"Z": 850, "a": 10, "é": 140, "\U0001f600": 0, None: 1000}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(documents(spark, rows), MixConfig((1, 2, 3), budget_share=0.5))
    expected = {"Z": 550 / 3, "a": 30, "é": 420, "\U0001f600": 0, None: 1100 / 3}
    assert _collect_targets(plan_df) == pytest.approx(expected)


def test_multilevel_sampling_meets_targets_and_is_deterministic(spark, as_if_large):
    rng = Random(0)
    sources = ["hot"] * 6 + ["b", "c", None]
    rows = [
        (doc_id, "w " * rng.randrange(40), rng.choice(sources)) for doc_id in range(900)
    ]
    corpus_df = documents(spark, rows)
    config = MixConfig((1, 2, 3), fan_in=8)
    plan_df = plan_mix(corpus_df, config)
    sampled_sizes = Counter()
    for row in plan_df.collect():
        assert row.taken == row.size * row.copies
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(_collect_targets(plan_df), abs=39 / 2)
    assert collect_multiset(
        plan_mix(corpus_df.repartition(3), config)
    ) == collect_multiset(plan_df)


def test_named_weights_upsample_whole_rows_with_duplicate_or_null_ids(spark):
    included_rows = [
        *((1, text, None) for text in EDGE_CASE_TEXTS if reference_words(text)),
        (None, "a"),
        (None, "a"),
    ]
    excluded_rows = [(2, None), (3, " "), (4, "b", "unnamed"), (5, "c", "unwanted")]
    config = MixConfig(
        {None: 1, "unwanted": 0, "absent": 5}, budget_share=9, max_copies=2
    )
    mixed_df = mix_sources(documents(spark, included_rows + excluded_rows), config)
    assert collect_multiset(mixed_df) == collect_multiset(
        documents(spark, included_rows * 2)
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), MixConfig((1,))).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_config_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig(weights)
