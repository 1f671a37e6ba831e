"""Tests for word splitting, shingling and shared helpers against pure-Python references."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tallyhouse.llm.arrays import label_components
from tallyhouse.llm.frames import (
    TILE_KEYS,
    connected_components,
    assign_tiles,
    with_row_index,
)
from tallyhouse.llm.words import WordOffsets, count_words, build_shingle_sets
from tallyhouse.llm.workers import slices
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import (
    reference_shingles,
    reference_component_labels,
    reference_words,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "\x00",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert count_words(sliced).tolist() == [
        len(reference_words(text)) for text in texts
    ]
    hashed = [
        set(row) for row in build_shingle_sets(WordOffsets.of(sliced).hashes(), width)
    ]
    expected = [reference_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed[i] & hashed[j]) == len(expected[i] & expected[j])


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_components_are_labelled_by_minimum_node_id(edges):
    src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
    expected = reference_component_labels(
        20, lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert label_components(20, src, dst).tolist() == expected


def test_slices_cover_each_text_exactly_once():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dddd"])
    batches = [texts[batch_slice].tolist() for batch_slice in slices(texts, 4)]
    assert len(batches) > 2 and sum(batches, []) == texts.tolist()


def test_row_index_distributes_identical_rows_across_tasks(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = with_row_index(
        spark.range(4000).selectExpr("1 AS same"), [col("same")], "place"
    )
    assert sorted(row.place for row in result.collect()) == list(range(4000))
    assert len(result.inputFiles()) > 2


def test_tiling_pairs_each_probe_and_build_row_once_with_bounded_tile_size(spark):
    members_df = spark.range(200).selectExpr("7 AS bucket", "id AS key", "1 AS weight")
    tiles_df = assign_tiles(
        members_df.withColumn("visitor", expr("key < 80")), capacity=20
    )
    probe_df = tiles_df.where("visitor").select(*TILE_KEYS, col("key").alias("guest"))
    pairs_df = probe_df.join(tiles_df.where("NOT visitor"), list(TILE_KEYS)).select(
        "guest", "key"
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 80 * 120
    assert (
        max(row["count"] for row in tiles_df.groupBy(*TILE_KEYS).count().collect()) < 70
    )


def test_connected_components_labels_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 201)),
        (300, 300),
    ]
    labels_df = connected_components(
        create_dataframe(spark, edges, "src long, dst long")
    ).rows
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 201), 100)
    assert dict(labels_df.collect()) == expected
