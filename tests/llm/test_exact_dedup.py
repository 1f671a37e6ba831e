"""Tests for exact deduplication, fuse filters and snapshots."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import (
    Snapshot,
    drop_duplicates,
    find_duplicates,
    match_batch,
)
from tallyhouse.llm.fuse_filter import FuseFilter
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    lowercase_ascii,
)
from tests.support import connect_duckdb, describe_mismatch


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 300_000)
    serialized = FuseFilter.of(np.tile(keys[:size], 2)).to_bytes()
    assert FuseFilter.from_bytes(serialized).may_hold(keys[:size]).all()
    assert FuseFilter.from_bytes(serialized).may_hold(keys[size:]).sum() < 20
    assert len(serialized) < 2.4 * size + 600


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = queries.exact_dedup(spark, data_dir)
    assert (
        describe_mismatch(
            result_df, connect_duckdb(data_dir), queries.EXACT_DUPLICATES_SQL
        )
        is None
    )


def test_groups_duplicates_with_edge_case_rows_and_hot_key(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, "ONE", "É", "é", "one ", *["Hot"] * 90, *EDGE_CASE_TEXTS]
    rows = [
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (3, "other"),
        (None, "ONE"),
    ]
    expected = Counter()
    for normalized_text in {lowercase_ascii(text) for _, text in rows}:
        ids = [
            doc_id for doc_id, text in rows if lowercase_ascii(text) == normalized_text
        ]
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), not rank, digest)
            for rank, doc_id in enumerate(ids)
        )
    assert collect_multiset(find_duplicates(documents(spark, rows))) == expected


def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "A"),
        (None, "b"),
        (2, None),
        (3, "", "y"),
    ]
    expected_df = documents(spark, [(1, "a", "x"), (None, "b"), (3, "", "y")])
    assert collect_multiset(
        drop_duplicates(documents(spark, rows))
    ) == collect_multiset(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates(documents(spark, [])).isEmpty()


def test_byte_comparison_resolves_hash_collisions_across_snapshots(spark, tmp_path):
    batches = (
        enumerate("aAb", start=1),
        enumerate("bc", start=4),
        enumerate("Cad", start=6),
    )
    paths, text_id_by_key = [], {}
    for rows in batches:
        batch_df = create_dataframe(spark, rows, "key long, text string")
        snapshots = [Snapshot.open(spark, path) for path in paths]
        matches_df = match_batch(batch_df, snapshots, digest=lambda _: b"same")
        text_id_by_key |= dict(matches_df.select("key", "text_id").collect())
        paths.append(str(tmp_path / f"snapshot-{len(paths)}"))
        latest_snapshot = Snapshot.write(
            paths[-1], batch_df, matches_df, bucket_texts=1
        )
    assert text_id_by_key == {1: 2, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 2, 8: 8}
    assert latest_snapshot.texts.select("body").collect() == [(b"d",)]


def test_snapshot_prefilters_larger_batch_in_salted_groups(spark, tmp_path):
    batch_df = spark.range(40).selectExpr("id AS key", "string(id) AS text")
    snapshot = Snapshot.write(
        str(tmp_path / "snapshot"), batch_df, match_batch(batch_df), bucket_texts=8
    )
    stored_probes_df = snapshot.texts.select("probe")
    candidates_df = snapshot.screen(
        stored_probes_df.union(spark.range(500)), count=540, group_probes=10
    )
    assert collect_multiset(candidates_df) == collect_multiset(stored_probes_df)
