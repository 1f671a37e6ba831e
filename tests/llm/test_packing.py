"""Tests for document splitting and packing against the tokenizer library and optimal packings."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    best_fit,
    tokenize_and_split,
    assemble_sequences,
    lower_bound,
    pack,
)
from tallyhouse.llm.queries import TRAINING_TOKENIZER, pack_documents_with_checksums
from tallyhouse.llm.tokenization import get_tokenizer_path
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_token_ids,
)


@cache
def _optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    options = [(*loads, lengths[0])] + [
        (*loads[:bin_index], load + lengths[0], *loads[bin_index + 1 :])
        for bin_index, load in enumerate(loads)
        if load + lengths[0] <= capacity
    ]
    return min(
        _optimal_bin_count(lengths[1:], capacity, tuple(sorted(option)))
        for option in options
    )


def _compute_lower_bound(lengths, capacity):
    return lower_bound(
        *np.unique(np.array(lengths, np.int64), return_counts=True), capacity
    )


def _validate_and_count_sequences(pieces_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return their count."""
    end_offsets = defaultdict(int)
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.integers(1, 25))
def test_optimum_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = sorted(
        data.draw(st.lists(st.integers(1, capacity), max_size=9)), reverse=True
    )
    optimum = _optimal_bin_count(tuple(lengths), capacity)
    assert sum(lengths) / capacity <= _compute_lower_bound(lengths, capacity) <= optimum
    assert optimum <= len(set(best_fit(lengths, capacity))) <= optimum * 11 / 9 + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert _compute_lower_bound([34] * 20, 100) == 10
    assert _compute_lower_bound([70] * 4 + [31] * 6, 100) == 6


def test_best_fit_selects_fullest_feasible_bin():
    assert best_fit([12, 9, 9, 2], 20) == [0, 1, 1, 1]


def test_split_preserves_token_ids_and_only_first_piece_is_partial(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a" * 63),
        (3, "one"),
        (20, " a" * 64),
        (21, " a" * 127),
    ]
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    packing = pack(
        tokenize_and_split(
            documents(spark, rows), tokenizer_path, capacity=64, end_id=0
        ),
        64,
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TRAINING_TOKENIZER, [text for _, text in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, stop in enumerate(
            range(len(ids) % 64 or 64, len(ids) + 1, 64)
        ):
            start = max(stop - 64, 0)
            expected[
                doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()
            ] += 1
    assert (
        collect_multiset(packing.pieces, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert (
        _validate_and_count_sequences(packing.pieces, 64)
        == packing.n_sequences
        == packing.lower_bound
    )
    assert packing.pieces.where("NOT certified").isEmpty()


def test_exchanges_reduce_sequence_count_and_preserve_pieces(spark):
    rng = Random(0)
    rows = [(rng.randrange(18, 55), "kept", "replaced") for _ in range(3000)]
    pieces_df = create_dataframe(
        spark, rows, "length int, _piece string, offset string"
    )
    baseline, exchanged = (
        pack(pieces_df, 100, partition_pieces=60, exchanges=n) for n in (0, 3)
    )
    assert exchanged.lower_bound <= exchanged.n_sequences < baseline.n_sequences
    assert _validate_and_count_sequences(exchanged.pieces, 100) == exchanged.n_sequences
    assert collect_multiset(exchanged.pieces, "length", "_piece") == collect_multiset(
        pieces_df, "length", "_piece"
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(create_dataframe(spark, [(length,)], "length long"), 10)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents_with_checksums(documents(spark, [])).isEmpty()


def test_documents_round_trip_through_packed_sequences(spark):
    corpus_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    pieces_df = tokenize_and_split(
        corpus_df, get_tokenizer_path(TRAINING_TOKENIZER), capacity=256, end_id=0
    )
    packing = pack(pieces_df, 256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packing.pieces).collect()
    }
    assert len(sequences) == packing.n_sequences
    assert all(len(row.ids) == 4 * row.length <= 4 * 256 for row in sequences.values())

    restored_ids = [[] for _ in EDGE_CASE_TEXTS]
    for piece in packing.pieces.orderBy("doc_id", "piece").collect():
        row = sequences[piece.sequence_id]
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.piece_offsets[1:])
        restored_ids[piece.doc_id] += parts[
            row.piece_offsets.index(piece.offset)
        ].tolist()
    assert restored_ids == [
        [*ids, 0] for ids in reference_token_ids(TRAINING_TOKENIZER, EDGE_CASE_TEXTS)
    ]
    assert assemble_sequences(packing.pieces.limit(0)).isEmpty()
