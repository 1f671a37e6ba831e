"""Tests for paragraph and passage deduplication against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.passage_dedup import (
    PassageDedupConfig,
    compute_band_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_words,
    reference_shingles,
    reference_component_labels,
    reference_words,
)


def _expected_remaining_words(texts, min_words):
    removed_by_doc = [set() for _ in texts]
    first_doc_by_ngram, paragraphs = {}, []
    for doc_id, text in enumerate(texts):
        words = reference_words(text)
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                != doc_id
            ):
                removed_by_doc[doc_id].update(range(start, start + min_words))
        start = 0
        for line in (text or "").split("\n"):
            stop = start + len(reference_words(line))
            if stop - start >= min_words:
                paragraphs.append(
                    (doc_id, range(start, stop), reference_shingles(line, 5))
                )
            start = stop

    def are_similar(i, j):
        left, right = paragraphs[i][2], paragraphs[j][2]
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    labels = reference_component_labels(len(paragraphs), are_similar)
    for (doc_id, positions, _), label in zip(paragraphs, labels, strict=True):
        if paragraphs[label][0] != doc_id:
            removed_by_doc[doc_id].update(positions)
    return [
        [
            word
            for position, word in enumerate(reference_words(text))
            if position not in removed_positions
        ]
        for text, removed_positions in zip(texts, removed_by_doc, strict=True)
    ]


def _generate_corpus(rng):
    shared_passages = [
        generate_words(rng, length) for length in (30, 49, 50, 60, 90, 150)
    ]
    texts = []
    for _ in range(120):
        lines = [generate_words(rng, rng.randrange(70)) for _ in range(3)]
        passage = rng.choice(
            [*shared_passages, shared_passages[-1], shared_passages[-1]]
        )
        lines[rng.randrange(3)] = rng.choice(
            [
                apply_random_edits(rng, passage, rng.randrange(5)),
                generate_words(rng, 40)
                + passage
                + generate_words(rng, rng.randrange(60)),
                [*passage[:20], "\n", *map(str.upper, passage[20:])],
            ]
        )
        texts.append("\n".join(map(" ".join, lines)))
    return texts


def test_lsh_banding_meets_target_recall_at_threshold():
    bands, rows_per_band = PassageDedupConfig().banding()
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, (3000, 100))
    left_hashes, right_hashes = (
        compute_band_hashes(
            RaggedArray.of_lengths(subset.ravel(), np.full(3000, 90)),
            bands,
            rows_per_band,
        )
        for subset in (elements[:, :90], elements[:, 10:])
    )
    assert (left_hashes == right_hashes).any(axis=1).mean() > 0.985
    assert not (left_hashes[1:] == right_hashes[:-1]).any()
    with pytest.raises(ValueError, match="cannot reach"):
        PassageDedupConfig(recall=0.9999, max_hashes=3)


def test_removed_words_match_brute_force(spark, as_if_large):
    texts = [*_generate_corpus(Random(1)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    config = PassageDedupConfig(recall=0.99999)
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)), config).collect()
    )
    assert [reference_words(row.text) for row in rows] == _expected_remaining_words(
        texts, config.min_words
    )
    for row, text in zip(rows, texts, strict=True):
        removed_passages = [
            text.encode()[start:stop].decode() for start, stop in row.removed_spans
        ]
        assert row.removed_words == len(reference_words(" ".join(removed_passages)))
        assert row.removed_words == len(reference_words(text)) - len(
            reference_words(row.text)
        )
        assert row.removed_words or row.text == text


def test_matches_similar_paragraphs_when_first_bucket_member_is_dissimilar(spark):
    rng = Random(2)
    base = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base, 9) for _ in range(60)] + [
        base,
        apply_random_edits(rng, base, 1),
    ]
    config = PassageDedupConfig(min_words=200, recall=0.99999)
    result = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), config
    )
    assert result.where("removed_words > 0").select("doc_id", "text").collect() == [
        (61, "")
    ]


def test_removal_cleans_up_whitespace_and_handles_duplicate_or_null_ids(spark):
    passage, unique_a, unique_b = (
        " ".join(generate_words(Random(seed), 50)) for seed in range(3)
    )
    rows = [
        (1, f"{passage}\n{passage}"),
        (1, f"{passage}\n{passage}"),
        (2, f"é {passage}  {unique_a}"),
        (None, f"c\n{passage}\n\n{unique_b} {passage}\n"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    expected = [
        (1, rows[0][1], 0),
        (1, "", 100),
        (2, f"é {unique_a}", 50),
        (None, f"c\n{unique_b}", 100),
    ]
    assert collect_multiset(result, "doc_id", "text", "removed_words") == dict.fromkeys(
        expected, 1
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
