"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteCnn,
    TrainingConfig,
    split_into_chunks,
)
from tallyhouse.llm.quality import filter_by_quality, score_documents, train_classifier
from tallyhouse.sources.literal import create_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_multiset, documents


def _make_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, quality int")


def _sliding_windows(values):
    return {
        bytes(values[start : start + FILTER_WIDTH])
        for start in range(len(values) - FILTER_WIDTH + 1)
    }


@pytest.mark.parametrize("length", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 1000, 4321])
def test_chunks_cover_every_sliding_window(length):
    text = np.random.default_rng(length).integers(0, 250, length, np.uint8)
    chunks = split_into_chunks(RaggedArray.of_lengths(text, [length])).values
    assert len(chunks) and _sliding_windows(text) <= set().union(
        *map(_sliding_windows, chunks)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (FILTER_WIDTH, 256, 3), (3, 5), (5,), (5,), (1,)
    weights, direction = (
        [rng.normal(0, 0.3, shape) for shape in shapes] for _ in range(2)
    )
    texts = RaggedArray.of_lengths(rng.integers(0, 250, 600, np.uint8), [150] * 4)
    labels = np.array([0, 1, 1, 0])

    def loss(step):
        perturbed_model = ByteCnn(
            *(weight + step * delta for weight, delta in zip(weights, direction))
        )
        return -np.log(np.abs(1 - labels - perturbed_model.probabilities(texts))).mean()

    gradient = ByteCnn(*weights).gradient(
        split_into_chunks(texts).values.reshape(4, 2, -1), labels
    )
    directional_derivative = sum(
        (grad * delta).sum() for grad, delta in zip(vars(gradient).values(), direction)
    )
    assert directional_derivative == pytest.approx(
        (loss(1e-7) - loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_held_out_recall_exceeds_minimum_per_class(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.quality_classifier(spark, data_dir)
    rows = scored_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > min_recall


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    flipped_quality = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    corpus_df = queries.read_corpus_table(spark, data_dir, "documents")
    baseline_model = queries.train_quality_model(corpus_df, data_dir)
    flipped_model = queries.train_quality_model(corpus_df.repartition(3), str(tmp_path))
    assert np.array_equal(baseline_model.filters, flipped_model.filters)


def test_training_and_scoring_handle_edge_case_rows(spark):
    # Synthetic prose and junk. The last candidate turns to junk only after a clean prefix.
    prose, junk = "plain words make a calm sentence. ", "$$$ ### !!! "
    rows = [
        (1, prose * 9),
        (1, prose * 9),
        (2, junk * 20),
        (3, None),
        (None, junk),
        (4, prose),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (None, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (2, 7),
    ]
    model = train_classifier(
        documents(spark, rows),
        _make_labels_df(spark, labels),
        TrainingConfig(steps=100),
    )

    scored_df = score_documents(documents(spark, enumerate(EDGE_CASE_TEXTS)), model)
    scores = dict(scored_df.select("text", "score").collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    candidates = [
        (7, prose * 5),
        (7, prose * 5),
        (None, prose * 900),
        (8, prose * 90 + junk * 9000),
    ]
    filtered_df = filter_by_quality(documents(spark, candidates), model)
    assert collect_multiset(filtered_df) == collect_multiset(
        documents(spark, candidates[:3])
    )


def test_scores_are_constant_when_a_class_is_missing(spark):
    texts = RaggedArray.of_texts(pa.array(EDGE_CASE_TEXTS))
    unlabelled_model = train_classifier(
        documents(spark, []), _make_labels_df(spark, [])
    )
    single_class_model = train_classifier(
        documents(spark, [(1, "a")]), _make_labels_df(spark, [(1, 1)])
    )
    assert unlabelled_model.probabilities(texts) == pytest.approx(0.5)
    assert single_class_model.probabilities(texts) == pytest.approx(2 / 3)
    assert score_documents(documents(spark, []), unlabelled_model).collect() == []
