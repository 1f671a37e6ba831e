"""Tests for each stage of the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import TRAINING_TOKENIZER, read_corpus_table
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    lowercase_ascii,
    reference_shingles,
    reference_words,
)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, pieces = (
        df.collect() for df in stage_dfs
    )

    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(filtered) > 0.8 * len(raw)
    assert len(exact_deduped) == len({lowercase_ascii(row.text) for row in filtered})
    shingle_sets = [reference_shingles(row.text, 5) for row in near_deduped]
    assert all(
        9 * len(a & b) < 4 * (len(a) + len(b)) for a, b in combinations(shingle_sets, 2)
    )
    words_before, words_after = (
        sum(len(reference_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(words_before, rel=0.03)
        and 1 < max(Counter(mixed).values()) <= 3
    )

    remaining_tokens = Counter()
    for row, ids in zip(
        mixed, reference_token_ids(TRAINING_TOKENIZER, [row.text for row in mixed])
    ):
        remaining_tokens[row.doc_id] += len(ids) + 1
    for piece in pieces:
        remaining_tokens[piece.doc_id] -= piece.length
    assert not any(remaining_tokens.values())


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, texts):
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels_df = create_dataframe(spark, [], "doc_id long, quality int")
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    first_pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").collect()
    )
    non_blank_ids = [
        doc_id for doc_id, text in enumerate(texts) if reference_words(text)
    ]
    assert sorted(piece.doc_id for piece in first_pieces) == non_blank_ids
