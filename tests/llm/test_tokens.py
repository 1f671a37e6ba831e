"""Tests for token IDs, token counts and token files against the tokenizer library."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tallyhouse.llm.token_counts import count_merges, count_tokens
from tallyhouse.llm.token_files import Layout, read_tokens, write_tokens
from tallyhouse.llm.tokenization import ChunkCache, encode_documents, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_token_ids,
)

TOKENIZERS = [TRAINING_TOKENIZER, COUNTING_TOKENIZER]
TEXT_FRAGMENTS = [*"   \n\n\t\r\x1c\x85   　́<'sSΣéß×Яł7.!$", "the", "<|endoftext|>"]


def _generate_edge_case_texts():
    rng = Random(0)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3000)
    ]


def _load_tokenizer_config(name):
    return json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = _generate_edge_case_texts()
    encoded = encode_documents(
        json.dumps(_load_tokenizer_config(name)), pa.array(texts), end_id=9
    )
    assert [ids.tolist() for ids in encoded] == [
        [*ids, 9] for ids in reference_token_ids(name, texts)
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = _load_tokenizer_config(TRAINING_TOKENIZER)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one\ntwo three"
    (ids,) = encode_documents(tokenizer_json, pa.array([text]), end_id=0)
    assert ids.tolist() == [*Tokenizer.from_str(tokenizer_json).encode(text).ids, 0]


def test_full_cache_recomputes_later_chunks_and_stays_correct():
    call_counts = Counter()

    def compute_length(chunk):
        call_counts[chunk] += 1
        return [len(chunk)]

    cache = ChunkCache(
        _load_tokenizer_config(TRAINING_TOKENIZER), compute_length, max_bytes=200
    )
    text = "".join(" " + "x" * length for length in range(1, 30))
    for _ in range(2):
        assert cache(pa.array([text])).values.tolist() == list(range(2, 31))
    assert (call_counts[b" x"], call_counts[b" " + b"x" * 29]) == (1, 2)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_tokenizer_library(spark, name):
    rows = [*enumerate(_generate_edge_case_texts()), (None, "no id"), (3, "one")]
    counts_df = count_tokens(documents(spark, rows), get_tokenizer_path(name))
    all_ids = reference_token_ids(name, [text for _, text in rows])
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, all_ids, strict=True)
    )
    assert count_tokens(documents(spark, []), get_tokenizer_path(name)).collect() == []


def test_count_tokens_rejects_unsupported_tokenizer(spark, tmp_path):
    config = _load_tokenizer_config(TRAINING_TOKENIZER)
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_flags_only_documents_above_token_limit(spark, tmp_path):
    corpus_df = documents(spark, [(1, "a " * 2048), (2, "a " * 2049)])
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    counts = sorted(queries.token_counts(spark, str(tmp_path)).collect())
    assert counts == [(1, 4096, 2048, False), (2, 4098, 2049, True)]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_in_order_through_indexed_parquet(
    spark, tmp_path, encoding, stored_as
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = _generate_edge_case_texts()
    store_path = str(tmp_path / "store")
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    layout = Layout(encoding, row_group_bytes=4096, page_documents=8)
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    write_tokens(
        documents(spark, rows[::-1]),
        store_path,
        tokenizer_path,
        end_id=2,
        layout=layout,
    )

    all_ids = [
        [*ids, 2]
        for ids in reference_token_ids(TRAINING_TOKENIZER, [text for _, text in rows])
    ]
    starts = accumulate(map(len, all_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, all_ids)
    ]
    assert read_tokens(spark, store_path).orderBy("start").collect() == expected
    assert read_tokens(spark, store_path).where("doc_id = 1500").collect() == [
        expected[1502]
    ]

    footers = [
        pq.read_metadata(path)
        for path in (tmp_path / "store" / "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    columns = [footer.row_group(0).column(3) for footer in footers]
    assert all(
        column.has_offset_index and column.has_column_index for column in columns
    )
    assert any(stored_as in "".join(column.encodings) for column in columns)


def test_stored_metadata_supports_filter_pushdown_and_column_pruning(
    spark, tmp_path, capsys
):
    corpus_df = documents(
        spark, [(3, "a b c", "web"), (1, "a", "books"), (2, None, None)]
    )
    store_path = str(tmp_path / "store")
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    write_tokens(
        corpus_df,
        store_path,
        tokenizer_path,
        end_id=2,
        metadata_columns=["source", "n_tokens"],
    )
    tokens_df = read_tokens(spark, store_path)
    assert sorted(tokens_df.drop("ids").collect()) == [
        (1, 0, 2, ("books", "n_tokens")),
        (2, 2, 1, (None, "n_tokens")),
        (3, 3, 4, ("web", "n_tokens")),
    ]
    tokens_df.where("metadata.source = 'web'").select("n_tokens").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(metadata.source,web)" in plan and "ids:array" not in plan


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        get_tokenizer_path(TRAINING_TOKENIZER),
    )
    write_tokens(*args, end_id=2)
    assert read_tokens(spark, str(tmp_path / "store")).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*args, end_id=2)


def test_token_files_query_checksums_match_reference(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/documents.parquet").sort_by("doc_id")
    all_ids = reference_token_ids(TRAINING_TOKENIZER, table["text"].to_pylist())
    expected_checksums = [zlib.crc32(np.array([*ids, 2], "<u4")) for ids in all_ids]
    result = sorted(queries.token_files(spark, f"{data_root}/sf0.001").collect())
    assert [row.ids_crc32 for row in result] == expected_checksums
