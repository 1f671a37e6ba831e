"""Queries that run each corpus operator on a full dataset table with production parameters.

A dataset is a directory containing the ``documents``, ``labels``, ``embeddings`` and ``pages``
tables as ``<table>.parquet``. Tokenizer files are loaded from the ``TOKENIZER_DIR`` directory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.byte_cnn import ByteCnn
from tallyhouse.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tallyhouse.llm.exact_dedup import find_duplicates
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tallyhouse.llm.mixing import MixConfig, plan_mix
from tallyhouse.llm.packing import tokenize_and_split, pack
from tallyhouse.llm.passage_dedup import remove_repeated_passages
from tallyhouse.llm.quality import score_documents, train_classifier
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenization import get_tokenizer_path
from tallyhouse.sources.scratch import new_folder

SEQUENCE_TOKENS = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
DEFAULT_MIX_CONFIG = MixConfig(weights=(1, 2, 3), budget_share=1.0, max_copies=3)

# DuckDB reference query for the expected result of ``exact_dedup``.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(body) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY body)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(width=4, threshold=0.85))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    return pack_documents_with_checksums(
        read_corpus_table(spark, data_dir, "documents")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, get_tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, with source weights 1, 2, 3, 1, ..."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate vectors with a cosine similarity of at least 0.9."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, LshConfig(threshold=0.9))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out third."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(documents, train_quality_model(documents, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_path = new_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_tokens(
        documents, store_path, get_tokenizer_path(TRAINING_TOKENIZER), end_id=2
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_tokens(spark, store_path).mapInArrow(
        _replace_ids_with_checksums, schema
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train_quality_model(documents: DataFrame, data_dir: str) -> ByteCnn:
    """Train a quality classifier on the dataset's labels, excluding held-out documents."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_classifier(documents, labels.where(~_is_held_out()))


def pack_documents_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    pieces = tokenize_and_split(
        documents, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=0
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _replace_ids_with_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.astype("<u4")) for ids in RaggedArray.of_lists(batch["ids"])
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
