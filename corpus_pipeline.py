"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the document
schema, so each can be run, inspected or rerun independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_dedup import drop_duplicates
from tallyhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import (
    DEFAULT_MIX_CONFIG,
    pack_documents_with_checksums,
    train_quality_model,
    read_corpus_table,
)
from tallyhouse.sources.scratch import ScratchScope, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the dataset's labels; keep all if unlabeled.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text equals empty text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all texts with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id, to meet its source's target.

    A null source is treated as a separate source. Texts with no words are dropped.
    """
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of all rows, including duplicates. Null text yields only the EOS token."""
    return pack_documents_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing results in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchScope(spark) as scope:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
            scope.release_all_but(docs)
        return scope.keep(final_stage(spark, docs, sf_dir))
