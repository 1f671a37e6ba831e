"""Score document quality with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.byte_cnn import (
    CHUNK_BYTES,
    ByteCnn,
    TrainingConfig,
    split_into_chunks,
    fit,
)
from tallyhouse.llm.frames import unique_column_name, working_scope
from tallyhouse.llm.workers import Values, map_text_batches, make_text_udf
from tallyhouse.sources.scratch import materialize


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    max_documents: int = 4000,
    max_chunks: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteCnn:
    """Train the classifier on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Samples up to ``max_documents`` texts by id hash, and up to ``max_chunks`` chunks spread across
    each text (at most 13 MB by default). The text is the only feature. Null ids, other label values
    and ids with conflicting labels are excluded. Unless both classes are present, the model gives
    every text the same score, which is 0.5 if there are no training examples.
    """

    def sample_chunks(batch: pa.RecordBatch) -> list[Values]:
        chunks = split_into_chunks(RaggedArray.of_texts(batch["text"]), max_chunks)
        flat_chunks = RaggedArray(chunks.values.ravel(), chunks.offsets * CHUNK_BYTES)
        return [batch["draw"], batch["label"], flat_chunks.to_binary()]

    texts = documents.select(id_column, col(text_column).cast("string")).toDF(
        "id", "text"
    )
    raw_labels = labels.select(id_column, col(label_column).try_cast("double")).toDF(
        "id", "label"
    )
    mean_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.where("label IN (0, 1)").join(
        texts.select("id").distinct(), "id"
    )
    hashed_labels = valid_labels.withColumn("draw", xxhash64(lit(config.seed), "id"))
    with working_scope(documents.sparkSession):
        sampled_labels = materialize(hashed_labels.orderBy("draw").limit(max_documents))
        labelled = texts.join(broadcast(sampled_labels), "id")
        chunked = map_text_batches(
            labelled, sample_chunks, "draw long, label double, chunks binary"
        )
        sample = materialize(
            chunked.orderBy("draw", "chunks").limit(max_documents)
        ).toArrow()

    flat_chunks = RaggedArray.of_texts(sample["chunks"].combine_chunks())
    chunks = RaggedArray(
        flat_chunks.values.reshape(-1, CHUNK_BYTES), flat_chunks.offsets // CHUNK_BYTES
    )
    return fit(chunks, sample["label"].to_numpy(), config)


def score_documents(
    documents: DataFrame,
    model: ByteCnn,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1 for each full text, without a shuffle.

    Null texts are scored as empty strings. Each row is scored independently from its text alone,
    so duplicate rows are preserved. An existing column named ``score_column`` is overwritten.
    """

    def score(texts: pa.Array) -> np.ndarray:
        return model.probabilities(RaggedArray.of_texts(texts))

    score_udf = make_text_udf(documents.sparkSession, score, "double")
    return documents.withColumn(
        score_column, score_udf(col(text_column).cast("string"))
    )


def filter_by_quality(
    documents: DataFrame,
    model: ByteCnn,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    score_column = unique_column_name(documents, "_score")
    scored = score_documents(
        documents, model, text_column=text_column, score_column=score_column
    )
    return scored.where(col(score_column) >= min_score).drop(score_column)
