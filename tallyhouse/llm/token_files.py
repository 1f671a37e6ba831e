"""Store token ids as Parquet list columns, for selective reads of tokens or metadata.

A token store is a directory with two tables. ``tokens`` has one row per document, range-partitioned
by document id into files (*shards*). Row groups and pages are small, so a filter on ``doc_id`` can
use Parquet page indexes to skip unrelated data. ``shards`` records each shard's start offset in the
global token stream. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.tokenization import encode_documents, broadcast_tokenizer
from tallyhouse.llm.workers import arrow_schema, prepare_workers, slices
from tallyhouse.sources.literal import create_dataframe

_DOCUMENT_COLUMNS = "doc_id long, shard_offset long, n_tokens long, ids array<int>"
_SHARD_COLUMNS = "shard int, shard_start long"
_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.writer.version": "PARQUET_2_0"},
}


@dataclass(frozen=True)
class Layout:
    """Parquet token id encoding (``dictionary`` or ``delta``), row group size and page limits."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 64

    def __post_init__(self) -> None:
        if self.encoding not in _ENCODING_OPTIONS:
            raise ValueError(
                f"the encoding must be one of {', '.join(_ENCODING_OPTIONS)}"
            )

    def writer_options(self, metadata_columns: Sequence[str] = ()) -> dict[str, str]:
        return {
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.enable.dictionary": "false",
            **{
                f"parquet.enable.dictionary#metadata.{name}": "true"
                for name in metadata_columns
            },
            **_ENCODING_OPTIONS[self.encoding],
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    layout: Layout = Layout(),
    metadata_columns: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store sorted by integer document id.

    A null or empty text yields only ``end_id``. Null ids sort first. Rows with duplicate ids are
    all written, ordered by text hash. ``metadata_columns`` are nested in a ``metadata`` struct to
    avoid name collisions. Other columns are ignored, and empty input writes an empty store. An
    existing store is never overwritten.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_file)
    schema = arrow_schema(_DOCUMENT_COLUMNS)
    metadata = [struct(*metadata_columns).alias("metadata")] if metadata_columns else []

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            has_metadata = "metadata" in batch.column_names
            for row_slice in slices(batch["text"]):
                ids = encode_documents(
                    tokenizer_json.value, batch["text"][row_slice], end_id
                )
                columns = [
                    batch["doc_id"][row_slice],
                    offset + ids.starts,
                    ids.lengths,
                    ids.to_lists(),
                ]
                rows = pa.record_batch(columns, schema=schema)
                yield (
                    rows.append_column("metadata", batch["metadata"][row_slice])
                    if has_metadata
                    else rows
                )
                offset += len(ids.values)

    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
        spark_partition_id().alias("origin"),
        *metadata,
    )
    # Include the source partition id so many identical rows can span shards, avoiding skew.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    fields = [
        *StructType.fromDDL(_DOCUMENT_COLUMNS),
        *documents.select(metadata).schema,
    ]
    tokens = sorted_texts.mapInArrow(encode_shard, StructType(fields))
    writer = tokens.withColumn("shard", spark_partition_id()).write
    writer.options(**layout.writer_options(metadata_columns)).parquet(f"{path}/tokens")
    _write_shard_starts(spark, path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``metadata`` is included if the store has it. Filters on ``metadata`` or ``doc_id`` are pushed
    down to the Parquet scan, and ``ids`` is read only if selected.
    """
    shards = spark.read.schema(_SHARD_COLUMNS).parquet(
        f"{path}/shards"
    )  # One row per file.
    tokens = _read_stored_tokens(spark, path).join(broadcast(shards), "shard")
    renamed = tokens.withColumnRenamed("shard_offset", "start")
    return renamed.withColumn("start", expr("shard_start + start")).drop(
        "shard", "shard_start"
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/tokens")


def _write_shard_starts(spark: SparkSession, path: str) -> None:
    sizes = dict(
        sorted(
            _read_stored_tokens(spark, path).groupBy("shard").sum("n_tokens").collect()
        )
    )
    starts = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    create_dataframe(spark, starts, _SHARD_COLUMNS).coalesce(1).write.parquet(
        f"{path}/shards"
    )
