"""Pack documents into training sequences with best-fit decreasing, checked against lower bounds.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with
best-fit decreasing. A partition that meets its lower bound is optimal and final, as is any full
sequence. The remaining underfilled sequences are reshuffled across partitions and repacked.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, concat_ranges
from tallyhouse.llm.frames import unique_column_name, working_scope
from tallyhouse.llm.tokenization import encode_documents, broadcast_tokenizer
from tallyhouse.llm.workers import (
    Values,
    map_groups,
    map_text_batches,
    to_numpy_columns,
)
from tallyhouse.sources.scratch import materialize

_ROUNDING_STEPS = 20
_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, certified boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces, the sequence count, and a lower bound on that count for any packing."""

    pieces: DataFrame
    n_sequences: int
    lower_bound: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Each output row has the document
    id, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``. Null and duplicate document ids pass through unchanged. Other columns are ignored.
    """
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> list[Values]:
        ids = encode_documents(tokenizer_json.value, batch["text"], end_id)
        counts = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), counts)
        piece_idx = concat_ranges(0, counts)
        starts = np.maximum(
            ids.lengths[doc_idx] - (counts[doc_idx] - piece_idx) * capacity, 0
        )
        offsets = np.append(ids.starts[doc_idx] + starts, len(ids.values))
        pieces = RaggedArray(ids.values.astype("<i4", copy=False), offsets)
        return [
            batch["id"].take(doc_idx),
            piece_idx,
            starts,
            pieces.lengths,
            pieces.to_binary(),
        ]

    texts = documents.select(id_column, col(text_column).cast("string")).toDF(
        "id", "text"
    )
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return map_text_batches(texts, split_batch, schema).withColumnRenamed(
        "id", id_column
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 20_000,
    exchanges: int = 3,
) -> PackingResult:
    """Bin-pack rows by their ``length`` column into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id``, the ``offset`` within that sequence, and ``certified``, which is true if
    the sequence is full or its partition meets its lower bound. Input columns with these names are
    overwritten and all others are preserved. Up to ``exchanges`` repacking rounds follow the first
    pass. They never increase the sequence count and stop early if a round does not reduce it.
    Duplicate rows are all packed, and ties in length are broken by input order. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    key = unique_column_name(pieces, "_piece")
    with working_scope(pieces.sparkSession) as scope:
        pieces = pieces.drop("sequence_id", "offset", "certified")
        pieces = materialize(pieces.withColumn(key, monotonically_increasing_id()))
        lengths, counts = _length_histogram(pieces, capacity)
        # Start with each piece in its own sequence.
        pending = pieces.selectExpr(
            f"{key} AS key", "bigint(length)", f"{key} AS sequence_id"
        )
        n_pending = n_sequences = int(counts.sum())
        n_certified_sequences, certified_dfs = 0, []
        for iteration in range(exchanges + 1):
            n_partitions = max(math.ceil(n_pending / partition_pieces), 1)
            packed, metrics = _repack(pending, capacity, n_partitions, iteration)
            certified_dfs.append(packed.where("certified"))
            pending, n_pending = (
                packed.where("NOT certified"),
                metrics["unsettled_pieces"],
            )
            n_previous, n_sequences = (
                n_sequences,
                n_certified_sequences + metrics["sequences"],
            )
            n_certified_sequences += metrics["settled_sequences"]
            if not n_pending or n_partitions == 1 or n_sequences == n_previous:
                break
        placements = reduce(DataFrame.union, certified_dfs, pending).drop("length")
        result = pieces.join(placements.withColumnRenamed("key", key), key).drop(key)
        return PackingResult(
            scope.keep(result), n_sequences, lower_bound(lengths, counts, capacity)
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces from ``tokenize_and_split`` and ``pack`` into training sequences.

    Each output row has ``sequence_id``, ``length``, unpadded ``ids`` as little-endian 32-bit
    integers, and ``piece_offsets``, the positions where attention resets. The number of pieces
    collected per sequence is bounded by the capacity. Other columns are ignored, and empty input
    returns an empty result.
    """
    sorted_pieces = expr("array_sort(collect_list(struct(offset, ids))) AS pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece)) AS ids",
        "pieces.offset AS piece_offsets",
    )


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each item to the fullest bin that fits it. A bin's id is its first item's index."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    assignments = []
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            free_size, bin_id = capacity, item_idx
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        assignments.append(bin_id)
    return assignments


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, given sorted distinct ``lengths`` and their ``counts``.

    A dual feasible function transforms lengths so that any items that fit in a bin still do, which
    makes the transformed total a valid bound. This uses the Fekete-Schepers functions: items below
    a threshold count as zero, items that leave less free space than the threshold count as a full
    bin, and the rest are rounded to multiples of ``1/k`` of a bin.
    """
    thresholds = np.append(
        np.minimum(lengths, capacity - lengths + 1).clip(max=capacity // 2), 0
    )
    medium_start = np.searchsorted(lengths, thresholds)
    large_start = np.searchsorted(lengths, capacity - thresholds, "right")
    n_large = counts.sum() - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(sizes: np.ndarray, bin_size: int) -> int:
        cumulative = np.append(0, np.cumsum(sizes * counts))
        return int(
            np.max(
                n_large
                - (cumulative[medium_start] - cumulative[large_start]) // bin_size
            )
        )

    best = compute_bound(lengths, capacity)
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod((k + 1) * lengths, capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder == 0, k * lengths, steps * capacity), k * capacity
            ),
        )
    return best


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Collect the distinct lengths (at most ``capacity`` of them) and their counts."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T


def _repack(
    pieces: DataFrame, capacity: int, n_partitions: int, iteration: int
) -> tuple[DataFrame, dict[str, int]]:
    """Hash-partition the pieces by sequence and repack each partition."""
    partition = pmod(xxhash64(lit(iteration), "sequence_id"), lit(n_partitions))
    partitioned = pieces.select(
        "key", "length", "sequence_id", partition.alias("partition")
    )
    packed = map_groups(
        partitioned,
        ["partition"],
        partial(_pack_partition, capacity),
        _PLACEMENT_SCHEMA,
    )
    observation = Observation()
    observed = packed.observe(
        observation,
        expr("count_if(offset = 0) AS sequences"),
        expr("count_if(offset = 0 AND certified) AS settled_sequences"),
        expr("count_if(NOT certified) AS unsettled_pieces"),
    )
    return materialize(observed), observation.get


def _pack_partition(capacity: int, pieces: pa.RecordBatch) -> list[Values]:
    sorted_pieces = pieces.sort_by([("length", "descending"), ("key", "ascending")])
    keys, lengths, current_ids = to_numpy_columns(
        sorted_pieces, "key", "length", "sequence_id"
    )
    repacked_ids = keys[best_fit(lengths.tolist(), capacity)]
    sequence_ids = min(repacked_ids, current_ids, key=lambda ids: len(np.unique(ids)))

    order = np.argsort(sequence_ids, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    sequence_ids = sequence_ids[order]
    bins = RaggedArray.of_lengths(
        lengths, np.unique(sequence_ids, return_counts=True)[1]
    )
    prefix_sums = np.cumsum(lengths) - lengths
    offsets = prefix_sums - prefix_sums[bins.starts][bins.owners()]
    is_optimal = len(bins) == lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    certified = is_optimal | (bins.sums() == capacity)[bins.owners()]
    return [keys, lengths, sequence_ids, offsets, certified]
