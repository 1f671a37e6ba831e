"""Deduplicate paragraphs and passages across documents with MinHash LSH.

Each line is treated as a paragraph. Paragraphs that match in one band of their MinHash signatures
become candidates, are verified by exact Jaccard similarity, and are clustered into connected
components. Each component is kept in its earliest document and removed from the others.

Banding alone misses a passage pasted into the middle of another paragraph, because the two
paragraphs remain dissimilar. Every sliding window of ``min_words`` words therefore also gets a
MinHash, which adjacent windows usually share. Documents that collide on one have their windows
compared, and any window that appears verbatim in an earlier document is removed as well.

Words are compared by 64-bit hash after ASCII lowercasing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    concat_ranges,
    build_spanning_forest,
)
from tallyhouse.llm.frames import (
    TILE_KEYS,
    KeyedFrame,
    join_on_key,
    connected_components,
    assign_tiles,
    join_lookup,
    relabel,
    working_scope,
)
from tallyhouse.llm.jaccard_join import SimilarityConfig
from tallyhouse.llm.words import (
    WordOffsets,
    is_run_start,
    build_shingle_sets,
    shingles,
    reduce_sliding_windows,
)
from tallyhouse.llm.workers import (
    Values,
    map_groups,
    map_text_batches,
    to_numpy_columns,
)
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import materialize

_CLEANED_SCHEMA = "key long, text string, removed_words long, removed_spans array<struct<start: int, stop: int>>"
_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    A duplicate is an exact match of ``min_words`` consecutive words, or a similar paragraph of at
    least that length. Two paragraphs exactly at the similarity threshold collide with probability
    ``recall``, and more similar pairs more often. A signature has at most ``max_hashes`` values.
    """

    min_words: int = 50
    similarity: SimilarityConfig = SimilarityConfig()
    recall: float = 0.99
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "a passage needs a word, and the recall must lie between 0 and 1"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)``, maximizing rows per band to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.similarity.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if miss_probability**bands <= 1 - self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_repeated_passages(
    documents: DataFrame,
    repeats: PassageDedupConfig = PassageDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, deduplicated ``text``, ``removed_words`` and ``removed_spans``.

    Spans are byte ranges in the original text. A passage is kept in the document with the smallest
    id, and repetition within a single document is not deduplicated. Null, empty and duplicate-free
    texts are returned unchanged. Rows with null or duplicate ids are treated as separate documents,
    and null ids sort last. Other columns are ignored, and empty input returns an empty result.
    """
    keyed = KeyedFrame(documents, id_column)
    texts = keyed.texts(text_column)
    with working_scope(documents.sparkSession) as scope:
        collisions, candidate_keys = _find_bucket_collisions(texts, repeats)
        candidates = materialize(join_on_key(texts, candidate_keys, "semi"))
        removals = _find_similar_paragraphs(candidates, collisions, repeats)
        removals = removals.union(_find_repeated_windows(candidates, repeats))
        cleaned = scope.keep(
            map_text_batches(
                _with_word_ranges(candidates, removals),
                _remove_word_ranges,
                _CLEANED_SCHEMA,
            )
        )
    unchanged = join_on_key(texts, cleaned.select("key"), "anti").selectExpr(
        "*", "0L", "array()"
    )
    return keyed.with_ids(cleaned.union(unchanged), {"key": id_column})


def compute_band_hashes(sets: RaggedArray, bands: int, rows: int) -> np.ndarray:
    """Return one hash per set and band, combining ``rows`` MinHashes. Sets must be non-empty."""
    values = mix64(sets.values.view(np.uint64)).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = np.zeros((len(sets), bands), np.uint64)
    for hash_idx, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(values * multiplier, sets.starts)
        band = hashes[:, hash_idx // rows]
        band[:] = mix64((band + multiplier) * GOLDEN_GAMMA + minhashes)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class _Paragraphs:
    """The paragraphs in a batch of texts that are long enough to be deduplicated."""

    owners: np.ndarray
    first_words: np.ndarray
    n_words: np.ndarray
    sets: RaggedArray

    @classmethod
    def of(
        cls, words: WordOffsets, hashes: RaggedArray, repeats: PassageDedupConfig
    ) -> _Paragraphs:
        lines = RaggedArray(hashes.values, words.line_offsets())
        is_long = lines.lengths >= repeats.min_words
        doc_idx = np.searchsorted(hashes.offsets, lines.starts[is_long], "right") - 1
        sets = build_shingle_sets(lines.take(is_long), repeats.similarity.width)
        first_words = lines.starts[is_long] - hashes.starts[doc_idx]
        return cls(doc_idx, first_words, lines.lengths[is_long], sets)


def _window_minhashes(
    word_hashes: RaggedArray, repeats: PassageDedupConfig
) -> RaggedArray:
    """Return each window's minimum shingle hash. Half-window shingles rarely match by chance."""
    width = math.ceil(repeats.min_words / 2)
    return reduce_sliding_windows(
        shingles(word_hashes, width), repeats.min_words - width + 1, np.minimum
    )


def _compute_signatures(
    repeats: PassageDedupConfig, batch: pa.RecordBatch
) -> list[Values]:
    """Return each paragraph's LSH buckets, then each text's window buckets (null ``first_word``)."""
    words = WordOffsets.of(batch["text"])
    hashes = words.hashes()
    paragraphs = _Paragraphs.of(words, hashes, repeats)
    bands = compute_band_hashes(paragraphs.sets, *repeats.banding())
    paragraph_buckets = RaggedArray.of_lengths(
        bands.ravel(), np.full(len(bands), bands.shape[1])
    )
    minhashes = _window_minhashes(hashes, repeats)
    return [
        pa.concat_arrays([batch["key"].take(paragraphs.owners), batch["key"]]),
        pa.concat_arrays(
            [pa.array(paragraphs.first_words), pa.nulls(len(batch), pa.int64())]
        ),
        pa.concat_arrays(
            [
                paragraph_buckets.to_lists(),
                minhashes.where(is_run_start(minhashes)).to_lists(),
            ]
        ),
    ]


def _find_bucket_collisions(
    texts: DataFrame, repeats: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the paragraphs and the document keys in buckets shared by multiple documents."""
    with working_scope(texts.sparkSession) as scope:
        schema = "key long, first_word long, buckets array<long>"
        signatures = map_text_batches(
            texts, partial(_compute_signatures, repeats), schema
        )
        signatures = materialize(
            signatures.withColumn("paragraph", monotonically_increasing_id())
        )
        entries = signatures.selectExpr(
            "key", "first_word", "paragraph", "explode(buckets) AS bucket"
        )
        buckets = entries.groupBy("bucket").agg(expr("min(key) < max(key) AS shared"))
        collisions = join_lookup(
            entries, buckets.where("shared").select("bucket"), ["bucket"], "semi"
        )
        collisions = scope.keep(collisions)
        return (
            collisions.where("first_word IS NOT NULL"),
            collisions.select("key").distinct(),
        )


def _find_similar_paragraphs(
    candidates: DataFrame, collisions: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return word ranges of paragraphs whose component has a member in an earlier document."""

    def extract_paragraphs(batch: pa.RecordBatch) -> list[Values]:
        words = WordOffsets.of(batch["text"])
        parsed = _Paragraphs.of(words, words.hashes(), repeats)
        keys = batch["key"].take(parsed.owners)
        return [keys, parsed.first_words, parsed.n_words, parsed.sets.to_lists()]

    with working_scope(candidates.sparkSession) as scope:
        schema = "key long, first_word long, n_words long, shingles array<long>"
        paragraph_ids = collisions.select("key", "first_word", "paragraph").distinct()
        extracted = map_text_batches(candidates, extract_paragraphs, schema)
        paragraphs = materialize(extracted.join(paragraph_ids, ["key", "first_word"]))
        sets = paragraphs.selectExpr(
            "paragraph AS key", "n_words AS weight", "shingles"
        )
        edges = _verify_candidates(
            collisions.selectExpr("bucket", "paragraph AS key"),
            sets,
            repeats.similarity,
        )

        singletons = paragraphs.drop("shingles").withColumnRenamed(
            "paragraph", "component"
        )
        clustered = materialize(
            relabel(singletons, "component", connected_components(edges))
        )
        canonical_keys = clustered.groupBy("component").agg(
            F.min("key").alias("keeper")
        )
        duplicates = join_lookup(clustered, canonical_keys, ["component"]).where(
            "key != keeper"
        )
        return scope.keep(duplicates.select("key", "first_word", "n_words"))


def _verify_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the similar paragraphs in each bucket, without generating all pairs.

    Each member is compared with the bucket's pivot, its smallest key. Members that match are
    connected through the pivot. Only those that do not are compared with all the other members,
    in tiles of bounded size.
    """
    pivots = members.groupBy("bucket").agg(
        expr("min(key) AS first"), expr("count(1) AS size")
    )
    non_pivots = materialize(
        join_lookup(members, pivots, ["bucket"]).where("key != first")
    )
    pairs = materialize(non_pivots.select("key", "first").distinct())
    pivot_sets = sets.selectExpr("key AS first", "shingles AS first_shingles")
    hot_keys = HotKeys.find(pairs, ["first"])
    joined = salted_join(
        pairs.join(sets, "key"), pivot_sets, ["first"], "inner", hot=hot_keys
    )
    set_columns = "shingles", "first_shingles"
    sizes = (
        size(column).cast("long")
        for column in (array_intersect(*set_columns), *set_columns)
    )
    is_similar = similarity.is_reached(*sizes).alias("passes")
    pivot_checks = materialize(joined.select("key", "first", "weight", is_similar))

    checked_members = non_pivots.where("size > 2").join(pivot_checks, ["key", "first"])
    probe_flag_expr = "explode(IF(passes, array(false), array(false, true))) AS visitor"
    tile_inputs = materialize(
        checked_members.selectExpr("bucket", "key", "weight", probe_flag_expr)
    )
    tiles = assign_tiles(tile_inputs, similarity.shard_shingles // 8).join(
        sets.drop("weight"), "key"
    )
    tile_edges = map_groups(
        tiles, TILE_KEYS, partial(_compare_tile, similarity), "src long, dst long"
    )
    return tile_edges.union(pivot_checks.where("passes").select("key", "first"))


def _compare_tile(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> tuple[Values, Values]:
    keys, is_probe = to_numpy_columns(tile, "key", "visitor")
    sets = RaggedArray.of_lists(tile["shingles"])
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets = RaggedArray(shingle_ids, sets.offsets)
    build_sets = sets.take(~is_probe)
    build_keys = keys[~is_probe]
    numerator, denominator = similarity.ratio.as_integer_ratio()
    adjacency = np.zeros((is_probe.sum(), len(build_sets)), bool)
    for row, probe_set in zip(adjacency, sets.take(is_probe), strict=True):
        in_probe = np.zeros(len(vocabulary), np.int32)
        in_probe[probe_set] = 1
        overlaps = np.add.reduceat(
            in_probe[build_sets.values], build_sets.starts, dtype=np.int64
        )
        row[:] = (
            overlaps * (numerator + denominator)
            >= (len(probe_set) + build_sets.lengths) * numerator
        )
    probe_idx, build_idx = np.nonzero(adjacency)
    return build_spanning_forest(keys[is_probe][probe_idx], build_keys[build_idx])


def _find_repeated_windows(
    candidates: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return word ranges of windows that also appear in an earlier document.

    Adjacent windows with the same MinHash form a *run*. Most duplicates are whole runs, so
    individual windows are compared only between distinct runs in the same bucket.
    """
    with working_scope(candidates.sparkSession) as scope:
        schema = "key long, first_word long, n_words long, bucket long, run long"
        runs = materialize(
            map_text_batches(candidates, partial(_find_runs, repeats), schema)
        )
        key_aggs = F.min("key").alias("keeper"), expr("min(key) < max(key) AS shared")
        distinct_runs = materialize(
            runs.groupBy("run").agg(F.min("bucket").alias("bucket"), *key_aggs)
        )
        canonical_keys = distinct_runs.where("shared").select("run", "keeper")
        runs = materialize(
            join_lookup(runs, canonical_keys, ["run"], "left").drop("run")
        )

        buckets = distinct_runs.groupBy("bucket").agg(
            expr("min(keeper) < max(keeper) AS varied")
        )
        canonical_runs = runs.where("key = coalesce(keeper, key)")
        candidate_runs = join_lookup(
            canonical_runs, buckets.where("varied").select("bucket"), ["bucket"], "semi"
        )
        schema = "key long, first_word long, window long"
        windows = map_text_batches(
            _with_word_ranges(candidates, candidate_runs),
            partial(_extract_windows, repeats),
            schema,
        )
        windows = materialize(windows).withColumn("n_words", lit(repeats.min_words))
        canonical_keys = (
            windows.groupBy("window").agg(*key_aggs).where("shared").drop("shared")
        )
        word_ranges = union_all(
            [runs, join_lookup(windows, canonical_keys, ["window"])]
        )
        return scope.keep(
            word_ranges.where("key != keeper").select("key", "first_word", "n_words")
        )


def _find_runs(repeats: PassageDedupConfig, batch: pa.RecordBatch) -> list[Values]:
    hashes = WordOffsets.of(batch["text"]).hashes()
    minhashes = _window_minhashes(hashes, repeats)
    windows = shingles(hashes, repeats.min_words)
    run_starts = np.flatnonzero(is_run_start(minhashes))
    doc_idx = minhashes.owners()[run_starts]
    lengths = np.diff(run_starts, append=len(minhashes.values))
    word_ranges = (
        run_starts - minhashes.starts[doc_idx],
        lengths + repeats.min_words - 1,
    )
    run_hashes = np.add.reduceat(windows.values, run_starts)
    return [
        batch["key"].take(doc_idx),
        *word_ranges,
        minhashes.values[run_starts],
        run_hashes,
    ]


def _extract_windows(
    repeats: PassageDedupConfig, batch: pa.RecordBatch
) -> list[Values]:
    """Return the document key, position and hash of every window in each text's word ranges."""
    windows = shingles(WordOffsets.of(batch["text"]).hashes(), repeats.min_words)
    doc_idx, first_words, n_words = _flatten_word_ranges(batch)
    counts = n_words - repeats.min_words + 1
    doc_idx = np.repeat(doc_idx, counts)
    positions = concat_ranges(first_words, counts)
    return [
        batch["key"].take(doc_idx),
        positions,
        windows.values[windows.starts[doc_idx] + positions],
    ]


def _with_word_ranges(texts: DataFrame, word_ranges: DataFrame) -> DataFrame:
    """Inner-join texts to their lists of word ranges. Each list is bounded by its text's length."""
    range_list = expr("collect_list(struct(first_word, n_words)) AS stretches")
    return texts.join(word_ranges.groupBy("key").agg(range_list), "key")


def _flatten_word_ranges(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, first word and word count of each word range in a batch."""
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
    )
    word_ranges = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
    return [doc_idx, *to_numpy_columns(word_ranges, "first_word", "n_words")]


def _remove_word_ranges(batch: pa.RecordBatch) -> list[Values]:
    """Remove each text's word ranges, which may overlap."""
    words = WordOffsets.of(batch["text"])
    doc_idx, first_words, n_words = _flatten_word_ranges(batch)
    range_starts = words.starts.starts[doc_idx] + first_words
    bincount = partial(np.bincount, minlength=len(words.stops) + 1)
    coverage = np.cumsum(bincount(range_starts) - bincount(range_starts + n_words))
    is_removed = RaggedArray(coverage[:-1] > 0, words.starts.offsets)

    originals = RaggedArray.of_texts(batch["text"])
    texts, spans = [], []
    for text, byte_offset, mask, word_offset in zip(
        originals, originals.starts, is_removed, is_removed.starts
    ):
        boundaries = word_offset + np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        )
        starts = words.starts.values[boundaries[::2]] - byte_offset
        stops = words.stops[boundaries[1::2] - 1] - byte_offset
        spans.append(list(zip(starts.tolist(), stops.tolist(), strict=True)))
        texts.append(_remove_spans(text.tobytes(), spans[-1]).decode(errors="replace"))
    return [batch["key"], texts, is_removed.sums(), spans]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove byte spans and their surrounding whitespace.

    The remaining parts are joined by a newline if the removed bytes had one, otherwise by a space.
    """
    parts, cursor = [], 0
    for start, stop in spans:
        segment = text[cursor:start].rstrip(_WHITESPACE)
        gap_start, cursor = cursor + len(segment), stop
        while cursor < len(text) and text[cursor] in _WHITESPACE:
            cursor += 1
        parts.append(segment)
        if segment and cursor < len(text):
            parts.append(b"\n" if b"\n" in text[gap_start:cursor] else b" ")
    return b"".join([*parts, text[cursor:]])
