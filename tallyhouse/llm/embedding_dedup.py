"""Near-duplicate vector detection with random-hyperplane LSH, exact cosine and connected components.

A vector's *sketch* is the sign bits of its dot products with a pool of random hyperplanes
(Charikar, 2002). Each hash table samples a few of those hyperplanes, and vectors that agree on the
sampled bits share a bucket.

Only sketches are replicated to every table. Two vectors in a bucket are *candidates* if their
sketches are close in Hamming distance and they did not collide in an earlier table, which can also
be determined from the sketches. Full vectors are shuffled only to where they have candidates and
are compared in double precision. Each pair is evaluated in one place only, so link counts can be
summed without materializing the pairs. Buckets are split into tiles of bounded size, and identical
vectors are deduplicated before comparison.

A large group of near duplicates skews a bucket in every table. Vectors within half the threshold
angle of their centroid form a *dense cluster* (the ``crowd`` column): by the triangle inequality
any two of them are linked, so one cosine per vector verifies all their pairs. Cluster members are
still matched against vectors outside the cluster through the hash tables.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, label_components
from tallyhouse.llm.frames import (
    KeyedFrame,
    connected_components,
    join_lookup,
    relabel,
    working_scope,
)
from tallyhouse.llm.workers import Values, map_groups, to_numpy_columns, prepare_workers
from tallyhouse.operators.skew import NO_HOT_KEYS, salted_join
from tallyhouse.sources.scratch import materialize, materialize_and_count

_MIN_BITS, _MAX_BITS = 6, 31
_PLANES = 256
_SKETCH = [f"signs_{word}" for word in range(_PLANES // 64)]
# Dense cluster ids start at 1. Clusters beyond the limit fall back to pairwise comparison.
_MAX_CROWDS, _SAMPLED_PER_BUCKET = 256, 16
_TILE = ["bucket", "low", "high"]
_PLACE = ["leader", "table", "lane", *_TILE]
_IS_COMPARABLE = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. Vectors are linked if their cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and closer pairs more
    often. The hash length grows with the input to keep about ``bucket_vectors`` vectors per bucket.
    A bucket over twice that size is split into sub-buckets (the ``lane`` column), and a tile is a
    pair of sub-buckets.
    """

    threshold: float = 0.9
    recall: float = 0.999
    bucket_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def lane_vectors(self) -> int:
        return 2 * self.bucket_vectors

    @property
    def crowd_cosine(self) -> float:
        """The cosine of half the threshold angle, plus a margin for rounding error."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance of candidates. Uses 10% of the false-negative budget."""
        tail_probs = np.cumsum(self._distance_chances()[::-1])
        return int(np.count_nonzero(tail_probs > (1 - self.recall) / 10)) - 1

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of hyperplanes per table."""
        n_bits = math.ceil(math.log2(max(n_vectors / self.bucket_vectors, 1)))
        n_bits = min(max(n_bits, _MIN_BITS), _MAX_BITS)
        distance_probs = self._distance_chances()
        miss_probs = np.ones(_PLANES + 1)
        for distance in range(self.max_distance + 1):
            miss_probs[distance] -= math.comb(_PLANES - distance, n_bits) / math.comb(
                _PLANES, n_bits
            )

        def meets_recall(n_tables: int) -> bool:
            return distance_probs @ miss_probs**n_tables <= 1 - self.recall

        return bisect_left(range(1 << 31), True, key=meets_recall), n_bits

    def masks(self, n_vectors: int) -> np.ndarray:
        """Return one bitmask per hash table, selecting that table's hyperplanes from a sketch."""
        n_tables, n_bits = self.shape(n_vectors)
        is_selected = np.tile(np.arange(_PLANES) < n_bits, (n_tables, 1))
        return _pack_sign_bits(
            np.random.default_rng(self.seed).permuted(is_selected, axis=1)
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the sketches of vectors of equal dimension, packed into 64-bit words."""
        dim = vectors.shape[1]
        planes = np.random.default_rng([self.seed, dim]).normal(size=(dim, _PLANES))
        return _pack_sign_bits(vectors @ planes > 0)

    def _distance_chances(self) -> np.ndarray:
        """Return the Hamming distance distribution of a pair exactly at the threshold."""
        flip_prob = math.acos(self.threshold) / math.pi
        distances = np.arange(_PLANES + 1)
        binomials = np.array(
            [math.comb(_PLANES, distance) for distance in distances], float
        )
        return (
            binomials * flip_prob**distances * (1 - flip_prob) ** (_PLANES - distances)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: LshConfig = LshConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and only that row is kept.
    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no
    links. Vectors of different dimensions are never linked. Rows with null or duplicate ids are
    treated as separate vectors, and null ids sort last. Other columns are ignored, and an empty
    input returns an empty result.
    """
    with working_scope(embeddings.sparkSession) as scope:
        keyed = KeyedFrame(embeddings, id_column)
        vectors = keyed.select(vector=col(vector_column))
        valid_vectors = vectors.where(_IS_COMPARABLE)
        aggs = F.min("key").alias("leader"), count("*").alias("copies")
        distinct, n_distinct = materialize_and_count(
            valid_vectors.groupBy("vector").agg(*aggs)
        )

        edges = _find_edges(distinct, config, config.masks(n_distinct))
        labels = connected_components(edges.selectExpr("leader AS src", "root AS dst"))

        duplicates = distinct.where("copies > 1")
        link_counts = edges.drop("root").union(
            duplicates.selectExpr("leader", "copies - 1")
        )
        link_counts = link_counts.groupBy("leader").agg(F.sum("found").alias("n_links"))
        duplicate_keys = salted_join(
            valid_vectors, duplicates, ["vector"], "inner"
        ).select("key", "leader")
        result = vectors.select("key").join(duplicate_keys, "key", "left")
        result = result.withColumn("leader", coalesce("leader", "key"))
        result = relabel(
            join_lookup(result, link_counts, ["leader"], "left"), "leader", labels
        )
        result = result.selectExpr(
            "key", "coalesce(n_links, 0) AS n_links", "leader", "key = leader AS kept"
        )
        return scope.keep(
            keyed.with_ids(result, {"key": id_column, "leader": "component_id"})
        )


def _find_edges(vectors: DataFrame, config: LshConfig, masks: np.ndarray) -> DataFrame:
    """Prefilter each tile by sketch, then shuffle and compare only the vectors with candidates."""
    sketched = _with_dense_clusters(_with_sketches(vectors, config), config, masks)
    tiles = _build_tiles(sketched, config, masks)
    prefilter = partial(_prefilter_tile, config.max_distance, masks)
    assignments = map_groups(
        tiles, _TILE, prefilter, tiles.select(_PLACE).schema.toDDL()
    )
    candidates = join_lookup(sketched, assignments, ["leader"], hot=NO_HOT_KEYS)
    compare = partial(_compare_tile, config.threshold, config.max_distance, masks)
    edges = map_groups(candidates, _TILE, compare, "leader long, found long, root long")
    return materialize(edges.union(_build_cluster_edges(sketched)))


def _with_sketches(vectors: DataFrame, config: LshConfig) -> DataFrame:
    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["length"].to_numpy()
            for dim in np.unique(dims).tolist():
                rows = batch.filter(dims == dim)
                words = config.sketches(_to_scaled_matrix(rows["vector"])).T
                yield pa.record_batch(
                    [*rows.columns, *words], [*rows.column_names, *_SKETCH]
                )

    prepare_workers(vectors.sparkSession)
    vectors = vectors.withColumn("length", size("vector"))
    schema = ", ".join([vectors.schema.toDDL(), *(f"{word} long" for word in _SKETCH)])
    return materialize(vectors.mapInArrow(add_sketches, schema))


def _with_dense_clusters(
    vectors: DataFrame, config: LshConfig, masks: np.ndarray
) -> DataFrame:
    """Add ``crowd``: the id of the first cluster whose centroid is close enough, or 0 if none."""
    sample = _sample_skewed_buckets(vectors, config, masks)
    centroids = list(islice(_find_centroids(sample, config), _MAX_CROWDS))
    if not centroids:
        return vectors.withColumn("crowd", lit(0))

    def assign_clusters(batch: pa.Array) -> pa.Array:
        cluster_ids = np.zeros(len(batch), np.int32)
        dims = batch.value_lengths().to_numpy()
        centroid_dims = np.array([len(centroid) for centroid in centroids])
        for dim in np.intersect1d(dims, centroid_dims):
            indices, has_dim = np.flatnonzero(centroid_dims == dim), dims == dim
            cosines = (
                _to_unit_vectors(batch.filter(has_dim))
                @ np.array([centroids[i] for i in indices]).T
            )
            is_member = cosines >= config.crowd_cosine
            cluster_ids[has_dim] = np.where(
                is_member.any(axis=1), indices[is_member.argmax(axis=1)] + 1, 0
            )
        return pa.array(cluster_ids)

    return materialize(
        vectors.withColumn("crowd", arrow_udf(assign_clusters, "int")("vector"))
    )


def _sample_skewed_buckets(
    vectors: DataFrame, config: LshConfig, masks: np.ndarray
) -> pa.Array:
    """Sample a few vectors from each of the first table's most skewed buckets, largest first."""
    bucketed = vectors.withColumn("bucket", _bucket_hash(masks[:1], lit(0)))
    skewed = (
        bucketed.groupBy("bucket").count().where(col("count") > config.lane_vectors)
    )
    top_buckets = broadcast(skewed.orderBy(desc("count"), "bucket").limit(_MAX_CROWDS))
    is_sampled = f"pmod(xxhash64(leader), count) < {_SAMPLED_PER_BUCKET}"
    sampled = (
        bucketed.join(top_buckets, "bucket")
        .where(is_sampled)
        .orderBy(desc("count"), "leader")
    )
    sample = sampled.select("vector").limit(_MAX_CROWDS * _SAMPLED_PER_BUCKET)
    return sample.toArrow()["vector"].combine_chunks()


def _find_centroids(sample: pa.Array, config: LshConfig) -> Iterator[np.ndarray]:
    """Yield the unit centroid of each group of sampled vectors that forms a dense cluster."""
    dims = sample.value_lengths().to_numpy()
    for dim in dict.fromkeys(dims):
        remaining = _to_unit_vectors(sample.filter(dims == dim))
        while len(remaining):
            is_linked = np.append(
                True, remaining[1:] @ remaining[0] >= config.threshold
            )
            group = remaining[is_linked]
            remaining = remaining[~is_linked]
            centroid = group.sum(axis=0)
            centroid /= np.linalg.norm(centroid)
            if np.count_nonzero(group @ centroid >= config.crowd_cosine) > 2:
                yield centroid


def _build_cluster_edges(vectors: DataFrame) -> DataFrame:
    """Link each cluster member to the cluster's smallest key, with the other members' row count."""
    members = vectors.where("crowd > 0").select("leader", "copies", "crowd")
    aggs = F.sum("copies").alias("total"), F.min("leader").alias("root")
    clusters = broadcast(
        members.groupBy("crowd").agg(*aggs)
    )  # At most _MAX_CROWDS rows.
    return members.join(clusters, "crowd").selectExpr(
        "leader", "total - copies AS found", "root"
    )


def _bucket_hash(masks: np.ndarray, table: Column) -> Column:
    masked_words = [
        col(word).bitwiseAND(lit(word_masks)[table])
        for word, word_masks in zip(_SKETCH, masks.T, strict=True)
    ]
    return xxhash64("length", table, *masked_words)


def _build_tiles(vectors: DataFrame, config: LshConfig, masks: np.ndarray) -> DataFrame:
    """Replicate each vector's sketch once per hash table and tile.

    The largest dense cluster (``main``) of a skewed bucket gets its own sub-buckets, which are
    never paired with each other. A bucket that contains only a single cluster produces no tiles.
    """
    entries = vectors.withColumn(
        "table", expr(f"explode(sequence(0, {len(masks) - 1}))")
    )
    bucket = _bucket_hash(masks, col("table")).alias("bucket")
    entries = entries.select("leader", "crowd", "table", *_SKETCH, bucket)
    cluster_sizes = entries.groupBy("bucket", "crowd").count()
    largest_expr = "max(struct(IF(crowd > 0, count, 0) AS size, nullif(crowd, 0) AS crowd)) AS largest"
    bucket_sizes = cluster_sizes.groupBy("bucket").agg(
        expr("sum(count) AS size"), expr(largest_expr)
    )
    splits = bucket_sizes.where(
        f"size > {config.lane_vectors} OR size = largest.size"
    ).selectExpr(
        "bucket",
        "largest.crowd AS main",
        f"ceil(largest.size / {config.lane_vectors}) AS main_lanes",
        f"ceil((size - largest.size) / {config.lane_vectors}) AS lanes",
    )
    with_splits = join_lookup(entries, splits, ["bucket"], "left").fillna(
        {"lanes": 1, "main_lanes": 0}
    )
    key_hash = "xxhash64(leader)"
    replicated = with_splits.where("lanes > 0").selectExpr(
        *entries.columns,
        f"IF(crowd = main, lanes + pmod({key_hash}, main_lanes), pmod({key_hash}, lanes)) AS lane",
        "explode(sequence(0, lanes + IF(crowd = main, 0, main_lanes) - 1)) AS other",
    )
    tile_exprs = "least(lane, other) AS low", "greatest(lane, other) AS high"
    return replicated.selectExpr(*entries.columns, "lane", *tile_exprs)


def _prefilter_tile(
    max_distance: int, masks: np.ndarray, tile: pa.RecordBatch
) -> list[Values]:
    """Return the tile assignments of the vectors that have a candidate in this tile."""
    rows, columns, is_candidate = _find_candidate_pairs(max_distance, masks, tile)
    indices = np.union1d(
        rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]
    )
    return tile.select(_PLACE).take(indices).columns


def _compare_tile(
    threshold: float, max_distance: int, masks: np.ndarray, tile: pa.RecordBatch
) -> list[Values]:
    """Return the key, linked row count and local component root of each vector with new links."""
    keys, copies = to_numpy_columns(tile, "leader", "copies")
    rows, columns, is_candidate = _find_candidate_pairs(max_distance, masks, tile)
    vectors = _to_scaled_matrix(tile["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = vectors[rows] @ vectors[columns].T
    cosines /= np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
    left, right = np.nonzero(is_candidate & (cosines >= threshold))
    left, right = rows[left], columns[right]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = keys[label_components(len(tile), left, right)]
    return [column[link_counts > 0] for column in (keys, link_counts, roots)]


def _find_candidate_pairs(
    max_distance: int, masks: np.ndarray, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two sub-buckets and a boolean candidate pair matrix."""
    table, sub_bucket, low, high, cluster = to_numpy_columns(
        tile, "table", "lane", "low", "high", "crowd"
    )
    rows = np.flatnonzero(sub_bucket == low)
    columns = np.flatnonzero(sub_bucket == high)
    words = np.array(to_numpy_columns(tile, *_SKETCH)).view(np.uint64)
    distances = np.zeros((len(rows), len(columns)), np.uint16)
    for word in words:
        distances += np.bitwise_count(word[rows, None] ^ word[columns])
    in_same_cluster = (cluster[rows, None] == cluster[columns]) & (cluster[columns] > 0)
    is_close = (distances <= max_distance) & ~in_same_cluster
    left, right = np.nonzero(np.triu(is_close, 1) if low[0] == high[0] else is_close)

    for mask in masks[: table[0]].view(np.uint64):
        if not len(left):
            break
        masked_words = words & mask[:, None]
        buckets_differ = np.zeros(len(left), bool)
        for word in masked_words:
            buckets_differ |= word[rows][left] != word[columns][right]
        left = left[buckets_differ]
        right = right[buckets_differ]
    is_candidate = np.zeros_like(is_close)
    is_candidate[left, right] = True
    return rows, columns, is_candidate


def _pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.int64)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension, scaling each by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
