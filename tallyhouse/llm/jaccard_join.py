"""Find near-duplicate clusters and pairs with an exact Jaccard similarity join on word shingles.

Matches are found by T-occurrence search (``divide_skip``) in size-bounded shards of an inverted
index. The steps below decide which documents are compared in which shard, without losing a match:

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Similar sets share several of their lowest hashes. Representatives that share too few with other
   documents cannot match, so only those lowest hashes are shuffled for them.
3. Prefix filtering: with shingles ordered from rare to common, similar sets share a shingle in
   their *prefixes*. Each document is assigned a *home shard* by its most frequent prefix shingle,
   which co-locates most near duplicates, and each shard is self-joined.
4. Each document then *probes* the other shards that contain its prefix shingles, unless its cluster
   already covers them. A very large cluster therefore takes linear work, unless its pairs are
   enumerated with ``find_similar_pairs``.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, explode, expr, row_number

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.divide_skip import ShardIndex, find_component_edges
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
from tallyhouse.llm.words import WordOffsets, build_shingle_sets
from tallyhouse.llm.workers import (
    Values,
    map_groups,
    map_text_batches,
    to_numpy_columns,
)
from tallyhouse.sources.scratch import materialize

_EDGE_SCHEMA = "src long, dst long"
_PROFILE_SCHEMA = (
    "key long, n_shingles long, digest binary, lowest array<long>, spare long"
)
# Step 2 requires one shared hash, plus one more for every this many shingles.
_SHINGLES_PER_REQUIRED_MATCH = 14
# Each document in a shard adds a fixed search overhead, regardless of its length.
_WEIGHT_SQL = "size + 2000"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. ``shard_shingles`` is the approximate maximum number of shingles per shard and
    does not affect the results.
    """

    width: int = 5
    threshold: float = 0.8
    shard_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a similarity equal to it always matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(WordOffsets.of(texts).hashes(), self.width)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size has with any matching set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-sizes * numerator // denominator)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


@dataclass(frozen=True)
class SimilarPairs:
    """All matching pairs in a corpus, with identical shingle sets represented by their smallest id.

    ``members`` contains each row's id, ``n_shingles``, ``representative_id`` and ``n_links``, the
    number of other rows it matches. ``pairs`` contains one row per pair of matching representatives,
    with ``smaller_id``, ``larger_id`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Full texts are compared after lowercasing A-Z. A text shorter than the shingle width forms a
    single shingle. A text that is null or has no words has no shingles and matches nothing. Rows
    with null or duplicate ids are treated as separate documents, and null ids sort last. Other
    columns are ignored, and empty input produces an empty result.
    """
    with working_scope(documents.sparkSession) as scope:
        keyed = KeyedFrame(documents, id_column)
        components = _compute_components(keyed.texts(text_column), similarity)
        return scope.keep(
            keyed.with_ids(components, {"key": id_column, "component": "component_id"})
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, unchanged."""
    keyed = KeyedFrame(documents, id_column)
    with working_scope(documents.sparkSession) as scope:
        components = _compute_components(keyed.texts(text_column), similarity)
        duplicate_keys = scope.keep(components.where("key != component").select("key"))
    return keyed.join(duplicate_keys, "anti")


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Return all matching pairs, for auditing deduplication or tuning the threshold.

    Edge cases and other columns are handled as in ``cluster_near_duplicates``. The work is tiled
    but grows with the number of pairs returned, so prefer that function if you only need clusters.
    """
    with working_scope(documents.sparkSession) as scope:
        keyed = KeyedFrame(documents, id_column)
        members, shingle_sets = _build_members_and_sets(
            keyed.texts(text_column), similarity
        )
        pairs = _compute_pairs(shingle_sets, similarity)

        group_sizes = members.groupBy("component").count()
        directed_edges = pairs.selectExpr(
            "stack(2, src, dst, dst, src) AS (own, component)"
        )
        match_counts = group_sizes.union(
            join_lookup(directed_edges, group_sizes, ["component"]).select(
                "own", "count"
            )
        )
        match_totals = match_counts.groupBy("component").agg(
            expr("sum(count) - 1 AS n_links")
        )
        members = join_lookup(members, match_totals, ["component"])
        members = keyed.with_ids(
            members, {"key": id_column, "component": "representative_id"}
        )
        pairs = keyed.with_ids(pairs, {"src": "smaller_id", "dst": "larger_id"})
        return SimilarPairs(scope.keep(members), scope.keep(pairs))


def _compute_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members, shingle_sets = _build_members_and_sets(texts, similarity)
    prefixes = _find_shared_prefixes(shingle_sets, similarity)
    home_shards = _assign_home_shards(prefixes, similarity)
    intra_shard_labels = connected_components(
        _find_intra_shard_edges(shingle_sets, home_shards, similarity)
    )
    home_shards = materialize(
        relabel(
            home_shards.withColumn("component", col("key")),
            "component",
            intra_shard_labels,
        )
    )
    probes = _find_probe_shards(prefixes, home_shards, similarity)
    cross_shard_labels = connected_components(
        _find_cross_shard_edges(shingle_sets, home_shards, probes, similarity)
    )
    return relabel(
        relabel(members, "component", intra_shard_labels),
        "component",
        cross_shard_labels,
    )


def _compute_pairs(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each matching pair once.

    Every document is treated as its own component and also probes its home shard.
    """
    prefixes = _find_shared_prefixes(shingle_sets, similarity)
    home_shards = _assign_home_shards(prefixes, similarity).withColumn(
        "component", col("key")
    )
    probes = _find_probe_shards(prefixes, home_shards, similarity)
    tiles = _build_probe_tiles(
        shingle_sets,
        home_shards,
        probes.union(home_shards.select(probes.columns)),
        similarity,
    )
    schema = f"{_EDGE_SCHEMA}, jaccard double"
    pairs = map_groups(
        tiles, TILE_KEYS, partial(_find_pairs_in_tile, similarity), schema
    )
    return materialize(pairs.where("src != dst").distinct())


def _build_members_and_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the shingle sets of candidate representatives."""

    def shingle_batch(batch: pa.RecordBatch) -> list[Values]:
        return [batch["key"], similarity.sets(batch["text"]).to_lists()]

    members, candidate_keys = _prefilter_documents(texts, similarity)
    candidate_texts = join_on_key(texts, candidate_keys, "semi")
    return members, materialize(
        map_text_batches(
            candidate_texts, shingle_batch, "key long, shingles array<long>"
        )
    )


def _prefilter_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative as ``component``, and the representatives that may match."""
    with working_scope(texts.sparkSession) as scope:
        profiles = materialize(
            map_text_batches(
                texts, partial(_profile_shingle_sets, similarity), _PROFILE_SCHEMA
            )
        )
        by_digest = profiles.where("n_shingles > 0").groupBy("digest")
        representatives = by_digest.agg(
            expr("min(key) AS leader"), expr("count(1) AS copies")
        )
        members = join_lookup(
            profiles.drop("lowest"),
            representatives.where("copies > 1"),
            ["digest"],
            "left",
        )
        members = members.selectExpr(
            "key", "n_shingles", "coalesce(leader, key) AS component"
        )
        members = scope.keep(members)

        duplicate_keys = members.where("key != component").select("key")
        distinct_profiles = join_on_key(
            profiles.where("n_shingles > 0"), duplicate_keys, "anti"
        )
        postings = distinct_profiles.select("key", explode("lowest").alias("shingle"))
        key_if_unshared = expr("IF(count(1) = 1, min(key), NULL) AS key")
        unshared_counts = (
            postings.groupBy("shingle")
            .agg(key_if_unshared)
            .dropna()
            .groupBy("key")
            .count()
        )
        with_counts = distinct_profiles.select("key", "spare").join(
            unshared_counts, "key", "left"
        )
        return members, scope.keep(
            with_counts.where("coalesce(count, 0) <= spare").select("key")
        )


def _profile_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> list[Values]:
    """Compute each set's size, digest, lowest hashes, and how many of those may be unshared.

    At most ``size - overlap`` hashes are missing from a matching set, so the lowest
    ``size - overlap + w`` hashes include the first ``w`` shared ones. A matching set has at least
    ``overlap`` elements.
    """
    shingle_sets = similarity.sets(batch["text"])
    sizes = shingle_sets.lengths
    min_overlaps = similarity.least_overlap(sizes)
    prefix_lengths = np.minimum(
        sizes - min_overlaps + 1 + sizes // _SHINGLES_PER_REQUIRED_MATCH, sizes
    )
    max_unshared = prefix_lengths - (1 + min_overlaps // _SHINGLES_PER_REQUIRED_MATCH)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    return [
        batch["key"],
        sizes,
        digests,
        shingle_sets.cut(shingle_sets.starts, prefix_lengths).to_lists(),
        max_unshared,
    ]


def _find_shared_prefixes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document and prefix shingle that is also in another document's prefix.

    ``remaining`` counts the document's shingles from this one onward. ``popularity`` is the number
    of prefixes containing the shingle, and ``hub`` is the document among those with the fewest
    unshared shingles.
    """
    with working_scope(shingle_sets.sparkSession) as scope:
        size_expr = "bigint(size(shingles)) AS size"
        postings = shingle_sets.selectExpr("key", size_expr, "shingles")
        postings = postings.selectExpr("key", "size", "explode(shingles) AS shingle")
        frequencies = postings.groupBy("shingle").count().where("count > 1")
        document_window = Window.partitionBy("key")
        frequency_window = document_window.orderBy(desc("count"), desc("shingle"))
        ranked = join_lookup(postings, frequencies, ["shingle"]).select(
            *postings.columns,
            row_number().over(frequency_window).cast("long").alias("remaining"),
            (col("size") - count("*").over(document_window)).alias("private"),
        )
        # A shingle is in the prefix if a set of only the remaining shingles would still match.
        in_prefix = similarity.is_reached(
            col("remaining"), col("size"), col("remaining")
        )
        prefixes = materialize(ranked.where(in_prefix))
        shingle_stats = prefixes.groupBy("shingle").agg(
            expr("count(1) AS popularity"), expr("min(struct(private, key)).key AS hub")
        )
        return scope.keep(
            join_lookup(prefixes, shingle_stats.where("popularity > 1"), ["shingle"])
        )


def _assign_home_shards(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document a home ``shard``, salting skewed shingles across several shards."""
    most_frequent = expr("max(struct(popularity, shingle, hub, size)) AS best")
    top_shingles = materialize(
        prefixes.groupBy("key").agg(most_frequent).select("key", "best.*")
    )
    shard_count = ceil(F.sum(expr(_WEIGHT_SQL)) / similarity.shard_shingles).alias(
        "lanes"
    )
    skewed_shingles = (
        top_shingles.groupBy("shingle").agg(shard_count).where("lanes > 1")
    )
    shard_expr = "xxhash64(shingle, pmod(xxhash64(key), coalesce(lanes, 1))) AS shard"
    with_shard_counts = join_lookup(top_shingles, skewed_shingles, ["shingle"], "left")
    return materialize(
        with_shard_counts.selectExpr("key", "size", "popularity", "hub", shard_expr)
    )


def _find_intra_shard_edges(
    shingle_sets: DataFrame, home_shards: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges within each shard.

    A shingle's ``hub`` document is replicated to all of that shingle's shards to connect them.
    """

    def search_shard(shard: pa.RecordBatch) -> tuple[Values, Values]:
        shard_sets = RaggedArray.of_lists(shard["shingles"])
        keys = shard["key"].to_numpy()
        return find_component_edges(
            ShardIndex(shard_sets, similarity.ratio), keys, shard_sets, keys
        )

    assignments = home_shards.selectExpr(
        "stack(2, key, hub) AS key", "shard"
    ).distinct()
    return map_groups(
        join_on_key(shingle_sets, assignments), ["shard"], search_shard, _EDGE_SCHEMA
    )


def _find_probe_shards(
    prefixes: DataFrame, home_shards: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the other shards each document must probe to find edges between components.

    Two matching documents have their rarest shared shingle in both prefixes. If their components
    differ, at least one is outside that shingle's largest component (``main``) and probes the
    other's shard. If both are, the one whose home shard has the lower ``popularity`` probes.
    """
    postings = prefixes.select("key", "shingle", "remaining")
    postings = join_on_key(postings, home_shards.drop("hub"))
    component_sizes = postings.groupBy("shingle", "component").count()
    shingle_stats = component_sizes.groupBy("shingle").agg(
        expr("max(struct(count, component)).component AS main"),
        expr("count(1) AS classes"),
    )
    postings = materialize(
        join_lookup(postings, shingle_stats.where("classes > 1"), ["shingle"])
    )
    target_shards = postings.groupBy("shingle", col("shard").alias("host")).agg(
        expr("max(popularity) AS host_popularity"),
        expr("bool_or(component = main) AS hosts_main"),
        expr("min(size) AS smallest"),
    )
    should_probe = expr(
        "shard != host AND (hosts_main OR popularity < host_popularity"
        " OR popularity = host_popularity AND shard < host)"
    )
    may_match = similarity.is_reached(col("remaining"), col("size"), col("smallest"))
    probes = join_lookup(
        postings.where("component != main"), target_shards, ["shingle"]
    )
    probes = probes.where(should_probe & may_match)
    return materialize(
        probes.selectExpr("key", "size", "component", "host AS shard").distinct()
    )


def _find_cross_shard_edges(
    shingle_sets: DataFrame,
    home_shards: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between the components of probe documents and those in the probed shards."""

    def search_tile(tile: pa.RecordBatch) -> tuple[Values, Values]:
        tile_sets = RaggedArray.of_lists(tile["shingles"])
        components, is_probe = to_numpy_columns(tile, "component", "visitor")
        if is_probe.all():
            return [], []
        index = ShardIndex(tile_sets.take(~is_probe), similarity.ratio)
        return find_component_edges(
            index, components[~is_probe], tile_sets.take(is_probe), components[is_probe]
        )

    return map_groups(
        _build_probe_tiles(shingle_sets, home_shards, probes, similarity),
        TILE_KEYS,
        search_tile,
        _EDGE_SCHEMA,
    )


def _build_probe_tiles(
    shingle_sets: DataFrame,
    home_shards: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Group the shingle sets of each probed shard and of its probes into size-bounded tiles."""
    columns = "key", "component", "shard AS bucket", f"{_WEIGHT_SQL} AS weight"
    members = home_shards.selectExpr(*columns, "false AS visitor")
    members = members.union(probes.selectExpr(*columns, "true AS visitor"))
    return join_on_key(shingle_sets, assign_tiles(members, similarity.shard_shingles))


def _find_pairs_in_tile(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> list[Values]:
    """Return the smaller key, larger key and similarity of each probe and indexed set that match."""
    keys, is_probe = to_numpy_columns(tile, "key", "visitor")
    if is_probe.all() or not is_probe.any():
        return [[], [], []]
    tile_sets = RaggedArray.of_lists(tile["shingles"])
    indexed_sets = tile_sets.take(~is_probe)
    indexed_keys = keys[~is_probe]
    index = ShardIndex(indexed_sets, similarity.ratio)
    candidate_mask = np.ones(len(indexed_sets), bool)
    pairs = []
    for key, query in zip(keys[is_probe], tile_sets.take(is_probe), strict=True):
        matches = np.concatenate(list(index.search(query, candidate_mask)))
        matched_sets = indexed_sets.take(matches)
        matched_keys = indexed_keys[matches]
        overlaps = matched_sets.where(np.isin(matched_sets.values, query)).lengths
        jaccard = overlaps / (len(query) + matched_sets.lengths - overlaps)
        pairs.append(
            (np.minimum(key, matched_keys), np.maximum(key, matched_keys), jaccard)
        )
    return [np.concatenate(column) for column in zip(*pairs, strict=True)]
