"""Incremental exact deduplication against immutable snapshots of earlier batches.

Texts are compared as bytes after lower-casing A-Z; null is treated as empty. A snapshot stores each
distinct text once, bucketed by digest, with a binary fuse filter per bucket. Only a batch's digests
are checked against the filters. A text is shuffled only if its digest passes a filter or occurs
more than once in the batch. It is then compared byte by byte, so hash collisions cannot affect the
result.

``find_duplicates`` and ``drop_duplicates`` process a whole table. For incremental loads, call
``match_batch`` and ``Snapshot.write`` for each batch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    percentile_approx,
    pmod,
)

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.frames import KeyedFrame, join_on_key, join_lookup, working_scope
from tallyhouse.llm.fuse_filter import FuseFilter
from tallyhouse.llm.workers import Values, map_groups, prepare_workers, make_text_udf
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import (
    SALT_COLUMN,
    NO_HOT_KEYS,
    replicate_per_salt,
    get_shuffle_partitions,
)
from tallyhouse.sources.scratch import ScratchScope, materialize, materialize_and_count

_TEXT_SCHEMA = "bucket int, probe long, text_id long, body binary"
_FILTER_SCHEMA = "bucket int, buckets int, filter binary"
_MAX_LISTED_BUCKETS = 500
_TEXTS_PER_SALT = 64


def sha256(body: memoryview) -> bytes:
    return hashlib.sha256(body).digest()


@dataclass(frozen=True)
class Snapshot:
    """The new texts from one batch and their filters. A *probe* is a 64-bit hash of a digest."""

    texts: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def write(
        cls, path: str, batch: DataFrame, matches: DataFrame, bucket_texts: int = 8192
    ) -> Snapshot:
        """Write the texts that ``match_batch`` identified as new to a new directory."""
        new_keys = matches.where("key = text_id").selectExpr(
            "key", "xxhash64(digest) AS probe"
        )
        n_buckets = max(math.ceil(new_keys.count() / bucket_texts), 1)
        new_keys = new_keys.withColumn(
            "bucket", pmod("probe", lit(n_buckets)).cast("int")
        )

        texts = _with_normalised_text(batch, new_keys).selectExpr(
            "bucket", "probe", "key AS text_id", "body"
        )
        bucketed = texts.repartitionById(
            min(n_buckets, get_shuffle_partitions(batch.sparkSession)), "bucket"
        )
        bucketed.sortWithinPartitions("bucket").write.parquet(f"{path}/texts")

        def build_filter(group: pa.RecordBatch) -> list[Values]:
            fuse_filter = FuseFilter.of(group["probe"].to_numpy())
            return [group["bucket"][:1], [n_buckets], [fuse_filter.to_bytes()]]

        filters = map_groups(
            new_keys.drop("key"), ["bucket"], build_filter, _FILTER_SCHEMA
        )
        filters.write.parquet(f"{path}/filters")
        return cls.open(batch.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        (n_buckets,) = filters.select("buckets").first() or (1,)
        return cls(
            spark.read.schema(_TEXT_SCHEMA).parquet(f"{path}/texts"), filters, n_buckets
        )

    def screen(
        self, probes: DataFrame, count: int, group_probes: int = 50_000
    ) -> DataFrame:
        """Filter ``count`` distinct probes down to those the snapshot may contain.

        Each filter is cogrouped with its bucket's probes, with salting if the batch is much larger
        than the snapshot. No task has to load all the filters.
        """
        prepare_workers(probes.sparkSession)
        n_salts = lit(max(math.ceil(count / (self.buckets * group_probes)), 1))
        salted = probes.select(
            "probe",
            pmod("probe", lit(self.buckets)).cast("int").alias("bucket"),
            pmod(F.hash("probe"), n_salts).alias(SALT_COLUMN),
        )
        filters = replicate_per_salt(self.filters, n_salts).groupBy(
            "bucket", SALT_COLUMN
        )
        return (
            salted.groupBy("bucket", SALT_COLUMN)
            .cogroup(filters)
            .applyInArrow(_filter_probes, "probe long")
        )

    def texts_of(self, probes: DataFrame) -> DataFrame:
        """Return the stored texts matching ``probes``, pruning buckets if only a few are needed."""
        buckets = probes.select(pmod("probe", lit(self.buckets))).distinct()
        bucket_ids = [bucket for (bucket,) in buckets.take(_MAX_LISTED_BUCKETS + 1)]
        predicate = col("bucket").isin(bucket_ids) | lit(
            len(bucket_ids) > _MAX_LISTED_BUCKETS
        )
        return join_lookup(
            self.texts.where(predicate), probes, ["probe"], "semi", hot=NO_HOT_KEYS
        )


def match_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    digest: Callable[[memoryview], bytes] = sha256,
) -> DataFrame:
    """Compute the ``digest`` and ``text_id`` for each (``key``, ``text``) row of a batch.

    Keys must be integers that are unique across all batches. Equal texts share a ``text_id``: the
    text's largest key in the batch where it first appeared. All batches must use the same digest
    function.
    """

    def compute_digests(texts: pa.Array) -> list[bytes]:
        return [digest(body.data) for body in _normalise_texts(texts)]

    spark = batch.sparkSession
    with working_scope(spark) as scope:
        digest_udf = make_text_udf(spark, compute_digests, "binary")
        digests = materialize(batch.select("key", digest_udf("text").alias("digest")))
        keyed_probes = digests.selectExpr("key", "xxhash64(digest) AS probe")
        probes, count = materialize_and_count(keyed_probes.groupBy("probe").count())
        filter_hits = [
            materialize(snapshot.screen(probes, count)) for snapshot in snapshots
        ]
        duplicate_probes = probes.where("count > 1")
        candidate_probes = (
            union_all([duplicate_probes, *filter_hits])
            .groupBy("probe")
            .agg(_salt_count(spark))
        )
        candidates = materialize(
            _with_normalised_text(
                batch, join_lookup(keyed_probes, candidate_probes, ["probe"])
            )
        )

        groups = candidates.groupBy("probe", "body", "lanes").agg(
            F.max("key").alias("text_id")
        )
        for snapshot, hits in zip(snapshots, filter_hits, strict=True):
            stored = snapshot.texts_of(hits).selectExpr(
                "probe", "body", "text_id AS stored"
            )
            groups = groups.join(stored, ["probe", "body"], "left")
            groups = groups.withColumn("text_id", coalesce("stored", "text_id")).drop(
                "stored"
            )

        salted = candidates.withColumn(SALT_COLUMN, pmod(F.hash("key"), "lanes"))
        verified = salted.join(
            replicate_per_salt(groups, col("lanes")), ["probe", "body", SALT_COLUMN]
        )
        matches = digests.join(verified.select("key", "text_id"), "key", "left")
        return scope.keep(matches.withColumn("text_id", coalesce("text_id", "key")))


def find_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Among rows whose full texts are equal, the one with the largest id is kept; null ids sort first.
    Exactly one row per group is ``kept``, even if entire rows are duplicated. Other columns are
    ignored, and an empty input returns an empty result.
    """
    with working_scope(documents.sparkSession) as scope:
        keyed = KeyedFrame(documents, id_column, nulls_first=True)
        results = _compute_dedup_results(keyed.texts(text_column), scope)
        return scope.keep(
            keyed.with_ids(results, {"key": id_column, "keep": "keep_id"})
        )


def drop_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all columns unchanged."""
    keyed = KeyedFrame(documents, id_column, nulls_first=True)
    with working_scope(documents.sparkSession) as scope:
        results = _compute_dedup_results(keyed.texts(text_column), scope)
        dropped_keys = scope.keep(results.where("NOT kept").select("key"))
    return keyed.join(dropped_keys, "anti")


def _compute_dedup_results(texts: DataFrame, scope: ScratchScope) -> DataFrame:
    """Deduplicate in two batches, matching the newer half against a snapshot of the older half."""
    (median,) = texts.agg(percentile_approx("key", 0.5, 100)).first()
    is_older = col("key") <= (median or 0)
    older = texts.where(is_older)
    newer = texts.where(~is_older)
    older_matches = match_batch(older)
    snapshot = Snapshot.write(scope.new_folder(), older, older_matches)
    matches = older_matches.union(match_batch(newer, [snapshot]))

    groups = matches.groupBy("text_id").agg(
        expr("max(key) AS keep"), expr("count(1) AS size")
    )
    return join_lookup(
        matches, groups.where("size > 1"), ["text_id"], "left"
    ).selectExpr(
        "key",
        "coalesce(keep, key) AS keep",
        "coalesce(size, 1) AS group_size",
        "coalesce(keep, key) = key AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _salt_count(spark: SparkSession) -> Column:
    """Return the number of salts used to distribute byte comparisons of a probe's ``count`` rows."""
    n_salts = ceil(coalesce(F.max("count"), lit(1)) / _TEXTS_PER_SALT)
    return least(n_salts, lit(get_shuffle_partitions(spark))).alias("lanes")


def _normalise_texts(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_texts(pc.ascii_lower(texts))


def _with_normalised_text(batch: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``keys_df`` to the batch on ``key`` and add the normalised text bytes as ``body``."""
    normalise_udf = make_text_udf(
        batch.sparkSession, lambda texts: _normalise_texts(texts).to_binary(), "binary"
    )
    return join_on_key(batch, keys_df).select(
        *keys_df.columns, normalise_udf("text").alias("body")
    )


def _filter_probes(probes: pa.Table, filters: pa.Table) -> pa.Table:
    probes = probes.select(["probe"])
    if not (len(probes) and len(filters)):
        return probes[:0]
    fuse_filter = FuseFilter.from_bytes(filters["filter"][0].as_py())
    return probes.filter(fuse_filter.may_hold(probes["probe"].to_numpy()))
