"""Resample sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The
fractional parts are rounded in pairs: probability mass is randomly shifted between two documents
until one reaches 0 or 1, preserving each document's expected word count and their combined total.
Each group of documents leaves at most one unrounded fraction, and these are combined in a tree
reduction. Based on Deville and Tillé (1998).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.llm.frames import (
    KeyedFrame,
    join_lookup,
    with_row_index,
    unique_column_name,
    working_scope,
)
from tallyhouse.llm.words import count_words
from tallyhouse.llm.workers import Values, map_groups, make_text_udf
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize, materialize_and_count

_FRACTION_SCHEMA = (
    "key long, size long, tree long, node long, nodes long, chance double"
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of ``budget_share`` times the total word count across sources.

    ``weights`` maps sources to weights, and unlisted sources default to 0. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. Each target is
    capped at ``max_copies`` times the source's word count, and the excess is redistributed to the
    other sources by weight. Each node of the reduction tree combines about ``fan_in`` fractions.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 2048

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget_share, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "a recipe needs weights, no negative number and a fan-in from 2"
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and
    ``source``. Sizes are word counts, and ``taken`` is ``size * copies``. A source's sampled word
    count is within half a document of its target, and results are deterministic regardless of
    input partitioning.

    Null is treated as its own source, and a text that is null or has no words gets zero copies.
    Rows with null or duplicate ids are treated as separate documents. Other columns are ignored,
    and empty input produces an empty result.
    """
    with working_scope(documents.sparkSession) as scope:
        keyed = KeyedFrame(documents, id_column)
        plan = _build_mix_plan(keyed, config, text_column, source_column)
        return scope.keep(keyed.with_ids(plan, {"key": id_column}))


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row the number of times given by ``plan_mix``, with all columns unchanged."""
    keyed = KeyedFrame(documents, id_column)
    copies_column = unique_column_name(documents, "_copies")
    copy_index_column = unique_column_name(documents, "_copy")
    with working_scope(documents.sparkSession) as scope:
        plan = _build_mix_plan(keyed, config, text_column, source_column)
        sampled = scope.keep(
            plan.where("copies > 0").select("key", col("copies").alias(copies_column))
        )
    copy_index = explode(sequence(lit(1), copies_column))
    return (
        keyed.join(sampled, "inner")
        .withColumn(copy_index_column, copy_index)
        .drop(copies_column, copy_index_column)
    )


def pivotal_sample(
    sizes: Sequence[int], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, using one uniform draw per item."""
    probs = list(probs)
    pivot = 0
    for i in range(1, len(probs)):
        mass = sizes[pivot] * probs[pivot] + sizes[i] * probs[i]
        # Bounds on the pivot's expected word count once one of the two items is rounded.
        lower = max(mass - sizes[i], 0.0)
        upper = min(mass, sizes[pivot])
        pivot_increases = (
            draws[i] * (upper - lower) < sizes[pivot] * probs[pivot] - lower
        )
        recipient, donor = (pivot, i) if pivot_increases else (i, pivot)
        if mass >= sizes[recipient]:
            probs[recipient], probs[donor] = 1.0, min(
                (mass - sizes[recipient]) / sizes[donor], 1.0
            )
            pivot = donor
        else:
            probs[recipient], probs[donor] = mass / sizes[recipient], 0.0
            pivot = recipient
    return probs


def _build_mix_plan(
    keyed: KeyedFrame, config: MixConfig, text_column: str, source_column: str
) -> DataFrame:
    word_count_udf = make_text_udf(keyed.rows.sparkSession, count_words, "long")
    text, source = (
        col(column).cast("string") for column in (text_column, source_column)
    )
    document_sizes = materialize(keyed.select(size=word_count_udf(text), source=source))
    agg_exprs = "sum(size) AS source_size", "count(1) AS members", "min(key) AS tree"
    sources = _with_targets(
        document_sizes.groupBy("source").agg(*map(expr, agg_exprs)), config
    )
    sampling_rates = join_lookup(document_sizes, sources, ["source"], match_nulls=True)
    sampling_rates = sampling_rates.withColumn(
        "rate", expr("IF(size > 0, target / source_size, 0)")
    )

    fractions = sampling_rates.withColumn("chance", expr("rate - floor(rate)")).where(
        "chance > 0"
    )
    plan = sampling_rates.join(_round_fractions(fractions, config), "key", "left")
    plan = plan.withColumn("copies", expr("int(floor(rate) + coalesce(chance, 0))"))
    return plan.selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources use the remaining budget.
    """
    cap = col("source_size").cast("double") * config.max_copies
    sources = materialize(_with_weights(sources, config.weights).withColumn("cap", cap))
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            target = least("cap", col("weight") * words_per_weight)
            return sources.withColumn("target", target).drop("cap", "weight")
        words_per_weight = max(
            words_per_weight,
            (config.budget_share * total_words - capped_words) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = create_dataframe(
            sources.sparkSession, weight_rows, "name string, weight double"
        )
        joined = sources.join(weight_lookup, expr("source <=> name"), "left")
        return joined.drop("name").fillna({"weight": 0.0})
    weight_array = lit([float(weight) for weight in weights])
    ranked = with_row_index(sources, [asc_nulls_last("source")], "rank")
    weight = get(weight_array, (col("rank") % len(weights)).cast("int"))
    return ranked.withColumn("weight", weight).drop("rank")


def _round_fractions(fractions: DataFrame, config: MixConfig) -> DataFrame:
    """Round ``chance`` to 0 or 1 for each ``key``, reducing one tree per source level by level."""
    leaf_expr = f"xxhash64({config.seed}, key) AS node"
    pending = fractions.selectExpr(
        "key", "size", "tree", leaf_expr, "members AS nodes", "chance"
    )
    is_fractional = expr("chance > 0 AND chance < 1")
    rounded_by_level: list[DataFrame] = []
    while True:
        draw_expr = f"shiftrightunsigned(xxhash64({config.seed}, {len(rounded_by_level)}, key), 11) / pow(2, 53)"
        parents = pending.withColumn("nodes", ceil(col("nodes") / config.fan_in))
        parents = parents.withColumns(
            {"node": pmod("node", "nodes"), "draw": expr(draw_expr)}
        )
        reduced = map_groups(parents, ["tree", "node"], _reduce_node, _FRACTION_SCHEMA)
        reduced, pending_count = materialize_and_count(reduced, is_fractional)
        rounded_by_level.append(reduced.where(~is_fractional).select("key", "chance"))
        if not pending_count:
            return reduce(DataFrame.union, rounded_by_level)
        pending = reduced.where(is_fractional)


def _reduce_node(members: pa.RecordBatch) -> list[Values]:
    """Apply pivotal sampling to one node of the reduction tree.

    Documents are processed longest first, so the unrounded fraction tends to belong to a short one.
    """
    members = members.sort_by([("size", "descending"), ("key", "ascending")])
    probs = pivotal_sample(
        *(members[name].tolist() for name in ("size", "chance", "draw"))
    )
    is_root = members["nodes"][0].as_py() == 1
    if is_root:
        probs = [float(prob >= 0.5) for prob in probs]
    return [*members.select(["key", "size", "tree", "node", "nodes"]).columns, probs]
