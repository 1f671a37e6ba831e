"""Approximate aggregations using mergeable sketches, which avoid shuffling individual postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tallyhouse.functions.dates import DateSet
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.ledger.accounts import build_account_timeline, with_leg_attributes
from tallyhouse.ledger.turnover import IS_DEBIT, get_leg_accounts
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.skew import NO_HOT_KEYS, salted_join
from tallyhouse.sources.scratch import materialize_and_count

# 2^14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def estimate_active_accounts(
    postings: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active accounts per business day over trailing calendar-day windows.

    Builds one HyperLogLog sketch per day and unions the daily sketches within each window.
    """
    daily_sketches = (
        get_leg_accounts(postings)
        .groupBy("oper_date")
        .agg(
            expr(f"count_if({IS_DEBIT}) AS postings"),
            hll_sketch_agg("account_rk", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    merged_sketches = {
        size: hll_union_agg(expr(f"IF(age < {size}, sketch, NULL)"))
        for size in window_sizes
    }
    estimates = [
        hll_sketch_estimate(merged_sketches[size]).alias(f"active_{size}d")
        for size in window_sizes
    ]
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(max(window_sizes))))))
        .groupBy(date_add("oper_date", "age").alias("oper_date"))
        .agg(expr("sum(IF(age = 0, postings, 0)) AS postings"), *estimates)
        .where("postings > 0")
    )


def estimate_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 debit amounts per ledger prefix and currency.

    Spark's quantile sketch stores doubles. For groups whose amounts lose precision when cast to
    double, a second scan maps the estimates back to actual decimal amounts.
    """
    group_cols = ["ledger_prefix", "currency_code"]
    timeline = build_account_timeline(
        accounts, DateSet.found_in(postings, "oper_date"), *group_cols
    )
    postings_with_amount = postings.dropna(subset="debet_amount")
    debits = with_leg_attributes(postings_with_amount, timeline, "debet").selectExpr(
        *(f"debet_{column} AS {column}" for column in group_cols),
        "debet_amount",
        "double(debet_amount) AS amount",
    )
    approx_quantiles = debits.groupBy(*group_cols).agg(
        count("*").alias("postings"),
        percentile_approx(
            "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("near"),
        expr(
            f"bool_and(try_cast(amount AS {MONEY_TYPE}) <=> debet_amount) AS lossless"
        ),
    )
    approx_quantiles, lossy_group_count = materialize_and_count(
        approx_quantiles, expr("NOT lossless")
    )
    indexed_names = list(enumerate(_QUANTILES))
    lossless_quantiles = approx_quantiles.where("lossless").selectExpr(
        *group_cols,
        "postings",
        *(
            f"CAST(near[{index}] AS {MONEY_TYPE}) AS {name}"
            for index, name in indexed_names
        ),
    )
    if not lossy_group_count:
        return lossless_quantiles
    lossy_quantiles = approx_quantiles.where("NOT lossless")
    decimal_aggs = [
        expr(f"min(debet_amount) FILTER (WHERE amount = near[{index}]) AS {name}")
        for index, name in indexed_names
    ]
    lossy_debits = salted_join(
        debits, lossy_quantiles, group_cols, "inner", hot=NO_HOT_KEYS, match_nulls=True
    )
    return lossless_quantiles.unionByName(
        lossy_debits.groupBy(*group_cols, "postings").agg(*decimal_aggs)
    )


def find_frequent_accounts(postings: DataFrame, one_in: int = 100) -> DataFrame:
    """Find accounts that appear on the credit or debit side of at least 1/``one_in`` of postings.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second scan
    counts only the candidates, so the counts are exact and no other accounts are shuffled.
    """
    account_cols = ["credit_account_rk", "debet_account_rk"]
    credit_candidates, debit_candidates = postings.freqItems(
        account_cols, support=0.5 / one_in
    ).first()
    candidates_sql = (
        ", ".join(f"{account}L" for account in {*credit_candidates, *debit_candidates})
        or "NULL"
    )
    return (
        get_leg_accounts(postings)
        .where(f"account_rk IN ({candidates_sql})")
        .groupBy("side", "account_rk")
        .agg(
            count("*").alias("postings"), expr(f"{postings.count()}L AS total_postings")
        )
        .where(f"postings * {one_in} >= total_postings")
    )


def sample_postings_for_audit(
    postings: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by business day, with each day's posting count."""
    sampled = stratified_sample(postings, "oper_date", one_in, seed)
    return sampled.withColumnRenamed("stratum_size", "day_postings")
