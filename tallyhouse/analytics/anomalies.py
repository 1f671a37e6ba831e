"""Anomaly scoring of postings against the history of the debited account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, lit, log, log1p

from tallyhouse.analytics.controls import with_rouble_amounts
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import materialize

_WORKING_HOURS = (7, 20)
# Timing is encoded as one of eight slots using three flags: weekend, out of hours and backdated.
_TIME_SLOTS = range(8)
_TIME_SLOT_SQL = f"""
    int(weekday(oper_date) >= 5)
    + 2 * int((hour(arrived_at) NOT BETWEEN {_WORKING_HOURS[0]} AND {_WORKING_HOURS[1]}) IS TRUE)
    + 4 * int((date(arrived_at) > oper_date) IS TRUE)
"""
# Weight of the bank-wide prior, in postings, used to smooth per-account statistics.
_PRIOR_POSTINGS = 3


def add_anomaly_scores(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each posting's rouble amount and anomaly score (surprisal, in nats).

    ``score`` is the sum of three components that explain it to an auditor: ``amount_score`` for
    the rouble amount, ``timing_score`` for the day, hour and delay, and ``counterparty_score`` for
    the credited account. Account statistics are leave-one-out, so an outlier cannot mask itself.
    Statistics for accounts with few postings are shrunk towards the bank-wide prior.
    """
    account_keys = ["debet_account_rk"]
    pair_keys = ["debet_account_rk", "credit_account_rk"]
    features = with_rouble_amounts(postings, accounts, rates, "debet").selectExpr(
        "*",
        "signum(debet_rub) * log1p(abs(debet_rub)) AS size",
        f"{_TIME_SLOT_SQL} AS slot",
    )
    agg_exprs = {
        "postings": "count(*)",
        "sized": "count(size)",
        "size_sum": "sum(size)",
        "square_sum": "sum(size * size)",
        **{f"slot_{slot}": f"count_if(slot = {slot})" for slot in _TIME_SLOTS},
    }
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in agg_exprs]
    pair_stats = materialize(
        features.groupBy(*pair_keys).agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
    )
    account_stats = materialize(
        pair_stats.groupBy(*account_keys).agg(*sum_exprs, count("*").alias("payees"))
    )
    global_stats = account_stats.agg(*sum_exprs).first().asDict()

    pair_counts = pair_stats.selectExpr(*pair_keys, "postings AS pair_postings")
    enriched = salted_join(
        features, pair_counts, pair_keys, hot=HotKeys.find(postings, pair_keys)
    )
    enriched = salted_join(
        enriched, account_stats, account_keys, hot=HotKeys.find(postings, account_keys)
    )
    score_cols = {
        "amount_score": _amount_surprisal(global_stats),
        "timing_score": _timing_surprisal(global_stats),
        "counterparty_score": _counterparty_surprisal(),
    }
    return enriched.withColumns(score_cols).selectExpr(
        *postings.columns,
        "debet_rub",
        *score_cols,
        f"{' + '.join(score_cols)} AS score",
    )


def _amount_surprisal(global_stats: dict[str, float]) -> Column:
    """Return the drop in log density from the account's mean log amount (Student's t, 4 df)."""
    prior_weight = _PRIOR_POSTINGS / max(global_stats["sized"], 1)
    total_weight = F.expr(f"sized - 1 + {_PRIOR_POSTINGS}")
    mean = (
        F.expr("size_sum - size") + prior_weight * global_stats["size_sum"]
    ) / total_weight
    mean_square = (
        F.expr("square_sum - size * size") + prior_weight * global_stats["square_sum"]
    ) / total_weight
    variance = greatest(mean_square - mean**2, lit(0.01))
    return coalesce(2.5 * log1p((col("size") - mean) ** 2 / variance / 4), lit(0.0))


def _timing_surprisal(global_stats: dict[str, float]) -> Column:
    prior_probs = [
        (global_stats[f"slot_{slot}"] + 1)
        / (global_stats["postings"] + len(_TIME_SLOTS))
        for slot in _TIME_SLOTS
    ]
    slot = col("slot")
    leave_one_out_count = array(*(f"slot_{slot}" for slot in _TIME_SLOTS))[slot] - 1
    smoothed_count = leave_one_out_count + _PRIOR_POSTINGS * lit(prior_probs)[slot]
    return log(F.expr(f"postings - 1 + {_PRIOR_POSTINGS}") / smoothed_count)


def _counterparty_surprisal() -> Column:
    """Return the Witten-Bell surprisal of a new payee, based on the account's new-payee rate.

    The score decays with each additional payment to the same payee.
    """
    return F.expr("ln((postings - 1 + payees) / payees) / pair_postings")
