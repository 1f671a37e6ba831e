"""Reversal detection: postings with the same accounts and amounts, but with the legs swapped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least

from tallyhouse.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    explode_range,
    get_group_limit,
    filter_rare_groups,
    salted_join,
)
from tallyhouse.sources.scratch import materialize_and_count

_MATCH_KEYS = ["account_a", "account_b", "amount_a", "amount_b"]


def match_reversals(postings: DataFrame) -> DataFrame:
    """Pair the n-th posting in each direction with the same accounts and amounts, in date order.

    Individual postings are never ranked. Cumulative daily counts per direction give each day's
    first pair number. All pairs between two such boundaries share both dates, so each window
    partition has at most two rows per calendar day and the ranges are exploded only at the end.
    """
    daily_counts = (
        _get_reversal_candidates(postings, "oper_date")
        .groupBy(*_MATCH_KEYS, "debits_a", "oper_date")
        .count()
    )
    key_window = Window.partitionBy(*_MATCH_KEYS)
    date_window = Window.partitionBy(*_MATCH_KEYS, "debits_a").orderBy("oper_date")
    pair_window = key_window.orderBy("first_no")
    directions = {"a_debited_on": "debits_a", "b_debited_on": "NOT debits_a"}
    direction_counts = [
        F.sum(expr(f"IF({condition}, count, 0)")).over(key_window)
        for condition in directions.values()
    ]
    date_cols = {
        name: F.max(expr(f"IF({condition}, oper_date, NULL)")).over(pair_window)
        for name, condition in directions.items()
    }
    pair_ranges = (
        daily_counts.withColumn("pairs", least(*direction_counts))
        .withColumn("first_no", F.sum("count").over(date_window) - col("count") + 1)
        .withColumns(
            {
                **date_cols,
                "last_no": least(lead("first_no").over(pair_window) - 1, "pairs"),
            }
        )
        .select(*_MATCH_KEYS, *date_cols, "first_no", "last_no")
    )
    return explode_range(pair_ranges, "first_no", "last_no", "pair_no").select(
        *_MATCH_KEYS, "pair_no", *date_cols
    )


def find_quick_reversals(postings: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match each distinct posting and arrival time to every reversal within ``max_delay`` after it.

    Postings are deduplicated before the join, and the join key includes the arrival day, so a
    payment that recurs for months is only compared with postings that arrived close to it.
    """
    candidates = _get_reversal_candidates(
        postings.dropna(subset="arrived_at"), "arrived_at"
    )
    arrivals, arrival_count = materialize_and_count(candidates.distinct())
    originals = arrivals.withColumn(
        "deadline", col("arrived_at") + max_delay
    ).withColumn("day", expr("explode(sequence(date(arrived_at), date(deadline)))"))
    reversals = arrivals.selectExpr(
        *_MATCH_KEYS,
        "NOT debits_a AS debits_a",
        "date(arrived_at) AS day",
        "arrived_at AS reversed_at",
    )
    within_deadline = expr("reversed_at > arrived_at AND reversed_at <= deadline")
    join_keys = [*_MATCH_KEYS, "debits_a", "day"]
    hot_keys = NO_HOT_KEYS
    if arrival_count**2 > get_group_limit(postings.sparkSession):
        original_hot_keys, reversal_hot_keys = HotKeys.of_join(
            originals, reversals, join_keys
        )
        hot_keys = HotKeys(
            {**original_hot_keys.lanes, **reversal_hot_keys.lanes},
            original_hot_keys.key_types,
        )
    pairs = salted_join(
        originals,
        reversals,
        join_keys,
        "inner",
        condition=within_deadline,
        hot=hot_keys,
        multiplies=True,
    )
    return pairs.selectExpr(
        "IF(debits_a, account_b, account_a) AS credit_account_rk",
        "IF(debits_a, account_a, account_b) AS debet_account_rk",
        "IF(debits_a, amount_b, amount_a) AS credit_amount",
        "IF(debits_a, amount_a, amount_b) AS debet_amount",
        "arrived_at",
        "reversed_at",
    )


def _get_reversal_candidates(postings: DataFrame, time_col: str) -> DataFrame:
    """Return postings that may have a reversal, with their legs ordered by account key."""
    debits_a = "debet_account_rk < credit_account_rk"
    normalized = (
        postings.dropna(subset=["credit_amount", "debet_amount"])
        .where("debet_account_rk != credit_account_rk")
        .selectExpr(
            "least(debet_account_rk, credit_account_rk) AS account_a",
            "greatest(debet_account_rk, credit_account_rk) AS account_b",
            f"IF({debits_a}, debet_amount, credit_amount) AS amount_a",
            f"IF({debits_a}, credit_amount, debet_amount) AS amount_b",
            f"{debits_a} AS debits_a",
            time_col,
        )
    )
    return filter_rare_groups(
        normalized, _MATCH_KEYS, having=F.min("debits_a") != F.max("debits_a")
    )
