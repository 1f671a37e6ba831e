"""ML models for accounts and loans. Features are aggregated and materialized before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, log1p, struct, unix_date, upper

from tallyhouse.ledger.accounts import get_latest_debit_signs
from tallyhouse.ledger.turnover import IS_DEBIT, get_leg_accounts, legs
from tallyhouse.operators.learning import with_kmeans_cluster, with_logistic_score
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import materialize

_DEAL_FEATURE_COLUMNS = (
    "deal_sum",
    "product_rk",
    "department_rk",
    "deal_type_cd",
    "deal_start_date",
)


def segment_accounts(postings: DataFrame, num_segments: int = 8) -> DataFrame:
    """Compute usage features for each account and assign it a ``segment`` with k-means."""
    usage = (
        legs(postings)
        .groupBy("account_rk", "other_account_rk")
        .agg(
            count("*").alias("legs"),
            F.expr(f"count_if({IS_DEBIT}) AS debits"),
            F.expr("sum(abs(amount)) AS volume"),
        )
        .groupBy("account_rk")
        .agg(
            F.sum("legs").alias("legs"),
            F.expr("coalesce(double(sum(volume)), 0) / sum(legs) AS mean_amount"),
            count("*").alias("other_accounts"),
            F.expr("sum(debits) / sum(legs) AS debit_share"),
        )
    )
    features = [
        *map(log1p, ("legs", "mean_amount", "other_accounts")),
        col("debit_share"),
    ]
    return with_kmeans_cluster(materialize(usage), features, num_segments, "segment")


def infer_account_types(
    postings: DataFrame, accounts: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict from its postings the probability that each account is of the active (asset) type.

    ``label`` comes from the account dimension where available. Labelled accounts whose key is a
    multiple of ``holdout_modulus`` are ``held_out``: they are scored, but their labels are excluded
    from both training and other accounts' counterparty features to prevent label leakage.
    """
    labels = materialize(
        get_latest_debit_signs(accounts)
        .dropna(subset="debit_sign")
        .selectExpr(
            "*",
            "int(debit_sign > 0) AS label",
            f"account_rk % {holdout_modulus} = 0 AS held_out",
        )
    )
    counterparties = labels.where("NOT held_out").selectExpr(
        "account_rk AS other_account_rk", "debit_sign AS other_sign"
    )
    # account_rk and other_account_rk have the same distribution, so they share their hot keys.
    hot_keys = HotKeys.find(get_leg_accounts(postings), ["account_rk"])
    # When the legs differ in currency, the larger is usually in roubles, so sizes are comparable.
    sized_postings = postings.selectExpr(
        "*", "double(abs(greatest(credit_amount, debet_amount))) AS size"
    )
    typed_legs = salted_join(
        legs(sized_postings, "size"), counterparties, ["other_account_rk"], hot=hot_keys
    )
    leg_features = typed_legs.selectExpr(
        "account_rk",
        f"int({IS_DEBIT}) AS debit",
        "size",
        "int(weekday(oper_date) >= 5) AS weekend",
        "IF(account_rk = other_account_rk, NULL, other_sign) AS other_sign",
    )
    debit_log_odds = "ln((sum(debit) + 2) / (sum(1 - debit) + 2))"
    feature_exprs = {
        "activity": "ln(count(*))",
        "debit_odds": debit_log_odds,
        "debit_evidence": f"{debit_log_odds} * ln(count(*))",
        "debit_volume_share": "try_divide(sum(debit * size), sum(size))",
        "typical_size": "avg(log1p(size))",
        "weekend_share": "avg(weekend)",
        "payee_types": "sum(debit * other_sign) / (count(other_sign) + 2)",
        "payer_types": "sum((1 - debit) * other_sign) / (count(other_sign) + 2)",
    }
    account_features = materialize(
        leg_features.groupBy("account_rk")
        .agg(*(F.expr(expr).alias(name) for name, expr in feature_exprs.items()))
        .join(labels, "account_rk", "left")
        .fillna({"held_out": False})
    )
    is_training = F.expr("label IS NOT NULL AND NOT held_out")
    scored = with_logistic_score(
        account_features, is_training, [col(name) for name in feature_exprs]
    )
    return scored.select("account_rk", "label", "held_out", "score")


def predict_holiday_propensity(
    deals: DataFrame, holidays: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict each loan's probability of a repayment holiday from its earliest recorded terms.

    ``label`` indicates whether the loan had a holiday. Deals whose key is a multiple of
    ``holdout_modulus`` are ``held_out`` from training.
    """
    sort_key = struct(
        isnull("effective_from_date"), "effective_from_date", *_DEAL_FEATURE_COLUMNS
    )
    positive_labels = holidays.selectExpr("deal_rk", "1 AS label").distinct()
    loans = materialize(
        deals.dropna(subset="deal_rk")
        .groupBy("deal_rk")
        .agg(F.min(sort_key).alias("first"))
        .select("deal_rk", *(f"first.{column}" for column in _DEAL_FEATURE_COLUMNS))
        .join(positive_labels, "deal_rk", "left")
        .withColumns(
            {
                "label": F.expr("coalesce(label, 0)"),
                "held_out": F.expr(f"deal_rk % {holdout_modulus} = 0"),
                "deal_type_cd": upper("deal_type_cd"),
            }
        )
    )
    numeric_features = [F.expr("log1p(abs(deal_sum))"), unix_date("deal_start_date")]
    categorical_cols = ["product_rk", "department_rk", "deal_type_cd"]
    scored = with_logistic_score(
        loans, ~col("held_out"), numeric_features, categorical_cols
    )
    return scored.select("deal_rk", "label", "held_out", "score")
