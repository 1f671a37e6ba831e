"""Tests for sketch accuracy, sampling probabilities and model performance on holdout data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, translate, when

from tallyhouse.analytics import models
from tallyhouse.analytics.anomalies import add_anomaly_scores
from tallyhouse.analytics.forecast import forecast_volumes
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.dates import Period
from tallyhouse.operators import learning
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.plans import estimates
from tallyhouse.plans.catalog import PLANS, get_reference_sql
from tallyhouse.plans.common_sql import day_versions, legs
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.tables import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    DEALS,
    LOAN_HOLIDAYS,
    POSTINGS,
    RATES,
)
from tests.awkward_bank import write_dataset
from tests.support import (
    connect_duckdb,
    make_table_df,
    describe_mismatch,
    collect_row_multiset,
)

DEBITS_SQL = f"""
WITH {day_versions()}
SELECT p.oper_date, ledger_prefix, currency_code, debet_amount FROM ft_posting_f p
LEFT JOIN day_versions v ON v.account_rk = debet_account_rk AND v.oper_date = p.oper_date
"""


@pytest.fixture(scope="module")
def bank_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["bank_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def _compute_roc_auc(scored_df):
    holdout_pdf = scored_df.where("held_out").toPandas()
    is_positive = holdout_pdf.label == 1
    u_statistic = (
        holdout_pdf.score.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def _collect_scores(scored_df):
    return {row[0]: row.score for row in scored_df.collect()}


@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if not get_reference_sql(plan)]
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    write_dataset(tmp_path, {})
    assert PLANS[name](spark, str(tmp_path)).collect() == []


def test_approx_active_accounts_are_within_five_percent(spark, any_dir):
    exact_counts = connect_duckdb(any_dir).sql(f"""
        WITH {legs()}
        SELECT d.oper_date, count(*) FILTER (l.oper_date = d.oper_date) // 2,
               count(DISTINCT account_rk) FILTER (l.oper_date = d.oper_date),
               count(DISTINCT account_rk) FILTER (l.oper_date > d.oper_date - 7),
               count(DISTINCT account_rk)
        FROM (SELECT DISTINCT oper_date FROM legs) d
        JOIN legs l ON l.oper_date BETWEEN d.oper_date - 29 AND d.oper_date GROUP BY 1 ORDER BY 1
    """)
    approx_rows = sorted(estimates.approx_active_accounts(spark, any_dir).collect())
    for row, expected in zip(approx_rows, exact_counts.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, any_dir):
    amounts_sql = f"""
        SELECT ledger_prefix, currency_code, list(debet_amount ORDER BY debet_amount)
        FROM ({DEBITS_SQL}) WHERE debet_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        row[:2]: row[2] for row in connect_duckdb(any_dir).sql(amounts_sql).fetchall()
    }
    approx_rows = estimates.approx_amount_quantiles(spark, any_dir).collect()
    assert Counter(row[:2] for row in approx_rows) == Counter(list(amounts_by_group))
    for row in approx_rows:
        amounts = amounts_by_group[row[:2]]
        tolerance = 0.005 * len(amounts) + 1
        assert row.postings == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_busiest_accounts_match_exact_one_percent_heavy_hitters(spark, any_dir):
    expected_sql = f"""
        WITH {legs()}
        SELECT side, account_rk, count(*) AS postings,
               (SELECT count(*) FROM ft_posting_f) AS total_postings
        FROM legs GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM ft_posting_f)"""
    actual_df = estimates.approx_busiest_accounts(spark, any_dir)
    assert describe_mismatch(actual_df, connect_duckdb(any_dir), expected_sql) is None


def test_audit_sample_draws_daily_quota_from_input_rows(spark, any_dir):
    postings = collect_row_multiset(read_table(spark, any_dir, ARRIVED_POSTINGS))
    daily_counts = Counter(row[0] for row in postings.elements())
    sample = estimates.audit_sample(spark, any_dir).collect()
    assert Counter(row[:-1] for row in sample) <= postings
    assert Counter((row.oper_date, row.day_postings) for row in sample) == {
        (day, count): math.ceil(count / 100) for day, count in daily_counts.items()
    }


@pytest.mark.usefixtures("small_groups")
def test_sample_is_unbiased_for_duplicates_and_independent_of_partitioning_and_margin(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "id % 2 AS stratum", "IF(id < 10000, -1, id) AS value"
    )
    sample = collect_row_multiset(stratified_sample(df, "stratum", 20))
    duplicate_count = sum(
        count for (_, value, _), count in sample.items() if value == -1
    )
    assert abs(duplicate_count - 500) < 5 * math.sqrt(500)
    assert (
        collect_row_multiset(
            stratified_sample(df.repartition(3), "stratum", 20, margin=-3)
        )
        == sample
    )
    assert collect_row_multiset(stratified_sample(df, "stratum", 20, seed=1)) != sample


def test_segments_are_compact_and_features_match_reference(spark, bank_dir):
    segments_df = estimates.account_segments(spark, bank_dir)
    features_sql = f"""
        WITH {legs()}
        SELECT account_rk, count(*) AS legs, avg(abs(coalesce(amount, 0)))::DOUBLE AS mean_amount,
               count(DISTINCT other_account_rk) AS other_accounts,
               avg((side = 'D')::INT) AS debit_share
        FROM legs GROUP BY 1"""
    assert (
        describe_mismatch(
            segments_df.drop("segment"), connect_duckdb(bank_dir), features_sql
        )
        is None
    )

    pdf = segments_df.toPandas()
    points = np.c_[
        np.log1p(pdf[["legs", "mean_amount", "other_accounts"]]), pdf.debit_share
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(8))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[range(len(points)), pdf.segment].sum() < 0.5 * (points**2).sum()
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.95


def test_account_type_model_learns_without_holdout_label_leakage(spark, bank_dir):
    scored_df = estimates.account_type_inference(spark, bank_dir)
    assert _compute_roc_auc(scored_df) > 0.7
    assert not scored_df.where("label IS NULL AND score BETWEEN 0 AND 1").isEmpty()

    postings, accounts = read_tables(spark, bank_dir, POSTINGS, ACCOUNTS)
    opposite_type = translate("char_type", ACTIVE + PASSIVE, PASSIVE + ACTIVE)
    flipped_type = when(expr("account_rk % 5 = 0"), opposite_type).otherwise(
        col("char_type")
    )
    rescored_df = models.infer_account_types(
        postings, accounts.withColumn("char_type", flipped_type)
    )
    assert _collect_scores(rescored_df) == pytest.approx(_collect_scores(scored_df))


def test_holiday_propensity_model_learns_without_holdout_label_leakage(spark, bank_dir):
    scored_df = estimates.loan_holiday_propensity(spark, bank_dir)
    assert _compute_roc_auc(scored_df) > 0.8

    deals, holidays = read_tables(spark, bank_dir, DEALS, LOAN_HOLIDAYS)
    rescored_df = models.predict_holiday_propensity(
        deals, holidays.where("deal_rk % 5 != 0")
    )
    assert _collect_scores(rescored_df) == pytest.approx(_collect_scores(scored_df))


@pytest.mark.parametrize(
    "plan", [estimates.account_type_inference, estimates.loan_holiday_propensity]
)
def test_rows_with_nulls_get_valid_scores(spark, awkward_dir, plan):
    scores = _collect_scores(plan(spark, awkward_dir))
    assert scores and all(0 <= score <= 1 for score in scores.values())


def test_forecast_beats_mean_baseline_without_lookahead(spark, bank_dir):
    forecast = estimates.ledger_volume_forecast(spark, bank_dir).collect()
    debits = (
        connect_duckdb(bank_dir)
        .sql(f"SELECT ledger_prefix, oper_date FROM ({DEBITS_SQL})")
        .fetchall()
    )
    train_period = Period(date(2018, 1, 1), date(2018, 2, 28))
    test_period = Period.month_of(date(2018, 3, 1))
    train_counts = Counter(p for p, day in debits if p and day in train_period)
    actual_counts = Counter(debits)
    assert sorted(row[:3] for row in forecast) == sorted(
        (prefix, day, actual_counts[prefix, day])
        for prefix in train_counts
        for day in test_period
    )
    abs_error = sum(abs(row.actual - row.forecast) for row in forecast)
    assert abs_error < 0.85 * sum(
        abs(row.actual - train_counts[row[0]] / len(train_period)) for row in forecast
    )

    postings, accounts = read_tables(spark, bank_dir, POSTINGS, ACCOUNTS)
    train_only_df = forecast_volumes(
        postings.where(train_period.holds("oper_date")),
        accounts,
        train_period,
        test_period,
    )
    assert {row[:2]: row.forecast for row in train_only_df.collect()} == pytest.approx(
        {row[:2]: row.forecast for row in forecast}
    )


def test_each_anomaly_type_ranks_highest_on_its_score_component(spark):
    weekdays = [day for day in Period.month_of(date(2018, 1, 1)) if day.weekday() < 5]
    normal_postings = [
        (day, 2, 1, None, 100 + day.day, datetime(2018, 1, day.day, hour))
        for day in weekdays
        for hour in (10, 15)
    ]
    anomalies = {
        "amount_score": ("2018-01-10", 2, 1, 1, 900_000, "2018-01-10 11:00"),
        "timing_score": ("2018-01-14", 2, 1, 2, 110, "2018-01-14 03:00"),
        "counterparty_score": ("2018-01-11", 9, 1, 3, 110, "2018-01-11 11:00"),
    }
    scored_rows = add_anomaly_scores(
        make_table_df(spark, ARRIVED_POSTINGS, [*normal_postings, *anomalies.values()]),
        make_table_df(
            spark,
            ACCOUNTS,
            [("2017-01-01", "2050-12-31", 1, "40702", PASSIVE, 1, "810")],
        ),
        make_table_df(spark, RATES, []),
    ).collect()
    for score_col, posting in anomalies.items():
        assert (
            max(scored_rows, key=lambda row: row[score_col]).credit_amount == posting[3]
        )
    top_rows = sorted(scored_rows, key=lambda row: row.score)[-3:]
    assert {row.credit_amount for row in top_rows} == {1, 2, 3}


@pytest.mark.usefixtures("small_groups")
def test_every_posting_gets_one_finite_anomaly_score(spark, awkward_dir):
    scored_rows = estimates.posting_anomaly_scores(spark, awkward_dir).collect()
    postings = read_table(spark, awkward_dir, ARRIVED_POSTINGS)
    assert Counter(
        row[: len(postings.columns)] for row in scored_rows
    ) == collect_row_multiset(postings)
    assert all(0 <= row.score < math.inf for row in scored_rows)


def test_fit_warns_only_when_iteration_limit_is_reached(spark, recwarn):
    df = spark.range(300).selectExpr("sqrt(id) AS x", "int(id % 7 < id / 50) AS label")
    features = [col("x")]
    is_train = lit(True)
    one_iteration = learning.StoppingCriteria(1e-9, max_iterations=1)
    learning.with_kmeans_cluster(df, features, 3, "cluster")
    learning.with_logistic_score(df, is_train, features)
    assert not any(
        warning.category is learning.IterationLimitReached for warning in recwarn
    )
    with pytest.warns(learning.IterationLimitReached, match="k-means"):
        learning.with_kmeans_cluster(df, features, 3, "cluster", stopping=one_iteration)
    with pytest.warns(learning.IterationLimitReached, match="regression"):
        learning.with_logistic_score(df, is_train, features, stopping=one_iteration)
