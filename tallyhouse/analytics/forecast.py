"""Daily posting volume forecasts for detecting incomplete or duplicated deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import median, median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    try_divide,
)

from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.ledger.accounts import build_account_timeline, with_account_attributes
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize

# Posting count at which a prefix's weekly seasonality has the same weight as the bank-wide prior.
_PRIOR_POSTINGS = 200


def count_daily_postings(
    postings: DataFrame, accounts: DataFrame, dates: DateSet
) -> DataFrame:
    """Return the ``actual`` posting count per ``on_date`` and debited ``ledger_prefix``."""
    daily_account_counts = (
        postings.where(dates.holds("oper_date"))
        .groupBy(expr("debet_account_rk AS account_rk"), expr("oper_date AS on_date"))
        .count()
    )
    return (
        with_account_attributes(
            daily_account_counts,
            build_account_timeline(accounts, dates, "ledger_prefix"),
        )
        .dropna(subset="ledger_prefix")
        .groupBy("ledger_prefix", "on_date")
        .agg(F.sum("count").alias("actual"))
    )


def forecast_volumes(
    postings: DataFrame, accounts: DataFrame, training_period: Period, horizon: Period
) -> DataFrame:
    """Return ``forecast`` and ``actual`` posting counts per ledger prefix and day of ``horizon``.

    The forecast is the expected bank-wide daily total times the prefix's share for that weekday,
    both fitted on ``training_period`` only. Each training day is normalized to its baseline total
    before computing shares, so a duplicated delivery in the history does not bias the forecast.
    """
    spark = postings.sparkSession
    volumes = materialize(
        count_daily_postings(postings, accounts, DateSet([*training_period, *horizon]))
    )
    training_volumes = volumes.where(training_period.holds("on_date"))
    observed_totals = dict(training_volumes.groupBy("on_date").sum("actual").collect())
    baseline_totals = _forecast_daily_totals(observed_totals, training_period, horizon)

    scale_factors = [
        (day, baseline_totals[day] / observed_totals[day]) for day in observed_totals
    ]
    weekday_aggs = [
        expr(f"sum(IF(weekday(on_date) = {n}, actual * scale, 0))") for n in range(7)
    ]
    profiles = (
        training_volumes.join(
            create_dataframe(spark, scale_factors, "on_date date, scale double"),
            "on_date",
        )
        .groupBy("ledger_prefix")
        .agg(
            expr("sum(actual * scale) AS volume"),
            array(*weekday_aggs).alias("by_weekday"),
        )
    )

    weekday_totals = [
        sum(baseline_totals[day] for day in observed_totals if day.weekday() == n) + 0.0
        for n in range(7)
    ]
    weekday = F.weekday("on_date")
    share = coalesce(try_divide("volume", lit(sum(weekday_totals))), lit(0.0))
    seasonal_factor = (col("by_weekday")[weekday] + _PRIOR_POSTINGS) / (
        share * lit(weekday_totals)[weekday] + _PRIOR_POSTINGS
    )
    expected_total = lit([baseline_totals[day] for day in horizon])[col("day_no")]
    return (
        profiles.select("*", posexplode(horizon.as_array()).alias("day_no", "on_date"))
        .join(volumes, ["ledger_prefix", "on_date"], "left")
        .select(
            "ledger_prefix",
            "on_date",
            expr("coalesce(actual, 0) AS actual"),
            (expected_total * share * seasonal_factor).alias("forecast"),
        )
    )


def _forecast_daily_totals(
    observed_totals: Mapping[date, int], training_period: Period, horizon: Period
) -> dict[date, float]:
    """Return each day's bank-wide baseline total: the weekday median with a month-end uplift."""
    weekday_medians = [
        float(
            median(
                [
                    observed_totals.get(day, 0)
                    for day in training_period
                    if day.weekday() == n
                ]
                or [0]
            )
        )
        for n in range(7)
    ]
    baseline_totals = {
        day: weekday_medians[day.weekday()] for day in (*training_period, *horizon)
    }
    uplifts = [
        observed_totals.get(day, 0) / baseline_totals[day]
        for day in training_period.month_ends()
        if baseline_totals[day]
    ]
    for day in {*training_period.month_ends(), *horizon.month_ends()}:
        baseline_totals[day] *= median_low(uplifts or [1.0])
    return baseline_totals
