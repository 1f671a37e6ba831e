"""Test skew-aware and interval operators against native windows, joins and brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lead,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.functions.dates import ONE_DAY, DateSet, Period
from tallyhouse.operators import ordered, skew
from tallyhouse.operators.intervals import ValidityInterval
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tests.support import collect_row_multiset

pytestmark = pytest.mark.usefixtures("small_groups")

VALIDITY = ValidityInterval("first", "last")
YEAR = Period(date(2018, 1, 1), date(2018, 12, 31))


def _largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with hot keys 1, 2 and null, where all rows for key 2 are identical."""
    rng = Random(0)
    keys = [None, 1, 1, 1, *range(3, 6)]
    values = [None, *range(12)]
    rows = [
        (rng.choice(keys), rng.choice(values), rng.choice(values)) for _ in range(100)
    ]
    rows += [(1, rng.choice(values), rng.choice(values)) for _ in range(400)]
    rows += [(None, 1, None)] * 100 + [(2, 5, 5)] * 400
    rng.shuffle(rows)
    return materialize(
        create_dataframe(spark, rows, "key bigint, place int, value bigint")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (77, "e")]
    return create_dataframe(spark, rows, "key bigint, label string")


@pytest.fixture(scope="module")
def stretches():
    rng = Random(1)
    return [
        (
            key,
            start,
            start + timedelta(rng.choice([-2, 0, 1, 5, 30, 150])),
            rng.randrange(2),
        )
        for key in range(12)
        for start in rng.sample(list(YEAR)[:120], key + 1)
    ]


def _make_intervals_df(spark, intervals):
    return create_dataframe(
        spark, intervals, "key int, first date, last date, value int"
    )


def _expand_intervals_to_days(intervals):
    return [
        (key, day, start, value)
        for key, start, end, value in intervals
        for day in YEAR
        if start <= day <= end
    ]


def test_skew_aware_windows_match_native_windows(skewed):
    order_cols = ["place", "value"]
    window = Window.partitionBy("key").orderBy(*map(asc_nulls_last, order_cols))
    running_total = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    assert len(skew.HotKeys.find(skewed, ["key"]).lanes) == 3
    for actual_df, expected_col in (
        (
            ordered.with_lag(skewed, ["key"], order_cols, "value", "x"),
            lag("value").over(window),
        ),
        (
            ordered.with_lead(skewed, ["key"], order_cols, "value", "x"),
            lead("value").over(window),
        ),
        (
            ordered.with_running_totals(skewed, ["key"], order_cols, {"x": "value"}),
            zeroifnull(running_total),
        ),
    ):
        assert collect_row_multiset(actual_df) == collect_row_multiset(
            skewed.withColumn("x", expected_col)
        )


def test_window_distributes_identical_rows_across_partitions(skewed):
    duplicates = skewed.where("key = 2")
    totals = ordered.with_running_totals(duplicates, ["key"], ["place"], {"x": "value"})
    assert _largest_partition_fraction(totals.where("x > 0")) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(skewed, lookup, how):
    int_key_lookup = lookup.withColumn("key", col("key").cast("int"))
    salted = skew.salted_join(skewed, int_key_lookup, ["key"], how)
    assert collect_row_multiset(salted) == collect_row_multiset(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, lookup):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = skew.salted_join(
            skewed.where("key = 1"), lookup.hint("merge"), ["key"]
        )
        assert _largest_partition_fraction(joined) < 0.6
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_salted_left_join_matches_native_join_with_skew_on_either_side(skewed, lookup):
    other_skewed = skewed.where("place = 1").toDF("key", "other_place", "other_value")
    int_key_lookup = lookup.withColumn("key", col("key").cast("int"))
    join_inputs = (
        (skewed, lookup),
        (lookup, skewed),
        (int_key_lookup, skewed),
        (skewed, other_skewed),
    )
    for left, right in join_inputs:
        salted = skew.salted_left_join(left, right, ["key"])
        assert collect_row_multiset(salted) == collect_row_multiset(
            left.join(right, "key", "left")
        )


def test_explode_range_distributes_long_range_across_partitions(spark):
    bounds = [(1, 1000), (5, 5), (7, 6), (-20, 0)]
    exploded = skew.explode_range(
        create_dataframe(spark, bounds, "a int, b int"), "a", "b", "n"
    )
    assert collect_row_multiset(exploded) == Counter(
        (a, b, n) for a, b in bounds for n in range(a, b + 1)
    )
    assert _largest_partition_fraction(exploded) < 0.4


def test_timeline_resolves_overlaps_by_latest_start_date(spark, stretches):
    expected = {
        (key, day): value
        for key, day, _, value in sorted(_expand_intervals_to_days(stretches))
    }
    timeline = VALIDITY.timeline(_make_intervals_df(spark, stretches), "key")
    merged = VALIDITY.merge_runs(timeline, "key", ["value"]).select(*timeline.columns)
    for result in (timeline, merged):
        actual = [
            ((key, day), value)
            for key, day, _, value in _expand_intervals_to_days(result.collect())
        ]
        assert sorted(actual) == sorted(expected.items())
    run_starts = [
        key
        for (key, day), value in expected.items()
        if expected.get((key, day - ONE_DAY)) != value
    ]
    assert merged.count() == len(run_starts)


@pytest.mark.parametrize(
    "days", [YEAR, YEAR.month_ends(), DateSet(list(YEAR)[::3]), DateSet([])]
)
def test_per_day_expands_intervals_to_requested_dates(spark, stretches, days):
    daily = VALIDITY.per_day(_make_intervals_df(spark, stretches), days)
    expected = Counter(
        row for row in _expand_intervals_to_days(stretches) if row[1] in days
    )
    assert (
        collect_row_multiset(daily.select("key", "on_date", "first", "value"))
        == expected
    )


def test_daily_sums_match_explode_and_aggregate(spark, stretches):
    intervals_df = _make_intervals_df(spark, stretches)
    daily_groups = VALIDITY.per_day(intervals_df, YEAR).groupBy("on_date", "key")
    expected = daily_groups.agg(count("*"), F.sum("value"))
    assert collect_row_multiset(
        VALIDITY.daily_sums(intervals_df, ["key"], ["value"])
    ) == collect_row_multiset(expected)


@pytest.mark.parametrize(("left_rows", "right_rows"), [(19, 18), (18, 19), (400, 2)])
def test_salted_left_join_distributes_large_output_from_single_partition_inputs(
    spark, left_rows, right_rows
):
    left = spark.range(-left_rows, 5, 1, 1).selectExpr("greatest(id, -1) AS key", "id")
    right = spark.range(0, right_rows, 1, 1).selectExpr("-1L AS key", "id AS other")
    joined = skew.salted_left_join(materialize(left), materialize(right), ["key"])
    assert collect_row_multiset(joined) == collect_row_multiset(
        left.join(right, "key", "left")
    )
    assert _largest_partition_fraction(joined) < 0.5
