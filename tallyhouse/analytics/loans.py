"""Reports on loans and their repayment holidays.

The loan tables contain duplicate and conflicting rows. Each report first aggregates them to one
row per deal and date, so heavily duplicated deals cause neither join fan-out nor skew downstream.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.functions.money import total
from tallyhouse.operators.intervals import (
    ValidityInterval,
    estimate_daily_task_count,
    max_preceding_end,
)
from tallyhouse.operators.sets import union_all

_EFFECTIVE_VALIDITY = ValidityInterval("effective_from_date", "effective_to_date")
_HOLIDAY_VALIDITY = ValidityInterval("loan_holiday_start_date", "ends_on")
# Tie-breakers for rows with the same deal and date: compared in order, highest value wins.
_TERM_COLUMNS = ("deal_sum", "product_rk", "department_rk")
# Up to this many days, shuffling daily rows costs about the same as repartitioning the versions.
_SHORT_RANGE_DAYS = 4


def deduplicate_holidays(holidays: DataFrame) -> DataFrame:
    """Merge all versions of each holiday into one row per deal and start date."""
    return (
        holidays.dropna(subset=["deal_rk", _HOLIDAY_VALIDITY.start])
        .groupBy("deal_rk", _HOLIDAY_VALIDITY.start)
        .agg(
            F.max("loan_holiday_type_cd").alias("loan_holiday_type_cd"),
            F.max("loan_holiday_finish_date").alias("planned_end"),
            F.max("loan_holiday_fact_finish_date").alias("actual_end"),
            F.max("loan_holiday_last_possible_date").alias("last_possible_end"),
            bool_or("loan_holiday_finish_flg").alias("ended_by_borrower"),
        )
        .withColumn(_HOLIDAY_VALIDITY.end, coalesce("actual_end", "planned_end"))
    )


def get_active_deals(deals: DataFrame, holidays: DataFrame, days: DateSet) -> DataFrame:
    """Return one row per ``on_date`` and active deal, with its terms and an ``on_holiday`` flag.

    For more than a few days, versions and holidays are repartitioned by deal before they are
    exploded into daily rows, so the daily rows are never shuffled.
    """
    start = _EFFECTIVE_VALIDITY.start
    end = _EFFECTIVE_VALIDITY.end
    holiday_intervals = deduplicate_holidays(holidays).selectExpr(
        "deal_rk",
        f"{_HOLIDAY_VALIDITY.start} AS {start}",
        f"{_HOLIDAY_VALIDITY.end} AS {end}",
        "true AS paused",
    )
    deal_versions = deals.dropna(subset="deal_rk").select(
        "deal_rk", start, end, struct(start, *_TERM_COLUMNS).alias("version")
    )
    intervals = _EFFECTIVE_VALIDITY.open_ended(
        union_all([deal_versions, holiday_intervals])
    )
    latest_version = F.max("version").alias("version")
    if len(days) > _SHORT_RANGE_DAYS:
        intervals = (
            _EFFECTIVE_VALIDITY.clipped(intervals, days)
            .groupBy("deal_rk", start, end, "paused")
            .agg(latest_version)
            .repartition(estimate_daily_task_count(deals, days), "deal_rk")
        )
    return (
        _EFFECTIVE_VALIDITY.per_day(intervals, days)
        .groupBy("deal_rk", "on_date")
        .agg(latest_version, expr("count(paused) > 0 AS on_holiday"))
        .where("version IS NOT NULL")
        .select("on_date", "deal_rk", "version.*", "on_holiday")
    )


def get_portfolio_as_of(
    deals: DataFrame, holidays: DataFrame, products: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one row per active loan, with its terms and product name as of ``as_of_date``."""
    product_names = (
        _EFFECTIVE_VALIDITY.open_ended(products)
        .where(_EFFECTIVE_VALIDITY.on(as_of_date))
        .groupBy("product_rk")
        .agg(
            F.max(struct(_EFFECTIVE_VALIDITY.start, "product_name")).product_name.alias(
                "product_name"
            )
        )
    )
    return (
        get_active_deals(deals, holidays, DateSet([as_of_date]))
        .join(product_names, "product_rk", "left")
        .select(
            "deal_rk",
            _EFFECTIVE_VALIDITY.start,
            "department_rk",
            "product_rk",
            "product_name",
            "deal_sum",
            "on_holiday",
        )
    )


def compute_holiday_exposure(
    deals: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Count and sum active loans, and the subset on holiday, per month end and department."""
    return (
        get_active_deals(deals, holidays, period.month_ends())
        .groupBy(col("on_date").alias("month_end"), "department_rk")
        .agg(
            count("*").alias("deals"),
            total("deal_sum").alias("deal_sum"),
            count_if("on_holiday").alias("holiday_deals"),
            total(expr("IF(on_holiday, deal_sum, NULL)")).alias("holiday_sum"),
        )
    )


def find_holiday_violations(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per holiday and violated rule. Comparisons with null are not violations."""
    start = _HOLIDAY_VALIDITY.start
    rules = {
        "ends_before_start": f"ends_on < {start}",
        "past_limit": "ends_on > last_possible_end",
        "unknown_deal": "deal_rows IS NULL",
        "before_deal": f"{start} < deal_start_date",
        "overlap": f"earlier_end >= {start}",
    }
    violations = array(
        *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    deal_window = Window.partitionBy("deal_rk").orderBy(start)
    known_deals = deals.groupBy("deal_rk").agg(
        count("*").alias("deal_rows"), F.min("deal_start_date").alias("deal_start_date")
    )
    return (
        deduplicate_holidays(holidays)
        .withColumn(
            "earlier_end", max_preceding_end(_HOLIDAY_VALIDITY.end, deal_window)
        )
        .join(known_deals, "deal_rk", "left")
        .select("deal_rk", start, explode(violations).alias("breach"))
        .dropna(subset="breach")
    )


def compute_holiday_durations(holidays: DataFrame) -> DataFrame:
    """Compute actual duration percentiles and holiday counts per type and start quarter.

    The percentiles are exact. They use a histogram of durations to avoid sorting every holiday.
    """
    group_cols = ["loan_holiday_type_cd", "quarter_start"]
    duration = datediff("actual_end", _HOLIDAY_VALIDITY.start)
    group_window = Window.partitionBy(*group_cols)
    percentiles = [
        expr(
            f"min(length) FILTER (WHERE 100 * up_to >= {percent} * all_finished) AS {name}"
        )
        for name, percent in (("median_days", 50), ("p90_days", 90))
    ]
    count_cols = ("holidays", "finished", "ended_by_borrower")
    return (
        deduplicate_holidays(holidays)
        .withColumn("quarter_start", trunc(_HOLIDAY_VALIDITY.start, "quarter"))
        .withColumn("length", when(duration >= 0, duration))
        .groupBy(*group_cols, "length")
        .agg(
            count("*").alias("holidays"),
            count("length").alias("finished"),
            count_if("ended_by_borrower").alias("ended_by_borrower"),
        )
        .withColumn("up_to", F.sum("finished").over(group_window.orderBy("length")))
        .withColumn("all_finished", F.sum("finished").over(group_window))
        .groupBy(*group_cols)
        .agg(*(F.sum(column).alias(column) for column in count_cols), *percentiles)
    )


def find_deal_changes(deals: DataFrame) -> DataFrame:
    """Return deal versions whose amount, product or department differs from the previous one."""
    deal_window = Window.partitionBy("deal_rk").orderBy(_EFFECTIVE_VALIDITY.start)
    diff_exprs = [
        f"{prefix}.{term} AS {prefix}_{term}"
        for term in _TERM_COLUMNS
        for prefix in ("old", "new")
    ]
    return (
        deals.dropna(subset=["deal_rk", _EFFECTIVE_VALIDITY.start])
        .groupBy("deal_rk", _EFFECTIVE_VALIDITY.start)
        .agg(F.max(struct(*_TERM_COLUMNS)).alias("new"))
        .withColumn("old", lag("new").over(deal_window))
        .where("old != new")
        .selectExpr("deal_rk", _EFFECTIVE_VALIDITY.start, *diff_exprs)
    )


def check_referential_integrity(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each table's rows, deals without a product and holidays without a deal per load date."""
    deal_counts = _count_orphans(deals, products, "product_rk").toDF(
        _EFFECTIVE_VALIDITY.start, "deal_rows", "product_rows", "deals_without_product"
    )
    holiday_counts = _count_orphans(holidays, deals, "deal_rk").selectExpr(
        _EFFECTIVE_VALIDITY.start,
        "children AS holiday_rows",
        "orphans AS holidays_without_deal",
    )
    count_cols = (
        "deal_rows",
        "holiday_rows",
        "product_rows",
        "deals_without_product",
        "holidays_without_deal",
    )
    return (
        union_all([deal_counts, holiday_counts])
        .groupBy(_EFFECTIVE_VALIDITY.start)
        .agg(
            *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_cols)
        )
    )


def _count_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Count ``children``, ``parents`` and ``orphans`` per load date and key, then drop the key."""
    group_cols = [_EFFECTIVE_VALIDITY.start, key]
    has_parent = (
        f"parents > 0 AND {key} IS NOT NULL AND {_EFFECTIVE_VALIDITY.start} IS NOT NULL"
    )
    return (
        children.selectExpr(*group_cols, "true AS is_child")
        .unionByName(parents.selectExpr(*group_cols, "false AS is_child"))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(is_child) AS children"),
            expr("count_if(NOT is_child) AS parents"),
        )
        .withColumn("orphans", expr(f"IF({has_parent}, 0, children)"))
        .drop(key)
    )
