"""Balance reports computed from balance spans, without exploding to one row per account and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    least,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.accounts import is_rouble
from tallyhouse.functions.dates import DateSet, Period, date_literal
from tallyhouse.functions.money import zero_if_null, to_money, to_roubles, total
from tallyhouse.ledger.accounts import (
    ACCOUNT_VALIDITY,
    build_account_timeline,
    with_account_attributes,
)
from tallyhouse.ledger.balances import SPAN_VALIDITY, get_signed_versions
from tallyhouse.ledger.rates import forward_fill_rates
from tallyhouse.operators.skew import HotKeys, salted_join


def compute_daily_ledger_balances(
    spans: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Sum daily balances per ledger prefix, split into rouble and foreign-currency accounts."""
    enriched = _join_account_attributes(
        spans, accounts, period, "ledger_prefix", "currency_code"
    ).withColumns(
        {
            "rub": when(is_rouble(), col("balance_out_rub")),
            "val": when(~is_rouble(), col("balance_out_rub")),
        }
    )
    rouble_balance, foreign_balance = (
        zero_if_null(to_money(col(name))) for name in ("rub", "val")
    )
    return SPAN_VALIDITY.daily_sums(enriched, ["ledger_prefix"], ["rub", "val"]).select(
        "on_date",
        "ledger_prefix",
        col("valid_rows").alias("accounts"),
        rouble_balance.alias("balance_rub"),
        foreign_balance.alias("balance_val"),
        to_money(rouble_balance + foreign_balance).alias("balance_total"),
    )


def compute_currency_position(
    spans: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute the daily open position (assets minus liabilities) per foreign currency."""
    side_cols = {
        "assets": expr("IF(debit_sign > 0, balance_out, NULL)"),
        "liabilities": expr("IF(debit_sign < 0, balance_out, NULL)"),
    }
    enriched = _join_account_attributes(
        spans, accounts, period, "debit_sign", "currency_rk", "currency_code"
    )
    return (
        SPAN_VALIDITY.daily_sums(
            enriched.where(~is_rouble()).withColumns(side_cols),
            ["currency_rk"],
            list(side_cols),
        )
        .withColumns({side: zero_if_null(to_money(col(side))) for side in side_cols})
        .withColumn("net_position", to_money(expr("assets - liabilities")))
        .join(forward_fill_rates(rates, period), ["on_date", "currency_rk"], "left")
        .withColumn("net_position_rub", to_roubles("net_position"))
        .select(
            "on_date", "currency_rk", *side_cols, "net_position", "net_position_rub"
        )
    )


def revalue_balances(
    spans: DataFrame, accounts: DataFrame, rates: DataFrame, as_of_date: date
) -> DataFrame:
    """Revalue foreign-currency balances at the last known rate and compare with book value."""
    foreign_accounts = ACCOUNT_VALIDITY.latest_on(
        get_signed_versions(accounts), "account_rk", as_of_date
    ).where(~is_rouble())
    return (
        spans.where(SPAN_VALIDITY.on(as_of_date))
        .join(foreign_accounts, "account_rk")
        .join(forward_fill_rates(rates, DateSet([as_of_date])), "currency_rk", "left")
        .select(
            "account_rk",
            "char_type",
            "currency_code",
            "balance_out",
            col("balance_out_rub").alias("booked_rub"),
            "rate",
            to_roubles("balance_out").alias("revalued_rub"),
        )
        .withColumn("difference_rub", to_money(expr("revalued_rub - booked_rub")))
    )


def compute_monthly_balance_stats(spans: DataFrame) -> DataFrame:
    """Compute the average, minimum, maximum and last daily balance per account and month."""
    months_sql = "sequence(trunc(from_date, 'month'), to_date, INTERVAL 1 MONTH)"
    overlap_days_sql = "datediff(least(to_date, last_day(month_start)), greatest(from_date, month_start)) + 1"
    return (
        spans.withColumn("month_start", explode(expr(months_sql)))
        .withColumn("length", expr(overlap_days_sql))
        .groupBy("account_rk", "month_start")
        .agg(
            F.sum("length").alias("days"),
            expr("double(sum(balance_out * length)) / sum(length) AS avg_balance"),
            expr(
                "double(sum(balance_out_rub * length)) / sum(length) AS avg_balance_rub"
            ),
            F.min("balance_out").alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
            max_by("balance_out", SPAN_VALIDITY.start).alias("last_balance"),
        )
    )


def find_negative_balance_periods(spans: DataFrame, period: Period) -> DataFrame:
    """Return one row per contiguous date range in which an account's balance was negative."""
    min_balance = F.min(struct("balance_out", SPAN_VALIDITY.start)).alias("lowest")
    return SPAN_VALIDITY.merge_runs(
        spans.where("balance_out < 0"), "account_rk", [], min_balance
    ).select(
        "account_rk",
        SPAN_VALIDITY.start,
        SPAN_VALIDITY.end,
        expr("bigint(datediff(to_date, from_date) + 1) AS days"),
        col("lowest.balance_out").alias("lowest_balance"),
        col("lowest.from_date").alias("lowest_on"),
        (col(SPAN_VALIDITY.end) == date_literal(period.last)).alias("ongoing"),
    )


def compute_balance_aging(
    spans: DataFrame, opening_balances: DataFrame, period: Period
) -> DataFrame:
    """Break down the period's closing balances by origin date using FIFO aging.

    Each increase in a positive balance opens an item, and decreases settle the oldest items first.
    An item's open amount follows from the closing balance minus all later increases, so no queue
    is needed. A day with a missing or negative balance settles all open items.
    """
    asc_window = Window.partitionBy("account_rk").orderBy(SPAN_VALIDITY.start)
    desc_window = Window.partitionBy("account_rk").orderBy(desc(SPAN_VALIDITY.start))
    later_spans_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_contiguous = (
        datediff(SPAN_VALIDITY.start, lag(SPAN_VALIDITY.end).over(asc_window)) == 1
    )
    prev_balance = zero_if_null(when(is_contiguous, lag("level").over(asc_window)))
    closing_balance = F.max(when(SPAN_VALIDITY.on(period.last), col("level"))).over(
        desc_window
    )
    opening_spans = opening_balances.withColumns(
        {SPAN_VALIDITY.start: col("on_date"), SPAN_VALIDITY.end: col("on_date")}
    )
    return (
        spans.unionByName(opening_spans.select(*spans.columns))
        .withColumn(
            "level", zero_if_null(expr("IF(balance_out > 0, balance_out, NULL)"))
        )
        .withColumn("rise", to_money(col("level") - least("level", prev_balance)))
        .withColumn(
            "unsettled",
            closing_balance - zero_if_null(F.sum("rise").over(later_spans_window)),
        )
        .where("rise > 0 AND unsettled > 0")
        .select(
            "account_rk",
            col(SPAN_VALIDITY.start).alias("origin_date"),
            datediff(date_literal(period.last), SPAN_VALIDITY.start).alias("age_days"),
            col("rise").alias("original_amount"),
            to_money(least("rise", "unsettled")).alias("open_amount"),
        )
    )


def compute_department_balances(
    accounts: DataFrame, balance_history: DataFrame, period: Period
) -> DataFrame:
    """Sum the accounts' last known balances by month end, department and currency."""
    month_ends = period.month_ends()
    first_report_date = greatest(
        last_day("effective_date"), date_literal(month_ends.first)
    )
    next_start = lead(SPAN_VALIDITY.start).over(
        Window.partitionBy("account_rk").orderBy(SPAN_VALIDITY.start)
    )
    spans = (
        balance_history.dropna(subset=["account_rk", "account_out_sum"])
        .where(col("effective_date") <= date_literal(month_ends.last))
        .groupBy("account_rk", first_report_date.alias(SPAN_VALIDITY.start))
        .agg(
            F.max(struct("effective_date", "account_out_sum")).account_out_sum.alias(
                "balance"
            )
        )
        .withColumn(SPAN_VALIDITY.end, date_sub(next_start, 1))
    )
    valid_accounts = accounts.dropna(subset="account_rk")
    account_spans = salted_join(
        valid_accounts.distinct(),
        spans,
        ["account_rk"],
        "inner",
        hot=HotKeys.find(valid_accounts, ["account_rk"]),
    )
    return (
        SPAN_VALIDITY.per_day(
            SPAN_VALIDITY.open_ended(account_spans), month_ends, "month_end"
        )
        .groupBy("month_end", "department_rk", "currency_cd")
        .agg(count("*").alias("accounts"), total("balance").alias("balance"))
    )


def _join_account_attributes(
    spans: DataFrame, accounts: DataFrame, period: Period, *attributes: str
) -> DataFrame:
    """Join account attributes as of each span's start date; spans never cross version bounds."""
    timeline = build_account_timeline(
        get_signed_versions(accounts), period, *attributes
    )
    return with_account_attributes(spans, timeline, SPAN_VALIDITY.start)
