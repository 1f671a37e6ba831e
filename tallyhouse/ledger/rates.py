"""Exchange rates expanded to daily rows, so that rate lookups are plain equi-joins.

The rate table is used in two ways. The booked marts use the *effective* rates, exactly as stored.
Analyses use the *last known* rate, which is forward-filled and unique per currency and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, lead, when

from tallyhouse.functions.accounts import is_rouble
from tallyhouse.functions.dates import DateSet
from tallyhouse.functions.money import unit_rate
from tallyhouse.operators.intervals import ValidityInterval

RATE_VALIDITY = ValidityInterval("data_actual_date", "data_actual_end_date")


def get_effective_rates(rates: DataFrame, dates: DateSet) -> DataFrame:
    """Return ``currency_rk``, ``on_date`` and ``rate`` for each rate valid on each given date.

    A rate with a null end date is never effective. Overlapping rates produce multiple rows.
    """
    return RATE_VALIDITY.per_day(rates, dates).selectExpr(
        "currency_rk", "on_date", "reduced_cource AS rate"
    )


def forward_fill_rates(rates: DataFrame, dates: DateSet) -> DataFrame:
    """Return the latest non-null ``rate`` and its ``rate_date`` per currency and ``on_date``."""
    next_start = lead(RATE_VALIDITY.start).over(
        Window.partitionBy("currency_rk").orderBy(RATE_VALIDITY.start)
    )
    non_null_df = rates.dropna(subset="reduced_cource").withColumn(
        RATE_VALIDITY.end, date_sub(next_start, 1)
    )
    return RATE_VALIDITY.per_day(
        RATE_VALIDITY.open_ended(non_null_df), dates
    ).selectExpr(
        "currency_rk",
        "on_date",
        "reduced_cource AS rate",
        f"{RATE_VALIDITY.start} AS rate_date",
    )


def with_booking_rate(df: DataFrame, rates: DataFrame, dates: DateSet) -> DataFrame:
    """Left join each row to every effective ``rate`` for its currency and date, defaulting to 1."""
    joined_df = df.join(
        get_effective_rates(rates, dates), ["currency_rk", "on_date"], "left"
    )
    return joined_df.withColumn("rate", coalesce("rate", unit_rate()))


def with_last_known_rate(
    df: DataFrame, filled_rates: DataFrame, date_col: str = "on_date", prefix: str = ""
) -> DataFrame:
    """Add each row's ``rate``: 1 for roubles, otherwise the last known rate or null.

    ``prefix`` is prepended to the column names ``currency_rk``, ``currency_code`` and ``rate``.
    """
    currency_col = f"{prefix}currency_rk"
    rate_col = f"{prefix}rate"
    lookup_df = filled_rates.select("currency_rk", "on_date", "rate").toDF(
        currency_col, date_col, rate_col
    )
    rate_expr = when(is_rouble(f"{prefix}currency_code"), unit_rate()).otherwise(
        col(rate_col)
    )
    return df.join(lookup_df, [currency_col, date_col], "left").withColumn(
        rate_col, rate_expr
    )
