"""Transformations that build the loan-holiday mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.skew import salted_left_join
from tallyhouse.tables import LOAN_MART


def with_product_name(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each deal version to every version of its product with the same start date."""
    join_keys = ["product_rk", "effective_from_date"]
    return deals.join(products.select(*join_keys, "product_name"), join_keys, "left")


def loan_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each deal version to the holiday and product versions with the same start date.

    The mart's effective dates come from the holiday, so they are null for a deal without one.
    Duplicate join keys in any input fan out rows.
    """
    holidays = holidays.withColumn("holiday_from_date", col("effective_from_date"))
    joined_df = salted_left_join(
        deals.drop("effective_to_date"), holidays, ["deal_rk", "effective_from_date"]
    )
    return (
        with_product_name(joined_df, products)
        .drop("effective_from_date")
        .withColumnsRenamed(
            {"holiday_from_date": "effective_from_date", "deal_num": "deal_number"}
        )
        .selectExpr(*LOAN_MART.columns)
    )
