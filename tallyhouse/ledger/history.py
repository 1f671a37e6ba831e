"""Break detection, repair and mart logic for the balance history from an external system.

A row's opening balance should equal the closing balance of the account's previous row; a mismatch
is a break. Repairs read only the original values, so they do not cascade, and they ignore date gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyhouse.functions.money import total
from tallyhouse.operators.ordered import with_lead, with_lag
from tallyhouse.operators.skew import salted_left_join
from tallyhouse.tables import BALANCE_HISTORY_MART

UNKNOWN_CURRENCY = "-1"

_PARTITION_COLUMNS = ["account_rk"]
# Dates are not unique in this source, so the balances act as tie-breakers.
_ORDER_COLUMNS = ["effective_date", "account_in_sum", "account_out_sum"]


def with_corrected_opening(history: DataFrame) -> DataFrame:
    """Add ``corrected_account_in_sum``: the previous closing balance, else the row's own opening."""
    output_col = "corrected_account_in_sum"
    lag_df = with_lag(
        history, _PARTITION_COLUMNS, _ORDER_COLUMNS, "account_out_sum", output_col
    )
    return lag_df.withColumn(output_col, coalesce(output_col, "account_in_sum"))


def with_corrected_closing(history: DataFrame) -> DataFrame:
    """Add ``corrected_account_out_sum``: the next opening balance, else the row's own closing."""
    output_col = "corrected_account_out_sum"
    lead_df = with_lead(
        history, _PARTITION_COLUMNS, _ORDER_COLUMNS, "account_in_sum", output_col
    )
    return lead_df.withColumn(output_col, coalesce(output_col, "account_out_sum"))


def repaired_history(history: DataFrame) -> DataFrame:
    """Return the history with every opening balance replaced by its corrected value."""
    return with_corrected_opening(history).selectExpr(
        "account_rk",
        "effective_date",
        "corrected_account_in_sum AS account_in_sum",
        "account_out_sum",
    )


def summarize_balance_breaks(history: DataFrame) -> DataFrame:
    """Return each account's row count, break count, total difference and first break date."""
    abs_diff_sql = "abs(corrected_account_in_sum - coalesce(account_in_sum, 0))"
    return (
        with_corrected_opening(history)
        .withColumn(
            "broken", expr("corrected_account_in_sum IS DISTINCT FROM account_in_sum")
        )
        .groupBy("account_rk")
        .agg(
            expr("count(*) AS history_rows"),
            expr("count_if(broken) AS breaks"),
            total(expr(f"IF(broken, {abs_diff_sql}, NULL)")).alias("total_difference"),
            expr("min(effective_date) FILTER (WHERE broken) AS first_break_date"),
        )
    )


def with_currency_name(accounts: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Left join accounts to the currency lookup on ``currency_cd``, ignoring validity dates."""
    lookup_df = currency_names.select("currency_cd", "currency_name")
    return accounts.join(lookup_df, "currency_cd", "left").fillna(
        {"currency_name": UNKNOWN_CURRENCY}
    )


def history_mart(
    accounts: DataFrame, history: DataFrame, currency_names: DataFrame
) -> DataFrame:
    """Return each account's history with its department and currency name, without aggregation.

    An account with no history keeps one row. Duplicate join keys in any input fan out rows.
    """
    enriched_df = with_currency_name(
        salted_left_join(accounts, history, _PARTITION_COLUMNS), currency_names
    )
    return enriched_df.selectExpr(*BALANCE_HISTORY_MART.columns)
