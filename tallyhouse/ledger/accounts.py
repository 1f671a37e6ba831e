"""Point-in-time lookups on the versioned (SCD Type 2) account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from tallyhouse.functions.accounts import debit_sign, is_customer_account, ledger_prefix
from tallyhouse.functions.dates import DateSet
from tallyhouse.operators.intervals import ValidityInterval
from tallyhouse.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from tallyhouse.sources.scratch import materialize

ACCOUNT_VALIDITY = ValidityInterval("data_actual_date", "data_actual_end_date")


def get_customer_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct keys of accounts that have a customer account number in any version."""
    return accounts.where(is_customer_account()).select("account_rk").distinct()


def get_latest_debit_signs(accounts: DataFrame) -> DataFrame:
    """Return each account's ``debit_sign`` from the version with the latest start date."""
    latest_sign = max_by(debit_sign(), ACCOUNT_VALIDITY.start).alias("debit_sign")
    return accounts.groupBy("account_rk").agg(latest_sign)


def build_account_timeline(
    accounts: DataFrame, days: DateSet, *attributes: str
) -> DataFrame:
    """Return each account's ``attributes`` over ``days`` as non-overlapping validity intervals.

    An attribute is a dimension column or ``ledger_prefix``. At most one interval covers each
    account and day, regardless of how many versions the account has.
    """
    versions = ACCOUNT_VALIDITY.touching(accounts, days).withColumn(
        "ledger_prefix", ledger_prefix()
    )
    projected_df = versions.select(
        "account_rk", ACCOUNT_VALIDITY.start, ACCOUNT_VALIDITY.end, *attributes
    )
    return ACCOUNT_VALIDITY.touching(
        ACCOUNT_VALIDITY.timeline(projected_df, "account_rk"), days
    )


def with_account_attributes(
    account_days: DataFrame, timeline: DataFrame, date_col: str = "on_date"
) -> DataFrame:
    """Join the timeline's attributes to rows already aggregated by account and day."""
    is_valid_on_date = ACCOUNT_VALIDITY.on(col(date_col))
    joined_df = salted_join(
        account_days,
        timeline,
        ["account_rk"],
        condition=is_valid_on_date,
        hot=NO_HOT_KEYS,
    )
    return joined_df.drop(ACCOUNT_VALIDITY.start, ACCOUNT_VALIDITY.end)


def with_leg_attributes(
    postings: DataFrame, timeline: DataFrame, *sides: str
) -> DataFrame:
    """Join the timeline's attributes to each posting as ``<side>_<attribute>``; null if unmatched.

    A side is ``credit`` or ``debet``. The timeline is materialized first so that Spark knows its
    size and can broadcast it when it is small enough, which avoids shuffling the postings.
    """
    materialized_timeline = materialize(timeline)
    enriched_df = postings
    for side in sides:
        join_keys = [f"{side}_account_rk"]
        validity = ValidityInterval(
            f"{side}_{ACCOUNT_VALIDITY.start}", f"{side}_{ACCOUNT_VALIDITY.end}"
        )
        enriched_df = salted_join(
            enriched_df,
            materialized_timeline.toDF(
                *(f"{side}_{column}" for column in materialized_timeline.columns)
            ),
            join_keys,
            condition=validity.on(col("oper_date")),
            hot=HotKeys.find(postings, join_keys),
        ).drop(validity.start, validity.end)
    return enriched_df
