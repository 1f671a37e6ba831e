"""Alerts on a stream of postings that may arrive out of order.

A watermark would drop late postings, and one posting dated far in the future would make all others
late. Both jobs therefore keep their state in tables partitioned by arrival date, and each batch
looks up only its own accounts on the dates around its postings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.analytics.reversals import find_quick_reversals
from tallyhouse.functions.money import MONEY_TYPE, total
from tallyhouse.ledger.accounts import get_customer_accounts
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.scratch import materialize, materialize_and_count
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.live import BATCH_NO, LiveTable
from tallyhouse.streaming.sinks import for_each_batch
from tallyhouse.tables import ACCOUNTS, Field, Table, money_fields

_DAY = Field("arrival_date", "date")
_HALF_HOUR = timedelta(minutes=30)
_ARRIVAL = (
    Field("credit_account_rk", "bigint"),
    Field("debet_account_rk", "bigint"),
    *money_fields("credit_amount", "debet_amount"),
    Field("arrived_at", "timestamp_ntz"),
)


def _build_debit_window_table(name: str, start: str) -> Table:
    """Define a table of debits per account and time window. ``start`` names the window start column."""
    fields = (
        Field("account_rk", "bigint"),
        Field(start, "timestamp_ntz"),
        Field("postings", "bigint"),
        Field("debet_amount", MONEY_TYPE),
        _DAY,
    )
    return Table("dm", name, fields, sliced_by=_DAY.name, sorted_by=("account_rk",))


HALF_HOUR_DEBITS = LiveTable(
    _build_debit_window_table("live_half_hour_debit", "half_hour").extended(BATCH_NO)
)
VELOCITY_ALERTS = LiveTable(
    _build_debit_window_table("live_velocity_alert", "window_start"),
    key=("account_rk", "window_start"),
)
ARRIVALS = LiveTable(
    Table(
        "dm",
        "live_arrival",
        (*_ARRIVAL, _DAY, BATCH_NO),
        sliced_by=_DAY.name,
        sorted_by=("debet_account_rk",),
    )
)
REVERSAL_ALERTS = LiveTable(
    ARRIVALS.settled.extended(
        Field("reversed_at", "timestamp_ntz"), name="live_reversal_alert"
    )
)


def alert_on_velocity(
    postings: DataFrame, warehouse: Warehouse, min_postings: int = 10
) -> DataStreamWriter:
    """Write to ``VELOCITY_ALERTS`` when a customer account has ``min_postings`` debits in an hour.

    The one-hour windows slide every 30 minutes. An alert is written as soon as the threshold is
    reached, and updated whenever another posting arrives in its window.
    """
    # Avoid truncation functions: they use the session time zone, which can have DST gaps.
    minutes_sql = "extract(HOUR FROM arrived_at) * 60 + extract(MINUTE FROM arrived_at) div 30 * 30"
    midnight_sql = "CAST(date(arrived_at) AS timestamp_ntz)"
    half_hour = expr(
        f"timestampadd(MINUTE, {minutes_sql}, {midnight_sql}) AS half_hour"
    )
    window_starts = array(col("half_hour") - _HALF_HOUR, "half_hour")
    debit_total = total("debet_amount").alias("debet_amount")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        debits = batch_df.groupBy(
            col("debet_account_rk").alias("account_rk"), half_hour
        )
        debits = debits.agg(count("*").alias("postings"), debit_total)
        debits = materialize(
            debits.withColumn(_DAY.name, col("half_hour").cast("date"))
        )
        lookup_keys = debits.select(
            "account_rk", _explode_days_around("half_hour", _HALF_HOUR)
        )
        previous_debits = HALF_HOUR_DEBITS.earlier(warehouse, batch_id, lookup_keys)
        flagged_windows, flagged_count = materialize_and_count(
            union_all([previous_debits, debits.withColumn("is_new", lit(True))])
            .withColumn("window_start", explode(window_starts))
            .groupBy("account_rk", "window_start")
            .agg(
                F.sum("postings").alias("postings"),
                debit_total,
                F.max("is_new").alias("changed"),
            )
            .where(f"changed AND postings >= {min_postings}")
            .withColumn(_DAY.name, col("window_start").cast("date"))
        )
        if flagged_count:
            account_versions = warehouse.read(ACCOUNTS).join(
                flagged_windows, "account_rk", "semi"
            )
            alerts = flagged_windows.join(
                get_customer_accounts(account_versions), "account_rk", "semi"
            )
            VELOCITY_ALERTS.store(warehouse, alerts, batch_id)
        HALF_HOUR_DEBITS.store(warehouse, debits, batch_id)

    return for_each_batch(
        postings.dropna(subset="arrived_at"), warehouse, process_batch
    )


def alert_on_reversals(
    postings: DataFrame, warehouse: Warehouse, within: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Write to ``REVERSAL_ALERTS`` each posting that is reversed within the given interval.

    Each batch is searched together with the ``ARRIVALS`` that could reverse its postings or be
    reversed by them: those on nearby dates that debit an account the batch credits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reversal_account = col("credit_account_rk").alias("debet_account_rk")
        lookup_keys = batch_df.select(
            reversal_account, _explode_days_around("arrived_at", within)
        )
        candidates = ARRIVALS.earlier(warehouse, batch_id, lookup_keys).unionByName(
            batch_df
        )
        alerts, alert_count = materialize_and_count(
            _with_arrival_date(find_quick_reversals(candidates, within))
        )
        if alert_count:
            REVERSAL_ALERTS.store_unseen(warehouse, alerts, batch_id)
        ARRIVALS.store(warehouse, batch_df, batch_id)

    arrivals = postings.select(*(field.name for field in _ARRIVAL)).dropna()
    return for_each_batch(_with_arrival_date(arrivals), warehouse, process_batch)


def _with_arrival_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_DAY.name, col("arrived_at").cast("date"))


def _explode_days_around(timestamp_col: str, margin: timedelta) -> Column:
    start_date, end_date = (
        (col(timestamp_col) + offset).cast("date") for offset in (-margin, margin)
    )
    return explode(sequence(start_date, end_date)).alias(_DAY.name)
