"""Data marts updated incrementally from a stream of postings. Late postings are never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import DateSet, date_literal
from tallyhouse.functions.money import MONEY_TYPE, to_money, total
from tallyhouse.ledger.balances import get_opening_positions
from tallyhouse.ledger.turnover import (
    IS_DEBIT,
    build_turnover_rows,
    aggregate_daily_totals,
    legs,
)
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.upsert import get_latest_per_key, upsert
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.live import LiveTable
from tallyhouse.streaming.sinks import for_each_batch, write_batch_partition
from tallyhouse.tables import ACCOUNTS, RATES, SNAPSHOT, TURNOVER, Field, Table

_ACCOUNT = ["account_rk"]

LIVE_TURNOVER = LiveTable(TURNOVER, key=("on_date", "account_rk"))

BALANCE_CHANGES = Table(
    "dm",
    "live_balance_change",
    (
        Field("account_rk", "bigint"),
        Field("legs", "bigint"),
        Field("last_oper_date", "date"),
        Field("balance_out", MONEY_TYPE),
        Field("batch_no", "bigint"),
    ),
    key=("account_rk", "batch_no"),
    sliced_by="batch_no",
)

LATE_POSTINGS = Table(
    "dm",
    "live_late_posting",
    (
        Field("arrival_date", "date"),
        Field("postings", "bigint"),
        Field("late_postings", "bigint"),
        Field("max_delay_days", "int"),
        Field("rerun_from", "date"),
    ),
    key=("arrival_date",),
)


def follow_turnover(postings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add incoming postings to the turnover mart. Read the result through ``LIVE_TURNOVER``.

    Any past date can still change, so a state store would retain every account and date
    indefinitely. Instead, each batch looks up the mart's totals for its own accounts and dates, adds
    its amounts, applies exchange rates and writes only those rows. The mart must not already
    include the stream's postings.
    """
    key_cols = LIVE_TURNOVER.key
    amount_cols = ("credit_amount", "debet_amount")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(aggregate_daily_totals(batch_df))
        # The mart repeats each total per account version and exchange rate, so deduplicate first.
        previous_totals = LIVE_TURNOVER.earlier(
            warehouse, batch_id, batch_totals.select(*key_cols)
        )
        combined_df = union_all(
            [previous_totals.select(*key_cols, *amount_cols).distinct(), batch_totals]
        )
        updated_totals = combined_df.groupBy(*key_cols).agg(
            *(total(column).alias(column) for column in amount_cols)
        )
        dates = DateSet.found_in(batch_totals, "on_date")
        turnover_df = build_turnover_rows(
            updated_totals, warehouse.read(ACCOUNTS), warehouse.read(RATES), dates
        )
        LIVE_TURNOVER.store(warehouse, turnover_df, batch_id)

    return for_each_batch(postings, warehouse, process_batch)


def follow_balances(
    postings: DataFrame,
    warehouse: Warehouse,
    opening_day: date,
    compact_every: int = 50,
) -> DataStreamWriter:
    """Write the balances changed by each batch. Use ``read_live_balances`` for the current ones.

    The state is one running total per account with postings after ``opening_day``. Each batch writes
    its new balances to its own partition of ``BALANCE_CHANGES``, so cost scales with batch size and
    replays are idempotent. Once ``compact_every`` partitions have accumulated, the next batch
    compacts them into its own.
    """
    running_totals = (
        legs(postings.where(col("oper_date") > date_literal(opening_day)))
        .groupBy("account_rk")
        .agg(
            count("*").alias("legs"),
            F.max("oper_date").alias("last_oper_date"),
            total(expr(f"IF({IS_DEBIT}, amount, -amount)")).alias("net_debits"),
        )
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        accounts = warehouse.read(ACCOUNTS).join(updated_totals, "account_rk", "semi")
        opening_positions = get_opening_positions(
            warehouse.read(SNAPSHOT), accounts, opening_day
        )
        balances = updated_totals.join(
            opening_positions, "account_rk", "left"
        ).withColumn("balance_out", to_money(expr("opening + debit_sign * net_debits")))
        previous_partitions = warehouse.slices(BALANCE_CHANGES) - {str(batch_id)}
        partitions_to_compact = (
            previous_partitions if len(previous_partitions) >= compact_every else set()
        )
        # Include this batch's partition so a replay keeps the rows its first attempt compacted.
        batch_filter = col("batch_no").isin(batch_id, *map(int, partitions_to_compact))
        merged_df = upsert(
            _latest(warehouse.read(BALANCE_CHANGES).where(batch_filter)),
            balances,
            _ACCOUNT,
        )
        write_batch_partition(warehouse, BALANCE_CHANGES, merged_df, batch_id)
        warehouse.clear_slices(BALANCE_CHANGES, partitions_to_compact)

    return for_each_batch(running_totals, warehouse, process_batch, "update")


def read_live_balances(warehouse: Warehouse) -> DataFrame:
    """Return the latest published balance for each account."""
    return _latest(warehouse.read(BALANCE_CHANGES))


def _latest(changes_df: DataFrame) -> DataFrame:
    return get_latest_per_key(changes_df, _ACCOUNT, "batch_no").drop("batch_no")


def monitor_late_postings(
    postings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count backdated postings per arrival date in ``LATE_POSTINGS``.

    ``rerun_from`` is the earliest date whose stored balances they invalidate. The state is one row
    per calendar day.
    """
    daily_stats = (
        postings.selectExpr("oper_date", "date(arrived_at) AS arrival_date")
        .withColumn("delay", datediff("arrival_date", "oper_date"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("postings"),
            expr("count_if(delay > 0) AS late_postings"),
            expr("max(IF(delay > 0, delay, NULL)) AS max_delay_days"),
            expr("min(IF(delay > 0, oper_date, NULL)) AS rerun_from"),
        )
    )
    return for_each_batch(
        daily_stats,
        warehouse,
        lambda batch_df, _: warehouse.replace(LATE_POSTINGS, batch_df),
        "complete",
    )
