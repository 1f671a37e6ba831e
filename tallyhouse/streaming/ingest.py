"""Streaming ingestion of extract lines, redelivered postings and late-arriving balance history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.jobs.loading import get_latest_valid_lines
from tallyhouse.ledger.history import with_corrected_opening
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.extracts import ValidatedLines, ExtractLayout
from tallyhouse.sources.scratch import materialize, materialize_and_count
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.live import BATCH_NO, BUCKET, LiveTable, account_bucket
from tallyhouse.streaming.sinks import for_each_batch
from tallyhouse.tables import ACCOUNTS, BALANCE_HISTORY, POSTINGS, QUARANTINE, Field

_LINE_NO = Field("line_no", "bigint")
_BY_ACCOUNT = {"sliced_by": BUCKET.name, "sorted_by": ("account_rk",)}

INGESTED_POSTINGS = LiveTable(
    POSTINGS.extended(_LINE_NO, BATCH_NO, name="live_posting")
)
DISTINCT_POSTINGS = LiveTable(
    POSTINGS.extended(
        BATCH_NO, name="live_distinct_posting", sorted_by=("debet_account_rk",)
    )
)
LIVE_ACCOUNTS = LiveTable(
    ACCOUNTS.extended(_LINE_NO, BUCKET, name="live_account", **_BY_ACCOUNT),
    key=ACCOUNTS.key,
)
# History may contain duplicates, so use a surrogate key: the original batch ID plus a row ID.
LIVE_HISTORY = LiveTable(
    BALANCE_HISTORY.extended(
        Field("corrected_account_in_sum", MONEY_TYPE),
        Field("first_batch_no", "bigint"),
        Field("row_no", "bigint"),
        BUCKET,
        name="live_account_history",
        **_BY_ACCOUNT,
    ),
    key=("first_batch_no", "row_no"),
)


def get_quarantine_table(table: LiveTable) -> LiveTable:
    """Return the quarantine table for invalid lines from the stream that feeds ``table``."""
    return LiveTable(
        QUARANTINE.extended(BATCH_NO, name=f"{table.settled.name}_rejected_lines")
    )


def ingest_postings(
    lines: DataFrame, warehouse: Warehouse, layout: ExtractLayout
) -> DataStreamWriter:
    """Parse incoming lines of the posting extract into ``INGESTED_POSTINGS``.

    ``lines`` must have ``line_no`` and ``raw_line`` columns and exclude the header.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = _quarantine_invalid_lines(
            warehouse, INGESTED_POSTINGS, layout, batch_df, batch_id
        )
        INGESTED_POSTINGS.store(warehouse, validated.good(), batch_id)

    return for_each_batch(lines, warehouse, process_batch)


def seed_live_accounts(warehouse: Warehouse) -> None:
    """Initialize ``LIVE_ACCOUNTS`` from the account dimension if its base table is empty."""
    if not warehouse.slices(LIVE_ACCOUNTS.settled):
        accounts = warehouse.read(ACCOUNTS).selectExpr("*", "bigint(NULL) AS line_no")
        warehouse.replace(LIVE_ACCOUNTS.settled, accounts.select("*", account_bucket()))


def upsert_accounts(
    lines: DataFrame, warehouse: Warehouse, layout: ExtractLayout
) -> DataStreamWriter:
    """Upsert account extract lines, which may arrive out of order, into ``LIVE_ACCOUNTS``.

    Each row stores its source ``line_no`` and is only updated by a higher one, so a late line cannot
    overwrite a newer change. Columns missing from the extract keep their existing values.
    """
    key_cols = list(LIVE_ACCOUNTS.key)
    retained_cols = [
        column for column in layout.absent_columns if column not in key_cols
    ]
    seed_live_accounts(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = _quarantine_invalid_lines(
            warehouse, LIVE_ACCOUNTS, layout, batch_df, batch_id
        )
        lookup_keys = validated.good().select("account_rk", account_bucket())
        existing_df = LIVE_ACCOUNTS.earlier(warehouse, batch_id, lookup_keys)
        updates_df = (
            get_latest_valid_lines(validated)
            .drop(*retained_cols)
            .join(
                existing_df.selectExpr(
                    *key_cols, *retained_cols, "line_no AS applied_no"
                ),
                key_cols,
                "left",
            )
            .where("applied_no IS NULL OR line_no > applied_no")
        )
        LIVE_ACCOUNTS.store(
            warehouse, updates_df.select("*", account_bucket()), batch_id
        )

    return for_each_batch(lines, warehouse, process_batch)


def deduplicate_postings(postings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each posting to ``DISTINCT_POSTINGS`` once, however late its duplicates arrive.

    Without a watermark, a state store would have to retain every posting indefinitely. The table
    already has them, so each batch is checked against rows with the same dates and debit accounts.
    """
    process_batch = partial(DISTINCT_POSTINGS.store_unseen, warehouse)
    return for_each_batch(
        postings.selectExpr(*POSTINGS.columns), warehouse, process_batch
    )


def repair_history(history: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the corrected opening balances in ``LIVE_HISTORY`` as rows arrive in any order.

    Only the accounts in a batch are recomputed, and only rows that are new or whose correction has
    changed are written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_exprs = (
            f"{batch_id}L AS first_batch_no",
            "monotonically_increasing_id() AS row_no",
        )
        incoming_df = batch_df.select("*", account_bucket(), *map(expr, key_exprs))
        existing_df = LIVE_HISTORY.earlier(
            warehouse, batch_id, incoming_df.select("account_rk", "bucket")
        )
        existing_df = existing_df.withColumnRenamed(
            "corrected_account_in_sum", "before"
        )
        changed_df = with_corrected_opening(
            materialize(union_all([existing_df, incoming_df]))
        ).where(
            f"first_batch_no = {batch_id} OR corrected_account_in_sum IS DISTINCT FROM before"
        )
        LIVE_HISTORY.store(warehouse, changed_df, batch_id)

    return for_each_batch(history, warehouse, process_batch)


def _quarantine_invalid_lines(
    warehouse: Warehouse,
    table: LiveTable,
    layout: ExtractLayout,
    batch_df: DataFrame,
    batch_id: int,
) -> ValidatedLines:
    non_empty_lines = batch_df.select("line_no", "raw_line").where(
        "length(raw_line) > 0"
    )
    lines, invalid_count = materialize_and_count(
        layout.check(non_empty_lines), expr("reason IS NOT NULL")
    )
    validated = ValidatedLines(layout, lines)
    if invalid_count:
        get_quarantine_table(table).store(
            warehouse, validated.bad().hint("rebalance"), batch_id
        )
    return validated
