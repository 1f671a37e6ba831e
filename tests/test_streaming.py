"""Test streaming jobs, including recovery from a crash between batch write and checkpoint commit."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import cli
from tallyhouse.functions.accounts import PASSIVE
from tallyhouse.plans import streams
from tallyhouse.plans.catalog import PLANS, get_reference_sql
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, feeds, ingest, marts, sinks
from tallyhouse.streaming.live import BATCH_NO, COMPACTION_INTERVAL_SETTING, LiveTable
from tallyhouse.tables import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    BALANCES,
    BALANCE_HISTORY,
    TURNOVER,
)
from tests.support import (
    expected_row_multiset,
    connect_duckdb,
    make_table_df,
    describe_mismatch,
    collect_row_multiset,
)

STREAMING_PLANS = [
    name for name, plan in PLANS.items() if plan.__module__ == streams.__name__
]


def _replay(warehouse, job, *batches):
    batch_dfs = [
        make_table_df(warehouse.spark, ARRIVED_POSTINGS, batch) for batch in batches
    ]
    bound_job = partial(job, warehouse=warehouse)
    feeds.replay(
        batch_dfs, ARRIVED_POSTINGS, bound_job, f"{warehouse.root}/{uuid.uuid4().hex}"
    )


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_batch_replay_is_idempotent(spark, awkward_dir, monkeypatch, name):
    processed_batch_ids = []
    original_catch_up = feeds.catch_up

    def crashing_sink(stream, warehouse, process_batch, *mode):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if len(processed_batch_ids) == 2:
                raise RuntimeError("boom")

        return sinks.for_each_batch(stream, warehouse, process_then_crash, *mode)

    def restart_after_crash(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException:
            original_catch_up(*args)

    for module in (alerts, ingest, marts):
        monkeypatch.setattr(module, "for_each_batch", crashing_sink)
    monkeypatch.setattr(feeds, "catch_up", restart_after_crash)

    compaction_session = spark.newSession()
    compaction_session.conf.set(COMPACTION_INTERVAL_SETTING, "1")
    result = PLANS[name](compaction_session, awkward_dir)
    assert processed_batch_ids[1] == processed_batch_ids[2]
    assert (
        describe_mismatch(
            result, connect_duckdb(awkward_dir), get_reference_sql(PLANS[name])
        )
        is None
    )


def test_velocity_alert_counts_postings_across_batches_and_dst_transition(
    spark, warehouse
):
    customer_account = ("2017-01-01", "2050-12-31", 1, "40817", PASSIVE, 1, "810")
    warehouse.replace(ACCOUNTS, make_table_df(spark, ACCOUNTS, [customer_account]))
    start_of_hour, end_of_hour, next_hour = (
        ("2018-03-11", 2, 1, 1, 1, f"2018-03-11 {time}")
        for time in ("02:00", "02:59", "03:00")
    )
    _replay(
        warehouse,
        alerts.alert_on_velocity,
        [start_of_hour] * 6,
        [end_of_hour] * 4,
        [end_of_hour, next_hour],
    )
    velocity_alerts = alerts.VELOCITY_ALERTS.read(warehouse).drop("arrival_date")
    assert velocity_alerts.collect() == [(1, datetime(2018, 3, 11, 2), 11, 11)]


def test_reversal_in_later_batch_matches_only_within_24_hours(warehouse):
    original = ("2018-01-01", 1, 2, 10, 20, "2018-01-01 12:00:00")
    simultaneous, at_cutoff, past_cutoff, much_later = (
        ("2018-01-01", 2, 1, 20, 10, f"2018-01-{day_and_time}")
        for day_and_time in ("01 12:00:00", "02 12:00:00", "02 12:00:01", "09 12:00:00")
    )
    batches = [original, original, simultaneous], [at_cutoff, past_cutoff], [much_later]
    _replay(warehouse, alerts.alert_on_reversals, *batches)
    assert alerts.REVERSAL_ALERTS.read(warehouse).drop("arrival_date").collect() == [
        (1, 2, 10, 20, datetime(2018, 1, 1, 12), datetime(2018, 1, 2, 12))
    ]


def test_late_and_future_dated_postings_do_not_drop_alerts(spark, warehouse):
    customer_account = ("2017-01-01", "2050-12-31", 1, "40817", PASSIVE, 1, "810")
    warehouse.replace(ACCOUNTS, make_table_df(spark, ACCOUNTS, [customer_account]))
    debit = ("2018-01-01", 2, 1, 1, 1, "2018-01-01 23:45:00")
    after_midnight = ("2018-01-02", 2, 1, 7, 7, "2018-01-02 00:15:00")
    future_dated = ("2018-01-02", 8, 9, 1, 1, "2099-01-01 00:00:00")
    late_original = ("2018-01-01", 1, 2, 7, 7, "2018-01-01 09:00:00")
    batches = (
        [after_midnight, future_dated],
        [future_dated],
        [late_original, *[debit] * 9],
    )
    for job in (alerts.alert_on_velocity, alerts.alert_on_reversals):
        _replay(warehouse, job, *batches)
    velocity_alerts = alerts.VELOCITY_ALERTS.read(warehouse).select(
        "window_start", "postings"
    )
    assert velocity_alerts.collect() == [(datetime(2018, 1, 1, 23, 30), 10)]
    reversal_alerts = alerts.REVERSAL_ALERTS.read(warehouse).select(
        "arrived_at", "reversed_at"
    )
    assert reversal_alerts.collect() == [
        (datetime(2018, 1, 1, 9), datetime(2018, 1, 2, 0, 15))
    ]


def test_single_row_batch_writes_changes_without_rewriting_existing_files(
    spark, warehouse, tmp_path
):
    job = partial(ingest.repair_history, warehouse=warehouse)
    stream_dir = f"{warehouse.root}/stream"
    initial_rows = [
        (key, f"2018-01-0{day}", day, day + 2)
        for key in range(200)
        for day in (1, 3, 5)
    ]
    feeds.replay(
        [make_table_df(spark, BALANCE_HISTORY, initial_rows)],
        BALANCE_HISTORY,
        job,
        stream_dir,
    )
    ingest.LIVE_HISTORY.settle(warehouse)
    existing_files = set(
        (tmp_path / "warehouse" / BALANCE_HISTORY.layer).rglob("*.parquet")
    )

    feeds.replay(
        [make_table_df(spark, BALANCE_HISTORY, [(7, "2018-01-02", 3, 99)])],
        BALANCE_HISTORY,
        job,
        stream_dir,
    )
    assert existing_files < set(
        (tmp_path / "warehouse" / BALANCE_HISTORY.layer).rglob("*.parquet")
    )
    changes_df = warehouse.read(ingest.LIVE_HISTORY.recent).select(
        "corrected_account_in_sum"
    )
    assert sorted(changes_df.collect()) == [(3,), (99,)]
    assert ingest.LIVE_HISTORY.read(warehouse).count() == len(initial_rows) + 1


@pytest.mark.parametrize(
    "key", [(), ("on_date", "account_rk")], ids=["added", "replaced"]
)
def test_interrupted_compaction_applies_changes_exactly_once(
    spark, tmp_path, monkeypatch, key
):
    spark = spark.newSession()
    spark.conf.set(COMPACTION_INTERVAL_SETTING, "2")
    warehouse = Warehouse(spark, str(tmp_path), f"settling_{len(key)}_")
    table = LiveTable(BALANCES if key else BALANCES.extended(BATCH_NO), key)
    batches = [[("2018-01-01", 0, i, 0), ("2018-01-02", i, 0, 0)] for i in range(5)]
    for batch_id, batch_df in enumerate(
        make_table_df(spark, BALANCES, batch) for batch in batches
    ):
        if batch_id == 2:
            with monkeypatch.context() as patch:
                patch.setattr(warehouse, "clear_slices", lambda *_: None)
                table.store(warehouse, batch_df, batch_id)
            assert table.read(warehouse).count() == (4 if key else 6)
        table.store(warehouse, batch_df, batch_id)
        assert len(warehouse.slices(table.recent)) <= 2
    expected_rows = [row for batch in batches for row in (batch[1:] if key else batch)]
    expected_rows += batches[-1][:1] if key else []
    assert collect_row_multiset(table.read(warehouse)) == expected_row_multiset(
        BALANCES, expected_rows
    )


def test_balance_compaction_preserves_accounts_from_earlier_batches(warehouse):
    batches = [
        [("2018-01-05", 1, debit_account, 1, 1, None)] for debit_account in (2, 3, 4)
    ]
    job = partial(
        marts.follow_balances, opening_day=date(2017, 12, 31), compact_every=2
    )
    _replay(warehouse, job, *batches)
    assert warehouse.slices(marts.BALANCE_CHANGES) == {"2"}
    leg_counts = marts.read_live_balances(warehouse).select("account_rk", "legs")
    assert dict(leg_counts.collect()) == {1: 3, 2: 1, 3: 1, 4: 1}


def test_cli_processes_each_landing_file_exactly_once(spark, tmp_path):
    root = str(tmp_path / "bank")
    landing_dir = str(tmp_path / "landing")
    prefix = "followed_"
    posting_df = make_table_df(
        spark, ARRIVED_POSTINGS, [("2018-01-05", 1, 1, 3, 4, None)]
    )
    for _ in range(2):
        posting_df.write.parquet(landing_dir, mode="append")
        cli.main(
            [
                "follow",
                "turnover",
                landing_dir,
                "--warehouse",
                root,
                "--namespace-prefix",
                prefix,
            ]
        )
    turnover_df = Warehouse(spark, root, prefix).read(TURNOVER)
    assert turnover_df.collect() == [(date(2018, 1, 5), 1, 6, 6, 8, 8)]
