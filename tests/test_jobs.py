"""Job integration tests on a real warehouse: reruns, failures and bad input. Files are synthetic."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli, tables
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.dates import Period
from tallyhouse.jobs import daily_marts, exchange, loading, month_end, report
from tallyhouse.jobs.setup import create_warehouse
from tallyhouse.ledger.turnover import compute_account_turnover
from tallyhouse.plans import daily_marts_sql
from tallyhouse.sources.extracts import RATE_EXTRACT, SNAPSHOT_EXTRACT
from tallyhouse.sources.files import HeaderMismatchError
from tallyhouse.sources.jdbc import JdbcPartitionSpec
from tallyhouse.sources.run_log import read_log
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    expected_row_multiset,
    connect_duckdb,
    make_table_df,
    describe_mismatch,
    collect_row_multiset,
)

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
FEBRUARY = Period.month_of(date(2018, 2, 1))
MARCH = Period.month_of(date(2018, 3, 1))
REPORT_ROW = (JANUARY.first, JANUARY.last, ACTIVE, "30102", None, *range(12))

EXTRACT_FILES = {
    "ft_posting_f.csv": [
        "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount",
        "09.01.2018;2;1;100;2",
        "09.02.2018;1;2;1;50",
        "never;1;2;1;1",
    ],
    "ft_balance_f.csv": [
        "on_date;account_rk;currency_rk;balance_out",
        "31.12.2017;1;2;10",
        "31.12.2017;1;2;77",
        "2017-12-31;1;2;10",
    ],
    "md_account_d.csv": [
        ";".join(tables.ACCOUNTS.columns),
        f"1.1.2017;31.12.2050;1;30102840;{ACTIVE};2;840",
        f"1.1.2017;31.12.2050;2;40702810;{PASSIVE};1;810",
    ],
    "md_currency_d.csv": [";".join(tables.CURRENCIES.columns)],
    "md_exchange_rate_d.csv": [
        "data_actual_date;data_actual_end_date;currency_rk;reduced_cource",
        "1.1.2017;31.12.2050;2;40",
        "1.1.2017;31.12.2050;2;50",
        "2017-01-01;2050-12-31;2;40.0",
    ],
    "md_ledger_account_s.csv": [
        "ledger_account;start_date",
        "30102;1.1.2014",
        "40702;1.1.2014",
    ],
}


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, lines in EXTRACT_FILES.items():
        (inbox_dir / name).write_text("\n".join(lines), encoding="utf-8")
    return str(inbox_dir)


def _list_parquet_files(tmp_path, table):
    return set(
        (tmp_path / "warehouse" / table.layer / table.name).glob("*=*/*.parquet")
    )


def test_upsert_keeps_last_line_per_key_but_ignores_duplicate_rates(
    spark, warehouse, inbox
):
    existing_rate = ("2017-01-01", None, 2, 1, "840")
    warehouse.replace(tables.RATES, make_table_df(spark, tables.RATES, [existing_rate]))
    first_run = loading.load_detail_layer(
        warehouse, inbox, [SNAPSHOT_EXTRACT, RATE_EXTRACT]
    )
    second_run = loading.load_detail_layer(
        warehouse, inbox, [SNAPSHOT_EXTRACT, RATE_EXTRACT]
    )
    assert [(load.rows_inserted, load.rows_updated) for load in first_run] == [
        (1, 0),
        (0, 1),
    ]
    assert [(load.rows_inserted, load.rows_updated) for load in second_run] == [
        (0, 1),
        (0, 1),
    ]
    assert warehouse.read(tables.SNAPSHOT).collect() == [(JANUARY.eve, 1, 2, 10)]
    assert collect_row_multiset(warehouse.read(tables.RATES)) == expected_row_multiset(
        tables.RATES, [("2017-01-01", "2050-12-31", 2, 50, "840")]
    )


def test_missing_input_directory_does_not_truncate_postings(spark, warehouse, tmp_path):
    posting = (JANUARY.first, 1, 2, 3, 3)
    warehouse.replace(tables.POSTINGS, make_table_df(spark, tables.POSTINGS, [posting]))
    with pytest.raises(FileNotFoundError):
        loading.load_detail_layer(warehouse, str(tmp_path / "inobx"))
    assert warehouse.read(tables.POSTINGS).count() == 1


def test_missing_extract_file_leaves_warehouse_unchanged(warehouse, inbox, tmp_path):
    loading.load_detail_layer(warehouse, inbox)
    paths_before = set((tmp_path / "warehouse").rglob("*"))
    incomplete_dir = tmp_path / "incomplete"
    incomplete_dir.mkdir()
    for name in list(EXTRACT_FILES)[1:]:
        (incomplete_dir / name).write_text(
            "\n".join(EXTRACT_FILES[name]), encoding="utf-8"
        )
    with pytest.raises(FileNotFoundError, match="lacks ft_posting_f.csv$"):
        loading.load_detail_layer(warehouse, str(incomplete_dir))
    assert set((tmp_path / "warehouse").rglob("*")) == paths_before


@pytest.mark.parametrize(
    "second_header", [["on_date;currency_rk;account_rk;balance_out"], []]
)
def test_part_files_with_mismatched_headers_are_not_loaded(
    warehouse, tmp_path, second_header
):
    header, line, *_ = EXTRACT_FILES[SNAPSHOT_EXTRACT.file_name]
    parts_dir = tmp_path / SNAPSHOT_EXTRACT.file_name
    parts_dir.mkdir()
    (parts_dir / "part-0").write_text(f"{header}\n{line}\nbad")
    (parts_dir / "part-1").write_text("\n".join([*second_header, line]))
    with pytest.raises(HeaderMismatchError, match="part-1"):
        loading.load_detail_layer(warehouse, str(tmp_path), [SNAPSHOT_EXTRACT])
    assert (
        warehouse.slices(tables.SNAPSHOT)
        == warehouse.slices(tables.QUARANTINE)
        == set()
    )


def test_valid_reload_clears_quarantine(warehouse, inbox):
    for bad_lines in (["bad"], [], ["bad"], []):
        for name, lines in EXTRACT_FILES.items():
            Path(inbox, name).write_text(
                "\n".join(lines[:2] + bad_lines), encoding="utf-8"
            )
        loading.load_detail_layer(warehouse, inbox)
        assert warehouse.read(tables.QUARANTINE).count() == len(EXTRACT_FILES) * len(
            bad_lines
        )


def test_upsert_rewrites_only_affected_date_partitions(
    spark, warehouse, inbox, tmp_path
):
    older_snapshot = ("2017-11-30", 1, 2, 5)
    warehouse.replace(
        tables.SNAPSHOT, make_table_df(spark, tables.SNAPSHOT, [older_snapshot])
    )
    currency = (1, "2017-01-01", None, "643", "RUB")
    warehouse.replace(
        tables.CURRENCIES, make_table_df(spark, tables.CURRENCIES, [currency])
    )
    snapshot_files = _list_parquet_files(tmp_path, tables.SNAPSHOT)
    currency_files = _list_parquet_files(tmp_path, tables.CURRENCIES)
    load_results = loading.load_detail_layer(warehouse, inbox)
    assert load_results[1] == (tables.SNAPSHOT.name, 3, 0, 1, 1, 0, 2)
    assert snapshot_files < _list_parquet_files(tmp_path, tables.SNAPSHOT)
    assert currency_files == _list_parquet_files(tmp_path, tables.CURRENCIES)


def test_single_day_turnover_prunes_posting_partitions(warehouse, capsys):
    input_dfs = map(warehouse.read, (tables.POSTINGS, tables.ACCOUNTS, tables.RATES))
    compute_account_turnover(*input_dfs, Period(JANUARY.last, JANUARY.last)).explain(
        "formatted"
    )
    assert "PartitionFilters: [isnotnull(oper_date" in capsys.readouterr().out


def test_skipped_month_raises_instead_of_resetting_balances(warehouse, inbox):
    loading.load_detail_layer(warehouse, inbox)
    daily_marts.fill_daily_marts(warehouse, JANUARY)
    with pytest.raises(daily_marts.BalanceGapError, match="2018-02-28"):
        daily_marts.fill_daily_marts(warehouse, MARCH)
    with pytest.raises(daily_marts.BalanceGapError):
        month_end.close_month(warehouse, inbox, date(2018, 4, 1))
    for month in (FEBRUARY, FEBRUARY, MARCH):
        daily_marts.fill_daily_marts(warehouse, month)
    closing_df = warehouse.read(tables.BALANCES).where(
        f"on_date = '{MARCH.last}' AND account_rk = 1"
    )
    assert closing_df.select("balance_out").collect() == [(11,)]


def test_interest_accrual_is_idempotent(warehouse, awkward_dir):
    create_warehouse(warehouse, awkward_dir)
    daily_marts.fill_daily_marts(warehouse, JANUARY)
    daily_marts.accrue_interest(warehouse, JANUARY)
    first_run_rows = collect_row_multiset(warehouse.read(tables.ACCRUALS))
    daily_marts.accrue_interest(warehouse, JANUARY.split(10)[1])
    assert collect_row_multiset(warehouse.read(tables.ACCRUALS)) == first_run_rows
    assert {kind for _, kind, *_, interest in first_run_rows if interest} == {
        "account",
        "loan",
    }


def test_partial_month_accrual_preserves_days_outside_period(warehouse):
    def run_accrual(period, amount, end_date):
        deal = (
            1,
            "n",
            "name",
            amount,
            1,
            1,
            1,
            "2017-01-01",
            1,
            1,
            "a",
            "2017-01-01",
            end_date,
        )
        warehouse.replace(
            tables.DEALS, make_table_df(warehouse.spark, tables.DEALS, [deal])
        )
        daily_marts.accrue_interest(warehouse, period)

    rates_df = make_table_df(
        warehouse.spark, tables.PRODUCT_INTEREST, [(1, "2017-01-01", None, "0.1")]
    )
    warehouse.replace(tables.PRODUCT_INTEREST, rates_df)
    quarter = Period(JANUARY.first, MARCH.last)
    rerun_period = Period(date(2018, 1, 30), date(2018, 3, 2))
    run_accrual(quarter, 3650, None)
    run_accrual(rerun_period, 7300, "2018-01-30")

    stored_rows = (
        warehouse.read(tables.ACCRUALS).select("on_date", "interest").collect()
    )
    unchanged_rows = [(day, 1) for day in quarter if day not in rerun_period]
    assert sorted(stored_rows) == sorted([*unchanged_rows, (rerun_period.first, 2)])
    log_rows = (
        read_log(warehouse, daily_marts.INTEREST_JOB)
        .select("on_date", "row_count")
        .collect()
    )
    assert sorted(log_rows) == [
        (day, int(day == rerun_period.first)) for day in rerun_period
    ]


def test_reimporting_corrected_file_appends_rows_and_clears_quarantine(
    warehouse, tmp_path
):
    path = tmp_path / "names.csv"
    path.write_text("any header\n810,RUR,1.1.2000,,extra\n840,USD\n")
    loading.import_file(warehouse, str(path), tables.CURRENCY_NAMES)
    rejected_rows = warehouse.read(tables.QUARANTINE).collect()
    assert rejected_rows == [("names.csv", 3, "fields", None, b"840,USD")]

    path.write_text("any header\n810,RUR,1.1.2000,\n840,USD,,\n")
    loading.import_file(warehouse, str(path), tables.CURRENCY_NAMES)
    codes = [row.currency_cd for row in warehouse.read(tables.CURRENCY_NAMES).collect()]
    assert sorted(codes) == ["810", "810", "840"]
    assert warehouse.read(tables.QUARANTINE).isEmpty()


def test_run_resumes_after_failure_between_write_and_log(
    warehouse, awkward_dir, tmp_path, monkeypatch
):
    create_warehouse(warehouse, awkward_dir)
    original_write = warehouse.replace_slices

    def fail_on_second_batch(table, df, days, *args):
        if table == tables.BALANCES and JANUARY.last in days:
            original_write(table, df.unionByName(df), days)
            raise RuntimeError("boom")
        return original_write(table, df, days, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="boom"):
        patch.setattr(warehouse, "replace_slices", fail_on_second_batch)
        daily_marts.fill_daily_marts(warehouse, JANUARY, resume=True, days_per_step=16)
    files_after_failure = _list_parquet_files(tmp_path, tables.BALANCES)
    first_batch_files = {
        file for file in files_after_failure if file.parent.name < "on_date=2018-01-17"
    }

    daily_marts.fill_daily_marts(warehouse, JANUARY, resume=True, days_per_step=16)
    expected_sql = (
        f"SELECT * EXCLUDE (run_no) FROM ({daily_marts_sql.DAILY_MARTS_RESUME})"
    )
    assert (
        describe_mismatch(
            warehouse.read(tables.BALANCES), connect_duckdb(awkward_dir), expected_sql
        )
        is None
    )
    files_after_resume = _list_parquet_files(tmp_path, tables.BALANCES)
    assert first_batch_files and first_batch_files < files_after_resume

    daily_marts.fill_daily_marts(warehouse, JANUARY, resume=True, days_per_step=16)
    assert _list_parquet_files(tmp_path, tables.BALANCES) == files_after_resume
    assert not warehouse.read(tables.AMBIGUOUS_ACCOUNTS).isEmpty()


@pytest.mark.parametrize("opening_day", [date(2017, 11, 30), JANUARY.first])
def test_fill_daily_marts_rejects_invalid_opening_day(warehouse, opening_day):
    with pytest.raises(ValueError, match="no balances|not before"):
        daily_marts.fill_daily_marts(warehouse, JANUARY, opening_day=opening_day)


def test_export_overwrites_only_previous_export(spark, warehouse, tmp_path):
    warehouse.replace(tables.REPORT, make_table_df(spark, tables.REPORT, [REPORT_ROW]))
    report.export_report(warehouse, str(tmp_path / "out"))
    (tmp_path / "out" / "note.txt").write_text("not ours")
    (part_file,) = Path(report.export_report(warehouse, str(tmp_path / "out"))).glob(
        "part-*"
    )
    expected_line = ";".join(
        "" if value is None else str(value) for value in REPORT_ROW
    )
    assert (
        part_file.read_bytes().decode()
        == f"{';'.join(tables.REPORT.columns)}\r\n{expected_line}\r\n"
    )
    assert (tmp_path / "out" / "note.txt").exists()


def test_line_with_missing_field_aborts_report_import(warehouse, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("header\n" + ";" * 16 + "\n" + ";" * 15)
    with pytest.raises(report.MalformedReportError, match="line 3"):
        report.import_report(warehouse, str(path))
    assert warehouse.read(tables.REPORT_COPY).isEmpty()


def test_jdbc_round_trip_casts_to_declared_schema(spark, warehouse, database):
    type_overrides = {"account_rk": "decimal(20,0)", "balance_out": "double"}
    fields = [
        tables.Field(f.name, type_overrides.get(f.name, f.type))
        for f in tables.SNAPSHOT.fields
    ]
    source_table = tables.Table("rd", "loose_snapshot", tuple(reversed(fields)))
    rows = [(JANUARY.eve, 1, None, "0.1"), (JANUARY.eve, 2**40, 2, None)]
    warehouse.replace(source_table, make_table_df(spark, tables.SNAPSHOT, rows))
    exchange.export_to_database(warehouse, database, source_table, "snapshot")
    partition_spec = JdbcPartitionSpec("account_rk", 0, 100)
    assert (
        exchange.import_from_database(
            warehouse, database, tables.SNAPSHOT, "snapshot", partition_spec
        )
        == 2
    )
    assert collect_row_multiset(
        warehouse.read(tables.SNAPSHOT)
    ) == expected_row_multiset(tables.SNAPSHOT, rows)


def test_close_month_is_idempotent(warehouse, inbox):
    for _ in range(2):
        month_end.close_month(warehouse, inbox, date(2018, 2, 1))
    assert collect_row_multiset(
        warehouse.read(tables.REPORT_COPY)
    ) == collect_row_multiset(warehouse.read(tables.REPORT))
    assert warehouse.read(tables.REPORT).count() == 2
    assert warehouse.read(tables.BALANCES).count() == 1 + 2 * 31
    assert warehouse.read(tables.QUARANTINE).count() == 1
    assert read_log(warehouse, daily_marts.MARTS_JOB).count() == 63
    assert read_log(warehouse, month_end.CLOSE_JOB).count() == 5


def test_cli_closes_month_and_carries_balances_forward(spark, tmp_path, inbox):
    root = str(tmp_path / "warehouse")
    prefix = f"cli_{uuid.uuid4().hex}_"
    for command in (
        ["close", inbox, "--report-date", "2018-02-01"],
        ["marts", "--first", "2018-02-01", "--last", "2018-02-28"],
        ["report", "--report-date", "2018-03-01"],
    ):
        cli.main([*command, "--warehouse", root, "--namespace-prefix", prefix])
    report_df = (
        Warehouse(spark, root, prefix)
        .read(tables.REPORT)
        .where("ledger_account = '30102'")
    )
    assert sorted(
        report_df.select("to_date", "balance_in_val", "balance_out_val").collect()
    ) == [
        (JANUARY.last, 500, 600),
        (date(2018, 2, 28), 600, 550),
    ]


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "Form 101" in capsys.readouterr().out
    cli.main(
        ["query", "ledger_coverage", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().prefixes_in_use == 7
