"""Run the warehouse's jobs and predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.jobs import (
    daily_marts,
    exchange,
    loading,
    month_end,
    report,
    setup,
    wide_marts,
)
from tallyhouse.plans.catalog import PLANS
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import JDBC_URL_SETTING, JdbcDatabase, JdbcPartitionSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, feeds, ingest, marts
from tallyhouse.tables import ALL_TABLES, ARRIVED_POSTINGS, BALANCE_HISTORY, Table

_TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
_STREAMING_JOBS = {
    "turnover": (ARRIVED_POSTINGS, marts.follow_turnover),
    "balances": (ARRIVED_POSTINGS, marts.follow_balances),
    "late-postings": (ARRIVED_POSTINGS, marts.monitor_late_postings),
    "distinct-postings": (ARRIVED_POSTINGS, ingest.deduplicate_postings),
    "velocity-alerts": (ARRIVED_POSTINGS, alerts.alert_on_velocity),
    "reversal-alerts": (ARRIVED_POSTINGS, alerts.alert_on_reversals),
    "history": (BALANCE_HISTORY, ingest.repair_history),
}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPENING_DAY_HELP = (
    "the day on which the snapshot opens the balances; found from the mart if omitted"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse a command and run its handler, passing the options as keyword arguments."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    handler = options.pop("run")
    if "warehouse" in options:
        prefix = options.pop("namespace_prefix")
        options["warehouse"] = Warehouse(build_session(), options["warehouse"], prefix)
    handler(**options)


def _fill_marts(
    warehouse: Warehouse,
    first: date,
    last: date,
    opening_day: date | None,
    resume: bool,
) -> None:
    """Populate the turnover and balance marts for a date range."""
    daily_marts.fill_daily_marts(
        warehouse, Period(first, last), opening_day=opening_day, resume=resume
    )


def _backfill_late_postings(
    warehouse: Warehouse, days: list[date], last: date, opening_day: date
) -> None:
    """Backfill the marts after late-arriving postings were added to the detail layer."""
    daily_marts.absorb_late_postings(warehouse, DateSet(days), last, opening_day)


def _accrue_interest(warehouse: Warehouse, first: date, last: date) -> None:
    """Accrue daily interest on the stored balances and on loans for a date range."""
    daily_marts.accrue_interest(warehouse, Period(first, last))


def _run_stream(
    warehouse: Warehouse, name: str, folder: str, opening_day: date | None
) -> None:
    """Run a streaming job over the Parquet files that have landed since it last ran."""
    source, streaming_job = _STREAMING_JOBS[name]
    if streaming_job is marts.follow_balances:
        if opening_day is None:
            raise SystemExit("live balances need --opening-day")
        streaming_job = partial(streaming_job, opening_day=opening_day)
    writer = streaming_job(
        feeds.read_file_stream(warehouse.spark, source, folder), warehouse
    )
    feeds.catch_up(warehouse.spark, writer, f"{warehouse.root}/_checkpoints/{name}")
    if streaming_job is marts.follow_turnover:
        marts.LIVE_TURNOVER.settle(warehouse)  # Batch jobs read the compacted mart.


def _export_to_database(warehouse: Warehouse, table: Table, name: str | None) -> None:
    """Export a table to the database configured in spark.tallyhouse.jdbcUrl."""
    exchange.export_to_database(
        warehouse, _get_database(warehouse), table, name or table.name
    )


def _import_from_database(
    warehouse: Warehouse, table: Table, name: str | None, split: list[str] | None
) -> None:
    """Import a table from the database configured in spark.tallyhouse.jdbcUrl."""
    partition_spec = JdbcPartitionSpec(*split) if split else None
    exchange.import_from_database(
        warehouse, _get_database(warehouse), table, name or table.name, partition_spec
    )


def _get_database(warehouse: Warehouse) -> JdbcDatabase:
    return JdbcDatabase(warehouse.spark, warehouse.spark.conf.get(JDBC_URL_SETTING))


def _show_table(warehouse: Warehouse, table: Table, rows: int) -> None:
    """Print the first rows of a table."""
    warehouse.read(table).show(rows, truncate=False)


def _run_query(name: str, data_dir: str, output: str | None) -> None:
    """Run a predefined query on a dataset without modifying it."""
    result = PLANS[name](build_session(), data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _list_queries() -> None:
    """List the predefined queries."""
    for name, plan in PLANS.items():
        print(f"{name:33}{_get_doc_summary(plan)}")


def _get_doc_summary(function: Callable[..., object]) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _get_table(name: str) -> Table:
    if name not in _TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"no table {name}; choose from {', '.join(_TABLES_BY_NAME)}"
        )
    return _TABLES_BY_NAME[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., object]
    ) -> argparse.ArgumentParser:
        summary = _get_doc_summary(handler).partition("; return")[0].rstrip(".")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(name: str, handler: Callable[..., object]) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        subparser.add_argument(
            "--namespace-prefix", default="", help="put before ds, rd, dm and logs"
        )
        return subparser

    add_job("init", setup.create_warehouse).add_argument(
        "--data-dir", help="a dataset to start from"
    )
    add_job("load", loading.load_detail_layer).add_argument("folder")

    import_parser = add_job("import", loading.import_file)
    import_parser.add_argument("path")
    import_parser.add_argument("table", type=_get_table)

    marts_parser = add_job("marts", _fill_marts)
    marts_parser.add_argument("--first", required=True, **_DATE_ARG_OPTIONS)
    marts_parser.add_argument("--last", required=True, **_DATE_ARG_OPTIONS)
    marts_parser.add_argument(
        "--opening-day", help=_OPENING_DAY_HELP, **_DATE_ARG_OPTIONS
    )
    marts_parser.add_argument(
        "--resume", action="store_true", help="leave finished dates alone"
    )

    interest_parser = add_job("interest", _accrue_interest)
    interest_parser.add_argument("--first", required=True, **_DATE_ARG_OPTIONS)
    interest_parser.add_argument("--last", required=True, **_DATE_ARG_OPTIONS)

    backfill_parser = add_job("absorb-late", _backfill_late_postings)
    backfill_parser.add_argument("days", nargs="+", **_DATE_ARG_OPTIONS)
    backfill_parser.add_argument(
        "--last", required=True, help="the balance mart's last day", **_DATE_ARG_OPTIONS
    )
    backfill_parser.add_argument("--opening-day", required=True, **_DATE_ARG_OPTIONS)

    stream_parser = add_job("follow", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--opening-day", help="the snapshot date for live balances", **_DATE_ARG_OPTIONS
    )

    add_job("report", report.build_trial_balance).add_argument(
        "--report-date", required=True, **_DATE_ARG_OPTIONS
    )
    add_job("export-report", report.export_report).add_argument("folder")
    add_job("import-report", report.import_report).add_argument("path")

    close_parser = add_job("close", month_end.close_month)
    close_parser.add_argument("extract_folder")
    close_parser.add_argument("--report-date", required=True, **_DATE_ARG_OPTIONS)
    close_parser.add_argument("--export-folder")
    close_parser.add_argument(
        "--opening-day", help=_OPENING_DAY_HELP, **_DATE_ARG_OPTIONS
    )

    add_job("repair-history", wide_marts.repair_history)
    add_job("history-mart", wide_marts.refresh_history_mart)
    add_job("loan-mart", wide_marts.refresh_loan_mart)

    publish_parser = add_job("publish", _export_to_database)
    fetch_parser = add_job("fetch", _import_from_database)
    for jdbc_parser in (publish_parser, fetch_parser):
        jdbc_parser.add_argument("table", type=_get_table)
        jdbc_parser.add_argument(
            "--name", help="the table's name in the database, if it differs"
        )
    fetch_parser.add_argument("--split", nargs=3, metavar=("COLUMN", "LOW", "HIGH"))

    show_parser = add_job("show", _show_table)
    show_parser.add_argument("table", type=_get_table)
    show_parser.add_argument("--rows", type=int, default=20)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=PLANS, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    add_command("queries", _list_queries)
    return parser
