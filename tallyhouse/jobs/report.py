"""Build the trial balance, export it as a file for other systems, and re-import it."""

from __future__ import annotations

from datetime import date

from tallyhouse.functions.dates import Period
from tallyhouse.ledger.trial_balance import ledger_coverage, trial_balance
from tallyhouse.sources.extracts import build_positional_extract
from tallyhouse.sources.files import read_extract, write_delimited
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.scratch import ScratchScope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    REPORT,
    REPORT_COPY,
    RUN_LOG,
    TURNOVER,
)

REPORT_JOB = "build_trial_balance"
EXPORT_JOB = "export_report"
IMPORT_JOB = "import_report"

REPORT_FILE = build_positional_extract(f"{REPORT.name}.csv", REPORT_COPY, separator=";")


class MalformedReportError(ValueError):
    """Raised when a report file has invalid lines, to avoid importing a partial trial balance."""


def build_trial_balance(warehouse: Warehouse, report_date: date) -> int:
    """Overwrite the report for the month before ``report_date``; return the row count."""
    period = Period.month_before(report_date)
    warehouse.create(REPORT, RUN_LOG)
    with RunLog(warehouse, REPORT_JOB) as log, ScratchScope(warehouse.spark):
        accounts = warehouse.read(ACCOUNTS)
        chart = warehouse.read(CHART)
        balances = warehouse.read(BALANCES)
        turnover = warehouse.read(TURNOVER)
        has_other_days = bool(warehouse.slices(TURNOVER) - set(map(str, period)))
        report_df = trial_balance(
            accounts, balances, turnover, chart, period, has_other_days
        )
        row_count = warehouse.replace_slices(REPORT, report_df, [period.last]).total()

        coverage = ledger_coverage(accounts, chart).first()
        message = (
            f"Wrote the trial balance for {period}: {row_count} rows; "
            f"{coverage.prefixes_in_use} prefixes in use, "
            f"{coverage.ledger_accounts_defined} ledger accounts defined"
        )
        log.record("report", message, period.last, row_count)
        return row_count


def export_report(warehouse: Warehouse, folder: str) -> str:
    """Export all report periods to ``folder``; return the output path.

    Overwrites any previous export and leaves other files in the folder untouched.
    """
    path = f"{folder.rstrip('/')}/{REPORT_FILE.file_name}"
    start_messages = {REPORT: f"Exporting {REPORT.name} to {path}"}
    with RunLog(warehouse, EXPORT_JOB, starts=start_messages) as log:
        report_df = warehouse.read(REPORT)
        write_delimited(report_df, path, REPORT_FILE.separator)
        row_count = report_df.count()
        log.record("rows", f"Exported {row_count} rows", row_count=row_count)
        log.record("finish", "Export finished", table=REPORT)
    return path


def import_report(warehouse: Warehouse, path: str, replace: bool = False) -> int:
    """Append an exported report to ``REPORT_COPY``; return the number of rows imported.

    Any invalid line fails the import before data is written. With ``replace``, the table is
    overwritten instead, which makes the import idempotent.
    """
    warehouse.create(REPORT_COPY)
    start_messages = {REPORT_COPY: f"Importing {path} into {REPORT_COPY.name}"}
    with RunLog(warehouse, IMPORT_JOB, starts=start_messages) as log, ScratchScope(
        warehouse.spark
    ):
        file = read_extract(warehouse.spark, path, REPORT_FILE)
        if file.lines_rejected:
            first_reject = file.bad().orderBy("line_no").first()
            raise MalformedReportError(
                f"{path} has {file.lines_rejected} bad lines; "
                f"the first is line {first_reject.line_no} ({first_reject.reason})"
            )
        write = warehouse.replace if replace else warehouse.append
        row_count = write(REPORT_COPY, file.good())
        log.record("rows", f"Imported {row_count} rows", row_count=row_count)
        log.record("finish", "Import finished", table=REPORT_COPY)
        return row_count
