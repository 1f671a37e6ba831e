"""Month-end close pipeline, from loading extracts to re-importing the trial balance."""

from __future__ import annotations

from datetime import date

from tallyhouse.functions.dates import Period
from tallyhouse.jobs.daily_marts import fill_daily_marts, find_opening_day
from tallyhouse.jobs.loading import load_detail_layer
from tallyhouse.jobs.report import build_trial_balance, export_report, import_report
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.warehouse import Warehouse

CLOSE_JOB = "close_month"


def close_month(
    warehouse: Warehouse,
    extract_folder: str,
    report_date: date,
    *,
    export_folder: str | None = None,
    opening_day: date | None = None,
) -> None:
    """Load the extracts, populate the marts, then build, export and re-import the monthly report.

    Every stage is idempotent, so an interrupted close can be rerun with the same result. The
    export is written under the warehouse root unless ``export_folder`` is given. See
    ``fill_daily_marts`` for ``opening_day``; a close that would leave a balance gap fails fast.
    """
    period = Period.month_before(report_date)
    opening_day = find_opening_day(warehouse, period, opening_day)
    with RunLog(warehouse, CLOSE_JOB) as log:

        def log_step(step: str, message: str, row_count: int | None = None) -> None:
            log.record(step, message, period.last, row_count)
            log.flush()

        load_results = load_detail_layer(warehouse, extract_folder)
        lines_rejected = sum(result.lines_rejected for result in load_results)
        log_step(
            "load",
            f"Loaded {len(load_results)} extracts, {lines_rejected} lines rejected",
        )

        fill_daily_marts(warehouse, period, opening_day=opening_day)
        log_step("marts", f"Filled the daily marts for {period}")

        report_row_count = build_trial_balance(warehouse, report_date)
        log_step("report", f"Built the trial balance for {period}", report_row_count)

        path = export_report(warehouse, export_folder or f"{warehouse.root}/export")
        log_step("export", f"Exported the report to {path}")

        imported_row_count = import_report(warehouse, path, replace=True)
        log_step(
            "import", "Imported the export into the report's copy", imported_row_count
        )
