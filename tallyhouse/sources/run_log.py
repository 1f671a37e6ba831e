"""Run log that records each job's steps, timestamps and output row counts."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import RUN_LOG, Table

_logger = logging.getLogger(__name__)


class LogEntry(NamedTuple):
    """One row of the run log. ``time_point`` is in UTC."""

    job: str
    run_no: int
    entry_no: int
    time_point: datetime
    step: str
    on_date: date | None
    row_count: int | None
    specification: str
    table_name: str | None


def read_log(warehouse: Warehouse, job: str) -> DataFrame:
    """Read the persisted log entries for a job."""
    return warehouse.read(RUN_LOG).where(col("job") == job)


class RunLog:
    """Context manager that logs a single run of a job.

    On entry, it overwrites the job's previous entries unless ``resume`` is set. It also persists a
    start entry for each table in ``starts``, so they are visible while the job runs or after the
    process is killed. Later entries go to Python logging immediately, but are buffered until
    ``flush`` or exit because each table write triggers a Spark job. Failures are recorded on exit.
    Nothing more is written after ``SystemExit`` or ``KeyboardInterrupt``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        resume: bool = False,
        starts: Mapping[Table, str] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._job = job
        self._resume = resume
        self._starts = starts or {}
        self._run_no = 1
        self._entries: list[LogEntry] = []
        self._stored_count = 0
        self._recording = threading.Lock()
        self._writing = threading.Lock()

    def __enter__(self) -> RunLog:
        if self._resume:
            existing_rows = read_log(self._warehouse, self._job).collect()
            self._entries = [LogEntry(*row) for row in existing_rows]
            self._run_no += max((entry.run_no for entry in self._entries), default=0)
        for table, message in self._starts.items():
            self.record("start", message, table=table)
        if self._starts:
            self._warehouse.replace_slices(
                RUN_LOG, self._as_rows(self._entries), [self._job]
            )
        elif not self._resume:
            self._warehouse.clear_slices(RUN_LOG, [self._job])
        self._stored_count = len(self._entries)
        return self

    def __exit__(
        self, _exc_type: object, exc: BaseException | None, _traceback: object
    ) -> None:
        if isinstance(exc, SystemExit | KeyboardInterrupt):
            return
        if exc is not None:
            self.record("failed", f"{type(exc).__name__}: {exc}".splitlines()[0])
        self.flush()

    def record(
        self,
        step: str,
        message: str,
        on_date: date | None = None,
        row_count: int | None = None,
        table: Table | None = None,
    ) -> None:
        """Buffer a log entry with the current timestamp."""
        _logger.info("%s: %s", self._job, message)
        now = datetime.now(UTC).replace(tzinfo=None)
        details = now, step, on_date, row_count, message, table and table.name
        with self._recording:
            entry_no = len(self._entries) + 1
            self._entries.append(LogEntry(self._job, self._run_no, entry_no, *details))

    def flush(self) -> None:
        """Persist buffered entries. Flushes waiting on the lock are batched into the next write."""
        with self._writing:
            if pending := self._entries[self._stored_count :]:
                self._warehouse.append(RUN_LOG, self._as_rows(pending), arranged=True)
                self._stored_count += len(pending)

    def finished_days(self, step: str) -> set[date]:
        """Return the dates for which ``step`` was logged by this run or any run it resumes."""
        return {entry.on_date for entry in self._entries if entry.step == step}

    def _as_rows(self, entries: list[LogEntry]) -> DataFrame:
        return create_dataframe(
            self._warehouse.spark, entries, RUN_LOG.schema
        ).coalesce(1)
