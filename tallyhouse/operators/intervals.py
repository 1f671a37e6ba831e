"""Operators for rows with a validity interval, inclusive of both the start and end date."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.dates import DateSet, Period, date_literal

# Up to this many days, testing each day against an interval is faster than exploding the interval.
_SHORT_PERIOD_DAYS = 64
# A task can sort this many daily rows in about 300 MB of memory.
_DAILY_ROWS_PER_TASK = 2_000_000


def max_preceding_end(end: Column | str, window: WindowSpec) -> Column:
    """Return the maximum ``end`` over the preceding rows of the window."""
    return F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))


def estimate_daily_task_count(versions: DataFrame, days: DateSet) -> int:
    """Estimate the tasks needed for one row per version and day. Triggers a count job.

    Spark sizes tasks by their input, which underestimates the work if rows are then exploded by day.
    """
    task_count = math.ceil(versions.count() * len(days) / _DAILY_ROWS_PER_TASK)
    return max(task_count, versions.sparkSession.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class ValidityInterval:
    """The start and end columns of a row's validity. A row with a null in either is never valid."""

    start: str
    end: str

    def on(self, day: date | Column) -> Column:
        """Return whether the row is valid on ``day``."""
        day_col = date_literal(day) if isinstance(day, date) else day
        return day_col.between(col(self.start), col(self.end))

    def throughout(self, period: Period) -> Column:
        """Return whether the row's own interval covers all of ``period``."""
        return self._reaches(back_to=period.first, on_to=period.last)

    def covers_a_day(self) -> Column:
        """Whether the row is valid at all, which it is not if it ends before it starts."""
        return expr(f"{self.start} <= {self.end}")

    def open_ended(self, df: DataFrame) -> DataFrame:
        """Replace null end dates with ``date.max``, for sources where null means open-ended."""
        return df.withColumn(self.end, coalesce(self.end, date_literal(date.max)))

    def touching(self, df: DataFrame, days: DateSet) -> DataFrame:
        """Filter to rows whose interval overlaps the range from the first to the last of ``days``."""
        return df.where(
            self.covers_a_day() & self._reaches(back_to=days.last, on_to=days.first)
        )

    def clipped(self, df: DataFrame, days: DateSet) -> DataFrame:
        """Filter to rows that overlap the range of ``days`` and clip their intervals to it."""
        bounds = {
            self.start: greatest(self.start, date_literal(days.first)),
            self.end: least(self.end, date_literal(days.last)),
        }
        return self.touching(df, days).withColumns(bounds)

    def per_day(
        self, df: DataFrame, days: DateSet, date_col: str = "on_date"
    ) -> DataFrame:
        """Explode each row into one row for each of ``days`` on which it is valid.

        This turns a range join into an equi-join on the date.
        """
        if len(days) <= _SHORT_PERIOD_DAYS:
            candidates = self.touching(df, days).withColumn(
                date_col, explode(days.as_array())
            )
            return candidates.where(self.on(col(date_col)))
        first_day = greatest(self.start, date_literal(days.first))
        last_day = least(self.end, date_literal(days.last))
        exploded = self.touching(df, days).withColumn(
            date_col, explode(sequence(first_day, last_day))
        )
        return exploded.where(days.holds(date_col))

    def gathered_by_week(self, df: DataFrame) -> DataFrame:
        """Split intervals at week boundaries and rebalance the rows by week.

        The result can then be exploded by day and written to few files per day without shuffling
        the daily rows.
        """
        week_starts_sql = (
            f"sequence(trunc({self.start}, 'week'), {self.end}, INTERVAL 7 DAYS)"
        )
        bounds = {
            self.start: greatest(self.start, "_monday"),
            self.end: least(self.end, date_add("_monday", 6)),
        }
        weekly = df.withColumn("_monday", explode(expr(week_starts_sql))).withColumns(
            bounds
        )
        return weekly.hint("rebalance", "_monday").drop("_monday")

    def latest_on(self, df: DataFrame, key: str, day: date) -> DataFrame:
        """Return each key's row valid on ``day``, choosing the latest start if several are."""
        value_cols = [column for column in df.columns if column != key]
        latest = max_by(struct(*value_cols), self.start).alias("_latest")
        return df.where(self.on(day)).groupBy(key).agg(latest).select(key, "_latest.*")

    def timeline(self, versions: DataFrame, key: str) -> DataFrame:
        """Resolve overlapping versions so that each key has at most one row on any day.

        The latest start takes precedence, and an older version resumes after a newer one nested in
        it ends. Start dates must be unique per key, which bounds a key's rows by the number of
        calendar days. Each version is truncated at the next start; only the rare gaps that an
        older version still covers need a join.
        """
        start, end = self.start, self.end
        window = Window.partitionBy(key).orderBy(start)
        annotated = versions.where(self.covers_a_day()).withColumns(
            {
                "_until": date_sub(lead(start).over(window), 1),
                "_reach": max_preceding_end(end, window),
            }
        )
        truncated = annotated.withColumn(end, least(end, "_until"))

        gaps = annotated.where(
            f"_reach > {end} AND (_until IS NULL OR _until > {end})"
        ).selectExpr(
            key, f"date_add({end}, 1) AS _from", "least(_reach, _until) AS _to"
        )
        superseded = annotated.where(f"{end} > _until").drop("_until", "_reach")
        covered_until = max_preceding_end(
            end, Window.partitionBy(key, "_from").orderBy(desc(start))
        )
        resumed = (
            gaps.join(superseded, key)
            .where(self.on(col("_from")))
            .withColumn(start, greatest("_from", date_add(covered_until, 1)))
            .withColumn(end, least(end, "_to"))
            .where(self.covers_a_day())
        )
        return truncated.select(*versions.columns).unionByName(
            resumed.select(*versions.columns)
        )

    def merge_runs(
        self, df: DataFrame, key: str, state_cols: Sequence[str], *aggregations: Column
    ) -> DataFrame:
        """Merge each key's contiguous intervals that have equal ``state_cols`` (gaps and islands).

        The intervals must not overlap. ``aggregations`` are computed over each merged run.
        """
        window = Window.partitionBy(key).orderBy(self.start)
        continues_run = datediff(self.start, lag(self.end).over(window)) == 1
        for column in state_cols:
            continues_run &= lag(column).over(window).eqNullSafe(col(column))
        return (
            df.withColumn("_opens", when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(window))
            .groupBy(key, "_run", *state_cols)
            .agg(
                F.min(self.start).alias(self.start),
                F.max(self.end).alias(self.end),
                *aggregations,
            )
            .drop("_run")
        )

    def daily_sums(
        self, df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
    ) -> DataFrame:
        """Count ``valid_rows`` and sum their ``amount_cols`` per key and ``on_date``.

        Each row emits a positive delta at its start and a negative delta after its end, so the cost
        scales with row count rather than interval length. Days without valid rows are omitted.
        """
        events_sql = f"stack(2, {self.start}, 1, date_add({self.end}, 1), -1) AS (_day, valid_rows)"
        delta_exprs = [
            f"IF(valid_rows > 0, {column}, -{column}) AS {column}"
            for column in amount_cols
        ]
        sum_cols = ["valid_rows", *amount_cols]
        window = Window.partitionBy(*keys).orderBy("_day")
        return (
            df.where(self.covers_a_day())
            .selectExpr(*keys, *amount_cols, events_sql)
            .selectExpr(*keys, "_day", "valid_rows", *delta_exprs)
            .groupBy(*keys, "_day")
            .agg(*(F.sum(column).alias(column) for column in sum_cols))
            .withColumns({column: F.sum(column).over(window) for column in sum_cols})
            .withColumn("_until", date_sub(lead("_day").over(window), 1))
            .where("valid_rows > 0")
            .selectExpr("explode(sequence(_day, _until)) AS on_date", *keys, *sum_cols)
        )

    def _reaches(self, back_to: date, on_to: date) -> Column:
        return (col(self.start) <= date_literal(back_to)) & (
            col(self.end) >= date_literal(on_to)
        )
