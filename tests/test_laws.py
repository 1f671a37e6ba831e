"""Tests for invariants that must hold for any input data."""

from __future__ import annotations

from collections import Counter

from tallyhouse.analytics.accounts import compact_versions, find_version_errors
from tallyhouse.jobs.loading import preview_load
from tallyhouse.plans import report
from tallyhouse.plans.inputs import read_checked_lines
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.extracts import CHART_EXTRACT, RATE_EXTRACT
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import ACCOUNTS
from tests.support import collect_row_multiset


def test_version_compaction_removes_overlaps_and_is_idempotent(spark, awkward_dir):
    compacted_df = materialize(
        compact_versions(read_table(spark, awkward_dir, ACCOUNTS))
    )
    assert find_version_errors(compacted_df).where("issue != 'gap'").isEmpty()
    assert collect_row_multiset(compact_versions(compacted_df)) == collect_row_multiset(
        compacted_df
    )


def test_extract_load_is_idempotent(spark, awkward_dir):
    for extract in (RATE_EXTRACT, CHART_EXTRACT):
        lines = read_checked_lines(spark, awkward_dir, extract)
        loaded_df = materialize(
            preview_load(read_table(spark, awkward_dir, extract.table), lines)
        )
        assert collect_row_multiset(
            preview_load(loaded_df, lines)
        ) == collect_row_multiset(loaded_df)


def test_trial_balance_breaks_sum_to_check_differences(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    break_totals = Counter()
    for row in report.trial_balance_breaks(spark, data_dir).collect():
        break_totals[str(row.ledger_account), row.characteristic] += row.difference
    checked_rows = (
        report.trial_balance_check(spark, data_dir)
        .where("status != 'unchecked'")
        .collect()
    )
    assert any(row.status == "off" for row in checked_rows)
    for row in checked_rows:
        assert row.difference == break_totals[row.ledger_account, row.characteristic]


def test_rollup_totals_match_across_levels(spark, awkward_dir):
    grouped_by_level = report.trial_balance_rollup(spark, awkward_dir).groupBy(
        "characteristic", "level"
    )
    totals_df = grouped_by_level.sum(
        "ledger_accounts", "turn_deb_total", "balance_out_total"
    ).drop("level")
    assert set(collect_row_multiset(totals_df).values()) == {4}
