"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.ledger.balances import (
    SPAN_VALIDITY,
    explode_balance_spans,
    roll_balances_forward,
)
from tallyhouse.ledger.history import history_mart
from tallyhouse.ledger.loans import loan_mart
from tallyhouse.plans import balances, postings
from tallyhouse.plans.defaults import MONTH
from tallyhouse.plans.inputs import read_checked_lines, open_books
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.sources.extracts import POSTING_EXTRACT
from tallyhouse.tables import (
    ACCRUALS,
    CHART,
    CURRENCY_NAMES,
    DEALS,
    DEPARTMENT_ACCOUNTS,
    BALANCE_HISTORY,
    LOAN_HOLIDAYS,
    PRODUCTS,
)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_turnover_scans_postings_once_with_date_filter_pushdown(
    spark, awkward_dir, explained
):
    plan = explained(open_books(spark, awkward_dir, MONTH).turnover)
    assert plan.count("ft_posting_f.parquet") == 1
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_per_account_balance_reports_add_no_shuffle(spark, awkward_dir, explained):
    shuffle_count = explained(open_books(spark, awkward_dir, MONTH).spans).count(
        "hashpartitioning"
    )
    for report in (balances.average_daily_balance, balances.negative_balance_spells):
        assert (
            explained(report(spark, awkward_dir, MONTH)).count("hashpartitioning")
            == shuffle_count
        )


def test_daily_balances_are_exploded_after_last_shuffle(spark, awkward_dir, explained):
    weekly_spans_df = SPAN_VALIDITY.gathered_by_week(
        open_books(spark, awkward_dir, MONTH).spans
    )
    plan = explained(explode_balance_spans(weekly_spans_df))
    assert plan.index("Generate") < plan.index("Exchange")


def test_daily_interest_is_written_and_aggregated_without_shuffling_daily_rows(
    spark, awkward_dir, explained, monkeypatch
):
    plans = {}
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, name, overwrite):
        plans[name.partition(".")[2]] = explained(writer._df)
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    monthly_df = balances.interest_accrual(spark, awkward_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plans[ACCRUALS.name])
    inputs_with_date = [columns for columns in shuffle_inputs if "on_date#" in columns]
    assert inputs_with_date
    assert not re.search("(deal_rk|entity_rk|balance_out)#", " ".join(inputs_with_date))

    stored_df = spark.read.parquet(*monthly_df.inputFiles())
    entity_files_df = stored_df.select(
        "kind", "entity_rk", "_metadata.file_path"
    ).distinct()
    assert entity_files_df.count() == monthly_df.count() < stored_df.count()


def test_top_accounts_applies_partial_limit_before_shuffle(
    spark, awkward_dir, explained
):
    plan = explained(postings.top_accounts_per_ledger(spark, awkward_dir))
    assert "row_number(), 10, Partial" in plan


def test_filter_on_parsed_values_does_not_repeat_parsing(spark, awkward_dir, explained):
    valid_df = read_checked_lines(spark, awkward_dir, POSTING_EXTRACT).good()
    assert (
        explained(valid_df.where(MONTH.holds("oper_date"))).count("regexp_extract_all")
        == 1
    )


def test_marts_use_only_equi_joins_and_no_python_udfs(spark, awkward_dir, explained):
    books = open_books(spark, awkward_dir, MONTH)
    raw_dfs = read_tables(
        spark, awkward_dir, DEPARTMENT_ACCOUNTS, BALANCE_HISTORY, CURRENCY_NAMES
    )
    for df in (
        books.trial_balance(read_table(spark, awkward_dir, CHART)),
        roll_balances_forward(
            books.accounts, books.openings, books.turnover, MONTH.first
        ),
        loan_mart(*read_tables(spark, awkward_dir, DEALS, LOAN_HOLIDAYS, PRODUCTS)),
        history_mart(*raw_dfs),
    ):
        assert not re.search(
            "Python|NestedLoop|Cartesian|SinglePartition", explained(df)
        )
