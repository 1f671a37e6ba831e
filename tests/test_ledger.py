"""Test the accounting rules on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse import tables
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.dates import DateSet, Period
from tallyhouse.ledger import balances, history
from tallyhouse.ledger.books import LedgerViews
from tallyhouse.ledger.loans import loan_mart
from tallyhouse.ledger.trial_balance import trial_balance
from tallyhouse.ledger.turnover import compute_account_turnover
from tallyhouse.plans.inputs import open_books
from tallyhouse.sources.scratch import materialize
from tests.support import expected_row_multiset, make_table_df, collect_row_multiset

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
ALWAYS_VALID = ("2017-01-01", "2050-12-31")


def _make_chart_df(spark, *entries):
    rows = [
        (ACTIVE, *[None] * 6, ledger, None, account_type, start, None)
        for ledger, account_type, start in entries
    ]
    return make_table_df(spark, tables.CHART, rows)


@pytest.fixture(scope="module")
def books(spark):
    postings = [
        ("2018-01-01", 3, 1, 100, 100),
        ("2018-01-02", 3, 2, 120, 2),
        ("2018-01-03", 4, 1, 5, 5),
        ("2018-01-03", 2, 99, 1, 70),
        ("2018-02-05", 99, 5, 3, 3),
    ]
    opening_balances = [(1, 1, 1000), (2, 2, 10), (3, 1, 500), (4, 1, 40), (5, 1, 7)]
    accounts = [
        (*ALWAYS_VALID, 1, "30102810000000000001", ACTIVE, 1, "810"),
        (*ALWAYS_VALID, 2, "30102840000000000002", ACTIVE, 2, "840"),
        (*ALWAYS_VALID, 3, "40702643000000000003", PASSIVE, 1, "643"),
        ("2017-01-01", "2018-01-01", 4, "40817810000000000004", PASSIVE, 1, "810"),
        ("2018-01-03", "2050-12-31", 4, "40817810000000000004", PASSIVE, 1, "810"),
        (*ALWAYS_VALID, 5, "45201810000000000005", ACTIVE, 1, "810"),
    ]
    rates = [
        ("2017-12-31", "2018-01-01", 2, 50, "840"),
        ("2018-01-02", "2018-01-02", 2, 60, "840"),
        ("2018-01-03", None, 2, 70, "840"),
    ]
    return LedgerViews(
        make_table_df(spark, tables.POSTINGS, postings),
        make_table_df(
            spark, tables.SNAPSHOT, [("2017-12-31", *row) for row in opening_balances]
        ),
        make_table_df(spark, tables.ACCOUNTS, accounts),
        make_table_df(spark, tables.RATES, rates),
        JANUARY,
    )


@pytest.fixture(scope="module")
def chart(spark):
    account_types = {30102: ACTIVE, 40702: PASSIVE, 40817: PASSIVE, 45201: ACTIVE}
    return _make_chart_df(
        spark,
        *(
            (ledger, account_type, "2014-01-01")
            for ledger, account_type in account_types.items()
        ),
    )


def test_turnover_repeats_per_account_version_and_defaults_missing_rate_to_one(books):
    assert collect_row_multiset(books.turnover) == expected_row_multiset(
        tables.TURNOVER,
        [
            ("2018-01-01", 1, 0, 0, 100, 100),
            ("2018-01-01", 3, 100, 100, 0, 0),
            ("2018-01-02", 2, 0, 0, 2, 120),
            ("2018-01-02", 3, 120, 120, 0, 0),
            ("2018-01-03", 1, 0, 0, 5, 5),
            ("2018-01-03", 2, 1, 1, 0, 0),
            ("2018-01-03", 4, 5, 5, 0, 0),
            ("2018-01-03", 4, 5, 5, 0, 0),
            ("2018-01-03", 99, 0, 0, 70, 70),
        ],
    )


def test_currency_conversion_rounds_half_away_from_zero_to_eight_decimals(spark, books):
    postings = make_table_df(
        spark, tables.POSTINGS, [("2018-01-01", 2, 2, "0.01", "-0.01")]
    )
    rates = make_table_df(spark, tables.RATES, [(*ALWAYS_VALID, 2, "0.0000005", None)])
    assert collect_row_multiset(
        compute_account_turnover(postings, books.accounts, rates, JANUARY)
    ) == expected_row_multiset(
        tables.TURNOVER,
        [("2018-01-01", 2, "0.01", "0.00000001", "-0.01", "-0.00000001")],
    )


def test_balances_carry_forward_on_inactive_days_and_reset_after_validity_gap(books):
    day_one = {1: (1100, 1100), 2: (10, 500), 3: (600, 600), 4: (40, 40), 5: (7, 7)}
    day_two = {1: (1100, 1100), 2: (12, 620), 3: (720, 720), 5: (7, 7)}
    later_days = {1: (1105, 1105), 2: (11, 619), 3: (720, 720), 4: (10, 10), 5: (7, 7)}
    expected = [
        (day, account, *amounts)
        for day in JANUARY
        for account, amounts in {1: day_one, 2: day_two}
        .get(day.day, later_days)
        .items()
    ]
    assert collect_row_multiset(
        balances.explode_balance_spans(books.spans)
    ) == expected_row_multiset(tables.BALANCES, expected)


def test_balance_spans_match_daily_roll_forward(spark, awkward_dir):
    period = Period(date(2018, 1, 13), date(2018, 1, 18))
    views = open_books(spark, awkward_dir, period)
    ambiguous = balances.find_ambiguous_accounts(views.accounts, views.openings)
    accounts = materialize(views.accounts.join(ambiguous, "account_rk", "anti"))
    spans = materialize(views.spans)
    daily_balances = views.openings
    for day in period:
        daily_balances = materialize(
            balances.roll_balances_forward(
                accounts, daily_balances, views.turnover, day
            )
        )
        assert collect_row_multiset(daily_balances)
        assert collect_row_multiset(daily_balances) == collect_row_multiset(
            balances.explode_balance_spans(spans, DateSet([day]))
        )


@pytest.mark.parametrize(
    ("previous", "expected"), [((10, 10), [20]), ((10, 20), [15, 25])]
)
def test_multiple_opening_balances_roll_forward_but_are_excluded_from_spans(
    spark, books, previous, expected
):
    account = books.accounts.where("account_rk = 1")
    openings = make_table_df(
        spark, tables.BALANCES, [(JANUARY.eve, 1, x, x) for x in previous]
    )
    turnover = make_table_df(spark, tables.TURNOVER, [(JANUARY.first, 1, 0, 0, 5, 5)])
    assert collect_row_multiset(
        balances.roll_balances_forward(account, openings, turnover, JANUARY.first)
    ) == expected_row_multiset(
        tables.BALANCES, [(JANUARY.first, 1, x, x) for x in expected]
    )
    assert balances.find_ambiguous_accounts(account, openings).collect() == [
        (1, "several_openings")
    ]
    assert balances.compute_balance_spans(
        account, openings, turnover, JANUARY
    ).isEmpty()


def test_latin_letter_is_not_a_valid_account_type(spark, books):
    invalid_accounts = make_table_df(
        spark, tables.ACCOUNTS, [(*ALWAYS_VALID, 1, "30102", "A", 1, "810")]
    )
    assert replace(books, accounts=invalid_accounts).spans.isEmpty()


def test_trial_balance_includes_only_account_versions_valid_for_whole_month(
    books, chart
):
    amounts = {
        ("30102", ACTIVE): (1000, 500, 1500, 105, 120, 225, 0, 1, 1, 1105, 619, 1724),
        ("40702", PASSIVE): (500, 0, 500, 0, 0, 0, 220, 0, 220, 720, 0, 720),
        ("45201", ACTIVE): (7, 0, 7, 0, 0, 0, 0, 0, 0, 7, 0, 7),
    }
    expected = [
        (JANUARY.first, JANUARY.last, ACTIVE, *key, *row)
        for key, row in amounts.items()
    ]
    assert collect_row_multiset(books.trial_balance(chart)) == expected_row_multiset(
        tables.REPORT, expected
    )


def test_trial_balance_excludes_ledger_account_with_turnover_only_in_other_months(
    books, chart
):
    two_month_views = replace(books, period=Period(JANUARY.first, date(2018, 2, 28)))
    report = trial_balance(
        books.accounts, books.report_balances, two_month_views.turnover, chart, JANUARY
    )
    assert sorted(row.ledger_account for row in report.collect()) == ["30102", "40702"]


def test_trial_balance_has_one_row_per_ledger_account_version(spark, books):
    chart = _make_chart_df(
        spark, (30102, ACTIVE, "2010-01-01"), (30102, PASSIVE, "2030-01-01")
    )
    report = books.trial_balance(chart).select("ledger_account", "characteristic")
    assert sorted(report.collect()) == [("30102", ACTIVE), ("30102", PASSIVE)]


def test_balance_corrections_use_original_values_across_date_gaps(spark):
    rows = [
        (1, "2018-01-01", 10, 20),
        (1, "2018-01-02", 25, None),
        (1, "2018-02-01", 30, 40),
    ]
    history_df = make_table_df(spark, tables.BALANCE_HISTORY, rows)
    openings = (
        history.with_corrected_opening(history_df).orderBy("effective_date").collect()
    )
    closings = (
        history.with_corrected_closing(history_df).orderBy("effective_date").collect()
    )
    assert [row.corrected_account_in_sum for row in openings] == [10, 20, 30]
    assert [row.corrected_account_out_sum for row in closings] == [25, 30, 40]


def test_history_mart_keeps_account_without_history_or_known_currency(spark):
    mart = history.history_mart(
        make_table_df(spark, tables.DEPARTMENT_ACCOUNTS, [(1, "999", 7)]),
        make_table_df(spark, tables.BALANCE_HISTORY, [(2, "2018-01-01", 1, 1)]),
        make_table_df(spark, tables.CURRENCY_NAMES, [("810", "RUR", *ALWAYS_VALID)]),
    )
    assert mart.collect() == [(1, "-1", 7, None, None, None)]


def test_loan_holiday_with_later_effective_date_does_not_match_deal(spark):
    deal = (
        1,
        "n",
        "name",
        5,
        2,
        3,
        4,
        "2018-01-01",
        6,
        7,
        "CASH",
        "2018-01-01",
        "2050-12-31",
    )
    holiday = (
        1,
        "FULL",
        "2018-02-01",
        None,
        None,
        None,
        None,
        "2018-01-02",
        "2050-12-31",
    )
    (row,) = loan_mart(
        make_table_df(spark, tables.DEALS, [deal]),
        make_table_df(spark, tables.LOAN_HOLIDAYS, [holiday]),
        make_table_df(spark, tables.PRODUCTS, [(7, "product", "2018-01-01", None)]),
    ).collect()
    assert (row.deal_number, row.product_name) == ("n", "product")
    assert (
        row.effective_from_date,
        row.effective_to_date,
        row.loan_holiday_type_cd,
    ) == (None,) * 3
