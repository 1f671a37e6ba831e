"""Boundary tests for reports, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse import tables
from tallyhouse.analytics.interest import daily_interest
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.money import MONEY_TYPE, RATE_TYPE
from tallyhouse.plans.catalog import PLANS
from tallyhouse.sources.literal import create_dataframe
from tests.awkward_bank import write_dataset
from tests.support import cast_row

JANUARY, FEBRUARY, MARCH = (date(2018, month, 1) for month in (1, 2, 3))


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a plan on given tables and collects selected columns, sorted."""

    def run_plan(plan_name, columns, dataset):
        rows = {
            table: [cast_row(table, row) for row in rows]
            for table, rows in dataset.items()
        }
        write_dataset(tmp_path, rows)
        return sorted(
            PLANS[plan_name](spark, str(tmp_path)).select(*columns.split()).collect()
        )

    return run_plan


def _make_account(key, kind=ACTIVE, valid=("2017-01-01", "2050-12-31")):
    return *valid, key, "30102810", kind, 1, "810"


def _make_payment(month_day, debit_account, credit_account, amount, credit_amount=None):
    return (
        f"2018-{month_day}",
        credit_account,
        debit_account,
        amount if credit_amount is None else credit_amount,
        amount,
        None,
    )


def _deal(key, amount, start, end=None, product=1):
    return key, "n", "name", amount, 1, 1, 1, start, 1, product, "a", start, end


def _make_loan_holiday(deal_key, start, end, limit=None):
    return deal_key, "FULL", start, end, None, False, limit, start, None


def test_account_becomes_dormant_at_exactly_sixty_idle_days(result_of):
    postings = [
        _make_payment("01-30", 1, 9, 1),
        _make_payment("01-31", 9, 2, 1),
        _make_payment("04-01", 3, 9, 1),
    ]
    dataset = {
        tables.ARRIVED_POSTINGS: postings,
        tables.ACCOUNTS: map(_make_account, (1, 2, 3)),
    }
    assert result_of("dormant_accounts", "account_rk idle_days", dataset) == [
        (1, 60),
        (3, None),
    ]


def test_spike_requires_over_five_times_mean_and_five_days_of_history(result_of):
    baseline = [
        _make_payment(f"01-0{day}", key, 9, 10)
        for key in (1, 2, 3)
        for day in range(1, 6)
    ]
    peaks = [
        _make_payment("01-29", 1, 9, 50),
        _make_payment("01-29", 2, 9, "50.00000001"),
    ]
    dataset = {
        tables.ARRIVED_POSTINGS: [*baseline, *peaks, _make_payment("01-30", 3, 9, 999)]
    }
    assert result_of("turnover_spikes", "account_rk history_days", dataset) == [(2, 5)]


def test_double_entry_check_tolerates_difference_up_to_one_rouble(result_of):
    postings = [
        _make_payment("01-05", 1, 2, 10, credit_amount)
        for credit_amount in (9, 11, "11.00000001")
    ]
    postings.append(_make_payment("01-05", 1, 9, 10, 500))
    dataset = {
        tables.ARRIVED_POSTINGS: postings,
        tables.ACCOUNTS: map(_make_account, (1, 2)),
    }
    assert result_of(
        "double_entry_check", "postings unchecked unbalanced", dataset
    ) == [(4, 1, 1)]


def test_top_accounts_breaks_ties_by_key_and_limits_to_ten(result_of):
    postings = [
        _make_payment("01-05", key, 99, 7 if key == 11 else 5) for key in range(1, 12)
    ]
    dataset = {
        tables.ARRIVED_POSTINGS: postings,
        tables.ACCOUNTS: map(_make_account, range(1, 12)),
    }
    ranked = result_of(
        "top_accounts_per_ledger", "place account_rk ledger_turnover_rub", dataset
    )
    assert ranked == [
        (rank, key, 57) for rank, key in enumerate([11, *range(1, 10)], start=1)
    ]


def test_reversals_match_oldest_first_and_leave_excess_unmatched(result_of):
    payments = [
        _make_payment(month_day, 1, 2, 5)
        for month_day in ("01-01", "01-01", "01-03", "01-09")
    ]
    reversals = [
        _make_payment(month_day, 2, 1, 5) for month_day in ("01-02", "01-04", "01-04")
    ]
    dataset = {
        tables.ARRIVED_POSTINGS: [
            *payments,
            *reversals,
            _make_payment("01-10", 2, 1, 6),
        ]
    }
    pairs = result_of("reversal_matching", "pair_no a_debited_on b_debited_on", dataset)
    assert [(pair_no, a.day, b.day) for pair_no, a, b in pairs] == [
        (1, 1, 2),
        (2, 1, 4),
        (3, 3, 4),
    ]


def test_zero_balance_ends_overdraft(result_of):
    postings = [
        _make_payment("01-02", 9, 1, 5),
        _make_payment("01-05", 1, 9, 5),
        _make_payment("01-06", 9, 1, 1),
    ]
    dataset = {tables.ARRIVED_POSTINGS: postings, tables.ACCOUNTS: [_make_account(1)]}
    overdrafts = result_of(
        "negative_balance_spells", "days lowest_balance ongoing", dataset
    )
    assert overdrafts == [(3, -5, False), (85, -1, True)]


def test_account_type_mismatch_causes_trial_balance_break(result_of):
    dataset = {
        tables.ARRIVED_POSTINGS: [
            _make_payment("01-05", 1, 9, 10),
            _make_payment("01-05", 2, 9, 3),
        ],
        tables.ACCOUNTS: [_make_account(1), _make_account(2, PASSIVE)],
        tables.CHART: [(*[None] * 7, 30102, None, ACTIVE, "2014-01-01", None)],
    }
    breaks = result_of(
        "trial_balance_breaks", "account_rk other_type difference", dataset
    )
    assert breaks == [(2, True, -6)]


def test_loan_holiday_may_end_on_limit_date_but_not_on_next_start_date(result_of):
    holidays = [
        _make_loan_holiday(1, "2018-01-01", "2018-02-01", limit="2018-02-01"),
        _make_loan_holiday(1, "2018-02-01", "2018-02-28"),
        _make_loan_holiday(1, "2018-03-01", "2018-03-02", limit="2018-03-01"),
    ]
    dataset = {
        tables.DEALS: [_deal(1, 1, "2018-01-01")],
        tables.LOAN_HOLIDAYS: holidays,
    }
    breaches = result_of(
        "loan_holiday_breaches", "loan_holiday_start_date breach", dataset
    )
    assert breaches == [(FEBRUARY, "overlap"), (MARCH, "past_limit")]


def test_balance_aging_settles_fifo_and_resets_after_validity_gap(result_of):
    dataset = {
        tables.SNAPSHOT: [("2017-12-31", key, 1, 100) for key in (1, 2, 3, 4)],
        tables.ACCOUNTS: [
            *map(_make_account, (1, 2, 3)),
            _make_account(4, valid=("2017-01-01", "2018-03-29")),
            _make_account(4, valid=("2018-03-31", "2050-12-31")),
        ],
        tables.ARRIVED_POSTINGS: [
            _make_payment("03-01", 1, 9, 50),
            _make_payment("03-02", 9, 1, 120),
            _make_payment("03-30", 1, 9, 5),
            _make_payment("03-01", 9, 2, 130),
            _make_payment("03-21", 2, 9, 40),
            _make_payment("03-31", 4, 9, 7),
        ],
    }
    open_items = result_of(
        "balance_aging", "account_rk age_days original_amount open_amount", dataset
    )
    assert open_items[:2] == [(1, 1, 5, 5), (1, 30, 50, 30)]
    # Turnover is booked once per account version, so account 4's posting of 7 is counted twice.
    assert open_items[2:] == [(2, 10, 10, 10), (3, 90, 100, 100), (4, 0, 14, 14)]


def test_interest_uses_latest_rate_and_pauses_during_loan_holiday(result_of):
    dataset = {
        tables.SNAPSHOT: [("2017-12-31", 1, 1, -3650)],
        tables.ACCOUNTS: [_make_account(1, valid=("2017-01-01", "2018-01-10"))],
        tables.LEDGER_INTEREST: [
            (30102, "2018-01-03", None, "0.1"),
            (30102, "2018-01-05", "2018-01-06", "0.3"),
            (30102, "2018-01-09", None, None),
        ],
        tables.DEALS: [_deal(1, 7300, "2018-02-20", "2018-03-02")] * 2,
        tables.LOAN_HOLIDAYS: [_make_loan_holiday(1, "2018-02-27", "2018-03-01")],
        tables.PRODUCT_INTEREST: [(1, "2018-01-01", "2018-02-28", "0.1")],
    }
    columns = "kind month_start days paused_days unrated_days interest"
    assert result_of("interest_accrual", columns, dataset) == [
        ("account", JANUARY, 10, 0, 2, -12),
        ("loan", FEBRUARY, 9, 2, 0, 14),
        ("loan", MARCH, 2, 1, 1, 0),
    ]


def test_daily_interest_rounds_half_away_from_zero(spark):
    cases = [("182.5", "1e-8"), ("-182.5", "1e-8"), ("182.49999999", "1e-8")]
    decimal_rows = [tuple(map(Decimal, case)) for case in cases]
    df = create_dataframe(spark, decimal_rows, f"a {MONEY_TYPE}, r {RATE_TYPE}")
    interest = df.select(daily_interest(col("a"), col("r"))).collect()
    assert interest == [(Decimal("1e-8"),), (Decimal("-1e-8"),), (0,)]
