"""Lazy DataFrame views of a period's marts, for analyses that start from the detail layer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import Period
from tallyhouse.ledger.balances import (
    compute_balance_spans,
    explode_balance_spans,
    get_opening_balances,
)
from tallyhouse.ledger.trial_balance import (
    account_measures,
    get_report_balance_days,
    prefix_totals,
    trial_balance,
)
from tallyhouse.ledger.turnover import compute_account_turnover


@dataclass(frozen=True)
class LedgerViews:
    """Mart job outputs for ``period``, using the snapshot as the preceding day's balances."""

    postings: DataFrame
    snapshot: DataFrame
    accounts: DataFrame
    rates: DataFrame
    period: Period

    @cached_property
    def turnover(self) -> DataFrame:
        return compute_account_turnover(
            self.postings, self.accounts, self.rates, self.period
        )

    @cached_property
    def openings(self) -> DataFrame:
        return get_opening_balances(self.snapshot, self.rates, self.period.eve)

    @cached_property
    def spans(self) -> DataFrame:
        return compute_balance_spans(
            self.accounts, self.openings, self.turnover, self.period
        )

    @cached_property
    def report_balances(self) -> DataFrame:
        """Balance mart rows for the day before the period and for its last day."""
        return self.openings.unionByName(
            explode_balance_spans(self.spans, get_report_balance_days(self.period))
        )

    def account_measures(self) -> DataFrame:
        return account_measures(self.report_balances, self.turnover, self.period)

    def prefix_totals(self) -> DataFrame:
        return prefix_totals(
            self.accounts, self.report_balances, self.turnover, self.period
        )

    def trial_balance(self, chart: DataFrame) -> DataFrame:
        marts = self.report_balances, self.turnover
        return trial_balance(
            self.accounts, *marts, chart, self.period, has_other_days=False
        )
