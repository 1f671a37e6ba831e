"""Test that each plan with reference SQL matches its column names, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tallyhouse.operators.skew import GROUP_LIMIT_SETTING
from tallyhouse.plans.catalog import PLANS, get_reference_sql
from tests.support import connect_duckdb, describe_mismatch


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    skew_session = spark.newSession()
    skew_session.conf.set(GROUP_LIMIT_SETTING, "20")
    inputs = {"awkward": (skew_session, awkward_dir)}
    with suppress(pytest.skip.Exception):
        inputs["usual"] = spark, f"{request.getfixturevalue('data_root')}/sf0.001"

    def compare(name, bank):
        (session, data_dir), plan = inputs[bank], PLANS[name]
        return describe_mismatch(
            plan(session, data_dir), connect_duckdb(data_dir), get_reference_sql(plan)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("bank", ["usual", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if get_reference_sql(plan)]
)
def test_plan_matches_reference_sql(request, comparisons, name, bank):
    if bank == "usual":
        request.getfixturevalue("data_root")
    mismatch = comparisons[request.node].result()
    assert mismatch is None, f"{name} on the {bank} bank: {mismatch}"
