"""Tests that every exact query returns the same columns, types and rows as its SQL spec."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_spec
from twinledger.catalog import discover_jobs
from twinledger.sql_specs import has_spec

EXACT_QUERIES = {
    name: query for name, query in discover_jobs().items() if has_spec(name)
}
BANKS = ("sample", "awkward_bank", "bank_without_balances", "empty_bank")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, which run concurrently because each leaves most cores idle."""

    def check_query(name: str, bank_path: str) -> None:
        result = EXACT_QUERIES[name](spark, bank_path)
        assert_matches_spec(result, name, bank_path)
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["bank"]): pool.submit(
            check_query, case["name"], request.getfixturevalue(case["bank"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("bank", BANKS)
def test_query_matches_sql_spec(comparisons, name, bank):
    comparisons[name, bank].result()
