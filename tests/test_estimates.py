"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    make_account,
    assert_matches_spec,
    balance,
    run_sql,
    write_bank,
)
from twinledger.operators.estimates import QUANTILES
from twinledger.plans.estimates.queries import (
    approx_balance_quantiles,
    approx_cross_sell_overlap,
    approx_funded_customers,
)
from twinledger.sql_specs import load_sql_spec


@pytest.fixture
def bank_beyond_doubles(tmp_path) -> str:
    """Write balances one cent apart that exceed double precision, plus a second date with an ordinary balance."""
    magnitudes = [10**17 - Decimal(cents) / 100 for cents in range(1, 51)]
    large_balances = [
        balance("2025-06-30", "A", amount)
        for magnitude in magnitudes
        for amount in (magnitude, -magnitude)
    ]
    return write_bank(
        tmp_path, deposit_balances=[*large_balances, balance("2025-05-31", "A", "0.07")]
    )


@pytest.mark.parametrize(
    "bank", ["large_sample", "awkward_bank", "bank_beyond_doubles", "empty_bank"]
)
def test_quantiles_are_actual_balances_within_rank_tolerance(spark, request, bank):
    location = request.getfixturevalue(bank)
    sql = f"""SELECT book, snapshot_date, list(balance ORDER BY balance)
              FROM ({load_sql_spec("ledger")}) WHERE balance IS NOT NULL GROUP BY ALL"""
    exact = {
        (book, snapshot_date): values
        for book, snapshot_date, values in run_sql(location, sql).fetchall()
    }
    estimates = {
        row[:2]: row for row in approx_balance_quantiles(spark, location).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, values in exact.items():
        row, rank_tolerance = estimates[key], 0.001 * len(values) + 1
        assert (row.n, row.lowest, row.highest) == (len(values), values[0], values[-1])
        for name, fraction in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= fraction * len(values)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("bank", ["large_sample", "awkward_bank", "empty_bank"])
def test_funded_customer_counts_are_within_three_percent(spark, request, bank):
    location = request.getfixturevalue(bank)
    exact = {
        row[:-1]: row[-1]
        for row in run_sql(location, load_sql_spec("exact_funded_customers")).fetchall()
    }
    estimates = {
        row[:-1]: row[-1] for row in approx_funded_customers(spark, location).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=2)


def test_cross_sell_overlap_handles_history_spanning_multiple_date_blocks(
    spark, tmp_path
):
    months = [
        date(year, month, 28) for year in range(2018, 2024) for month in range(1, 13)
    ]
    bank_path = write_bank(
        tmp_path,
        deposit_accounts=[
            make_account("A", 1, 10),
            make_account("B", 2, 10),
            make_account("C", 2, 30),
        ],
        loan_accounts=[make_account("A", 1, 20)],
        deposit_balances=[
            balance(snapshot_date, account_no, 1)
            for step, account_no in enumerate("BAC", 1)
            for snapshot_date in months[::step]
        ],
        loan_balances=[balance(snapshot_date, "A", 1) for snapshot_date in months],
    )
    assert_matches_spec(
        approx_cross_sell_overlap(spark, bank_path),
        "approx_cross_sell_overlap",
        bank_path,
    )
