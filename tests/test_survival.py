"""Tests for survival curves and churn risk against hand-computed results."""

from datetime import timedelta

import pytest

from tests.banks import TINY_DATE
from tests.support import (
    make_account,
    assert_same_rows,
    balance,
    customer,
    rows,
    write_bank,
)
from twinledger.plans.history.queries import leaving_risk, relationship_survival


def make_relative_account(
    customer_id: int,
    opened_days_ago: int | None,
    closed_days_ago: int | None = None,
    **extra_dates,
) -> dict:
    """Build an account row whose open and close dates are given in days before the as-of date."""
    open_date, close_date = (
        None if days is None else TINY_DATE - timedelta(days)
        for days in (opened_days_ago, closed_days_ago)
    )
    return make_account(
        f"{customer_id}-{opened_days_ago}",
        customer_id,
        opened=open_date,
        closed=close_date,
        **extra_dates,
    )


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    tier_by_customer = {
        **dict.fromkeys([1, 2, 3, 4, 5, 8, 9, 10], "A"),
        6: None,
        7: "a",
    }
    deposit_accounts = [
        make_relative_account(
            1, 100, 130
        ),  # close date precedes open date: churned in month 0
        *[make_relative_account(2, 59, 0)]
        * 2,  # closed on the as-of date: churned in month 1
        make_relative_account(
            3, 30, -1
        ),  # closes the day after the as-of date: censored in month 1
        *[
            make_relative_account(4, 400, 390),
            make_relative_account(4, 320, 310),
        ],  # returned after a gap: churned in month 3
        make_relative_account(5, 150, 140),  # also has a loan
        make_relative_account(6, 65, 5),
        make_relative_account(7, 0),
        *[
            make_relative_account(8, -1),
            make_relative_account(9, None),
            make_relative_account(404, 10),
        ],  # excluded: future open date, null open date, unknown customer
    ]
    return write_bank(
        tmp_path_factory.mktemp("survival"),
        customers=[
            customer(customer_id, tier_code=tier)
            for customer_id, tier in tier_by_customer.items()
        ],
        deposit_accounts=deposit_accounts,
        loan_accounts=[
            make_relative_account(
                5, 900, first_disbursement_date=TINY_DATE - timedelta(20)
            )
        ],  # censored in month 5
        deposit_balances=[balance(TINY_DATE, "any", 1)],
    )


def test_survival_curve_accounts_for_censored_customers(spark, bank):
    expected = [
        (None, 2, 1, 1, 0, 0.0),
        ("A", 0, 5, 1, 0, 4 / 5),
        ("A", 1, 4, 1, 1, 4 / 5 * 3 / 4),
        ("A", 3, 2, 1, 0, 4 / 5 * 3 / 4 * 1 / 2),
        ("A", 5, 1, 0, 1, 4 / 5 * 3 / 4 * 1 / 2),
        ("a", 0, 1, 0, 1, 1.0),
    ]
    assert_same_rows(relationship_survival(spark, bank).collect(), expected)


def test_survival_curve_can_be_grouped_by_other_customer_columns(spark, bank):
    first_month_df = relationship_survival(spark, bank, by=["status"]).filter(
        "tenure_month = 0"
    )
    assert rows(first_month_df, "status", "reached", "leavers", "stayers") == [
        ("Active", 7, 1, 1)
    ]


@pytest.mark.parametrize(("months", "risk"), [(1, 0.0), (2, 0.5), (12, 0.5)])
def test_churn_risk_horizon_starts_from_each_retained_customers_tenure(
    spark, bank, months, risk
):
    expected = [(3, "A", 1, risk), (5, "A", 5, 0.0), (7, "a", 0, 0.0)]
    assert_same_rows(leaving_risk(spark, bank, months=months).collect(), expected)
