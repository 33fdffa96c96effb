"""Compare job output on two synthetic banks with expected results calculated by hand, independently of any SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.banks import TINY_DATE
from tests.support import (
    make_account,
    assert_same_rows,
    balance,
    customer,
    day,
    write_bank,
)
from twinledger.catalog import discover_jobs

MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
JUNE = TINY_DATE
B = 10**9
VINTAGE_2020 = date(2020, 1, 1)
VINTAGE_2024 = date(2024, 4, 1)


class ExpectedResult(NamedTuple):
    """Expected rows, with an optional column selection and row filter to apply to the actual result."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


@pytest.fixture(scope="module")
def quarter_bank(tmp_path_factory) -> str:
    """Write a test bank with four customers and four monthly snapshots, and return its location.

    Customer 1 is a high-value depositor whose balance drops in June: segments 7, 7, 7, 6.
    Customer 2 has a low risk score and a secured loan that is bad debt in May only: 17, 17, 1, 17.
    Customer 3 is an unscored borrower missing from the May snapshot: 17, 17, 18, 17.
    Customer 4 opens a second deposit account in June: 10 throughout.
    """
    months = (MARCH, APRIL, MAY, JUNE)
    return write_bank(
        tmp_path_factory.mktemp("quarter"),
        customers=[
            customer(1, 700, tier_code="T", branch_id=1, manager_id=1),
            customer(2, 400, tier_code="T", branch_id=1, manager_id=1),
            customer(3, None, tier_code="T", branch_id=2, manager_id=2),
            customer(4, 700, tier_code="T", branch_id=2),
        ],
        managers=[{"manager_id": 1, "manager_name": "Mai", "department": "Retail"}],
        products=[
            {"product_code": code, "product_group": group, "product_name": name}
            for code, group, name in [
                (1, "Deposit", "Current"),
                (2, "Deposit", "Term"),
                (7, "Loan", "Mortgage"),
            ]
        ],
        deposit_accounts=[
            make_account("S", 1, 2, maturity_date="2025-07-30"),
            make_account("C", 4, 1),
            make_account("N", 4, 2),
        ],
        loan_accounts=[
            make_account("L", 2, 7),
            make_account("U", 3, 5501, first_disbursement_date="2024-05-02"),
        ],
        deposit_balances=[
            *(balance(month_end, "S", 50 * B) for month_end in months[:3]),
            balance(JUNE, "S", 20 * B, (30 * B, 40 * B)),
            *(
                balance(month_end, "C", amount)
                for month_end, amount in zip(months, (100, 150, 150, 200), strict=True)
            ),
            balance(JUNE, "N", 50),
            balance(MAY, "X", 7),
        ],
        loan_balances=[
            *(
                balance(month_end, "L", 300, debt_group=group)
                for month_end, group in zip(months, (1, 1, 4, 2), strict=True)
            ),
            *(
                balance(month_end, "U", 100, debt_group=1)
                for month_end in (MARCH, APRIL, JUNE)
            ),
        ],
    )


TINY_BANK_EXAMPLES = {
    "snapshot_slice": ExpectedResult(
        [
            ("deposit", "A", 600),
            ("deposit", "B", None),
            ("deposit", "Z", 50),
            ("loan", "A", 400),
            ("loan", "M", 100),
        ],
        "book account_no balance",
    ),
    "deposit_snapshot_accounts": ExpectedResult(
        [(1, "A", 1001, None), (1, "B", 9999, JUNE), (9, "Z", 1001, None)],
        "customer_id account_no product_code close_date",
    ),
    "loan_snapshot_accounts": ExpectedResult(
        [(1, "A", 5501, day("2024-09-01")), (2, "M", None, None)],
        "customer_id account_no product_code first_disbursement_date",
    ),
    "deposit_metrics": ExpectedResult([(1, 600, 600, 500, 2), (9, 50, 50, 50, 1)]),
    "loan_metrics": ExpectedResult(
        [(1, 400, 400, 500, 1, 1, 1), (2, 100, 100, 0, 1, 1, 0)]
    ),
    "collateral_flag": ExpectedResult([(1, 0), (2, 0)]),
    "product_breadth": ExpectedResult([(1, 3, 2), (9, 1, 1)]),
    "relationship_starts": ExpectedResult(
        [
            (1, day(start))
            for start in ("2024-06-30", "2025-01-01", "2024-12-01", "2024-09-01")
        ]
        + [(2, day("2025-07-05")), (9, day("2024-01-01"))]
    ),
    "relationship_tenure": ExpectedResult(
        [(1, 365), (2, -5), (9, 546)], "customer_id relationship_tenure_days"
    ),
    "account_register": ExpectedResult(
        [
            (1, "DEP|A"),
            (1, "DEP|B"),
            (1, "DEP|C"),
            (9, "DEP|Z"),
            (1, "LOAN|A"),
            (2, "LOAN|M"),
        ],
        "customer_id account_key",
    ),
    "account_activity": ExpectedResult([(1, 2, 1), (2, 1, 0), (9, 1, 0)]),
    "relationship_ratios": ExpectedResult(
        [
            (1, JUNE, 1000, 200, 0.2, 0.6, 0.4, 1.2, 0.8, 1),
            (2, JUNE, 100, -100, 1, 0, 1, None, None, None),
            (3, JUNE, 0, 0, 0, 0, 0, None, None, None),
        ]
    ),
    "product_mix": ExpectedResult(
        [
            ("Shallow Product Group Customer", 1, 1 / 3),
            ("No Product Customer", 2, 2 / 3),
        ]
    ),
    "activity_mix": ExpectedResult(
        [
            ("life_cycle", stage, 1, 1 / 3)
            for stage in ("Forming Relationship", "New to Bank", "Closed Account")
        ]
        + [("status", "active", 3, 1)]
    ),
}

QUARTER_BANK_EXAMPLES = {
    "collateral_flag": ExpectedResult([(2, 1), (3, 0)]),
    "materialize_segments": ExpectedResult(
        [(MAY, 1, 7), (MAY, 2, 1), (MAY, 3, 18), (MAY, 4, 10)]
        + [(JUNE, 1, 6), (JUNE, 2, 17), (JUNE, 3, 17), (JUNE, 4, 10)],
        "as_of_date customer_id final_segmentation_priority",
    ),
    "segment_rule_overlap": ExpectedResult(
        [(rule, 6, 1, 20 * B) for rule in (6, 7, 8, 10, 16)]
        + [(10, 10, 1, 250), (16, 10, 1, 250), (17, 17, 2, 400)]
    ),
    "risk_blind_spots": ExpectedResult(
        [
            (2, 1, 17, "High Risk Identified", 400, 2, 1, 300),
            (3, 2, 17, "No Risk Score", None, 1, 0, 100),
        ]
    ),
    "manager_portfolio": ExpectedResult(
        [
            (1, "Mai", "Retail", 2, 20 * B + 300, 0, 1, 0, 0),
            (2, None, None, 1, 100, 0, 0, 0, 0),
            (None, None, None, 1, 250, 0, 0, 1, 0),
        ]
    ),
    "report_risk_scoring": ExpectedResult(
        [
            (
                1,
                "T",
                700,
                2 / 3,
                False,
                0,
                "Low Risk Identified",
                "High Value - Low Risk",
                False,
            ),
            (
                2,
                "T",
                400,
                1 / 6,
                False,
                2,
                "High Risk Identified",
                "Low Value - High Risk",
                False,
            ),
            (3, "T", None, None, None, 1, "No Risk Score", "Unscored Risk", False),
            (
                4,
                "T",
                700,
                2 / 3,
                False,
                0,
                "Low Risk Identified",
                "Low Value - Low Risk",
                False,
            ),
        ]
    ),
    "deposit_flow_bridge": ExpectedResult(
        [
            (APRIL, MARCH, 50 * B + 100, 0, 50, 0, 0, 50 * B + 150),
            (MAY, APRIL, 50 * B + 150, 7, 0, 0, 0, 50 * B + 157),
            (JUNE, MAY, 50 * B + 157, 50, 50, 30 * B, 7, 20 * B + 250),
        ]
    ),
    "segment_cube": ExpectedResult(
        [(7, 1, 2, 20 * B, 300), (7, 2, 2, 250, 100), (15, None, 4, 20 * B + 250, 400)],
        "rolled_up branch_id customers deposits loans",
        "rolled_up IN (7, 15)",
    ),
    "debt_group_roll_rates": ExpectedResult(
        [
            (MARCH, 1, 1, APRIL, 2, 400, 1),
            (APRIL, 1, 4, MAY, 1, 300, 0.5),
            (APRIL, 1, None, MAY, 1, 100, 0.5),
            (MAY, 4, 2, JUNE, 1, 300, 1),
        ]
    ),
    "loan_vintage_npl": ExpectedResult(
        [
            (VINTAGE_2020, MAY, 1, 300, 1, 300, 1),
            (VINTAGE_2020, JUNE, 1, 300, 0, 0, 0),
            (VINTAGE_2024, JUNE, 1, 100, 0, 0, 0),
        ],
        where="snapshot_date >= '2025-05-01'",
    ),
    "exposure_concentration": ExpectedResult(
        [("loan", 2, 300, 1, 0.75, 0.75), ("loan", 3, 100, 2, 0.25, 1)],
        where="book = 'loan'",
    ),
    "care_worklist": ExpectedResult(
        [(1, 1, "retention", 6), (4, None, "expansion", 10)]
    ),
    "retention_watchlist": ExpectedResult([(1, -0.25, day("2025-07-30"), 1)]),
    "maturity_call_list": ExpectedResult(
        [("S", 1, "Mai", "Term", 30, 20 * B, True)],
        "account_no customer_id manager_name product_name days_left balance on_watchlist",
    ),
    "customer_balance_history": ExpectedResult(
        [
            (1, MARCH, 50 * B, 0, None, 1, 0),
            (1, APRIL, 50 * B, 0, 0, 1, 0),
            (1, MAY, 50 * B, 0, 0, 1, 0),
        ]
        + [(1, JUNE, 20 * B, 0, -30 * B, 0.75, 0.6)],
        where="customer_id = 1",
    ),
    "segment_mix_projection": ExpectedResult(
        [(1, 1, 0.5), (1, 6, 1), (1, 10, 1), (1, 17, 1), (1, 18, 0.5)],
        where="steps_ahead = 1 AND expected_customers > 0",
    ),
    "segment_outcomes": ExpectedResult(
        [
            (MARCH, 7, JUNE, 1, 0, 0, 1, 1, 0),
            (MARCH, 10, JUNE, 1, 0, 0, 1, 0, 1),
            (MARCH, 17, JUNE, 2, 2, 1, 0, 0, 0),
        ]
    ),
    "snapshot_gaps": ExpectedResult([("loan", "U", MAY, MAY, 1, 100, JUNE)]),
    "filtered_pages": ExpectedResult(
        [("debt", MAY, "4", 1, 1, 0, 300), ("trend", MAY, "all", 2, 1, 50 * B, 300)],
        "panel snapshot_date label customers share deposits loans",
        "filter_name = 'branch' AND filter_value = '1' AND snapshot_date = '2025-05-31'",
    ),
    "customer_lookup": ExpectedResult(
        [(1, "Mai", "Term", 20 * B), (4, None, "Current", 200), (4, None, "Term", 50)],
        "customer_id manager_name product_name balance",
    ),
    "stream_bad_debt_alerts": ExpectedResult([(2, "L", 1, MAY, MAY, 1, 4)]),
    "stream_latest_balances": ExpectedResult(
        [
            ("S", JUNE, 20 * B),
            ("C", JUNE, 200),
            ("N", JUNE, 50),
            ("X", MAY, 7),
            ("L", JUNE, 300),
            ("U", JUNE, 100),
        ],
        "account_no snapshot_date balance",
    ),
}

EXAMPLES = {
    (bank, name): expected
    for bank, examples in {
        "tiny_bank": TINY_BANK_EXAMPLES,
        "quarter_bank": QUARTER_BANK_EXAMPLES,
    }.items()
    for name, expected in examples.items()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each example. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(name: str, location: str, expected: ExpectedResult) -> list:
        return (
            discover_jobs()[name](spark, location)
            .filter(expected.where)
            .select(expected.columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            (bank, name): pool.submit(
                run_job, name, request.getfixturevalue(bank), expected
            )
            for (bank, name), expected in EXAMPLES.items()
        }


@pytest.mark.parametrize(("bank", "name"), EXAMPLES)
def test_job_output_matches_expected_rows(results, bank, name):
    assert_same_rows(results[bank, name].result(), EXAMPLES[bank, name].rows)
