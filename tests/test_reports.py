"""Tests for report values against hand-computed results, report parameters and cross-report consistency."""

from datetime import date
from decimal import Decimal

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
from twinledger import CarePolicy, Settings
from twinledger.catalog import discover_jobs
from twinledger.operators.portfolio import segment_distribution

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 28) for month in range(1, 6))


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a named query on the given tables, with an optional care policy."""

    def run_report(name: str, policy: CarePolicy | None = None, **tables):
        bank_path = write_bank(tmp_path_factory.mktemp("bank"), **tables)
        return discover_jobs()[name](
            spark, bank_path, Settings(care=policy or CarePolicy())
        )

    return run_report


def make_basket_tables(*baskets: tuple[int, ...]) -> dict:
    """Build tables in which the nth customer holds the product codes in the nth basket."""
    accounts = [
        make_account("A", customer_id, code)
        for customer_id, basket in enumerate(baskets)
        for code in basket
    ]
    return {
        "deposit_accounts": accounts,
        "deposit_balances": [balance(TINY_DATE, "A", None)],
    }


def test_crossover_skips_ties_and_months_with_missing_book(report):
    loan_amounts = {JANUARY: 4, FEBRUARY: 5, APRIL: 6, MAY: 7}
    trend_df = report(
        "loan_deposit_trend",
        deposit_balances=[
            balance(day, "A", 5) for day in (JANUARY, FEBRUARY, MARCH, APRIL, MAY)
        ],
        loan_balances=[
            balance(day, "A", amount) for day, amount in loan_amounts.items()
        ],
    )
    actual = [
        row[1:]
        for row in rows(
            trend_df.filter("grain = 'month'"), "period", "gap", "crossover"
        )
    ]
    assert actual == [(1, False), (0, False), (None, False), (-1, True), (-2, False)]


def test_box_plot_interpolates_quartiles_and_uses_inclusive_fences(report):
    scores_by_tier = {"A": [-1, 2, 6, 6, 7, 8, 8, 9, 9, None], None: [5]}
    tier_score_pairs = [
        (tier, score) for tier, scores in scores_by_tier.items() for score in scores
    ]
    customers = [
        customer(n, score, tier_code=tier)
        for n, (tier, score) in enumerate(tier_score_pairs)
    ]
    box_plot_df = report("risk_score_box", customers=customers)
    assert rows(box_plot_df) == [
        (None, 1, 5, 5, 5, 5, 5, 5, 5, 0, None),
        ("A", 9, -1, 6, 7, 8, 9, 6, 9, 2, 0),
    ]

    boundary_df = report(
        "risk_score_box",
        customers=[customer(*pair) for pair in enumerate([0, 0, 2, 4, 6, 13])],
    )
    assert rows(boundary_df, "q1", "median", "q3", "whisker_high", "outliers") == [
        (0.5, 3, 5.5, 13, 0)
    ]


def test_forecast_projects_exposure_using_account_roll_rates(report):
    debt_groups_by_account = {
        "stays": (1, 1),
        "stays too": (1, 1),
        "sours": (1, 4),
        "leaves": (1,),
    }
    balances = [
        balance(day, account_no, 100, debt_group=debt_group)
        for account_no, debt_groups in debt_groups_by_account.items()
        for day, debt_group in zip((JANUARY, FEBRUARY), debt_groups, strict=False)
    ]
    forecast = rows(report("npl_provision_forecast", loan_balances=balances))
    assert len(forecast) == 13
    assert_same_rows(
        forecast[:3], [(0, 300, 100, 50), (1, 250, 150, 75), (2, 225, 175, 87.5)]
    )


def test_cross_sell_matrix_is_asymmetric_and_includes_zero_cells(report):
    matrix_df = report("cross_sell_matrix", **make_basket_tables((1, 2), (1,), (3,)))
    assert [overlap for *_, overlap in rows(matrix_df)] == [1, 0.5, 0, 1, 1, 0, 0, 0, 1]


def test_offers_support_high_cardinality_product_codes(report):
    offers_df = report(
        "cross_sell_white_space",
        **make_basket_tables(*((code, code + 1) for code in range(60_000))),
    )
    assert offers_df.count() == 2 * 60_000 - 2
    assert rows(offers_df.filter("customer_id = 55000")) == [
        (55_000, 1, 54_999, 0.5),
        (55_000, 2, 55_002, 0.5),
    ]


def test_offers_rank_by_highest_overlap_then_product_code(report):
    tables = make_basket_tables((1, 2), (1, 9), (1, 8), (1, 7), (2, 9), (6,))
    offers_df = report(
        "cross_sell_white_space", CarePolicy(offers_per_customer=2), **tables
    )
    assert rows(offers_df.filter("customer_id IN (0, 5)")) == [
        (0, 1, 9, 0.5),
        (0, 2, 7, 0.25),
    ]


def test_bundles_require_min_holders_and_min_support(report):
    tables = make_basket_tables(*[(10, 9, 100)] * 3, *[(1, 2)] * 2, *[(1,)] * 5)
    bundles_df = report(
        "product_bundles",
        CarePolicy(bundle_min_holders=2, bundle_min_support=Decimal("0.3")),
        **tables,
    )
    assert rows(bundles_df, "products", "support") == [
        (codes, 0.3) for codes in ("10,100", "9,10", "9,10,100", "9,100")
    ]


def test_equal_decline_ratios_tie_regardless_of_balance_size(report):
    averages = [
        ("0.10", "0.30"),
        ("0.07", "0.21"),
        (1, 3),
        ("0.11", "0.33"),
        (-1, 5),
        (5, 5),
        (-2, -1),
    ]
    ranking_df = report(
        "balance_decline_rank",
        CarePolicy(decliners_per_book=4),
        customers=[customer(n) for n in range(len(averages))],
        deposit_accounts=[make_account(str(n), n) for n in range(len(averages))],
        deposit_balances=[
            balance(TINY_DATE, str(n), 1, pair) for n, pair in enumerate(averages)
        ],
    )
    assert rows(ranking_df, "decline_rank", "customer_id") == [
        (1, 4),
        (2, 0),
        (3, 1),
        (4, 2),
    ]


def test_maturity_horizon_excludes_as_of_date_and_includes_end_date(report):
    maturity_dates = ["2025-06-30", "2025-07-01", "2025-07-10", "2025-07-11"]
    tracker_df = report(
        "maturity_tracker",
        CarePolicy(maturity_horizon_days=10),
        deposit_accounts=[
            make_account(day, customer_id, maturity_date=day)
            for day in maturity_dates
            for customer_id in (1, None)
        ],
        deposit_balances=[balance(TINY_DATE, maturity_dates[1], 40)],
    )
    assert rows(tracker_df) == [("deposit", date(2025, 7, 1), 2, 40)]


@pytest.mark.parametrize(
    ("policy", "scores"),
    [(None, (100, 16)), (CarePolicy(points_per_account=1), (65, 7))],
)
def test_activation_points_are_capped_and_configurable(report, policy, scores):
    old_accounts = [make_account(str(n), 0, opened="2010-01-01") for n in range(5)]
    activation_df = report(
        "activation_score",
        policy,
        customers=[customer(0), customer(1, None)],
        deposit_accounts=[*old_accounts, make_account("B", 1, opened="2023-07-02")],
        loan_balances=[balance(TINY_DATE, "elsewhere", 1)],
    )
    assert rows(activation_df) == list(enumerate(scores))


def test_customer_totals_reconcile_across_reports(spark, awkward_bank):
    def sum_column(name: str, column: str, condition: str = "true") -> Decimal:
        return (
            discover_jobs()[name](spark, awkward_bank)
            .filter(condition)
            .selectExpr(f"sum({column})")
            .first()[0]
        )

    expected_total = sum_column("portfolio_kpis", "total_value")
    assert sum_column("segment_distribution", "total_value") == expected_total
    assert sum_column("account_breakdown", "balance") == expected_total
    assert sum_column("branch_product_balances", "balance") == expected_total
    assert (
        sum_column(
            "balance_reconciliation", "customer_total", f"snapshot_date = '{TINY_DATE}'"
        )
        == expected_total
    )


def test_report_operators_accept_filtered_published_table(spark, tiny_bank, tmp_path):
    discover_jobs()["publish_segments"](spark, tiny_bank, output=tmp_path)
    scored_df = spark.read.parquet(str(tmp_path / "segments")).filter(
        "risk_score IS NOT NULL"
    )
    assert rows(
        segment_distribution(scored_df), "final_segmentation_priority", "share"
    ) == [(2, 0.5), (10, 0.5)]
