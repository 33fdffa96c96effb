"""Tests for the classification and final segment rules, using feature rows with hand-derived expected results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from twinledger import Thresholds
from twinledger.functions.labels import FinalSegment
from twinledger.functions.money import Proportion
from twinledger.operators.segmentation import classify

M, B, CENT = 10**6, 10**9, Decimal("0.01")
COLUMNS = {
    "D": "current_deposit_balance decimal(38,2)",
    "Dq": "avg_deposit_balance_90d decimal(38,2)",
    "Dy": "avg_deposit_balance_365d decimal(38,2)",
    "L": "current_loan_balance decimal(38,2)",
    "Lq": "avg_loan_balance_90d decimal(38,2)",
    "Ly": "avg_loan_balance_365d decimal(38,2)",
    "groups": "num_product_group bigint",
    "products": "num_products bigint",
    "active": "has_active_account int",
    "closure": "has_recent_closure int",
    "tenure": "relationship_tenure_days int",
    "debt": "worst_debt_group int",
    "score": "risk_score int",
    "secured": "has_collateral_loan int",
    "status": "status string",
}


def features(**overrides) -> tuple:
    """Build a feature row.

    Defaults to a low-risk, established customer with two product groups and averages equal to current balances.
    """
    values = {
        "groups": 2,
        "products": 2,
        "active": 1,
        "closure": 0,
        "tenure": 800,
        "debt": 0,
        "score": 700,
    }
    values |= {"secured": 0, "status": "Active"} | overrides
    for book in "DL":
        for name in (book, f"{book}q", f"{book}y"):
            values[name] = Decimal(overrides.get(name, overrides.get(book, 0)))
    return tuple(values[name] for name in COLUMNS)


PRIORITY_CASES = {
    "bad debt beats collateral and a missing score": (
        1,
        features(L=500 * M, debt=3, score=None, secured=1),
    ),
    "large unsecured loan with a poor score": (1, features(L=20 * B, score=450)),
    "490 is a poor score": (2, features(L=500 * M, score=490)),
    "group 2 is not bad debt": (3, features(L=20 * B, debt=2, score=450, secured=1)),
    "risk beats value": (4, features(D=20 * B, score=450)),
    "bad debt that is repaid needs no provision": (4, features(D=M, debt=5)),
    "risk beats closed": (5, features(active=0, score=450)),
    "risky and overdrawn": (5, features(D=-5, score=450)),
    "valuable and shrinking": (6, features(D=20 * B, Dq=16 * B)),
    "closure with slipping balances": (
        6,
        features(D=20 * B, Dq=19 * B - CENT, closure=1),
    ),
    "exactly 10 billion, 0.95 and 491": (
        7,
        features(D=10 * B, Dq=9500 * M, closure=1, score=491, groups=1),
    ),
    "slipping without a closure": (8, features(D=20 * B, Dq=18 * B)),
    "closure without a trend": (8, features(D=20 * B, Dq=-1, Dy=0, closure=1)),
    "unscored stays stable even when declining": (
        8,
        features(D=20 * B, Dq=8 * B, score=None, groups=1),
    ),
    "valuable without an active account": (8, features(D=20 * B, active=0, groups=1)),
    "trend just over 1.2": (9, features(D=500, Dq=600 + CENT, tenure=60)),
    "one surging book is enough": (9, features(D=500, Dq=100, L=10, Lq=13, tenure=365)),
    "exactly 1.2 is not surging": (10, features(D=500, Dq=600, tenure=60, groups=1)),
    "day 91 is forming": (11, features(tenure=91, groups=0, products=0)),
    "day 90 is new": (12, features(tenure=90, groups=0, products=0)),
    "a negative year is no surge": (12, features(Dq=-20, Dy=-10, tenure=90)),
    "exactly 1.2 is growing": (13, features(D=500, Dq=600, tenure=366)),
    "smallest multi-product holding": (
        14,
        features(D=500, L=100, groups=3, products=4),
    ),
    "60 to 40 is balanced": (15, features(D=600, L=400)),
    "just past 60 to 40": (16, features(D=601, L=399)),
    "unscored newcomers fall through": (
        16,
        features(D=500, Dq=900, tenure=60, score=None, groups=1),
    ),
    "loan share of exactly 0.90": (17, features(D=100, L=900)),
    "a small secured loan escapes the risk segments": (
        17,
        features(L=500 * M, score=450, secured=1, groups=1),
    ),
    "status ignores case and trailing spaces": (18, features(status="ACTIVE  ")),
    "but not leading spaces": (19, features(status=" Active")),
    "nor tabs": (19, features(status="Active\t")),
    "dormant without a status": (19, features(status=None)),
    "never had an account": (19, features(active=0, tenure=0, groups=0, products=0)),
    "a dual relationship has no rule": (20, features(D=200, L=800)),
    "overdrawn": (20, features(D=-5)),
    "an overpaid loan is neither debt nor free of it": (20, features(L=-5, score=300)),
}

LABEL_CASES = [
    (
        "value_segment",
        "Large Dual Relationship",
        features(D=100 * B + CENT, L=100 * B + CENT),
    ),
    ("value_segment", "Large Deposit Customer", features(D=100 * B + CENT, L=-100 * B)),
    ("value_segment", "Large Loan Customer", features(D=100 * B, L=100 * B + CENT)),
    ("value_segment", "Large Relationship", features(D=100 * B, L=CENT)),
    ("value_segment", "High Relationship", features(D=100 * B)),
    ("value_segment", "High Relationship", features(D=10 * B + CENT)),
    ("value_segment", "Medium Relationship", features(D=10 * B)),
    ("value_segment", "Medium Relationship", features(D=5 * B + CENT)),
    ("value_segment", "Low Relationship", features(D=5 * B)),
    ("value_segment", "Low Relationship", features(D=B + CENT)),
    ("value_segment", "Mass Relationship", features(D=B)),
    ("value_segment", "Mass Relationship", features(D=100 * M + CENT)),
    ("value_segment", "Very Low Relationship", features(D=100 * M)),
    ("value_flag", "High Value Identified", features(D=5 * B, L=5 * B)),
    ("value_flag", "Low Value Identified", features(D=10 * B - CENT)),
    ("relationship_segment", "Deposit Only", features(D=CENT)),
    ("relationship_segment", "Loan Only", features(L=CENT)),
    ("relationship_segment", "Balanced Relationship", features(D=40 * B, L=60 * B)),
    (
        "relationship_segment",
        "Liquidity Surplus Customer",
        features(D=60 * B + CENT, L=40 * B),
    ),
    ("relationship_segment", "Dual Relationship", features(D=40 * B, L=60 * B + CENT)),
    ("relationship_segment", "Dual Relationship", features(D=10 * B, L=90 * B - CENT)),
    (
        "relationship_segment",
        "Leverage-Oriented Customer",
        features(D=10 * B, L=90 * B),
    ),
    ("relationship_segment", "No Financial Relationship", features(D=100, L=-1)),
    ("relationship_segment", "No Financial Relationship", features()),
    (
        "product_segment",
        "Single Product Group Customer",
        features(groups=1, products=2),
    ),
    (
        "product_segment",
        "Shallow Product Group Customer",
        features(groups=1, products=3),
    ),
    (
        "product_segment",
        "Shallow Product Group Customer",
        features(groups=0, products=3),
    ),
    ("product_segment", "No Product Customer", features(groups=0, products=2)),
    ("product_segment", "Standard Relationship", features(groups=3, products=3)),
    ("life_cycle_segment", "Closed Account", features(active=0, D=5)),
    ("life_cycle_segment", "New to Bank", features(tenure=-5)),
    ("life_cycle_segment", "Forming Relationship", features(tenure=365)),
    ("life_cycle_segment", "Dormant Relationship", features(D=5, L=-5, tenure=366)),
    (
        "life_cycle_segment",
        "Stable / Maintaining",
        features(D=100 * B, Dq=120 * B - CENT),
    ),
    ("life_cycle_segment", "Stable / Maintaining", features(D=100 * B, Dq=85 * B)),
    ("life_cycle_segment", "Shrinking", features(D=100 * B, Dq=85 * B - CENT)),
    ("life_cycle_segment", "Shrinking", features(D=100 * B, Dq=50 * B)),
    ("life_cycle_segment", "Sharply Declining", features(D=100 * B, Dq=50 * B - CENT)),
    ("life_cycle_segment", "Undetermined", features(D=-5)),
    ("risk_flag", "High Risk Identified", features(score=None, debt=3)),
    ("risk_flag", "No Risk Score", features(score=None, debt=2)),
    ("risk_flag", "Low Risk Identified", features(score=491, debt=2)),
    ("risk_segment", "High Value - High Risk", features(D=10 * B, score=490)),
    ("risk_segment", "Low Value - High Risk", features(score=None, debt=3)),
    ("risk_segment", "High Value - Low Risk", features(D=10 * B)),
    ("risk_segment", "Unscored Risk", features(D=10 * B, score=None)),
    ("risk_segment", "Low Value - Low Risk", features()),
]


def classify_cases(spark, cases: list[tuple], thresholds: Thresholds) -> dict:
    rows = classify(
        spark.createDataFrame(cases, ", ".join(COLUMNS.values())), thresholds
    ).collect()
    return {row[: len(COLUMNS)]: row for row in rows}


@pytest.fixture(scope="module")
def outcomes(spark):
    return classify_cases(
        spark,
        [case[-1] for case in (*PRIORITY_CASES.values(), *LABEL_CASES)],
        Thresholds(),
    )


@pytest.mark.parametrize(
    ("priority", "case"), PRIORITY_CASES.values(), ids=PRIORITY_CASES
)
def test_final_segment(outcomes, priority, case):
    assert outcomes[case].final_segmentation_priority == priority
    assert FinalSegment(outcomes[case].final_segmentation).priority == priority


def test_priority_cases_cover_every_segment():
    assert {priority for priority, _ in PRIORITY_CASES.values()} == set(range(1, 21))


@pytest.mark.parametrize(("classifier", "label", "case"), LABEL_CASES)
def test_classification(outcomes, classifier, label, case):
    assert outcomes[case][classifier] == label


def test_custom_thresholds_change_segment_boundaries(spark):
    thresholds = replace(
        Thresholds(),
        high_value_floor=M,
        growing_trend=Decimal("1.000000001"),
        active_status="Open",
    )
    expected = {
        features(D=M): 8,
        features(D=1, Dq=B + 1, Dy=B): 13,
        features(status="open"): 18,
        features(): 19,
    }
    actual = classify_cases(spark, list(expected), thresholds)
    assert {
        case: row.final_segmentation_priority for case, row in actual.items()
    } == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    threshold=st.decimals("0.01", "3", places=2),
    wholes=st.lists(st.integers(1, 10**24), min_size=20, max_size=20),
)
def test_proportion_comparisons_are_exact_to_the_cent_at_any_magnitude(
    spark, threshold, wholes
):
    cases = [
        (threshold * whole + cents * CENT, Decimal(whole), cents)
        for whole in wholes
        for cents in (-1, 0, 1)
    ]
    amounts_df = spark.createDataFrame(
        cases, "part decimal(38,2), whole decimal(38,2), cents int"
    )
    share = Proportion(col("part"), col("whole"))
    comparisons_df = amounts_df.select(
        "cents",
        share < threshold,
        share <= threshold,
        share >= threshold,
        share > threshold,
    )
    for cents, *actual in comparisons_df.collect():
        assert actual == [cents < 0, cents <= 0, cents >= 0, cents > 0]
