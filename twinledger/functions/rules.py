"""Segmentation rules, defined as column expressions over customer features.

The rules have three layers, each depending on the previous one: ratios, seven classifications, and the
final segment. The expressions are large, so they are cached per set of thresholds.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    least,
    lit,
    lower,
    rtrim,
    when,
    zeroifnull,
)

from twinledger.functions.labels import (
    ProductSegment,
    RelationshipSegment,
    RiskSegment,
    Risk,
    FinalSegment,
    LifeCycleSegment,
    ValueSegment,
    ValueFlag,
)
from twinledger.functions.money import Proportion, ratio
from twinledger.settings import Thresholds
from twinledger.sources.schemas import BOOKS

PRIORITY_COLUMN = "final_segmentation_priority"
LABEL_COLUMN = "final_segmentation"
DEPOSIT_BALANCE_COLUMN = "current_deposit_balance"
LOAN_BALANCE_COLUMN = "current_loan_balance"
TOTAL_VALUE_COLUMN = "total_relationship_value"
TREND_SCOPES = (*BOOKS, "relationship")


def first_match(cases: Mapping[object, Column], default: object) -> Column:
    """Build a CASE WHEN that returns the first key whose condition is true. Null conditions do not match."""
    (value, condition), *rest = cases.items()
    case_expr = when(condition, value)
    for value, condition in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


@cache
def averages(scope: str) -> tuple[Column, Column]:
    """Return the 90-day and 365-day average balances for one book, or across both if `scope` is "relationship"."""
    books = BOOKS if scope == "relationship" else [scope]
    avg_90d, avg_365d = (
        expr(" + ".join(f"avg_{book}_balance_{days}d" for book in books))
        for days in (90, 365)
    )
    return avg_90d, avg_365d


@cache
def ratios() -> dict[str, Column]:
    """Build the total, share and trend columns. Without a positive denominator, a share is 0 and a trend is null."""
    deposits = col(DEPOSIT_BALANCE_COLUMN)
    loans = col(LOAN_BALANCE_COLUMN)
    total_value = deposits + loans
    net_position = deposits - loans
    numerators = {
        "balance_ratio": F.abs(net_position),
        "deposit_share": deposits,
        "loan_share": loans,
    }
    return {
        TOTAL_VALUE_COLUMN: total_value,
        "net_position": net_position,
        **{
            name: zeroifnull(ratio(numerator, total_value))
            for name, numerator in numerators.items()
        },
        **{f"{scope}_trend_ratio": ratio(*averages(scope)) for scope in TREND_SCOPES},
    }


@cache
def value_segment(limits: Thresholds) -> Column:
    """Classify customers by relationship value. A large deposit or loan balance takes precedence over the total."""
    has_large_deposits = col(DEPOSIT_BALANCE_COLUMN) > limits.large_band
    has_large_loans = col(LOAN_BALANCE_COLUMN) > limits.large_band
    book_cases = {
        ValueSegment.LARGE_DUAL: has_large_deposits & has_large_loans,
        ValueSegment.LARGE_DEPOSIT: has_large_deposits,
        ValueSegment.LARGE_LOAN: has_large_loans,
    }
    lower_bounds = {
        ValueSegment.LARGE: limits.large_band,
        ValueSegment.HIGH: limits.high_band,
        ValueSegment.MEDIUM: limits.medium_band,
        ValueSegment.LOW: limits.low_band,
        ValueSegment.MASS: limits.mass_band,
    }
    total_value = col(TOTAL_VALUE_COLUMN)
    return first_match(
        book_cases
        | {band: total_value > bound for band, bound in lower_bounds.items()},
        ValueSegment.VERY_LOW,
    )


@cache
def relationship_segment(limits: Thresholds) -> Column:
    """Classify customers by deposit and loan mix. A negative balance has no meaningful mix and maps to NONE."""
    deposits = col(DEPOSIT_BALANCE_COLUMN)
    loans = col(LOAN_BALANCE_COLUMN)
    total_value = col(TOTAL_VALUE_COLUMN)
    cases = {
        RelationshipSegment.NONE: (least(deposits, loans) < 0) | (total_value == 0),
        RelationshipSegment.DEPOSIT_ONLY: loans == 0,
        RelationshipSegment.LOAN_ONLY: deposits == 0,
        RelationshipSegment.BALANCED: Proportion(F.abs("net_position"), total_value)
        <= limits.balanced_gap,
        RelationshipSegment.SURPLUS: Proportion(deposits, total_value)
        >= limits.surplus_share,
        RelationshipSegment.LEVERAGED: Proportion(loans, total_value)
        >= limits.leverage_share,
    }
    return first_match(cases, RelationshipSegment.DUAL)


@cache
def product_segment(limits: Thresholds) -> Column:
    """Classify customers by product usage. Products with an unknown group add to the product count only."""
    num_products = col("num_products")
    num_groups = col("num_product_group")
    cases = {
        ProductSegment.MULTI: (num_groups >= limits.multi_min_groups)
        & (num_products >= limits.multi_min_products),
        ProductSegment.SINGLE: (num_groups == 1)
        & (num_products <= limits.single_max_products),
        ProductSegment.SHALLOW: (num_groups <= limits.shallow_max_groups)
        & (num_products >= limits.shallow_min_products),
        ProductSegment.NONE: num_groups == 0,
    }
    return first_match(cases, ProductSegment.STANDARD)


@cache
def life_cycle_segment(limits: Thresholds) -> Column:
    """Classify the life cycle stage by tenure during the first year and by balance trend afterwards."""
    tenure = col("relationship_tenure_days")
    avg_90d, avg_365d = averages("relationship")
    non_trend_cases = {
        LifeCycleSegment.CLOSED: col("has_active_account") == 0,
        LifeCycleSegment.NEW: tenure <= limits.new_days,
        LifeCycleSegment.FORMING: tenure <= limits.forming_days,
        LifeCycleSegment.DORMANT: avg_365d == 0,
        LifeCycleSegment.UNDETERMINED: avg_365d < 0,
    }
    lower_bounds = {
        LifeCycleSegment.GROWING: limits.growing_trend,
        LifeCycleSegment.STABLE: limits.stable_trend,
        LifeCycleSegment.SHRINKING: limits.shrinking_trend,
    }
    trend_cases = {
        stage: Proportion(avg_90d, avg_365d) >= bound
        for stage, bound in lower_bounds.items()
    }
    return first_match(non_trend_cases | trend_cases, LifeCycleSegment.DECLINING)


@cache
def is_high_value(limits: Thresholds) -> Column:
    return col(TOTAL_VALUE_COLUMN) >= limits.high_value_floor


@cache
def is_high_risk(limits: Thresholds) -> Column:
    """Return true for bad debt or a low risk score. Otherwise return false, or null if the score is missing."""
    return (col("worst_debt_group") >= limits.bad_debt_group) | (
        col("risk_score") < limits.lowest_safe_score
    )


@cache
def risk_flag(limits: Thresholds) -> Column:
    """Flag customers as high risk, low risk or unscored. Bad debt means high risk even without a score."""
    high_risk = is_high_risk(limits)
    return first_match({Risk.HIGH: high_risk, Risk.LOW: ~high_risk}, Risk.UNSCORED)


@cache
def value_flag(limits: Thresholds) -> Column:
    """Flag customers as high or low value, based on the sum of their deposits and loans."""
    return first_match({ValueFlag.HIGH: is_high_value(limits)}, ValueFlag.LOW)


@cache
def risk_segment(limits: Thresholds) -> Column:
    """Assign a value/risk quadrant. Customers with unknown risk get a separate segment regardless of value."""
    high_value = is_high_value(limits)
    high_risk = is_high_risk(limits)
    quadrants = {
        RiskSegment.HIGH_VALUE_HIGH_RISK: high_risk & high_value,
        RiskSegment.LOW_VALUE_HIGH_RISK: high_risk,
        RiskSegment.HIGH_VALUE_LOW_RISK: ~high_risk & high_value,
        RiskSegment.LOW_VALUE_LOW_RISK: ~high_risk,
    }
    return first_match(quadrants, RiskSegment.UNSCORED)


CLASSIFIERS = {
    "value_segment": value_segment,
    "relationship_segment": relationship_segment,
    "product_segment": product_segment,
    "life_cycle_segment": life_cycle_segment,
    "risk_flag": risk_flag,
    "value_flag": value_flag,
    "risk_segment": risk_segment,
}


@cache
def eligibility(limits: Thresholds) -> dict[FinalSegment, Column]:
    """Build the eligibility condition for each final segment. A classified customer may match several.

    Unscored customers are neither high nor low risk, so they only match segments with no risk condition.
    """
    high_risk = is_high_risk(limits)
    high_value = is_high_value(limits)
    low_risk = ~high_risk
    stage = col("life_cycle_segment")
    product_depth = col("product_segment")
    balance_mix = col("relationship_segment")
    deposits = col(DEPOSIT_BALANCE_COLUMN)
    loans = col(LOAN_BALANCE_COLUMN)

    active = col("has_active_account") == 1
    has_loans, debt_free = loans > 0, loans == 0
    bad_debt = col("worst_debt_group") >= limits.bad_debt_group
    unsecured_high_risk = high_risk & (col("has_collateral_loan") == 0)
    has_few_products = product_depth.isin(ProductSegment.SINGLE, ProductSegment.SHALLOW)
    new_low_risk = low_risk & stage.isin(LifeCycleSegment.NEW, LifeCycleSegment.FORMING)
    active_low_risk = low_risk & active
    dormant = stage == LifeCycleSegment.DORMANT

    trends = {scope: Proportion(*averages(scope)) for scope in TREND_SCOPES}
    high_growth = reduce(
        or_, (trend > limits.high_potential_trend for trend in trends.values())
    )
    # A recent account closure only signals churn risk if balances are also declining.
    balance_declining = trends["relationship"] < limits.retention_trend
    churn_risk = stage.isin(LifeCycleSegment.SHRINKING, LifeCycleSegment.DECLINING) | (
        (col("has_recent_closure") == 1) & balance_declining
    )

    return {
        FinalSegment.PROVISION: has_loans
        & (bad_debt | (unsecured_high_risk & high_value)),
        FinalSegment.REAPPRAISAL: has_loans & unsecured_high_risk,
        FinalSegment.COLLATERAL_CONTROL: has_loans & high_risk & high_value,
        FinalSegment.RISKY_DEPOSITOR: high_risk & debt_free & (deposits > 0),
        FinalSegment.RISKY_PROSPECT: high_risk & debt_free,
        FinalSegment.RETAIN: high_value & active_low_risk & churn_risk,
        FinalSegment.EXPAND: high_value & active_low_risk & has_few_products,
        FinalSegment.STABLE_HIGH_VALUE: high_value,
        FinalSegment.HIGH_POTENTIAL: new_low_risk & high_growth,
        FinalSegment.CROSS_SELL: active_low_risk & has_few_products,
        FinalSegment.PASSIVE: low_risk
        & (stage == LifeCycleSegment.FORMING)
        & (product_depth == ProductSegment.NONE),
        FinalSegment.BUILDING: new_low_risk,
        FinalSegment.MATURE: stage == LifeCycleSegment.GROWING,
        FinalSegment.DEEP: active & (product_depth == ProductSegment.MULTI),
        FinalSegment.BALANCED: active & (balance_mix == RelationshipSegment.BALANCED),
        FinalSegment.DEPOSIT_LEANING: active
        & balance_mix.isin(
            RelationshipSegment.DEPOSIT_ONLY, RelationshipSegment.SURPLUS
        ),
        FinalSegment.LOAN_LEANING: active
        & balance_mix.isin(
            RelationshipSegment.LOAN_ONLY, RelationshipSegment.LEVERAGED
        ),
        FinalSegment.DORMANT: dormant
        & (normalized_status() == limits.active_status.lower()),
        FinalSegment.INACTIVE: dormant | (~active & debt_free & (deposits == 0)),
    }


@cache
def final_priority(limits: Thresholds) -> Column:
    """Return the priority of the highest-ranked segment that a customer is eligible for."""
    conditions = eligibility(limits)
    cases = {
        segment.priority: conditions[segment]
        for segment in FinalSegment
        if segment in conditions
    }
    return first_match(cases, FinalSegment.BASE.priority)


@cache
def final_label() -> Column:
    """Look up the final segment label by priority, so the two columns are always consistent."""
    return element_at(
        lit([segment.value for segment in FinalSegment]), col(PRIORITY_COLUMN)
    )


def is_at_risk() -> Column:
    """Check whether the final segment is one of the five risk segments. This is stricter than the high-risk flag."""
    return col(PRIORITY_COLUMN) <= FinalSegment.RISKY_PROSPECT.priority


def normalized_status() -> Column:
    """The master's status, without the case and trailing spaces that source systems vary in."""
    return lower(rtrim("status"))
