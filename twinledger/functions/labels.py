"""Published segmentation labels. Downstream reports and CRM systems match on these exact strings."""

from enum import StrEnum


class ValueSegment(StrEnum):
    """Labels for `value_segment`: the size of the relationship."""

    LARGE_DUAL = "Large Dual Relationship"
    LARGE_DEPOSIT = "Large Deposit Customer"
    LARGE_LOAN = "Large Loan Customer"
    LARGE = "Large Relationship"
    HIGH = "High Relationship"
    MEDIUM = "Medium Relationship"
    LOW = "Low Relationship"
    MASS = "Mass Relationship"
    VERY_LOW = "Very Low Relationship"


class RelationshipSegment(StrEnum):
    """Labels for `relationship_segment`: the mix of deposits and loans."""

    DEPOSIT_ONLY = "Deposit Only"
    LOAN_ONLY = "Loan Only"
    BALANCED = "Balanced Relationship"
    SURPLUS = "Liquidity Surplus Customer"
    LEVERAGED = "Leverage-Oriented Customer"
    DUAL = "Dual Relationship"
    NONE = "No Financial Relationship"


class ProductSegment(StrEnum):
    """Labels for `product_segment`: product usage."""

    MULTI = "Multi-Product Relationship"
    SINGLE = "Single Product Group Customer"
    SHALLOW = "Shallow Product Group Customer"
    NONE = "No Product Customer"
    STANDARD = "Standard Relationship"


class LifeCycleSegment(StrEnum):
    """Labels for `life_cycle_segment`: relationship tenure and balance trend."""

    CLOSED = "Closed Account"
    NEW = "New to Bank"
    FORMING = "Forming Relationship"
    DORMANT = "Dormant Relationship"
    GROWING = "Growing"
    STABLE = "Stable / Maintaining"
    SHRINKING = "Shrinking"
    DECLINING = "Sharply Declining"
    UNDETERMINED = "Undetermined"


class Risk(StrEnum):
    """Labels for `risk_flag`: credit risk."""

    HIGH = "High Risk Identified"
    UNSCORED = "No Risk Score"
    LOW = "Low Risk Identified"


class ValueFlag(StrEnum):
    """Labels for `value_flag`: whether the customer meets the high-value threshold."""

    HIGH = "High Value Identified"
    LOW = "Low Value Identified"


class RiskSegment(StrEnum):
    """Labels for `risk_segment`: the combination of the value and risk flags."""

    HIGH_VALUE_HIGH_RISK = "High Value - High Risk"
    LOW_VALUE_HIGH_RISK = "Low Value - High Risk"
    HIGH_VALUE_LOW_RISK = "High Value - Low Risk"
    UNSCORED = "Unscored Risk"
    LOW_VALUE_LOW_RISK = "Low Value - Low Risk"


class FinalSegment(StrEnum):
    """Final action segments, ordered from highest to lowest priority."""

    PROVISION = "Risk - Needs Bad Debt Provision"
    REAPPRAISAL = "Risk - Needs Re-appraisal"
    COLLATERAL_CONTROL = "Risk with Collateral - Needs Control"
    RISKY_DEPOSITOR = "Potential Risk - Deposit Customer"
    RISKY_PROSPECT = "Potential Risk - No Product Relationship"
    RETAIN = "High Value Customer - Needs Retention"
    EXPAND = "High Value Customer - Needs Relationship Expansion"
    STABLE_HIGH_VALUE = "Stable High Value Customer"
    HIGH_POTENTIAL = "High Potential New Customer"
    CROSS_SELL = "Cross-sell Potential Customer"
    PASSIVE = "Passive Customer - No Product Used"
    BUILDING = "New Customer - Building Relationship"
    MATURE = "Mature Customer"
    DEEP = "Deep Relationship Customer - Needs Maintenance"
    BALANCED = "Stable Balanced Relationship Customer"
    DEPOSIT_LEANING = "Deposit-Leaning Customer"
    LOAN_LEANING = "Loan-Leaning Customer"
    DORMANT = "Dormant Relationship Customer"
    INACTIVE = "Closed / Inactive"
    BASE = "Base Customer / Standard Relationship"

    @property
    def priority(self) -> int:
        return list(FinalSegment).index(self) + 1
