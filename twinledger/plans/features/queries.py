"""Account-level queries and customer features for the as-of date.

The queries before `customer_base` are driven by the account registers, so they retain customers missing
from the master and treat a null customer ID as its own group. Duplicate rows contribute to sums but not
to counts, and a joint account is attributed in full to each holder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from twinledger.functions import rules
from twinledger.functions.dates import start_date
from twinledger.functions.features import (
    ACTIVITY_COLUMNS,
    PRODUCT_COUNT_COLUMNS,
    PUBLISHED_COLUMNS,
    BALANCE_COLUMNS_BY_BOOK,
    TENURE_COLUMNS,
)
from twinledger.plans.run import SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import DEPOSIT, LOAN


def deposit_snapshot_accounts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the deposit accounts in the as-of snapshot, with their holders."""
    accounts = SegmentationRun(spark, location, settings).reported([DEPOSIT])
    return accounts.select(
        "customer_id", "account_no", "product_code", "open_date", "close_date"
    ).distinct()


def loan_snapshot_accounts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the loan accounts in the as-of snapshot, with their holders."""
    accounts = SegmentationRun(spark, location, settings).reported([LOAN])
    date_columns = ("open_date", "first_disbursement_date", "close_date")
    return accounts.select(
        "customer_id", "account_no", "product_code", *date_columns
    ).distinct()


def deposit_metrics(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each depositor's balance, average balances and number of accounts in the as-of snapshot."""
    return SegmentationRun(spark, location, settings).features(
        [*BALANCE_COLUMNS_BY_BOOK[DEPOSIT], "num_deposit_accounts"], [DEPOSIT]
    )


def loan_metrics(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each borrower's balance, average balances, as-of and historical loan counts, and worst debt group."""
    feature_names = [
        *BALANCE_COLUMNS_BY_BOOK[LOAN],
        "num_loan_accounts",
        "num_historical_loan_accounts",
        "worst_debt_group",
    ]
    return SegmentationRun(spark, location, settings).features(feature_names, [LOAN])


def collateral_flag(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each current borrower has a loan whose product is not listed as unsecured."""
    borrowers = SegmentationRun(spark, location, settings).features(
        ["has_collateral_loan", "have_borrowed"], [LOAN]
    )
    return borrowers.filter("have_borrowed = 1").drop("have_borrowed")


def product_holdings(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's distinct deposit and loan products in the as-of snapshot."""
    accounts = SegmentationRun(spark, location, settings).reported()
    return (
        accounts.filter("product_code IS NOT NULL")
        .select("customer_id", "product_code")
        .distinct()
    )


def product_breadth(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count products and product groups per account holder."""
    return (
        SegmentationRun(spark, location, settings)
        .features(PRODUCT_COUNT_COLUMNS)
        .filter("num_products > 0")
    )


def relationship_starts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the relationship start date of each account row, excluding null dates."""
    register = SegmentationRun(spark, location, settings).bank.register()
    return register.filter(start_date().isNotNull()).select(
        "customer_id", start_date().alias("relationship_start_date")
    )


def relationship_tenure(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each customer's earliest start date, including closed accounts, and tenure in days on the as-of date."""
    return (
        SegmentationRun(spark, location, settings)
        .features(TENURE_COLUMNS)
        .filter("first_relationship_date IS NOT NULL")
    )


def account_register(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deposit and loan account rows, with the key prefixed by book to avoid account number collisions."""
    register = SegmentationRun(spark, location, settings).bank.register()
    prefix = when(col("book") == DEPOSIT, "DEP|").otherwise("LOAN|")
    return register.select(
        "customer_id",
        concat_ws("", prefix, "account_no").alias("account_key"),
        "close_date",
    )


def account_activity(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each customer's active and recently closed accounts."""
    return SegmentationRun(spark, location, settings).features(ACTIVITY_COLUMNS)


def customer_base(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer master with all features, zero-filled for customers without accounts."""
    return (
        SegmentationRun(spark, location, settings)
        .base(PUBLISHED_COLUMNS)
        .drop("as_of_date")
    )


def relationship_ratios(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each customer's total value, net position, deposit and loan shares, and trends."""
    return (
        SegmentationRun(spark, location, settings)
        .valued()
        .select("customer_id", "as_of_date", *rules.ratios())
    )
