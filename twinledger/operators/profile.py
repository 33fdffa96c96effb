"""Customer search and detail datasets for the profile page."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    lower,
    size,
    when,
)

from twinledger.functions.dates import is_active
from twinledger.functions.money import ratio, total
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    TOTAL_VALUE_COLUMN,
)
from twinledger.operators.joins import lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, CUSTOMER_ATTRIBUTES_SCHEMA

RADAR_AXES = {
    "deposit_axis": DEPOSIT_BALANCE_COLUMN,
    "loan_axis": LOAN_BALANCE_COLUMN,
    "product_axis": "num_products",
    "tenure_axis": "relationship_tenure_days",
    "score_axis": "risk_score",
}


def matches_term(term: Column) -> Column:
    """Check whether a term equals the customer id or is a literal, case-insensitive substring of the name."""
    return (col("customer_id").cast("string") == term) | lower(
        "customer_name"
    ).contains(lower(term))


def matching_terms(terms: Sequence[str]) -> Column:
    """Return an array of the distinct terms that match a customer."""
    matches = (
        when(matches_term(term), term) for term in map(lit, dict.fromkeys(terms))
    )
    return array_compact(array(*matches).cast("array<string>"))


def search(customers: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the customers that match any of the terms, once each."""
    return customers.filter(size(matching_terms(terms)) > 0)


def profile_cards(segments: DataFrame, managers: DataFrame) -> DataFrame:
    """Build one profile card per customer. Manager details are null if the manager is missing or unknown."""
    return segments.join(managers, "manager_id", "left").selectExpr(
        *CUSTOMER_ATTRIBUTES_SCHEMA,
        "manager_id",
        "manager_name",
        "department",
        DEPOSIT_BALANCE_COLUMN,
        LOAN_BALANCE_COLUMN,
        TOTAL_VALUE_COLUMN,
        "deposit_trend_ratio",
        "loan_trend_ratio",
        "relationship_trend_ratio",
        "value_segment",
        "life_cycle_segment",
        "risk_segment",
        LABEL_COLUMN,
    )


def account_breakdown(
    register: DataFrame,
    balances: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Enrich known customers' register rows with the product, status and full balance on `as_of`."""
    customer_accounts = register.join(customers, "customer_id", "left_semi")
    return (
        lookup_join(customer_accounts, balances, ACCOUNT_KEY, "left")
        .join(products, "product_code", "left")
        .withColumn("is_active", is_active(as_of))
        .selectExpr(
            "customer_id",
            *ACCOUNT_KEY,
            "product_code",
            "product_name",
            "product_group",
            "open_date",
            "close_date",
            "maturity_date",
            "is_active",
            "balance IS NOT NULL AS in_snapshot",
            "coalesce(balance, 0) AS balance",
        )
    )


def radar_scores(base: DataFrame) -> DataFrame:
    """Min-max scale each measure to [0, 1] across the portfolio. Reads `base` twice."""
    measure_bounds = base.selectExpr(
        *(f"struct(min({name}), max({name}))" for name in RADAR_AXES.values())
    ).first()

    def min_max_scale(measure: Column, min_value, max_value) -> Column:
        if min_value == max_value:
            return when(measure.isNotNull(), 0.0)
        decimal_value = measure.cast("decimal(38,2)")
        return ratio(
            decimal_value - min_value, lit(max_value).cast("decimal(38,2)") - min_value
        )

    axes = zip(RADAR_AXES.items(), measure_bounds, strict=True)
    return base.select(
        "customer_id",
        *(
            min_max_scale(col(name), *bounds).alias(axis)
            for (axis, name), bounds in axes
        ),
    )


def page_summary(cards: DataFrame, scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Combine profile cards, radar scores and account totals into one row per customer."""
    account_totals = accounts.groupBy("customer_id").agg(
        expr("count(*) AS account_rows"),
        expr("count_if(is_active) AS active_rows"),
        total("balance").alias("account_balance"),
    )
    return (
        cards.join(scores, "customer_id")
        .join(account_totals, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "customer_name",
            "manager_name",
            LABEL_COLUMN,
            "deposit_trend_ratio",
            "loan_trend_ratio",
            *RADAR_AXES,
            *(f"coalesce({name}, 0) AS {name}" for name in account_totals.columns[1:]),
        )
    )


def page_rows(cards: DataFrame, scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each customer's card and radar scores to their accounts. Customers without accounts get one row."""
    card_columns = (
        "customer_name",
        "tier_name",
        "district",
        "age_group",
        "occupation",
        "manager_name",
        "department",
    )
    metric_columns = (
        TOTAL_VALUE_COLUMN,
        "deposit_trend_ratio",
        "loan_trend_ratio",
        LABEL_COLUMN,
        *RADAR_AXES,
    )
    account_columns = (
        *ACCOUNT_KEY,
        "product_name",
        "open_date",
        "close_date",
        "maturity_date",
        "is_active",
        "balance",
    )
    joined = lookup_join(
        cards.join(scores, "customer_id"), accounts, ["customer_id"], "left"
    )
    return joined.select(
        "customer_id", *card_columns, *metric_columns, *account_columns
    )
