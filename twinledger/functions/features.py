"""Customer feature definitions, each an aggregate expression over the customer's account rows.

Each input row represents `copies` account register rows, so sums are weighted by `copies`. A row holds its
account's totals for one date (null if the account is missing from that snapshot) and its `account_flags`.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, when, zeroifnull

from twinledger.functions.dates import Dates, closed_within, date_literal, is_active
from twinledger.functions.money import total
from twinledger.settings import Thresholds
from twinledger.sources.schemas import AMOUNT_COLUMNS, BOOKS, DEPOSIT, LOAN

# Customer-level balance columns for each book, in the same order as the AMOUNT_COLUMNS they sum.
BALANCE_COLUMNS_BY_BOOK = {
    book: (
        f"current_{book}_balance",
        f"avg_{book}_balance_90d",
        f"avg_{book}_balance_365d",
    )
    for book in BOOKS
}
BALANCE_COLUMNS = (*BALANCE_COLUMNS_BY_BOOK[DEPOSIT], *BALANCE_COLUMNS_BY_BOOK[LOAN])
PRODUCT_COUNT_COLUMNS = ("num_products", "num_product_group")
TENURE_COLUMNS = ("first_relationship_date", "relationship_tenure_days")
ACTIVITY_COLUMNS = ("num_active_accounts", "num_closed_accounts_90d")
ACTIVITY_FLAG_COLUMNS = ("has_active_account", "has_recent_closure")

# Features included in the published customer rows.
PUBLISHED_COLUMNS = (
    *BALANCE_COLUMNS,
    "num_deposit_accounts",
    "num_loan_accounts",
    "worst_debt_group",
    "have_borrowed",
    *PRODUCT_COUNT_COLUMNS,
    *TENURE_COLUMNS,
    *ACTIVITY_COLUMNS,
    "has_collateral_loan",
)
# Inputs to the segmentation rules, which need only flags for active and closed accounts, not counts.
RULE_INPUT_COLUMNS = (
    *BALANCE_COLUMNS,
    "worst_debt_group",
    *PRODUCT_COUNT_COLUMNS,
    "relationship_tenure_days",
    *ACTIVITY_FLAG_COLUMNS,
    "has_collateral_loan",
)

REGISTER_COLUMNS = frozenset(
    {
        *TENURE_COLUMNS,
        *ACTIVITY_COLUMNS,
        *ACTIVITY_FLAG_COLUMNS,
        "num_historical_loan_accounts",
    }
)
ACCOUNT_COUNT_COLUMNS = frozenset(
    {
        *ACTIVITY_COLUMNS,
        "num_deposit_accounts",
        "num_loan_accounts",
        "num_historical_loan_accounts",
    }
)


def account_flags(dates: Dates, limits: Thresholds) -> dict[str, Column]:
    """Build the flags for an account register row: secured product, plus active and recently closed per date.

    A product code counts as secured unless it is null or listed in `unsecured_products`.
    """
    product_code = col("product_code")
    flags = {
        "secured": product_code.isNotNull()
        & ~product_code.isin(*limits.unsecured_products)
    }
    for date_index, day in enumerate(dates):
        flags[f"active_{date_index}"] = is_active(day)
        flags[f"closed_{date_index}"] = closed_within(limits.recent_closure_days, day)
    return flags


def register_features(date_index: int, day: date | None) -> dict[str, Column]:
    """Build the aggregates that need no balance data, using the account flags for the date at `date_index`."""
    active_col = f"active_{date_index}"
    closed_col = f"closed_{date_index}"
    return {
        "first_relationship_date": expr("min(start_date)"),
        "relationship_tenure_days": datediff(
            date_literal(day), expr("min(start_date)")
        ),
        "num_active_accounts": expr(f"count_if({active_col})"),
        "num_closed_accounts_90d": expr(f"count_if({closed_col})"),
        "has_active_account": expr(f"max(if({active_col}, 1, 0))"),
        "has_recent_closure": expr(f"max(if({closed_col}, 1, 0))"),
        "num_historical_loan_accounts": expr(f"count_if(book = '{LOAN}')"),
    }


@cache
def snapshot_features() -> dict[str, Column]:
    """Build the aggregates over the accounts present in a snapshot, including closed accounts."""
    copies = col("copies")
    in_snapshot = col("snapshot_date").isNotNull()
    in_book = {book: col("book") == book for book in BOOKS}
    is_current_loan = in_book[LOAN] & in_snapshot

    def weight_by_copies(amount: Column) -> Column:
        # Multiplying high-precision decimals is slow, and nearly every row has copies == 1.
        return when(copies == 1, amount).otherwise(amount * copies)

    features = {
        "worst_debt_group": zeroifnull(
            F.max(when(in_book[LOAN], zeroifnull("debt_group")))
        ),
        "worst_reported_group": F.max(when(is_current_loan, col("debt_group"))),
        "have_borrowed": F.max(is_current_loan.cast("int")),
        "has_collateral_loan": F.max((is_current_loan & col("secured")).cast("int")),
    }
    for book in BOOKS:
        features[f"num_{book}_accounts"] = count_if(in_book[book] & in_snapshot)
        for name, amount_col in zip(
            BALANCE_COLUMNS_BY_BOOK[book], AMOUNT_COLUMNS, strict=True
        ):
            features[name] = total(weight_by_copies(col(amount_col)), in_book[book])
    return features
