"""Training examples per customer and closing date. Features use data up to that date; outcomes use later data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lead, least, lit

from twinledger.functions.features import BALANCE_COLUMNS_BY_BOOK
from twinledger.functions.money import ratio
from twinledger.functions.rules import first_match
from twinledger.functions.scaling import linear_spline_basis, signed_log
from twinledger.models.backtest import HORIZON
from twinledger.operators.books import Books, join_account_history
from twinledger.operators.features import customer_features
from twinledger.operators.history import customer_date_window
from twinledger.settings import Thresholds
from twinledger.sources.schemas import ACCOUNT_KEY, DEPOSIT, LOAN

BORROWER_FEATURES = (
    *BALANCE_COLUMNS_BY_BOOK[LOAN],
    "num_loan_accounts",
    "worst_debt_group",
    "has_collateral_loan",
)
DEPOSITOR_FEATURES = (*BALANCE_COLUMNS_BY_BOOK[DEPOSIT], "num_deposit_accounts")
# Linear spline knots for the balance ratio features.
RATIO_KNOTS = (0.0, 0.5, 0.75, 0.9, 1.0, 1.1, 2.0)


def bad_debt_periods(
    loans: Books, closing_dates: Sequence[date], bad_debt_group: int
) -> DataFrame:
    """For each `as_of_date`, return the customers with a bad loan in any snapshot since the previous closing date."""
    snapshot_date = col("snapshot_date")
    next_closing_date = first_match(
        {closing_date: snapshot_date <= closing_date for closing_date in closing_dates},
        None,
    )
    bad_debt_rows = loans.ledger.filter(
        (col("debt_group") >= bad_debt_group) & (snapshot_date <= closing_dates[-1])
    )
    bad_accounts = bad_debt_rows.select(
        *ACCOUNT_KEY, next_closing_date.alias("as_of_date")
    ).distinct()
    holders = loans.register.select("customer_id", *ACCOUNT_KEY).distinct()
    return (
        join_account_history(holders, bad_accounts, loans.register)
        .select("customer_id", "as_of_date")
        .distinct()
    )


def bad_debt_examples(
    customers: DataFrame,
    loans: Books,
    closing_dates: Sequence[date],
    thresholds: Thresholds,
) -> DataFrame:
    """Build examples for performing borrowers on each date, labelled by whether a loan turns bad within the horizon."""
    borrowers = customers.join(
        loans.register.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    bad_periods = bad_debt_periods(
        loans, closing_dates, thresholds.bad_debt_group
    ).withColumn("bad", lit(True))
    history = customer_features(
        borrowers, loans, closing_dates, thresholds, BORROWER_FEATURES
    )
    history = history.join(bad_periods, ["customer_id", "as_of_date"], "left")

    lookback_window = customer_date_window().rowsBetween(Window.unboundedPreceding, 0)
    worst_debt_group = col("worst_debt_group")
    had_bad_debt = col("bad").isNotNull()
    balance_col, quarter_col, year_col = BALANCE_COLUMNS_BY_BOOK[LOAN]
    is_watchlisted = worst_debt_group >= thresholds.bad_debt_group - 1
    features = {
        "score": coalesce("risk_score", lit(thresholds.lowest_safe_score)),
        "unscored": col("risk_score").isNull(),
        "watched": is_watchlisted,
        "ever_watched": F.max(is_watchlisted).over(lookback_window),
        "ever_bad": F.max(had_bad_debt).over(lookback_window),
        "loans": signed_log("num_loan_accounts"),
        "debt": signed_log(balance_col),
        "secured": col("has_collateral_loan"),
        "against_quarter": _clipped_ratio(balance_col, quarter_col),
        "against_year": _clipped_ratio(quarter_col, year_col),
    }
    is_performing = (col("num_loan_accounts") > 0) & (
        worst_debt_group < thresholds.bad_debt_group
    )
    has_future_bad_debt = F.max(had_bad_debt).over(
        customer_date_window().rowsBetween(1, HORIZON)
    )
    return _build_examples(history, is_performing, has_future_bad_debt, features)


def attrition_examples(
    customers: DataFrame,
    book: Books,
    closing_dates: Sequence[date],
    thresholds: Thresholds,
) -> DataFrame:
    """Build examples for depositors on each date, labelled by whether less than half the balance remains at the horizon."""
    balance_col, quarter_col, year_col = BALANCE_COLUMNS_BY_BOOK[DEPOSIT]
    deposits = col(balance_col)
    ratio_features = {
        "against_quarter": _clipped_ratio(balance_col, quarter_col),
        "against_year": _clipped_ratio(quarter_col, year_col),
        "against_last_month": _clipped_ratio(
            balance_col, lag(deposits).over(customer_date_window())
        ),
    }
    size_features = {
        "size": signed_log(balance_col),
        "accounts": signed_log("num_deposit_accounts"),
    }
    is_attrition = lead(deposits, HORIZON).over(customer_date_window()) * 2 < deposits
    history = customer_features(
        customers, book, closing_dates, thresholds, DEPOSITOR_FEATURES
    )
    examples = _build_examples(
        history, deposits > 0, is_attrition, size_features | ratio_features
    )
    for name in ratio_features:
        examples = examples.withColumns(
            linear_spline_basis(name, col(name), RATIO_KNOTS)
        ).drop(name)
    return examples


def _clipped_ratio(amount: str, baseline: Column | str) -> Column:
    """Return `amount / baseline` clipped to the knot range, or 1 if the ratio is undefined."""
    raw_ratio = coalesce(ratio(amount, baseline), lit(1.0))
    return least(greatest(raw_ratio, lit(RATIO_KNOTS[0])), lit(RATIO_KNOTS[-1]))


def _build_examples(
    history: DataFrame, eligible: Column, outcome: Column, features: dict[str, Column]
) -> DataFrame:
    """Compute the outcome and features before dropping ineligible rows, since the window functions need every date."""
    columns = {"eligible": eligible, "outcome": outcome, **features}
    examples = history.select(
        "customer_id",
        "as_of_date",
        *(column.alias(name) for name, column in columns.items())
    )
    return examples.filter("eligible").drop("eligible")
