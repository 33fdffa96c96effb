"""Datasets for the customer care page: which customers to call and the reason for each call."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    least,
    lit,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from twinledger.functions.dates import date_literal, is_active
from twinledger.functions.features import BALANCE_COLUMNS
from twinledger.functions.labels import Risk
from twinledger.functions.money import relative_change, total
from twinledger.functions.rules import (
    LABEL_COLUMN,
    PRIORITY_COLUMN,
    TOTAL_VALUE_COLUMN,
    averages,
    first_match,
    is_at_risk,
    is_high_value,
)
from twinledger.operators.joins import lookup_join
from twinledger.operators.summaries import box_plot, customer_mix
from twinledger.settings import CarePolicy, Thresholds
from twinledger.sources.schemas import ACCOUNT_KEY, BOOKS, DEPOSIT

RETENTION = "retention"
EXPANSION = "expansion"
ACTIVATION = "activation"
# Segment columns required by the care page.
PAGE_INPUTS = (
    "customer_id",
    "manager_id",
    PRIORITY_COLUMN,
    TOTAL_VALUE_COLUMN,
    *BALANCE_COLUMNS,
    "num_active_accounts",
    "relationship_tenure_days",
    "risk_flag",
)


def action(policy: CarePolicy) -> Column:
    """Map a customer's segment to a care action, or null if none applies."""
    priorities_by_action = {
        RETENTION: policy.retention,
        EXPANSION: policy.expansion,
        ACTIVATION: policy.activation,
    }
    return first_match(
        {
            name: col(PRIORITY_COLUMN).isin(*priorities)
            for name, priorities in priorities_by_action.items()
        },
        None,
    )


def build_worklist(segments: DataFrame, policy: CarePolicy) -> DataFrame:
    """Return the customers who need an `action`."""
    return segments.withColumn("action", action(policy)).filter("action IS NOT NULL")


def manager_portfolios(
    segments: DataFrame, managers: DataFrame, policy: CarePolicy
) -> DataFrame:
    """Aggregate each manager's customer count, total value, at-risk count and calls per action."""
    call_counts = (
        count_if(action(policy) == name).alias(f"{name}_calls")
        for name in (RETENTION, EXPANSION, ACTIVATION)
    )
    portfolios = segments.groupBy("manager_id").agg(
        expr("count(*) AS customers"),
        total(TOTAL_VALUE_COLUMN).alias("total_value"),
        count_if(is_at_risk()).alias("at_risk_customers"),
        *call_counts,
    )
    return managers.join(portfolios, "manager_id", "right")


def kpis(worklist: DataFrame) -> DataFrame:
    """Return the worklist's customer count and total value per action."""
    return worklist.groupBy("action").agg(
        expr("count(*) AS customers"), total(TOTAL_VALUE_COLUMN).alias("total_value")
    )


def average_balance_change(book: str) -> Column:
    """Return the change of a book's quarterly average relative to its yearly average, or null without the latter."""
    return relative_change(*averages(book))


def steepest_declines(customers: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` customers with the largest relative balance decline in each book.

    Spark applies the rank limit before the shuffle, so each task emits only its local top N.
    """
    changes = customers.select(
        "customer_id", *(average_balance_change(book).alias(book) for book in BOOKS)
    )
    rank = row_number().over(
        Window.partitionBy("book").orderBy("balance_change", "customer_id")
    )
    return (
        changes.unpivot("customer_id", BOOKS, "book", "balance_change")
        .filter("balance_change < 0")
        .select("book", rank.alias("decline_rank"), "customer_id", "balance_change")
        .filter(col("decline_rank") <= top_n)
    )


def filter_maturing_accounts(
    register: DataFrame, as_of: date | None, horizon_days: int
) -> DataFrame:
    """Keep the active account rows that mature 1 to `horizon_days` days after `as_of`."""
    return register.filter(
        is_active(as_of)
        & datediff("maturity_date", date_literal(as_of)).between(1, horizon_days)
    )


def maturity_tracker(maturing_accounts: DataFrame) -> DataFrame:
    """Count accounts and sum their account-level `balance` by book and month, using each one's earliest maturity."""
    return (
        maturing_accounts.groupBy(*ACCOUNT_KEY)
        .agg(
            trunc(F.min("maturity_date"), "month").alias("maturity_month"),
            F.max("balance").alias("balance"),
        )
        .groupBy("book", "maturity_month")
        .agg(expr("count(*) AS accounts"), total("balance").alias("balance"))
    )


def retention_watchlist(
    customers: DataFrame, maturing_accounts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return high-value customers with a declining deposit balance and a deposit about to mature."""
    maturing_deposits = (
        maturing_accounts.filter(col("book") == DEPOSIT)
        .groupBy("customer_id")
        .agg(
            expr("min(maturity_date) AS next_maturity"),
            expr("count(DISTINCT account_no) AS maturing_accounts"),
        )
    )
    changes = customers.filter(is_high_value(thresholds)).select(
        "customer_id", average_balance_change(DEPOSIT).alias("deposit_change")
    )
    return changes.filter("deposit_change < 0").join(maturing_deposits, "customer_id")


def activation_backlog(segments: DataFrame, policy: CarePolicy) -> DataFrame:
    """Return the customers to activate, with an `activation_score` for prioritising calls."""
    account_points = col("num_active_accounts") * policy.points_per_account
    tenure_points = (
        expr("greatest(relationship_tenure_days, 0) DIV 365") * policy.points_per_year
    )
    score = (
        least(account_points, lit(policy.max_account_points))
        + least(tenure_points, lit(policy.max_tenure_points))
        + when(col("risk_flag") == Risk.LOW, policy.low_risk_points).otherwise(0)
    )
    return segments.filter(col(PRIORITY_COLUMN).isin(*policy.activation)).withColumn(
        "activation_score", score.cast("int")
    )


def with_departments(customers: DataFrame, managers: DataFrame) -> DataFrame:
    """Add the manager's `department`, null for a missing or unknown manager."""
    return customers.join(
        managers.select("manager_id", "department"), "manager_id", "left"
    )


def activation_box_plots(backlog: DataFrame, managers: DataFrame) -> DataFrame:
    """Compute box plot statistics of activation scores per department."""
    return box_plot(
        with_departments(backlog, managers), "department", "activation_score"
    )


def activation_workload(backlog: DataFrame, managers: DataFrame) -> DataFrame:
    """Return each department's customer count, active account count and share of the backlog."""
    active_accounts = expr("sum(num_active_accounts) AS active_accounts")
    workload = customer_mix(
        with_departments(backlog, managers), ["department"], active_accounts
    )
    return workload.select("department", "customers", "active_accounts", "share")


def call_list(
    worklist: DataFrame,
    managers: DataFrame,
    offers: DataFrame,
    watchlist: DataFrame,
    backlog: DataFrame,
) -> DataFrame:
    """Enrich the worklist with the detail column relevant to each action."""
    details_by_action = {
        EXPANSION: offers.filter("offer_rank = 1").selectExpr(
            "customer_id", "product_code AS offer_product"
        ),
        RETENTION: watchlist.select("customer_id", "next_maturity"),
        ACTIVATION: backlog.select("customer_id", "activation_score"),
    }
    calls = with_departments(worklist, managers).select(
        "customer_id", "manager_id", "department", "action", TOTAL_VALUE_COLUMN
    )
    for action_name, details in details_by_action.items():
        column = details.columns[-1]
        calls = calls.join(details, "customer_id", "left")
        calls = calls.withColumn(
            column, when(col("action") == action_name, col(column))
        )
    return calls


def maturity_calls(
    maturing_accounts: DataFrame,
    balances: DataFrame,
    segments: DataFrame,
    products: DataFrame,
    managers: DataFrame,
    as_of: date | None,
    thresholds: Thresholds,
) -> DataFrame:
    """Return one row per maturing account and holder (known or not), with its earliest maturity and full balance."""
    earliest_maturity = expr(
        "min(struct(maturity_date, product_code IS NULL, product_code)) AS first"
    )
    payout_flags = (
        maturing_accounts.filter(col("book") == DEPOSIT)
        .selectExpr("customer_id", "true AS has_payout")
        .distinct()
    )
    is_high_value_declining = is_high_value(thresholds) & (
        average_balance_change(DEPOSIT) < 0
    )
    holders = segments.join(payout_flags, "customer_id", "left").withColumn(
        "is_watched", is_high_value_declining & col("has_payout")
    )
    accounts = maturing_accounts.groupBy(*ACCOUNT_KEY, "customer_id").agg(
        earliest_maturity
    )
    accounts = accounts.select(
        *ACCOUNT_KEY, "customer_id", "first.maturity_date", "first.product_code"
    )
    return (
        lookup_join(
            lookup_join(accounts, balances, ACCOUNT_KEY, "left"),
            holders,
            ["customer_id"],
            "left",
        )
        .join(products, "product_code", "left")
        .join(managers, "manager_id", "left")
        .select(
            *ACCOUNT_KEY,
            "customer_id",
            "manager_id",
            "manager_name",
            "product_code",
            "product_name",
            "maturity_date",
            datediff("maturity_date", date_literal(as_of)).alias("days_left"),
            zeroifnull("balance").alias("balance"),
            LABEL_COLUMN,
            expr("coalesce(is_watched, false) AS on_watchlist"),
        )
    )
