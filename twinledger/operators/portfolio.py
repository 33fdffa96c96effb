"""Totals, distributions and trends across all customers for the portfolio page."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    last,
    lit,
    max_by,
    when,
)

from twinledger.functions.dates import date_literal, explode_periods
from twinledger.functions.money import ratio, total
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    PRIORITY_COLUMN,
    TOTAL_VALUE_COLUMN,
    is_at_risk,
    normalized_status,
)
from twinledger.operators.joins import lookup_join
from twinledger.operators.summaries import customer_mix
from twinledger.sources.schemas import ACCOUNT_KEY, DEPOSIT, LOAN

# The grouping column for each customer breakdown panel.
PANELS = {
    "segment": LABEL_COLUMN,
    "product": "product_segment",
    "activity": "life_cycle_segment",
}
CUBE_FILTERS = ("branch_id", "manager_id", "tier_code", PRIORITY_COLUMN)


def balance_aggregates() -> list[Column]:
    """Return aggregate expressions for customer `deposits` and `loans`. A joint account counts for each holder."""
    return [
        total(DEPOSIT_BALANCE_COLUMN).alias("deposits"),
        total(LOAN_BALANCE_COLUMN).alias("loans"),
    ]


def kpis(base: DataFrame, as_of: date | None) -> DataFrame:
    """Return one row of totals over all customers, including those without accounts."""
    return base.agg(
        date_literal(as_of).alias("as_of_date"),
        expr("count(*) AS customers"),
        *balance_aggregates()
    ).selectExpr(
        "*", "deposits + loans AS total_value", "deposits - loans AS net_position"
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer count, share and total value of each non-empty final segment."""
    return customer_mix(
        segments,
        [PRIORITY_COLUMN, LABEL_COLUMN],
        total(TOTAL_VALUE_COLUMN).alias("total_value"),
    )


def activity_mix(customers: DataFrame) -> DataFrame:
    """Break down customers by computed `life_cycle_segment` and, separately, by recorded status."""
    labels = customers.select(
        col("life_cycle_segment").alias("life_cycle"),
        normalized_status().alias("status"),
    )
    return customer_mix(
        labels.unpivot([], labels.columns, "basis", "label"),
        ["basis", "label"],
        within=["basis"],
    )


def loan_deposit_trend(ledger: DataFrame) -> DataFrame:
    """Return each book's total balance on its own latest snapshot in every month and quarter.

    `crossover` flags periods where the deposit-loan gap has the opposite sign to the last non-zero gap.
    """
    daily_totals = ledger.groupBy("book", "snapshot_date").agg(
        total("balance").alias("balance")
    )

    def get_closing_balance(book: str) -> Column:
        return max_by("balance", when(col("book") == book, col("snapshot_date")))

    gap_sign = expr("nullif(sign(gap), 0)")
    preceding_window = (
        Window.partitionBy("grain")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_totals.select("*", explode_periods("snapshot_date"))
        .groupBy("grain", "period")
        .agg(
            get_closing_balance(DEPOSIT).alias("deposits"),
            get_closing_balance(LOAN).alias("loans"),
        )
        .withColumn("gap", expr("deposits - loans"))
        .withColumn(
            "crossover",
            coalesce(
                gap_sign != last(gap_sign, ignorenulls=True).over(preceding_window),
                lit(False),
            ),
        )
    )


def branch_product_balances(
    register: DataFrame,
    balances: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """Aggregate one snapshot's balances, accounts and known customers by home branch, book and product group."""
    return (
        lookup_join(register, balances, ACCOUNT_KEY)
        .join(products, "product_code", "left")
        .join(customers, "customer_id")
        .groupBy("branch_id", "book", "product_group")
        .agg(
            total("balance").alias("balance"),
            count_distinct("account_no").alias("accounts"),
            count_distinct("customer_id").alias("customers"),
        )
        .join(branches, "branch_id", "left")
        .select(
            "branch_id",
            "book",
            "product_group",
            "branch_name",
            "balance",
            "accounts",
            "customers",
        )
    )


def segment_cube(segments: DataFrame) -> DataFrame:
    """Compute totals for every subset of the report's filters; `rolled_up` is a bitmask of the omitted ones.

    Rows are pre-aggregated to the finest grain, so the cube's 16x expansion applies to aggregates, not customer rows.
    """
    pre_aggregated = segments.groupBy(*CUBE_FILTERS).agg(
        expr("count(*) AS customers"),
        count_if(is_at_risk()).alias("at_risk_customers"),
        *balance_aggregates()
    )
    measures = pre_aggregated.columns[len(CUBE_FILTERS) :]
    return (
        pre_aggregated.cube(*CUBE_FILTERS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures)
        )
        .select("rolled_up", *pre_aggregated.columns)
    )


def page_panels(segments: DataFrame, ledger: DataFrame) -> dict[str, DataFrame]:
    """Return the page's panels by name, each with `label`, `customers`, `share`, `deposits` and `loans`."""
    customer_count = count("*")
    overall = segments.agg(
        lit("all").alias("label"),
        customer_count.alias("customers"),
        ratio(customer_count, customer_count).alias("share"),
        *balance_aggregates()
    )
    breakdowns = {
        name: customer_mix(segments, [column], *balance_aggregates()).withColumnRenamed(
            column, "label"
        )
        for name, column in PANELS.items()
    }
    monthly = loan_deposit_trend(ledger).filter("grain = 'month'")
    trend = monthly.selectExpr(
        "date_format(period, 'yyyy-MM') AS label",
        "CAST(NULL AS BIGINT) AS customers",
        "CAST(NULL AS DOUBLE) AS share",
        "deposits",
        "loans",
    )
    return {"total": overall, **breakdowns, "trend": trend}
