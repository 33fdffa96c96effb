"""Portfolio totals, distributions and trends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinledger.functions import rules
from twinledger.functions.features import PRODUCT_COUNT_COLUMNS
from twinledger.functions.rules import DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN
from twinledger.operators import portfolio
from twinledger.operators.movements import account_transitions, flow_bridge
from twinledger.operators.summaries import customer_mix
from twinledger.plans.run import Run
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.published import publish_datasets
from twinledger.sources.schemas import DEPOSIT
from twinledger.sources.scratch import Scratch, resolve_output_folder


def portfolio_kpis(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the customer count and total deposits, loans, relationship value and net position."""
    run = Run(spark, location, settings)
    return portfolio.kpis(
        run.base([DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN]), run.as_of
    )


def segment_distribution(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of customers and their value by final segment."""
    return portfolio.segment_distribution(Run(spark, location, settings).segments())


def product_mix(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of customers by product depth segment."""
    base = Run(spark, location, settings).base(PRODUCT_COUNT_COLUMNS)
    product_segments = base.withColumn(
        "product_segment", rules.product_segment(settings.thresholds)
    )
    return customer_mix(product_segments, ["product_segment"])


def activity_mix(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of customers by life-cycle stage and by recorded status."""
    base = Run(spark, location, settings).valued(
        "has_active_account", "relationship_tenure_days"
    )
    return portfolio.activity_mix(
        base.withColumn(
            "life_cycle_segment", rules.life_cycle_segment(settings.thresholds)
        )
    )


def loan_deposit_trend(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare ledger deposit and loan balances by month and quarter, flagging crossovers."""
    return portfolio.loan_deposit_trend(Run(spark, location, settings).bank.ledger())


def deposit_flow_bridge(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the monthly change in deposits by new, growing, shrinking and lost accounts."""
    run = Run(spark, location, settings)
    return flow_bridge(
        account_transitions(run.bank.ledger([DEPOSIT]), run.month_ends(DEPOSIT))
    )


def branch_product_balances(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate as-of balances, account counts and customer counts by branch, book and product group."""
    run = Run(spark, location, settings)
    masters = run.bank.tables("customers", "products", "branches")
    return portfolio.branch_product_balances(
        run.bank.register(), run.balances(), *masters
    )


def segment_cube(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute portfolio totals for every combination of branch, manager, tier and final segment."""
    return portfolio.segment_cube(Run(spark, location, settings).segments())


def portfolio_report(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the portfolio page from a single segmentation run and return the union of its five panels.

    Each panel overwrites its own dataset in `output`: total, segment, product, activity and trend.
    """
    run = Run(spark, location, settings)
    with Scratch(spark) as scratch:
        segments = scratch.stage(
            run.segments().select(
                *portfolio.PANELS.values(), DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN
            )
        )
        published_datasets = publish_datasets(
            spark,
            resolve_output_folder(spark, output, "portfolio"),
            build_portfolio_page(run, segments),
        )
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("panel"), "*")
            for name, df in published_datasets.items()
        ),
    )


def build_portfolio_page(run: Run, segments: DataFrame) -> dict[str, DataFrame]:
    """Build the portfolio page's datasets from materialized segments, keyed by name."""
    return portfolio.page_panels(segments, run.bank.ledger())
