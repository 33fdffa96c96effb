"""Expansion, retention and activation queries for relationship managers."""

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.features import BALANCE_COLUMNS
from twinledger.functions.rules import PRIORITY_COLUMN
from twinledger.operators import campaigns, care
from twinledger.operators.baskets import (
    basket_counts,
    find_frequent_bundles,
    customer_baskets,
    product_overlaps,
    white_space_offers,
    densify_overlap_matrix,
)
from twinledger.operators.joins import lookup_join
from twinledger.plans.run import Run
from twinledger.session import run_concurrently
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.published import publish_datasets
from twinledger.sources.schemas import ACCOUNT_KEY
from twinledger.sources.scratch import Scratch, resolve_output_folder, stage_dataframe


def care_worklist(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each customer needing care, with their manager and one action: retention, expansion or activation."""
    worklist = care.build_worklist(
        Run(spark, location, settings).segments(), settings.care
    )
    return worklist.select("customer_id", "manager_id", "action", PRIORITY_COLUMN)


def care_kpis(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the customer count and relationship value for each care action."""
    return care.kpis(
        care.build_worklist(Run(spark, location, settings).segments(), settings.care)
    )


def manager_portfolio(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each relationship manager's customers, value, risk cases and pending calls for workload balancing."""
    run = Run(spark, location, settings)
    return care.manager_portfolios(run.segments(), run.bank["managers"], settings.care)


def cross_sell_matrix(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the co-occurrence matrix of held products: for each pair, how many customers hold both."""
    baskets = customer_baskets(Run(spark, location, settings).reported())
    return densify_overlap_matrix(
        stage_dataframe(product_overlaps(basket_counts(baskets)))
    )


def cross_sell_white_space(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend products each account holder does not have yet, ranked by affinity with their current products."""
    baskets = stage_dataframe(
        customer_baskets(Run(spark, location, settings).reported())
    )
    return white_space_offers(
        baskets,
        product_overlaps(basket_counts(baskets)),
        settings.care.offers_per_customer,
    )


def cross_sell_campaign(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """List each target customer's best offer with its product name, excluding loans for potentially risky customers.

    Overwrites the `campaign` and `cross_sell_matrix` datasets in `output`, both with product names.
    """
    run = Run(spark, location, settings)
    products, loan_accounts = run.bank.tables("products", "loan_accounts")
    with Scratch(spark) as scratch:
        baskets = scratch.stage(customer_baskets(run.reported()))
        to_stage = [
            campaigns.campaign_targets(run.segments(), baskets, settings.care),
            product_overlaps(basket_counts(baskets)),
        ]
        targets, overlaps = run_concurrently(spark, scratch.stage, to_stage)
        datasets = {
            "campaign": campaigns.campaign_offers(
                targets, overlaps, products, loan_accounts
            ),
            "cross_sell_matrix": campaigns.with_product_names(
                densify_overlap_matrix(overlaps), products, "row", "col"
            ),
        }
        return publish_datasets(
            spark, resolve_output_folder(spark, output, "campaign"), datasets
        )["campaign"]


def product_bundles(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find frequent itemsets of any size in customers' product holdings."""
    baskets = stage_dataframe(
        customer_baskets(Run(spark, location, settings).reported()).select("basket")
    )
    return find_frequent_bundles(
        baskets, settings.care.bundle_min_holders, settings.care.bundle_min_support
    )


def balance_decline_rank(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customers in each book whose quarterly average balance is furthest below their yearly average."""
    return care.steepest_declines(
        Run(spark, location, settings).base(BALANCE_COLUMNS),
        settings.care.decliners_per_book,
    )


def maturity_tracker(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the count and total balance of accounts maturing in each month of the horizon."""
    run = Run(spark, location, settings)
    return care.maturity_tracker(
        lookup_join(_maturing_accounts(run), run.balances(), ACCOUNT_KEY, "left")
    )


def maturity_call_list(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the maturity tracker's accounts with holder, manager, product and balance, for outreach before maturity."""
    run = Run(spark, location, settings)
    master_tables = run.bank.tables("products", "managers")
    return care.maturity_calls(
        _maturing_accounts(run),
        run.balances(),
        run.segments(),
        *master_tables,
        run.as_of,
        settings.thresholds
    )


def retention_watchlist(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List high-value customers with declining deposit balances and a deposit nearing maturity."""
    run = Run(spark, location, settings)
    return care.retention_watchlist(
        run.valued(), _maturing_accounts(run), settings.thresholds
    )


def activation_score(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score passive and dormant customers from 0 to 100 based on open accounts, tenure and risk."""
    return _activation_backlog(Run(spark, location, settings)).select(
        "customer_id", "activation_score"
    )


def activation_score_box(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact box plot statistics of activation scores per department."""
    run = Run(spark, location, settings)
    return care.activation_box_plots(_activation_backlog(run), run.bank["managers"])


def activation_workload(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the customers and accounts in the activation backlog by department."""
    run = Run(spark, location, settings)
    return care.activation_workload(_activation_backlog(run), run.bank["managers"])


def activation_allocation(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Distribute the activation backlog evenly across managers with minimal reassignment, and order the calls."""
    run = Run(spark, location, settings)
    return campaigns.allocate_backlog(_activation_backlog(run), run.bank["managers"])


def care_report(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the care dashboard from a single segmentation run and return the managers' call list.

    Overwrites `call_list`, `care_kpis` and the datasets for the dashboard's three tabs in `output`.
    """
    run = Run(spark, location, settings)
    with Scratch(spark) as scratch:
        datasets = build_care_page(run, run.segments("num_active_accounts"), scratch)
        return publish_datasets(
            spark, resolve_output_folder(spark, output, "care"), datasets
        )["call_list"]


def build_care_page(
    run: Run, segments: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the care dashboard's datasets, keyed by name. Holdings and maturities share one register-to-snapshot join."""
    policy = run.settings.care
    managers = run.bank["managers"]
    accounts = lookup_join(
        run.bank.register(),
        run.balances().select(*ACCOUNT_KEY, "balance"),
        ACCOUNT_KEY,
        "left",
    )
    segments, accounts = run_concurrently(
        run.spark, scratch.stage, [segments.select(*care.PAGE_INPUTS), accounts]
    )
    baskets = customer_baskets(accounts.filter("balance IS NOT NULL"))
    overlaps = scratch.stage(product_overlaps(basket_counts(baskets)))
    maturing = care.filter_maturing_accounts(
        accounts, run.as_of, policy.maturity_horizon_days
    )
    worklist = care.build_worklist(segments, policy)
    backlog = care.activation_backlog(segments, policy)
    watchlist = care.retention_watchlist(segments, maturing, run.settings.thresholds)
    return {
        "call_list": care.call_list(
            worklist,
            managers,
            white_space_offers(baskets, overlaps, offers=1),
            watchlist,
            backlog,
        ),
        "care_kpis": care.kpis(worklist),
        "cross_sell_matrix": densify_overlap_matrix(overlaps),
        "balance_decline_rank": care.steepest_declines(
            segments, policy.decliners_per_book
        ),
        "maturity_tracker": care.maturity_tracker(maturing),
        "activation_score_box": care.activation_box_plots(backlog, managers),
        "activation_workload": care.activation_workload(backlog, managers),
    }


def _activation_backlog(run: Run) -> DataFrame:
    return care.activation_backlog(
        run.segments("num_active_accounts"), run.settings.care
    )


def _maturing_accounts(run: Run) -> DataFrame:
    return care.filter_maturing_accounts(
        run.bank.register(), run.as_of, run.settings.care.maturity_horizon_days
    )
