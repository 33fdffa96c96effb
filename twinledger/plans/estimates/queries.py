"""Approximate distributions and distinct counts for every date in the balance history."""

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators import estimates
from twinledger.plans.run import Run
from twinledger.settings import DEFAULT_SETTINGS, Settings


def approx_balance_quantiles(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate balance quantiles per book and snapshot date, with a rank error of at most 0.1%."""
    return estimates.balance_quantiles(Run(spark, location, settings).bank.ledger())


def approx_funded_customers(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct customers with a deposit or loan balance, per branch and bank-wide, by month and quarter."""
    bank = Run(spark, location, settings).bank
    return estimates.funded_customers(bank.ledger(), bank.register(), bank["customers"])


def approx_cross_sell_overlap(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the customer overlap of every product pair at each month-end close, to track cross-selling over time."""
    run = Run(spark, location, settings)
    return estimates.overlap_history(
        run.bank.ledger(), run.bank.register(), run.closing_dates
    )
