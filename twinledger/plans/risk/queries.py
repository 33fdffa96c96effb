"""Credit risk: cases, debt groups, provisions and concentration."""

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LOAN_BALANCE_COLUMN,
    is_at_risk,
)
from twinledger.operators import risk
from twinledger.operators.books import account_balances
from twinledger.operators.linked import linked_groups
from twinledger.operators.movements import account_transitions, roll_rates
from twinledger.plans.run import Run
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.published import publish_datasets
from twinledger.sources.schemas import LOAN
from twinledger.sources.scratch import Scratch, resolve_output_folder


def at_risk_kpis(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize at-risk customers and their loans: total, requiring provision, and collateralized."""
    return risk.at_risk_kpis(Run(spark, location, settings).segments())


def at_risk_mix(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of at-risk customers across the five risk segments."""
    return risk.at_risk_mix(Run(spark, location, settings).segments())


def risk_blind_spots(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find borrowers who are flagged high risk or have no score but are not captured by the risk segments."""
    return risk.find_unflagged_borrowers(Run(spark, location, settings).segments())


def debt_group_trend(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate borrower counts and exposure by worst debt group for each snapshot date."""
    return _debt_group_trend(Run(spark, location, settings))


def risk_score_box(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact box plot statistics of risk scores per customer tier."""
    return risk.score_box_plots(Run(spark, location, settings).bank["customers"])


def report_risk_scoring(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's risk page fields: score, position within their tier, debt group and risk classes.

    The score comes from the customer master. Use `risk_score_model` to estimate missing scores.
    """
    run = Run(spark, location, settings)
    return risk.risk_scoring(run.segments(), run.bank["customers"])


def npl_provision(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute loan ledger exposure and provisions by debt group on the as-of date."""
    return _npl_provision(Run(spark, location, settings))


def debt_group_roll_rates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute loan roll rates between debt groups across consecutive month ends."""
    run = Run(spark, location, settings)
    return roll_rates(
        account_transitions(run.bank.ledger([LOAN]), run.month_ends(LOAN))
    )


def npl_provision_forecast(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Forecast monthly exposure, bad debt and provisions, assuming historical roll rates hold."""
    run = Run(spark, location, settings)
    transitions = account_transitions(
        run.bank.ledger([LOAN]),
        [day for day in run.month_ends(LOAN) if day <= run.as_of],
    )
    as_of_snapshot = run.snapshot([LOAN])
    return risk.provision_forecast(
        as_of_snapshot,
        transitions,
        months,
        settings.thresholds.bad_debt_group,
        settings.provision_rates,
    )


def loan_vintage_npl(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the non-performing share of each quarterly loan vintage at each month end."""
    run = Run(spark, location, settings)
    balances = account_balances(run.bank.ledger([LOAN]), run.month_ends(LOAN))
    return risk.vintage_npl(
        run.bank.register([LOAN]), balances, settings.thresholds.bad_debt_group
    )


def exposure_concentration(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all depositors and all borrowers by balance to measure concentration in each book."""
    return risk.balance_concentration(
        Run(spark, location, settings).base(
            [DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN]
        )
    )


def linked_customer_groups(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's connected component over joint accounts, with its loan exposure and worst debt group."""
    run = Run(spark, location, settings)
    return linked_groups(
        run.bank["customers"], run.bank.register(), run.balances([LOAN])
    )


def risk_report(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the risk page from a single segmentation run and return the at-risk cases.

    Overwrites `cases` and the page's five summary datasets in `output`.
    """
    run = Run(spark, location, settings)
    with Scratch(spark) as scratch:
        at_risk = scratch.stage(run.segments().filter(is_at_risk()))
        return publish_datasets(
            spark,
            resolve_output_folder(spark, output, "risk"),
            build_risk_page(run, at_risk),
        )["cases"]


def build_risk_page(run: Run, segments: DataFrame) -> dict[str, DataFrame]:
    """Build the risk page's datasets from materialized segments, keyed by name."""
    at_risk = segments.filter(is_at_risk())
    box_plot_stats = risk.score_box_plots(run.bank["customers"])
    first_bad_debt_dates = risk.first_bad_dates(
        run.bank.register([LOAN]),
        run.bank.ledger([LOAN]),
        run.as_of,
        run.settings.thresholds.bad_debt_group,
    )
    return {
        "cases": risk.build_case_list(
            at_risk, box_plot_stats, first_bad_debt_dates, run.settings.provision_rates
        ),
        "at_risk_kpis": risk.at_risk_kpis(at_risk),
        "at_risk_mix": risk.at_risk_mix(at_risk),
        "debt_group_trend": _debt_group_trend(run),
        "risk_score_box": box_plot_stats,
        "npl_provision": _npl_provision(run),
    }


def _debt_group_trend(run: Run) -> DataFrame:
    return risk.debt_group_trend(
        run.bank.register([LOAN]), account_balances(run.bank.ledger([LOAN]))
    )


def _npl_provision(run: Run) -> DataFrame:
    settings = run.settings
    return risk.npl_provision(
        run.snapshot([LOAN]),
        settings.thresholds.bad_debt_group,
        settings.provision_rates,
    )
