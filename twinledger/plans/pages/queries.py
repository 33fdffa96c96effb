"""Build the full report from the published segments: four main pages, plus one per branch, manager and tier."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twinledger.functions.dates import date_literal
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LOAN_BALANCE_COLUMN,
    TOTAL_VALUE_COLUMN,
)
from twinledger.operators import profile
from twinledger.operators.filters import filtered_panels
from twinledger.plans.care.queries import build_care_page
from twinledger.plans.portfolio.queries import build_portfolio_page
from twinledger.plans.profile.queries import build_profile_page
from twinledger.plans.risk.queries import build_risk_page
from twinledger.plans.run import Run
from twinledger.plans.segments.publishing import load_published_segments
from twinledger.session import run_concurrently
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.editions import VersionStore
from twinledger.sources.files import StoragePath
from twinledger.sources.published import publish_dataset, publish_datasets
from twinledger.sources.scratch import Scratch, resolve_output_folder

# Aggregates used to reconcile each stored page with the other pages and with the ledger.
CONTROL_TOTALS = {
    "portfolio": {
        "customers": "sum(customers)",
        "deposits": "sum(deposits)",
        "loans": "sum(loans)",
    },
    "profile": {
        "customers": "count(*)",
        "account_rows": "sum(account_rows)",
        "account_balance": "sum(account_balance)",
    },
    "risk": {
        "customers": "count(*)",
        "exposure": "sum(exposure)",
        "provision": "sum(provision)",
        "score_outlier": "count_if(score_outlier)",
    },
    "care": {
        "customers": "count(*)",
        TOTAL_VALUE_COLUMN: f"sum({TOTAL_VALUE_COLUMN})",
        "activation_score": "sum(activation_score)",
        "offer_product": "count(offer_product)",
        "next_maturity": "count(next_maturity)",
    },
}


def published_report_refresh(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Refresh all four pages from the published segments and return control totals for the written data.

    `published` is the output folder of `publish_segments` and defaults to `output`; a missing date is published
    first. Pages are written to a new version under `output/report`, which `current_report_path` resolves to only
    after all writes complete, so readers never see pages from different dates.
    """
    run = Run(spark, location, settings)
    folder = resolve_output_folder(spark, output, "report")
    segments = load_published_segments(run, published or folder)
    with _report_editions(spark, folder).publishing(
        as_of=str(run.as_of)
    ) as version_path, Scratch(spark) as scratch:
        builders = {
            "portfolio": lambda: build_portfolio_page(run, segments),
            "profile": lambda: build_profile_page(run, segments, scratch),
            "risk": lambda: build_risk_page(run, segments),
            "care": lambda: build_care_page(run, segments, scratch),
        }

        def publish_page(page: str) -> dict[str, DataFrame]:
            return publish_datasets(
                spark, (version_path / page).location, builders[page]()
            )

        published_pages = run_concurrently(spark, publish_page, builders)
    return _control_totals(dict(zip(builders, published_pages, strict=True)), run.as_of)


def current_report_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest complete report version, which contains `<page>/<dataset>` folders."""
    return _report_editions(spark, output).require_current().folder.location


def filtered_pages(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Write the portfolio, risk and care panels and the trends for each branch, manager and tier.

    The as-of panels are built from the segments in `published`, as in `published_report_refresh`. The result
    overwrites `output/filtered_pages`; use `read_filtered_page` to read a single page.
    """
    run = Run(spark, location, settings)
    folder = resolve_output_folder(spark, output, "filtered-pages")
    history = run.base(
        [
            DEPOSIT_BALANCE_COLUMN,
            LOAN_BALANCE_COLUMN,
            "have_borrowed",
            "worst_reported_group",
        ],
        dates=run.closing_dates,
    )
    panels = filtered_panels(
        load_published_segments(run, published or folder), history, settings.care
    )
    return publish_dataset(
        panels.sortWithinPartitions("filter_name", "filter_value"),
        folder,
        "filtered_pages",
    )


def read_filtered_page(
    spark: SparkSession, output: str, filter_name: str, value: int | str | None
) -> DataFrame:
    """Read the stored panels for one "branch", "manager" or "tier". Pass None for customers with none assigned."""
    matches_filter = (col("filter_name") == filter_name) & col(
        "filter_value"
    ).eqNullSafe(lit(value).cast("string"))
    return spark.read.parquet(f"{output}/filtered_pages").filter(matches_filter)


def _report_editions(spark: SparkSession, output: str) -> VersionStore:
    return VersionStore(StoragePath(spark, output) / "report")


def _control_totals(
    pages: Mapping[str, Mapping[str, DataFrame]], as_of: date | None
) -> DataFrame:
    source_by_page = {
        "portfolio": pages["portfolio"]["total"],
        "profile": profile.page_summary(*pages["profile"].values()),
        "risk": pages["risk"]["cases"],
        "care": pages["care"]["call_list"],
    }

    def compute_page_totals(page: str) -> DataFrame:
        measures = CONTROL_TOTALS[page]
        agg_exprs = (
            f"CAST(coalesce({sql}, 0) AS decimal(38,4)) AS {name}"
            for name, sql in measures.items()
        )
        unpivoted = (
            source_by_page[page]
            .selectExpr(*agg_exprs)
            .unpivot([], list(measures), "measure", "value")
        )
        return unpivoted.select(
            lit(page).alias("page"),
            "measure",
            date_literal(as_of).alias("as_of_date"),
            "value",
        )

    return reduce(DataFrame.union, map(compute_page_totals, source_by_page))
