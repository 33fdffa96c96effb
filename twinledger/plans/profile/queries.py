"""Customer profiles for relationship managers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    TOTAL_VALUE_COLUMN,
)
from twinledger.operators import profile
from twinledger.operators.books import filter_books_by_customers
from twinledger.operators.name_index import NameIndex
from twinledger.operators.segmentation import segment_customers
from twinledger.plans.run import Run
from twinledger.session import run_concurrently
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.bank import Bank
from twinledger.sources.files import StoragePath
from twinledger.sources.published import publish_datasets
from twinledger.sources.schemas import ACCOUNT_KEY
from twinledger.sources.scratch import (
    Scratch,
    resolve_output_folder,
    stage_dataframe,
    get_scoped_scratch,
)

# Default search terms: an ID, a literal percent sign and an accented name.
SAVED_SEARCH_TERMS = ("7000000019", "100%", "đravên")
# Smoke-test terms for a new index: the defaults, terms shorter than its n-grams, punctuation, a phrase and a non-match.
SAMPLE_SEARCH_TERMS = (
    *SAVED_SEARCH_TERMS,
    "ẩ",
    "zv",
    "h_1",
    "& partners",
    "ON BEHALF OF",
    "no such name",
)
# Default lookup IDs: a very large customer and a nonexistent one.
SAVED_CUSTOMER_IDS = (7000000019, -1)


def customer_search(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    terms: Sequence[str] = SAVED_SEARCH_TERMS,
    indexed: str | None = None,
) -> DataFrame:
    """Search customers by exact ID or name substring and return the matches with their value and segment.

    Scans all names unless `indexed` points to the output of `customer_name_index`, which reflects the names
    at the time the index was built. Only matching customers are segmented.
    """
    run = Run(spark, location, settings)
    scratch = get_scoped_scratch(spark)
    customers = run.bank["customers"]
    if indexed:
        customers = customers.join(
            scratch.stage(search_names(spark, indexed, terms)),
            "customer_id",
            "left_semi",
        )
    matched_customers = scratch.stage(
        customers if indexed else profile.search(customers, terms)
    )
    segments = segment_customers(
        matched_customers,
        filter_books_by_customers(matched_customers, run.books(), scratch),
        [run.as_of],
        settings.thresholds,
    )
    term = explode(profile.matching_terms(terms)).alias("term")
    return segments.select(
        term, "customer_id", "customer_name", TOTAL_VALUE_COLUMN, LABEL_COLUMN
    )


def customer_name_index(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    terms: Sequence[str] = SAMPLE_SEARCH_TERMS,
) -> DataFrame:
    """Rebuild the search index of all names and IDs in `output/name_index` and return the matches for `terms`.

    The index is independent of `terms`. Once written, `search_names` can query any term without the source tables.
    """
    folder = resolve_output_folder(spark, output, "profile")
    customers = Bank(spark, location, settings.layout, segmentation_only=True)[
        "customers"
    ]
    NameIndex.build(customers, _index_folder(spark, folder))
    return search_names(spark, folder, terms)


def search_names(spark: SparkSession, output: str, terms: Sequence[str]) -> DataFrame:
    """Return one row per term and customer matched by exact ID or name substring, reading only the stored index."""
    return NameIndex.open(_index_folder(spark, output)).search(terms)


def customer_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each customer's profile card: demographics, relationship manager, balances, trends and segments."""
    run = Run(spark, location, settings)
    return profile.profile_cards(run.segments(), run.bank["managers"])


def account_breakdown(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each customer's deposit and loan accounts with product, dates, status and as-of balance."""
    return _accounts(Run(spark, location, settings))


def customer_radar(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize each customer's deposits, loans, products, tenure and score against the whole portfolio."""
    base = Run(spark, location, settings).base(
        [
            DEPOSIT_BALANCE_COLUMN,
            LOAN_BALANCE_COLUMN,
            "num_products",
            "relationship_tenure_days",
        ]
    )
    return profile.radar_scores(
        stage_dataframe(base.select("customer_id", *profile.RADAR_AXES.values()))
    )


def profile_report(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the profile page for all customers and return one summary row per customer from the written data.

    Overwrites `customer_profile`, `customer_radar` and `account_breakdown` in `output`. They are
    range-partitioned by customer ID, so `find_profiles` reads only one or two files per dataset.
    """
    run = Run(spark, location, settings)
    with Scratch(spark) as scratch:
        datasets = build_profile_page(run, run.segments(), scratch)
        published_datasets = publish_datasets(
            spark, resolve_output_folder(spark, output, "profile"), datasets
        )
    return profile.page_summary(*published_datasets.values())


def build_profile_page(
    run: Run, segments: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the page's datasets, keyed by name and sorted by customer. Inputs are staged as sorting reads them twice."""
    segments, accounts = run_concurrently(
        run.spark, scratch.stage, [segments, _accounts(run)]
    )
    return {
        "customer_profile": profile.profile_cards(
            segments, run.bank["managers"]
        ).orderBy("customer_id"),
        "customer_radar": profile.radar_scores(segments).orderBy("customer_id"),
        "account_breakdown": accounts.orderBy("customer_id", *ACCOUNT_KEY),
    }


def customer_lookup(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Refresh the stored profiles and return the profile card, radar axes and accounts of the given customers.

    `ids` defaults to `SAVED_CUSTOMER_IDS`, the lowest and highest IDs, and the lowest ID without an account.
    """
    page = resolve_output_folder(spark, output, "profile")
    profile_report(spark, location, settings, page)
    return open_profiles(
        spark,
        page,
        _spot_check_ids(Run(spark, location, settings)) if ids is None else ids,
    )


def open_profiles(spark: SparkSession, page: str, ids: Sequence[int]) -> DataFrame:
    """Return one row per account of the given customers, reading only the stored page. Unknown IDs are ignored."""
    return profile.page_rows(*find_profiles(spark, page, ids).values())


def find_profiles(
    spark: SparkSession, page: str, ids_or_term: int | Sequence[int] | str
) -> dict[str, DataFrame]:
    """Read the stored page's three datasets, filtered by customer IDs or by a search term."""
    dataset_names = ("customer_profile", "customer_radar", "account_breakdown")
    datasets = {name: spark.read.parquet(f"{page}/{name}") for name in dataset_names}
    if not isinstance(ids_or_term, str):
        ids = [ids_or_term] if isinstance(ids_or_term, int) else list(ids_or_term)
        return {
            name: df.filter(col("customer_id").isin(ids))
            for name, df in datasets.items()
        }
    matched_ids = stage_dataframe(
        profile.search(datasets["customer_profile"], [ids_or_term]).select(
            "customer_id"
        )
    )
    return {
        name: df.join(matched_ids, "customer_id", "left_semi")
        for name, df in datasets.items()
    }


def _index_folder(spark: SparkSession, output: str) -> StoragePath:
    return StoragePath(spark, output) / "name_index"


def _spot_check_ids(run: Run) -> list[int]:
    customers = run.bank["customers"]
    without_accounts = customers.join(
        run.bank.register().select("customer_id").distinct(), "customer_id", "left_anti"
    )
    min_max_ids = customers.agg(F.min("customer_id"), F.max("customer_id")).first()
    candidate_ids = (*min_max_ids, *without_accounts.agg(F.min("customer_id")).first())
    return [
        *SAVED_CUSTOMER_IDS,
        *(customer_id for customer_id in candidate_ids if customer_id is not None),
    ]


def _accounts(run: Run) -> DataFrame:
    masters = run.bank.tables("customers", "products")
    return profile.account_breakdown(
        run.bank.register(), run.balances(), *masters, run.as_of
    )
