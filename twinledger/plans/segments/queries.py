"""Customer segmentation queries: the full segmentation and the individual classifications."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.features import PRODUCT_COUNT_COLUMNS, RULE_INPUT_COLUMNS
from twinledger.functions.rules import (
    CLASSIFIERS,
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    PRIORITY_COLUMN,
    TOTAL_VALUE_COLUMN,
)
from twinledger.operators.segmentation import (
    compare_scenarios,
    in_action_order,
    rule_overlap,
)
from twinledger.plans.run import SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.bank import Bank, Location
from twinledger.sources.declaration import quote_identifier
from twinledger.sources.schemas import LOAN, SEGMENTATION_TABLES
from twinledger.sources.scratch import derive_from_cache

# Threshold overrides by scenario name. The first scenario is the baseline.
SCENARIOS = {
    "base": {},
    "value_5b": {"high_value_floor": 5_000_000_000},
    "score_550": {"lowest_safe_score": 550},
    "debt_2": {"bad_debt_group": 2},
}


def customer_segments(
    spark: SparkSession, location: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's balances, ratios, classifications and action segment, highest priority first.

    This is the main job. `settings` provides the thresholds and an optional as-of date. The classified rows
    are cached because sorting scans them twice, and are unpersisted when the `delivery` block exits.
    """
    return derive_from_cache(
        SegmentationRun(spark, location, settings).published(), in_action_order
    )


def segment_tables(
    tables: Mapping[str, DataFrame],
    column_names: Mapping[str, Mapping[str, str]] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run `customer_segments` on six caller-supplied DataFrames from a database, an export or any other source.

    For each table, `column_names` maps canonical column names to source names where they differ. Names are
    treated as literal identifiers; do any casts beforehand or through `settings.layout`. A required column that
    is missing or has the wrong type raises `SchemaError` before any data is read. All other columns are
    ignored. The balance tables are scanned twice: once to find the as-of date, then filtered on that date.
    """
    layout, column_mappings = settings.layout, column_names or {}
    source_exprs = {
        table: {
            **layout.columns.get(table, {}),
            **{
                column: quote_identifier(source_name)
                for column, source_name in mapping.items()
            },
        }
        for table, mapping in column_mappings.items()
    }
    layout = replace(layout, columns={**layout.columns, **source_exprs})
    spark = (
        next((df.sparkSession for df in tables.values()), None) or SparkSession.active()
    )
    Bank(spark, tables, layout, segmentation_only=True).tables(*SEGMENTATION_TABLES)
    return customer_segments(spark, tables, replace(settings, layout=layout))


def value_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each customer a value band based on their total deposits and loans."""
    return _apply_classifier(
        SegmentationRun(spark, location, settings).valued(),
        "value_segment",
        settings,
        TOTAL_VALUE_COLUMN,
    )


def relationship_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each customer by their mix of deposits and loans."""
    customers_df = SegmentationRun(spark, location, settings).valued()
    return _apply_classifier(
        customers_df,
        "relationship_segment",
        settings,
        DEPOSIT_BALANCE_COLUMN,
        LOAN_BALANCE_COLUMN,
    )


def product_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each customer by the number of products and product groups they hold."""
    return _apply_classifier(
        SegmentationRun(spark, location, settings).base(PRODUCT_COUNT_COLUMNS),
        "product_segment",
        settings,
        *PRODUCT_COUNT_COLUMNS,
    )


def life_cycle_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each customer a life-cycle stage based on activity, tenure and balance trend."""
    feature_columns = ("num_active_accounts", "relationship_tenure_days")
    customers_df = SegmentationRun(spark, location, settings).valued(
        *feature_columns, "has_active_account"
    )
    return _apply_classifier(
        customers_df, "life_cycle_segment", settings, *feature_columns
    )


def risk_flag(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each customer as high risk, low risk or unscored."""
    customers_df = SegmentationRun(spark, location, settings).base(
        ["worst_debt_group"], [LOAN]
    )
    return _apply_classifier(
        customers_df, "risk_flag", settings, "risk_score", "worst_debt_group"
    )


def value_flag(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each customer as high or low value."""
    return _apply_classifier(
        SegmentationRun(spark, location, settings).valued(),
        "value_flag",
        settings,
        TOTAL_VALUE_COLUMN,
    )


def risk_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each customer a value/risk quadrant, or mark them as unscored."""
    return _apply_classifier(
        SegmentationRun(spark, location, settings).valued("worst_debt_group"),
        "risk_segment",
        settings,
    )


def final_segment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each customer their highest-priority match among the 20 action segments."""
    return (
        SegmentationRun(spark, location, settings)
        .segments()
        .select("customer_id", PRIORITY_COLUMN, LABEL_COLUMN)
    )


def segment_rule_overlap(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which higher-priority segments override each rule's matches, to help assess rule precedence."""
    return rule_overlap(
        SegmentationRun(spark, location, settings).segments(), settings.thresholds
    )


def threshold_scenarios(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    scenarios: Mapping[str, Mapping[str, object]] = SCENARIOS,
) -> DataFrame:
    """Compare each segment's size and incoming customers under alternative thresholds."""
    scenario_thresholds = {
        name: replace(settings.thresholds, **overrides)
        for name, overrides in scenarios.items()
    }
    return compare_scenarios(
        SegmentationRun(spark, location, settings).base(RULE_INPUT_COLUMNS),
        scenario_thresholds,
    )


def _apply_classifier(
    customers_df: DataFrame, classifier: str, settings: Settings, *feature_columns: str
) -> DataFrame:
    return customers_df.select(
        "customer_id",
        *feature_columns,
        CLASSIFIERS[classifier](settings.thresholds).alias(classifier),
    )
