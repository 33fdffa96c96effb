"""Classify customers into segments based on their features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from twinledger.functions import rules
from twinledger.functions.dates import Dates
from twinledger.functions.features import PUBLISHED_COLUMNS, RULE_INPUT_COLUMNS
from twinledger.functions.money import total
from twinledger.functions.rules import LABEL_COLUMN, PRIORITY_COLUMN, TOTAL_VALUE_COLUMN
from twinledger.operators.books import Books
from twinledger.operators.features import customer_features
from twinledger.settings import Thresholds
from twinledger.sources.schemas import SEGMENTS_SCHEMA


def with_ratios(features: DataFrame) -> DataFrame:
    return features.withColumns(rules.ratios())


def classify(features: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the ratios, the seven classifications and the final segment, without a shuffle."""
    # Exploding a single-element array stops predicate pushdown from inlining every rule into a later
    # priority filter, and keeps the rule cascade's generated method small enough for the JVM to compile.
    priority = explode(array(rules.final_priority(thresholds)))
    return (
        with_ratios(features)
        .withColumns(
            {
                name: classifier(thresholds)
                for name, classifier in rules.CLASSIFIERS.items()
            }
        )
        .withColumn(PRIORITY_COLUMN, priority)
        .withColumn(LABEL_COLUMN, rules.final_label())
    )


def segment_customers(
    customers: DataFrame,
    books: Books,
    dates: Dates,
    thresholds: Thresholds,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Classify every customer on each date, including the rule input features and any `extra_features`."""
    feature_names = [
        *RULE_INPUT_COLUMNS,
        *(name for name in extra_features if name not in RULE_INPUT_COLUMNS),
    ]
    return classify(
        customer_features(customers, books, dates, thresholds, feature_names),
        thresholds,
    )


def published_rows(
    customers: DataFrame, books: Books, dates: Dates, thresholds: Thresholds
) -> DataFrame:
    """Segment customers and select only the columns of the published schema."""
    return segment_customers(
        customers, books, dates, thresholds, PUBLISHED_COLUMNS
    ).selectExpr(*SEGMENTS_SCHEMA)


def in_action_order(segments: DataFrame) -> DataFrame:
    """Sort by segment priority, then by total value (highest first) and risk score (safest first)."""
    return segments.orderBy(
        PRIORITY_COLUMN,
        desc(TOTAL_VALUE_COLUMN),
        desc_nulls_last("risk_score"),
        "customer_id",
    )


def rule_overlap(segments: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Aggregate the customers matching each rule in the cascade by their assigned segment."""
    matched_priorities = (
        when(condition, segment.priority)
        for segment, condition in rules.eligibility(thresholds).items()
    )
    return (
        segments.withColumn("rule_priority", explode(array(*matched_priorities)))
        .filter("rule_priority IS NOT NULL")
        .groupBy("rule_priority", PRIORITY_COLUMN)
        .agg(
            expr("count(*) AS customers"),
            total(TOTAL_VALUE_COLUMN).alias("total_value"),
        )
    )


def compare_scenarios(
    features: DataFrame, scenarios: Mapping[str, Thresholds]
) -> DataFrame:
    """Compute segment sizes per threshold scenario, and how many customers moved in relative to the first scenario.

    All scenarios classify the same feature rows in a single pass.
    """
    if (
        len(
            {
                (thresholds.recent_closure_days, thresholds.unsecured_products)
                for thresholds in scenarios.values()
            }
        )
        > 1
    ):
        raise ValueError(
            "scenarios share their features, so also their closure window and unsecured products"
        )
    priority_cols = {name: f"priority_{index}" for index, name in enumerate(scenarios)}
    for name, thresholds in scenarios.items():
        features = classify(features, thresholds).withColumnRenamed(
            PRIORITY_COLUMN, priority_cols[name]
        )
    combination_totals = features.groupBy(*priority_cols.values()).agg(
        expr("count(*) AS customers"), total(TOTAL_VALUE_COLUMN).alias("value")
    )
    per_scenario = array(
        *(
            struct(lit(name).alias("scenario"), col(column).alias(PRIORITY_COLUMN))
            for name, column in priority_cols.items()
        )
    )
    return (
        combination_totals.select(
            "customers", "value", "priority_0", inline(per_scenario)
        )
        .groupBy("scenario", PRIORITY_COLUMN)
        .agg(
            F.sum("customers").alias("customers"),
            expr(f"sum(if({PRIORITY_COLUMN} = priority_0, 0, customers)) AS moved_in"),
            total("value").alias("total_value"),
        )
    )
