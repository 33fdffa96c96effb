"""Report panels broken down separately by branch, manager and tier."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from twinledger.functions.money import total
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    is_at_risk,
)
from twinledger.operators.care import action
from twinledger.operators.portfolio import PANELS, balance_aggregates
from twinledger.settings import CarePolicy

FILTER_COLUMNS = {"branch": "branch_id", "manager": "manager_id", "tier": "tier_code"}


def filtered_panels(
    segments: DataFrame, history: DataFrame, policy: CarePolicy
) -> DataFrame:
    """Aggregate customer counts, shares and balances per filter value, panel, date and label.

    `segments` supplies the panels for its date. `history` supplies the overall balance trend and the borrower
    trend by worst debt group. Unpivoting happens after aggregation, so customer rows are not replicated per filter.
    """
    all_label = lit("all")
    current_labels = {
        "total": all_label,
        "risk": when(is_at_risk(), col(LABEL_COLUMN)),
        "care": action(policy),
    }
    current_labels |= {panel: col(column) for panel, column in PANELS.items()}
    history_labels = {
        "trend": all_label,
        "debt": expr("if(have_borrowed = 1, string(worst_reported_group), NULL)"),
    }
    label_keys = ["panel", "snapshot_date", "label"]
    unpivoted = (
        _explode_panel_labels(segments, current_labels)
        .unionByName(_explode_panel_labels(history, history_labels))
        .groupBy(*FILTER_COLUMNS, *label_keys)
        .agg(expr("count(*) AS customers"), *balance_aggregates())
        .unpivot(
            [*label_keys, "customers", "deposits", "loans"],
            list(FILTER_COLUMNS),
            "filter_name",
            "filter_value",
        )
    )
    panel_keys = ["filter_name", "filter_value", "panel", "snapshot_date"]
    sums = (
        F.sum("customers").alias("customers"),
        total("deposits").alias("deposits"),
        total("loans").alias("loans"),
    )
    share = col("customers") / F.sum("customers").over(Window.partitionBy(*panel_keys))
    label_totals = unpivoted.groupBy(*panel_keys, "label").agg(*sums)
    return label_totals.select(
        *panel_keys, "label", "customers", share.alias("share"), "deposits", "loans"
    )


def _explode_panel_labels(
    customers: DataFrame, labels: Mapping[str, Column]
) -> DataFrame:
    """Explode to one row per customer and panel, dropping null labels."""
    filter_values = (
        col(column).cast("string").alias(name)
        for name, column in FILTER_COLUMNS.items()
    )
    panels = (
        struct(lit(panel).alias("panel"), label.alias("label"))
        for panel, label in labels.items()
    )
    snapshot_date = col("as_of_date").alias("snapshot_date")
    return customers.select(
        *filter_values,
        snapshot_date,
        DEPOSIT_BALANCE_COLUMN,
        LOAN_BALANCE_COLUMN,
        inline(array(*panels))
    ).filter("label IS NOT NULL")
