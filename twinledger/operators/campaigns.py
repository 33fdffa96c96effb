"""Build campaigns from the care page: select an offer for each customer and assign calls to managers."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, expr, lit

from twinledger.functions.rules import PRIORITY_COLUMN
from twinledger.operators.joins import lookup_join
from twinledger.operators.summaries import with_row_numbers
from twinledger.settings import CarePolicy
from twinledger.sources.scratch import stage_dataframe


def campaign_targets(
    segments: DataFrame, baskets: DataFrame, policy: CarePolicy
) -> DataFrame:
    """Return the target customers with their `basket`, which may be empty, and a `no_loans` flag."""
    targets = segments.filter(
        col(PRIORITY_COLUMN).isin(
            *policy.expansion, *policy.activation, *policy.deposits_only
        )
    )
    return targets.join(baskets, "customer_id", "left").select(
        "customer_id",
        "manager_id",
        PRIORITY_COLUMN,
        expr("coalesce(basket, array()) AS basket"),
        col(PRIORITY_COLUMN).isin(*policy.deposits_only).alias("no_loans"),
    )


def campaign_offers(
    targets: DataFrame,
    overlaps: DataFrame,
    products: DataFrame,
    loan_accounts: DataFrame,
) -> DataFrame:
    """Select each target's best eligible product and the held product it overlaps with most, including their names.

    Only products in the master table with at least one holder are offered. If there is no overlap, the most
    widely held one is selected. Offers are computed once per distinct basket and `no_loans` flag.
    """
    loan_codes = loan_accounts.selectExpr("product_code", "true AS is_loan").distinct()
    eligible_products = (
        overlaps.filter("row_product = col_product")
        .selectExpr("col_product AS product_code", "row_holders AS holders")
        .join(products, "product_code", "left_semi")
        .join(loan_codes, "product_code", "left")
    )
    profile_keys = ["basket", "no_loans"]
    profiles = targets.select(*profile_keys).distinct()
    codes = products.agg(collect_set("product_code")).scalar()
    candidates = lookup_join(
        profiles.withColumn("row_product", explode("basket")), overlaps, ["row_product"]
    )
    best_offers = (
        candidates.selectExpr(
            *profile_keys, "col_product AS product_code", "overlap", "row_product"
        )
        .union(
            profiles.withColumn("codes", codes).selectExpr(
                *profile_keys, "explode(codes)", "0D", "NULL"
            )
        )
        .join(eligible_products, "product_code")
        .filter(
            "NOT array_contains(basket, product_code) AND NOT (no_loans AND is_loan IS NOT NULL)"
        )
        .groupBy(*profile_keys)
        .agg(
            expr(
                "min(struct(-overlap, -holders, product_code, row_product, overlap)) AS best"
            )
        )
        .selectExpr(
            *profile_keys,
            "best.product_code AS offer_product",
            "best.row_product AS basis_product",
            "best.overlap",
        )
    )
    offers = lookup_join(
        targets,
        with_product_names(best_offers, products, "offer", "basis"),
        profile_keys,
    )
    return offers.select(
        "customer_id",
        "manager_id",
        PRIORITY_COLUMN,
        "offer_product",
        "offer_name",
        "basis_product",
        "basis_name",
        "overlap",
    )


def with_product_names(df: DataFrame, products: DataFrame, *prefixes: str) -> DataFrame:
    """Add `<prefix>_name` for each `<prefix>_product` column, or null for an unknown code."""
    for prefix in prefixes:
        names = products.selectExpr(
            f"product_code AS {prefix}_product", f"product_name AS {prefix}_name"
        )
        df = df.join(names, f"{prefix}_product", "left").select(
            *df.columns, f"{prefix}_name"
        )
    return df


def allocate_backlog(backlog: DataFrame, managers: DataFrame) -> DataFrame:
    """Assign customers to managers with equal capacity, and number each manager's calls.

    Managers retain their own highest-scoring customers up to capacity. The overflow, along with customers
    who have no known manager, fills the remaining slots in manager ID order.
    """
    backlog = stage_dataframe(
        backlog.select("customer_id", "manager_id", "activation_score")
    )
    order_by = [desc("activation_score"), col("customer_id")]
    capacity = max(math.ceil(backlog.count() / max(managers.count(), 1)), 1)
    matched = backlog.join(managers, "manager_id", "left_semi")
    retained = with_row_numbers(matched, "manager_id", order_by, "place").filter(
        col("place") <= capacity
    )
    overflow = backlog.join(retained, "customer_id", "left_anti").withColumn(
        "reassigned", lit(True)
    )

    workloads = managers.join(
        matched.groupBy("manager_id").count(), "manager_id", "left"
    )
    slots = workloads.selectExpr(
        "manager_id AS assigned_manager_id", f"{capacity} - coalesce(count, 0) AS free"
    )
    slots = slots.filter("free > 0").withColumn(
        "last", F.sum("free").over(Window.orderBy("assigned_manager_id"))
    )
    # A manager has at most `capacity` free slots, so their range spans at most two blocks of that size.
    slots = slots.withColumn(
        "block",
        expr(
            f"explode(sequence((last - free + 1) DIV {capacity}, last DIV {capacity}))"
        ),
    )
    join_condition = expr(
        f"place DIV {capacity} = block AND place > last - free AND place <= last"
    )
    reassigned = with_row_numbers(overflow, "reassigned", order_by, "place").join(
        slots, join_condition, "left"
    )

    columns = [*backlog.columns, "reassigned", "assigned_manager_id"]
    assigned = reassigned.select(columns).union(
        retained.selectExpr(*backlog.columns, "false", "manager_id")
    )
    calls = with_row_numbers(assigned, "assigned_manager_id", order_by, "place")
    return calls.selectExpr(
        *columns, "if(assigned_manager_id IS NULL, NULL, place) AS call_order"
    )
