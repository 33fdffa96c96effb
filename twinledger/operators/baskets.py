"""Market basket analysis of customer product holdings.

A customer's basket is the sorted array of their distinct product codes, so its size is bounded by the
number of codes in use. Many customers have identical baskets, so computations run once per distinct
basket, weighted by its holder count.
"""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    row_number,
)

from twinledger.operators.joins import lookup_join
from twinledger.sources.published import create_empty_df

BUNDLE_SCHEMA = {
    "products": "string",
    "bundle_size": "int",
    "holders": "bigint",
    "support": "double",
}


def customer_baskets(accounts: DataFrame, *group_cols: str) -> DataFrame:
    """Build one `basket` per customer and `group_cols`, ignoring rows with a null customer or product."""
    valid_accounts = accounts.filter(
        "customer_id IS NOT NULL AND product_code IS NOT NULL"
    )
    return valid_accounts.groupBy(*group_cols, "customer_id").agg(
        expr("sort_array(collect_set(product_code)) AS basket")
    )


def basket_counts(baskets: DataFrame, *group_cols: str) -> DataFrame:
    """Count the `holders` of each distinct `basket`."""
    return baskets.groupBy(*group_cols, "basket").agg(expr("count(*) AS holders"))


def count_product_holders(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the `holders` of each `product_code` that appears in a basket."""
    exploded = counts.select(
        *group_cols, explode("basket").alias("product_code"), "holders"
    )
    return exploded.groupBy(*group_cols, "product_code").agg(
        F.sum("holders").alias("holders")
    )


def count_shared_holders(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Count `both_holders` for each co-occurring pair of `row_product` and `col_product`."""
    pairs = counts.withColumn("row_product", explode("basket")).withColumn(
        "col_product", explode("basket")
    )
    return pairs.groupBy(*group_cols, "row_product", "col_product").agg(
        F.sum("holders").alias("both_holders")
    )


def product_overlaps(counts: DataFrame) -> DataFrame:
    """Extend `count_shared_holders` with `row_holders` and `overlap`, the fraction of them holding both products."""
    row_holders = F.max(expr("if(row_product = col_product, both_holders, 0)")).over(
        Window.partitionBy("row_product")
    )
    pair_counts = count_shared_holders(counts).withColumn("row_holders", row_holders)
    return pair_counts.withColumn("overlap", expr("both_holders / row_holders"))


def densify_overlap_matrix(overlaps: DataFrame) -> DataFrame:
    """Expand `product_overlaps` to a dense matrix of held products, with zeros for pairs that never co-occur."""
    diagonal = overlaps.filter("row_product = col_product")
    codes = diagonal.agg(collect_list("col_product")).scalar().alias("codes")
    all_pairs = diagonal.select("row_product", "row_holders", codes).withColumn(
        "col_product", explode("codes")
    )
    return all_pairs.join(
        overlaps.drop("row_holders"), ["row_product", "col_product"], "left"
    ).selectExpr(
        "row_product",
        "col_product",
        "coalesce(both_holders, 0) AS both_holders",
        "row_holders",
        "coalesce(overlap, 0) AS overlap",
    )


def select_top_offers(candidates: DataFrame, score_col: str, offers: int) -> DataFrame:
    """Return each basket's top candidates by `score_col` with their `offer_rank`, breaking ties by lowest code."""
    rank = row_number().over(
        Window.partitionBy("basket").orderBy(desc(score_col), "product_code")
    )
    return candidates.withColumn("offer_rank", rank).filter(col("offer_rank") <= offers)


def white_space_offers(
    baskets: DataFrame, overlaps: DataFrame, offers: int
) -> DataFrame:
    """Recommend the products each customer lacks that have the highest overlap with one they hold.

    A basket's top offers must be among the top unheld candidates of its individual products, so only
    those are compared.
    """
    sorted_partners = expr(
        "sort_array(collect_list(struct(-overlap, col_product AS product_code, overlap))) AS partners"
    )
    partners = overlaps.groupBy("row_product").agg(sorted_partners)
    unheld_partners = F.filter(
        "partners", lambda partner: ~array_contains("basket", partner.product_code)
    )
    candidates = (
        lookup_join(
            basket_counts(baskets).withColumn("row_product", explode("basket")),
            partners,
            ["row_product"],
        )
        .select("basket", inline(F.slice(unheld_partners, 1, offers)))
        .groupBy("basket", "product_code")
        .agg(F.max("overlap").alias("overlap"))
    )
    ranked = lookup_join(
        baskets, select_top_offers(candidates, "overlap", offers), ["basket"]
    )
    return ranked.select("customer_id", "offer_rank", "product_code", "overlap")


def find_frequent_bundles(
    baskets: DataFrame, min_holders: int, min_support: Decimal
) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both thresholds. Scans `baskets` multiple times."""
    customer_count = baskets.count()
    min_count = max(min_holders, math.ceil(min_support * customer_count), 1)
    if customer_count < min_count:
        return create_empty_df(baskets.sparkSession, BUNDLE_SCHEMA)
    # FPGrowth uses ceil(support * row count); subtracting 0.5 makes that exactly `min_count`.
    model = FPGrowth(
        itemsCol="basket", minSupport=(min_count - 0.5) / customer_count
    ).fit(baskets)
    return model.freqItemsets.filter("size(items) >= 2").selectExpr(
        "array_join(CAST(sort_array(items) AS ARRAY<STRING>), ',') AS products",
        "size(items) AS bundle_size",
        "freq AS holders",
        f"freq / {customer_count} AS support",
    )
