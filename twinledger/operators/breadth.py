"""Count each customer's distinct products and product groups in the same aggregation as their sums.

The sets are merged before the shuffle, and their size is bounded by the number of codes, regardless of account count.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, flatten

from twinledger.operators.books import Books

# Maps each feature to the array column whose distinct values it counts.
ARRAY_COLUMN_BY_FEATURE = {
    "num_products": "product_codes",
    "num_product_group": "product_groups",
}


def with_product_arrays(books: Books, feature_names: Collection[str]) -> DataFrame:
    """Add the array columns needed by `feature_names` to the register. A duplicated code keeps all its groups."""
    register = books.register.withColumn(
        "product_codes", expr("if(product_code IS NULL, NULL, array(product_code))")
    )
    if "num_product_group" not in feature_names:
        return register
    groups = books.products.groupBy("product_code").agg(
        collect_set("product_group").alias("product_groups")
    )
    return register.join(groups, "product_code", "left")


def array_union_aggregates(feature_names: Collection[str]) -> list[Column]:
    """Return aggregate expressions that merge the product arrays of grouped rows."""
    return [
        flatten(collect_set(column)).alias(column)
        for name, column in ARRAY_COLUMN_BY_FEATURE.items()
        if name in feature_names
    ]


def breadth_features() -> dict[str, Column]:
    """Return distinct count aggregates over account rows, excluding those without a balance snapshot."""
    return {
        name: expr(
            f"bigint(size(array_distinct(flatten(collect_set(if(snapshot_date IS NULL, NULL, {column}))))))"
        )
        for name, column in ARRAY_COLUMN_BY_FEATURE.items()
    }
