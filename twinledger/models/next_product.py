"""Next-product recommendations using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, size

from twinledger.operators.baskets import (
    basket_counts,
    select_top_offers,
    count_product_holders,
    count_shared_holders,
)
from twinledger.operators.joins import lookup_join
from twinledger.sources.scratch import stage_dataframe

# Pseudo-count that shrinks affinities towards overall popularity for products with few co-occurrences.
PRIOR_COMPANIONS = 5
# Affinities are integer multiples of this unit, so their sums are independent of summation order.
AFFINITY_UNIT = 1e-9


def hold_out_latest_product(accounts: DataFrame) -> DataFrame:
    """Return each customer's `basket`, holding out the last-opened product as `hidden_product` if they have several."""
    holdings = (
        accounts.filter("customer_id IS NOT NULL AND product_code IS NOT NULL")
        .groupBy("customer_id", "product_code")
        .agg(expr("max(open_date) AS opened"))
    )
    return (
        holdings.groupBy("customer_id")
        .agg(
            expr("sort_array(collect_set(product_code)) AS held"),
            expr(
                "if(count(*) > 1, max(struct(opened, product_code)).product_code, NULL) AS hidden_product"
            ),
        )
        .selectExpr(
            "customer_id",
            "array_except(held, array(hidden_product)) AS basket",
            "hidden_product",
        )
    )


def recommend(baskets: DataFrame, num_offers: int) -> DataFrame:
    """Join each row to the top products outside its `basket`, ranked by mean affinity with the products in it.

    The affinity of product A with B is B's smoothed share of A's co-occurrences. Each distinct basket is scored
    once. Only co-occurring products and the most popular ones are candidates, as no others can rank high enough.
    """
    counts = stage_dataframe(basket_counts(baskets))
    holders = count_product_holders(counts)
    cooccurrences = count_shared_holders(counts).selectExpr(
        "*", "if(row_product = col_product, 0, both_holders) AS companions"
    )
    weight = 1 / (F.sum("companions") + PRIOR_COMPANIONS) / AFFINITY_UNIT
    weights = cooccurrences.groupBy("row_product").agg(weight.alias("unit"))
    basket_items = lookup_join(
        counts.withColumn("row_product", explode("basket")), weights, ["row_product"]
    )

    observed_affinities = lookup_join(
        basket_items, cooccurrences, ["row_product"]
    ).selectExpr(
        "basket",
        "col_product AS product_code",
        "bigint(rint(companions * unit)) AS seen",
    )
    ranking = holders.agg(
        expr("sort_array(collect_list(struct(-holders, product_code))).product_code")
    ).scalar()
    popular = counts.select(
        "basket", F.slice(ranking, 1, size("basket") + num_offers).alias("codes")
    )
    candidates = (
        observed_affinities.union(popular.selectExpr("basket", "explode(codes)", "0L"))
        .filter("NOT array_contains(basket, product_code)")
        .groupBy("basket", "product_code")
        .agg(F.sum("seen").alias("seen"))
    )
    priors = basket_items.groupBy("basket").agg(
        expr(f"sum(bigint(rint({PRIOR_COMPANIONS} * unit))) AS prior")
    )
    popularity = col("holders") / holders.agg(F.sum("holders")).scalar()
    score = (col("seen") + col("prior") * popularity) * AFFINITY_UNIT / size("basket")
    scored = lookup_join(
        candidates.join(priors, "basket"), holders, ["product_code"]
    ).withColumn("score", score)
    ranked = select_top_offers(scored, "score", num_offers).select(
        "basket", "offer_rank", "product_code", "score"
    )
    return lookup_join(baskets, ranked, ["basket"])
