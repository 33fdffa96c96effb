"""Full-history metrics, approximated with mergeable sketches where exact results would be far more expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
)

from twinledger.functions.dates import date_array, explode_periods, snapshot_date_filter
from twinledger.operators.baskets import (
    basket_counts,
    count_product_holders,
    count_shared_holders,
)
from twinledger.operators.books import join_account_history
from twinledger.operators.joins import lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, AMOUNT_TYPE
from twinledger.sources.scratch import stage_dataframe

SNAPSHOT_KEYS = ["book", "snapshot_date"]
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Amounts below this have at most 15 digits, so they round-trip through the sketch's doubles without precision loss.
EXACT_DOUBLE_LIMIT = 10**13
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# Number of dates per bitmask, limited by the bits in a positive bigint.
DATES_PER_BLOCK = 63


def balance_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of balances per book and date."""
    balances = ledger.filter("balance IS NOT NULL").select(*SNAPSHOT_KEYS, "balance")
    approx_quantiles = percentile_approx(
        expr("double(balance)"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = stage_dataframe(
        balances.groupBy(SNAPSHOT_KEYS).agg(
            expr("count(*) AS n"),
            F.min("balance").alias("lowest"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max("balance").alias("highest"),
        )
    )
    exceeds_precision = greatest(*map(F.abs, QUANTILES)) >= EXACT_DOUBLE_LIMIT
    result = summary.filter(~exceeds_precision).withColumns(
        {name: col(name).cast(AMOUNT_TYPE) for name in QUANTILES}
    )
    if dates := [
        day
        for (day,) in summary.filter(exceeds_precision)
        .select("snapshot_date")
        .collect()
    ]:
        result = result.unionByName(
            _refine_quantiles(
                summary.filter(exceeds_precision),
                balances.filter(snapshot_date_filter(dates)),
            )
        )
    return result


def _refine_quantiles(summary: DataFrame, balances: DataFrame) -> DataFrame:
    """Replace each quantile beyond double precision with the exact balance that rounds to it and best fits its rank."""
    exact_columns = [name for name in summary.columns if name not in QUANTILES]
    # Safe to broadcast: at most eight rows per date.
    estimates = broadcast(
        summary.unpivot(exact_columns, list(QUANTILES), "quantile", "estimate")
    )
    candidate = expr("if(double(balance) = estimate, balance, NULL) AS candidate")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*SNAPSHOT_KEYS, "quantile").orderBy(
            asc_nulls_first("candidate")
        )
    )

    def select_quantile(name: str, fraction: float) -> Column:
        quantile_candidate = when(col("quantile") == name, col("candidate"))
        return coalesce(
            F.min(when(col("position") >= col("n") * fraction, quantile_candidate)),
            F.max(quantile_candidate),
        ).alias(name)

    return (
        balances.join(estimates, SNAPSHOT_KEYS)
        .filter("double(balance) <= estimate")
        .groupBy(*exact_columns, "quantile", candidate)
        .count()
        .withColumn("position", cumulative_count)
        .groupBy(exact_columns)
        .agg(*(select_quantile(name, fraction) for name, fraction in QUANTILES.items()))
    )


def funded_customers(
    ledger: DataFrame, register: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate distinct customers with a positive balance per month and quarter, by branch and bank-wide.

    Before any join, the history is aggregated to one row per account with its funded months. One HLL
    sketch is built per month and branch, and these are merged for quarterly and bank-wide counts.
    """
    months = collect_set(trunc("snapshot_date", "month")).alias("months")
    funded_accounts = ledger.filter("balance > 0").groupBy(*ACCOUNT_KEY).agg(months)
    holders = (
        register.select("customer_id", *ACCOUNT_KEY)
        .distinct()
        .join(customers, "customer_id")
    )
    sketches = (
        join_account_history(holders, funded_accounts, register)
        .withColumn("month", explode("months"))
        .groupBy("month", "branch_id")
        .agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"))
    )
    return (
        sketches.select("*", explode_periods("month"))
        .selectExpr(
            "grain",
            "period",
            "sketch",
            "stack(2, 'branch', branch_id, 'bank', NULL) AS (scope, branch_id)",
        )
        .groupBy("grain", "period", "scope", "branch_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("funded_customers"))
    )


def overlap_history(
    ledger: DataFrame, register: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count the shared holders of each product pair on each date.

    No sketch is needed: the history is aggregated per account and then per customer, leaving only
    distinct baskets to count.
    """
    counts = stage_dataframe(
        basket_counts(baskets_by_date(ledger, register, dates), "snapshot_date")
    )
    product_counts = count_product_holders(counts, "snapshot_date")
    codes = product_counts.groupBy("snapshot_date").agg(
        collect_list("product_code").alias("codes")
    )
    pair_keys = ["snapshot_date", "product_a", "product_b"]
    return (
        lookup_join(product_counts, codes, ["snapshot_date"])
        .selectExpr(
            "snapshot_date", "product_code AS product_a", "explode(codes) AS product_b"
        )
        .filter("product_a < product_b")
        .join(
            count_shared_holders(counts, "snapshot_date").toDF(
                *pair_keys, "both_holders"
            ),
            pair_keys,
            "left",
        )
        .fillna({"both_holders": 0})
    )


def baskets_by_date(
    ledger: DataFrame, register: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each holder's basket on each date. Baskets may be empty.

    Dates are encoded as bitmasks, 63 per `block`, so each account and holding is shuffled once per
    block rather than once per date.
    """
    snapshot_dates = date_array(dates)
    date_masks = (
        ledger.filter(snapshot_date_filter(dates))
        .withColumn(
            "position",
            array_position(snapshot_dates, col("snapshot_date")).cast("int") - 1,
        )
        .groupBy(*ACCOUNT_KEY, expr(f"int(position DIV {DATES_PER_BLOCK}) AS block"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {DATES_PER_BLOCK})) AS days"))
    )
    return (
        lookup_join(
            register.filter("customer_id IS NOT NULL AND product_code IS NOT NULL"),
            date_masks,
            ACCOUNT_KEY,
        )
        .groupBy("customer_id", "block", "product_code")
        .agg(expr("bit_or(days) AS days"))
        .groupBy("customer_id", "block")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(product_code, days)))) AS held"
            )
        )
        .withColumn(
            "bit",
            expr(
                f"explode(sequence(0, least({DATES_PER_BLOCK}, {len(dates)} - block * {DATES_PER_BLOCK}) - 1))"
            ),
        )
        .select(
            "customer_id",
            get(snapshot_dates, expr(f"block * {DATES_PER_BLOCK} + bit")).alias(
                "snapshot_date"
            ),
            expr(
                "map_keys(map_filter(held, (code, days) -> bit_get(days, bit) = 1)) AS basket"
            ),
        )
    )
