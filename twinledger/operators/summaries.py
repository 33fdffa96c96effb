"""Common report aggregations: shares, box plots and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from twinledger.functions.money import ratio
from twinledger.sources.scratch import stage_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def customer_mix(
    df: DataFrame, keys: Sequence[str], *measures: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's `customers` count, its `share` of the `within` partition, and the given measures.

    The window runs over the aggregated groups rather than the customer rows.
    """
    aggregated = df.groupBy(*keys).agg(expr("count(*) AS customers"), *measures)
    share = col("customers") / F.sum("customers").over(Window.partitionBy(*within))
    return aggregated.select(
        *keys, "customers", share.alias("share"), *aggregated.columns[len(keys) + 1 :]
    )


def histogram(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Return one row per group and non-null score, with its `frequency`, the row count `below` it and the group size `n`."""
    group_window = Window.partitionBy(group_col)
    return (
        df.filter(col(score_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(expr("count(*) AS frequency"))
        .withColumns(
            {
                "below": F.sum("frequency").over(group_window.orderBy(score_col))
                - col("frequency"),
                "n": F.sum("frequency").over(group_window),
            }
        )
    )


def box_plot(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Compute exact box plot statistics of an integer score per group.

    The statistics are derived from the histogram, so each group needs one row per distinct score
    regardless of its size. `skew` is the quartile skewness, from -1 to 1.
    """
    score = col(score_col)
    count_below = col("below")

    def score_at(position: Column) -> Column:
        return (
            F.max(when(count_below <= position, score))
            .over(Window.partitionBy(group_col))
            .cast("double")
        )

    def quantile(fraction: float) -> Column:
        position = (col("n") - 1) * fraction
        low = score_at(floor(position))
        high = score_at(ceil(position))
        return low + (high - low) * (position % 1)

    q1, median, q3 = map(col, QUARTILES)
    outlier_margin = (q3 - q1) * IQR_MULTIPLIER
    is_inlier = score.between(q1 - outlier_margin, q3 + outlier_margin)
    return (
        histogram(df, group_col, score_col)
        .withColumns({name: quantile(fraction) for name, fraction in QUARTILES.items()})
        .groupBy(group_col, "n", *QUARTILES)
        .agg(
            F.min(score).alias("lowest"),
            F.max(score).alias("highest"),
            F.min(when(is_inlier, score)).alias("whisker_low"),
            F.max(when(is_inlier, score)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias("outliers"),
            ratio(q3 + q1 - 2 * median, q3 - q1).alias("skew"),
        )
        .select(
            group_col,
            "n",
            "lowest",
            *QUARTILES,
            "highest",
            "whisker_low",
            "whisker_high",
            "outliers",
            "skew",
        )
    )


def with_cumulative_shares(
    df: DataFrame, group_col: str, amount_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's `rank` by descending amount, `share` and `cumulative_share` within its group.

    A window over a whole group would run in a single task. Instead, the rows are range-partitioned,
    each partition is ranked independently, and the totals of the preceding partitions are added as offsets.
    """
    order_by = [desc(amount_col), col(tiebreak_col)]
    partitioned = _partition_by_range(df, group_col, order_by)

    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(group_col, "range")
        .agg(expr("count(*) AS size"), F.sum(amount_col).alias("subtotal"))
        .select(
            group_col,
            "range",
            zeroifnull(F.sum("size").over(preceding_window)).alias("rows_before"),
            zeroifnull(F.sum("subtotal").over(preceding_window)).alias("amount_before"),
            F.sum("subtotal").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the offsets have at most one row per shuffle partition, plus one per group.
    return partitioned.join(broadcast(offsets), [group_col, "range"]).select(
        *df.columns,
        (col("rows_before") + count("*").over(cumulative_window)).alias("rank"),
        ratio(amount_col, "group_total").alias("share"),
        ratio(
            col("amount_before") + F.sum(amount_col).over(cumulative_window),
            "group_total",
        ).alias("cumulative_share"),
    )


def with_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, range-partitioned as in `with_cumulative_shares`. Null keys form their own group."""
    partitioned = _partition_by_range(df, group_col, order_by)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("range")
    )
    partition_counts = partitioned.groupBy(group_col, "range").count()
    offsets = partition_counts.select(
        struct(group_col, "range").alias("part"),
        (cumulative_count - col("count")).alias("rows_before"),
    )
    row_number = col("rows_before") + F.row_number().over(
        Window.partitionBy(group_col, "range").orderBy(*order_by)
    )
    return partitioned.join(offsets, struct(group_col, "range") == col("part")).select(
        *df.columns, row_number.alias(output_col)
    )


def _partition_by_range(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `range`.

    Range bounds are sampled, so the result is staged to keep the IDs stable across reads.
    """
    return stage_dataframe(
        df.repartitionByRange(col(group_col), *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
