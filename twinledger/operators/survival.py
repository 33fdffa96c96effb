"""Survival analysis of customer tenure, treating ongoing relationships as right-censored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    desc,
    expr,
    floor,
    greatest,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from twinledger.functions.dates import date_literal, is_active, start_date

DAYS_PER_MONTH = 30


def relationship_spans(register: DataFrame, as_of: date | None) -> DataFrame:
    """Compute the churn flag `have_left` and `tenure_month` for each customer whose relationship began by `as_of`.

    Tenure runs from the earliest account start date to the latest close date, or to `as_of` if any account
    is active. Gaps between accounts do not count as churn, and negative durations are clamped to zero.
    """
    as_of_date = date_literal(as_of)
    relationships = register.groupBy("customer_id").agg(
        F.min(start_date()).alias("began"),
        (~bool_or(is_active(as_of))).alias("have_left"),
        F.max("close_date").alias("last_closing"),
    )
    tenure_days = datediff(
        when(col("have_left"), col("last_closing")).otherwise(as_of_date), "began"
    )
    tenure_month = floor(greatest(tenure_days, lit(0)) / DAYS_PER_MONTH).cast("int")
    return relationships.filter(col("began") <= as_of_date).select(
        "customer_id", "have_left", tenure_month.alias("tenure_month")
    )


def survival_curves(tenures: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group at each tenure month with a churned or censored customer.

    `reached` is the size of the risk set, and `survival` is the probability of surviving beyond that month. The windows
    run over one row per group and month, regardless of group size. Null keys form their own group.
    """
    monthly_counts = tenures.groupBy(*group_cols, "tenure_month").agg(
        expr("count_if(have_left) AS leavers"),
        expr("count_if(NOT have_left) AS stayers"),
    )
    risk_set_window = Window.partitionBy(*group_cols).orderBy(desc("tenure_month"))
    cumulative_window = Window.partitionBy(*group_cols).orderBy("tenure_month")
    return (
        monthly_counts.withColumn(
            "reached", expr("sum(leavers + stayers)").over(risk_set_window)
        )
        .withColumn(
            "survival", product(expr("1 - leavers / reached")).over(cumulative_window)
        )
        .select(
            *group_cols, "tenure_month", "reached", "leavers", "stayers", "survival"
        )
    )


def estimate_churn_risk(
    tenures: DataFrame,
    curves: DataFrame,
    group_cols: Sequence[str],
    horizon_months: int,
) -> DataFrame:
    """Estimate `leaving_risk`, each active customer's churn probability within `horizon_months`, from their group's curve."""
    horizon_window = (
        Window.partitionBy(*group_cols)
        .orderBy("tenure_month")
        .rangeBetween(0, horizon_months)
    )
    churn_probability = 1 - try_divide(
        F.min("survival").over(horizon_window), "survival"
    )
    join_key = struct(*group_cols, "tenure_month").alias("place")
    churn_risks = curves.select(join_key, churn_probability.alias("leaving_risk"))
    return (
        tenures.filter("NOT have_left")
        .select("*", join_key)
        .join(churn_risks, "place")
        .drop("place", "have_left")
    )
