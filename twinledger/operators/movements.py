"""Account balance and debt group changes between consecutive month ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    get,
    when,
    zeroifnull,
)

from twinledger.functions.dates import date_array, snapshot_date_filter
from twinledger.functions.money import total
from twinledger.operators.division import KeyPartitioner
from twinledger.sources.schemas import ACCOUNT_KEY


def account_transitions(ledger: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return one row per account and pair of consecutive dates, if the account was reported on either date.

    `from_balance`, `from_group`, `to_balance` and `to_group` are null on a date without rows. Each
    ledger row is exploded into the transition it ends and the one it starts, so a single aggregation
    pairs them without a self-join or sort. Task count scales with the ledger, keeping task size bounded.
    """
    calendar = date_array(dates)
    position = array_position(calendar, col("snapshot_date")).cast("int")
    step = col("step")
    side_conditions = {"from": position == step, "to": position > step}

    def aggregate_transitions(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("step", explode(array(position - 1, position)))
            .filter(step.between(1, len(dates) - 1))
            .groupBy("step", *ACCOUNT_KEY)
            .agg(
                *(
                    F.sum(when(cond, zeroifnull("balance"))).alias(f"{side}_balance")
                    for side, cond in side_conditions.items()
                ),
                *(
                    F.max(when(cond, zeroifnull("debt_group"))).alias(f"{side}_group")
                    for side, cond in side_conditions.items()
                ),
            )
        )

    snapshots = ledger.filter(snapshot_date_filter(dates))
    return (
        KeyPartitioner(snapshots, "account_no", times=len(side_conditions))
        .aggregate(snapshots, aggregate_transitions)
        .withColumns(
            {"from_date": get(calendar, step - 1), "to_date": get(calendar, step)}
        )
        .drop("step")
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Compute the share of each debt group's accounts that roll into each group or leave the book (null `to_group`)."""
    transition_totals = (
        transitions.filter("from_group IS NOT NULL")
        .groupBy("from_date", "from_group", "to_group", "to_date")
        .agg(expr("count(*) AS accounts"), total("from_balance").alias("exposure"))
    )
    opening_count = F.sum("accounts").over(
        Window.partitionBy("from_date", "from_group")
    )
    return transition_totals.withColumn("roll_rate", col("accounts") / opening_count)


def flow_bridge(transitions: DataFrame) -> DataFrame:
    """Break down each period's balance change as opening + gained + increase - decrease - lost = closing."""
    before = col("from_balance")
    after = col("to_balance")
    return transitions.groupBy("to_date", "from_date").agg(
        total(before).alias("opening"),
        total(after, where=before.isNull()).alias("gained"),
        total(after - before, where=after > before).alias("increase"),
        total(before - after, where=after < before).alias("decrease"),
        total(before, where=after.isNull()).alias("lost"),
        total(after).alias("closing"),
    )
