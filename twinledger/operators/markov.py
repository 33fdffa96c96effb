"""Markov chain projection from observed transitions over a small state space."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    transform_values,
    try_divide,
)


def project_markov_chain(
    initial_amounts: DataFrame, transitions: DataFrame, steps: int
) -> DataFrame:
    """Project the expected `amount` in each `state` at every `step` from 0 to `steps`.

    `initial_amounts` has `state` and `amount`. `transitions` has the count (`seen`) for each `from_state`
    and `to_state`, where a null `to_state` is a permanent exit. A state with no observed outgoing
    transitions is absorbing. Both inputs are small aggregates with one row per state or state pair,
    so the steps are computed in a single row rather than with one join per step.
    """
    inflows = _transition_probabilities(initial_amounts, transitions).filter(
        "to_state IS NOT NULL"
    )
    per_state = inflows.groupBy("to_state").agg(
        expr("sum(amount) AS amount"),
        expr("sort_array(collect_list(struct(from_state, chance))) AS sources"),
    )
    chain = per_state.selectExpr(
        "map_from_entries(collect_list(struct(to_state, amount))) AS start",
        "map_from_entries(collect_list(struct(to_state, sources))) AS sources",
    )

    def append_next_step(trajectory: Column, _step: Column) -> Column:
        current_amounts = element_at(trajectory, -1)

        def sum_inflows(_state: Column, sources: Column) -> Column:
            return aggregate(
                sources,
                lit(0.0),
                lambda acc, x: acc + current_amounts[x.from_state] * x.chance,
            )

        return concat(trajectory, array(transform_values("sources", sum_inflows)))

    trajectory = aggregate(
        array_repeat(lit(0), steps), array("start"), append_next_step
    )
    by_step = chain.select(posexplode(trajectory).alias("step", "amounts"))
    return by_step.select("step", explode("amounts").alias("state", "amount"))


def _transition_probabilities(
    initial_amounts: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Compute transition probabilities (`chance`), including a self-transition per state with its initial amount."""
    observed = transitions.selectExpr(
        "stack(2, from_state, to_state, seen, to_state, to_state, 0L)", "0D"
    )
    self_transitions = initial_amounts.selectExpr(
        "state AS from_state",
        "state AS to_state",
        "0L AS seen",
        "double(amount) AS amount",
    )
    grouped = self_transitions.union(observed).groupBy("from_state", "to_state")
    outgoing_count = F.sum("seen").over(Window.partitionBy("from_state"))
    return grouped.agg(
        expr("sum(seen) AS seen"), expr("sum(amount) AS amount")
    ).withColumn("chance", coalesce(try_divide("seen", outgoing_count), lit(1.0)))
