"""Detect customer changes between two segmentations and derive the resulting care tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when, zeroifnull

from twinledger.functions.rules import PRIORITY_COLUMN, TOTAL_VALUE_COLUMN, first_match
from twinledger.operators.care import action
from twinledger.settings import CarePolicy
from twinledger.sources.schemas import TOTAL_TYPE, Schema

OPEN = "open"
REPLACE = "replace"
WITHDRAW = "withdraw"
INFORM = "inform"
# Columns that explain a segment change, in the order they are listed in `changed`.
REASON_COLUMNS = (
    "worst_debt_group",
    "value_segment",
    "relationship_segment",
    "product_segment",
    "life_cycle_segment",
    "risk_flag",
    "value_flag",
    "risk_segment",
    "has_collateral_loan",
)
CHANGES: Schema = {
    "customer_id": "bigint",
    "manager_id": "bigint",
    "from_date": "date",
    "to_date": "date",
    "from_priority": "int",
    "to_priority": "int",
    "from_action": "string",
    "to_action": "string",
    "task": "string",
    "changed": "string",
    "value_change": TOTAL_TYPE,
}


def segment_changes(
    before: DataFrame, after: DataFrame, policy: CarePolicy
) -> DataFrame:
    """Return one row per customer whose final segment changed, with the `task` needed to update the CRM.

    A task is opened when an action becomes necessary, withdrawn when none is needed any more, and replaced when
    the action changes. Other changes are informational. A customer added to or removed from the master table has
    a null segment and a value of 0 on the missing side, so their task is opened or withdrawn by the same rules.
    """

    def select_state(segments: DataFrame, alias: str) -> DataFrame:
        state = struct(
            PRIORITY_COLUMN,
            TOTAL_VALUE_COLUMN,
            action(policy).alias("action"),
            *REASON_COLUMNS
        )
        return segments.select("customer_id", state.alias(alias))

    old, new = col("old"), col("new")
    task_conditions = {
        INFORM: old["action"].eqNullSafe(new["action"]),
        OPEN: old["action"].isNull(),
        WITHDRAW: new["action"].isNull(),
    }
    reasons = (when(~old[name].eqNullSafe(new[name]), name) for name in REASON_COLUMNS)
    joined = select_state(before, "old").join(
        select_state(after, "new"), "customer_id", "full"
    )
    return joined.filter(~old[PRIORITY_COLUMN].eqNullSafe(new[PRIORITY_COLUMN])).select(
        "customer_id",
        old[PRIORITY_COLUMN].alias("from_priority"),
        new[PRIORITY_COLUMN].alias("to_priority"),
        old["action"].alias("from_action"),
        new["action"].alias("to_action"),
        first_match(task_conditions, REPLACE).alias("task"),
        concat_ws(",", *reasons).alias("changed"),
        (zeroifnull(new[TOTAL_VALUE_COLUMN]) - zeroifnull(old[TOTAL_VALUE_COLUMN]))
        .cast(TOTAL_TYPE)
        .alias("value_change"),
    )


def apply_tasks(actions: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge one batch of changes into a table of `customer_id` and `action`. The operation is idempotent."""
    tasks = changes.filter(col("task") != INFORM)
    unchanged = actions.select("customer_id", "action").join(
        tasks, "customer_id", "left_anti"
    )
    return unchanged.union(
        tasks.filter(col("task") != WITHDRAW).select("customer_id", "to_action")
    )
