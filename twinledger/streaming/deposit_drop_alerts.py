"""Customer retention alerts for sharp drops in large deposit balances.

State is a table of balance changes, each pairing an account's balance on one date with its next snapshot
date and balance. It is partitioned by that next date; an account's latest balance has no successor yet
and is stored in the `OPEN` partition. An incoming row affects only its own account's changes that end on or
after its date. A nightly load therefore touches the `OPEN` partition, and a late row a single account,
regardless of history length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from twinledger.functions.money import Proportion, relative_change, total
from twinledger.settings import DEFAULT_SETTINGS, FeedPolicy, Settings
from twinledger.sources.schemas import DEPOSIT, TOTAL_TYPE
from twinledger.sources.scratch import Scratch
from twinledger.sources.versioned import VersionedTable
from twinledger.streaming.feed import StreamingJob, is_batch_applied

BALANCE_CHANGES_SCHEMA = {
    "account_no": "string",
    "snapshot_date": "date",
    "previous_date": "date",
    "previous_balance": TOTAL_TYPE,
    "balance": TOTAL_TYPE,
}
BALANCE_CHANGE_KEY = ["account_no", "snapshot_date"]
ALERTS_SCHEMA = {**BALANCE_CHANGES_SCHEMA, "balance_change": "double"}


def recompute_balance_changes(changes_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add new ledger rows to the starting balances in `changes_df` and recompute the changes between snapshots."""
    start_balances_df = changes_df.select(
        "account_no", "previous_date", "previous_balance"
    )
    account_window = Window.partitionBy("account_no").orderBy("previous_date")
    return (
        start_balances_df.union(
            batch_df.select("account_no", "snapshot_date", "balance")
        )
        .groupBy("account_no", "previous_date")
        .agg(total("previous_balance").alias("previous_balance"))
        .withColumn("snapshot_date", lead("previous_date").over(account_window))
        .withColumn("balance", lead("previous_balance").over(account_window))
    )


def detect_sharp_drops(changes_df: DataFrame, policy: FeedPolicy) -> DataFrame:
    """Return changes where a balance of at least `drop_floor` falls to at most `drop_to` of its previous value."""
    previous_balance = col("previous_balance")
    balance = col("balance")
    drops_df = changes_df.filter(
        (previous_balance >= policy.drop_floor)
        & (Proportion(balance, previous_balance) <= policy.drop_to)
    )
    return drops_df.withColumn(
        "balance_change", relative_change(balance, previous_balance)
    )


def stream_deposit_drop_alerts(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Alert when a large deposit balance drops sharply between snapshots, and update alerts as late rows arrive."""
    job = StreamingJob("deposit_drop_alerts", spark, location, settings, output)
    changes_table = job.table(
        "deposit_moves",
        BALANCE_CHANGES_SCHEMA,
        "snapshot_date",
        keys=BALANCE_CHANGE_KEY,
    )
    alerts_table = job.table(
        "deposit_drop_alerts", ALERTS_SCHEMA, "snapshot_date", keys=BALANCE_CHANGE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        if not is_batch_applied(changes_table, batch_id):
            changes_table.commit(
                recompute_balance_changes(
                    _get_affected_changes(changes_table, batch_df, scratch), batch_df
                ),
                batch_id=batch_id,
            )
        recomputed_df = changes_table.last_added()
        alerts_df = detect_sharp_drops(recomputed_df, settings.feeds)
        alerts_table.revise(
            alerts_df,
            alerts_table.read()
            .join(recomputed_df, BALANCE_CHANGE_KEY, "left_semi")
            .join(alerts_df, BALANCE_CHANGE_KEY, "left_anti"),
        )

    job.run(
        job.feed([DEPOSIT]).select("account_no", "snapshot_date", "balance"),
        process_batch,
    )
    return alerts_table.read()


def _get_affected_changes(
    changes_table: VersionedTable, batch_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each account in the batch, return the changes that are open or end on or after its earliest batch date."""
    if not changes_table.partitions:
        return changes_table.read()
    accounts_df = scratch.stage(
        batch_df.groupBy("account_no").agg(F.min("snapshot_date").alias("since"))
    )
    (min_date,) = accounts_df.agg(F.min("since")).first()
    recent_changes_df = changes_table.read(
        [
            part
            for part in changes_table.partitions
            if min_date and part >= min_date.isoformat()
        ]
    )
    return recent_changes_df.join(accounts_df, "account_no").filter(
        "snapshot_date IS NULL OR snapshot_date >= since"
    )
