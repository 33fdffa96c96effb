"""Hourly data quality metrics for the balance feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from twinledger.functions.dates import load_delay_days
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import BOOKS
from twinledger.sources.scratch import Scratch
from twinledger.streaming.feed import StreamingJob

HOURLY_LOADS_SCHEMA = {
    "book": "string",
    "load_hour": "timestamp_ntz",
    "loaded_rows": "bigint",
    "late_rows": "bigint",
    "null_balances": "bigint",
    "max_delay_days": "int",
    "oldest_snapshot": "date",
}


def aggregate_hourly_loads(ledger_df: DataFrame, on_time_days: int) -> DataFrame:
    """Count loaded rows, late rows and null balances per book and load hour."""
    # Build the hour from its components, because date_trunc would convert through the session time zone.
    load_hour = expr(
        "make_timestamp_ntz(year(loaded_at), month(loaded_at), day(loaded_at), hour(loaded_at), 0, 0)"
    )
    return ledger_df.groupBy("book", load_hour.alias("load_hour")).agg(
        expr("count(*) AS loaded_rows"),
        count_if(load_delay_days() > on_time_days).alias("late_rows"),
        expr("count_if(balance IS NULL) AS null_balances"),
        F.max(load_delay_days()).alias("max_delay_days"),
        F.min("snapshot_date").alias("oldest_snapshot"),
    )


def stream_load_monitor(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count late and incomplete rows per hour to identify published dates that need reprocessing.

    The state store holds one row per book and hour.
    """
    job = StreamingJob("load_monitor", spark, location, settings, output)
    table = job.table(
        "load_monitor",
        HOURLY_LOADS_SCHEMA,
        "year(load_hour)",
        keys=["book", "load_hour"],
    )

    def process_batch(
        changed_hours_df: DataFrame, _batch_id: int, _scratch: Scratch
    ) -> None:
        table.commit(changed_hours_df)

    job.run(
        aggregate_hourly_loads(job.feed(BOOKS), settings.feeds.on_time_days),
        process_batch,
        "update",
    )
    return table.read()
