"""The latest known balance of each ledger line."""

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators.warehouse import newest
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import ACCOUNT_KEY, BOOKS, LEDGER_SCHEMA
from twinledger.sources.scratch import Scratch
from twinledger.sources.versioned import hash_bucket_expr
from twinledger.streaming.feed import StreamingJob

LINE_KEY = (*ACCOUNT_KEY, "line_no")
RECENCY_COLUMNS = ("snapshot_date", "loaded_at", "balance", "debt_group")
LATEST_BALANCES_SCHEMA = {
    column: LEDGER_SCHEMA[column] for column in (*LINE_KEY, *RECENCY_COLUMNS)
}


def stream_latest_balances(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest row for each ledger line, regardless of arrival order.

    A stored row is superseded only by a newer one, so late rows and replayed batches are safe.
    """
    job = StreamingJob("latest_balances", spark, location, settings, output)
    bucket_expr = hash_bucket_expr(settings.feeds.buckets, *LINE_KEY)
    table = job.table(
        "latest_balances",
        LATEST_BALANCES_SCHEMA,
        bucket_expr,
        keys=LINE_KEY,
        newest_by=RECENCY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int, _scratch: Scratch) -> None:
        table.commit(newest(batch_df, LINE_KEY, RECENCY_COLUMNS))

    job.run(job.feed(BOOKS).select(*LATEST_BALANCES_SCHEMA), process_batch)
    return table.read()
