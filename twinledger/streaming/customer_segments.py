"""Current customer segments, updated incrementally from the balance feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twinledger.functions.dates import snapshot_date_filter
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    PRIORITY_COLUMN,
)
from twinledger.operators.books import (
    Books,
    account_balances,
    filter_books_by_customers,
    find_account_holders,
)
from twinledger.operators.segmentation import segment_customers
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import (
    AMOUNT_COLUMNS,
    BOOKS,
    SEGMENTS_SCHEMA,
    TOTAL_TYPE,
)
from twinledger.sources.scratch import Scratch
from twinledger.sources.versioned import hash_bucket_expr
from twinledger.streaming.feed import StreamingJob, is_batch_applied

SUBTOTALS_SCHEMA = {
    "snapshot_date": "date",
    "book": "string",
    "account_no": "string",
    **dict.fromkeys(AMOUNT_COLUMNS, TOTAL_TYPE),
    "debt_group": "int",
}
CURRENT_SEGMENTS_SCHEMA = {
    column: SEGMENTS_SCHEMA[column]
    for column in (
        "customer_id",
        "as_of_date",
        DEPOSIT_BALANCE_COLUMN,
        LOAN_BALANCE_COLUMN,
        "worst_debt_group",
        PRIORITY_COLUMN,
        LABEL_COLUMN,
    )
}


class StreamingSegments:
    """Maintains the `current` segments and the account `subtotals` (per batch and date) they are derived from."""

    def __init__(self, job: StreamingJob, settings: Settings):
        self._customers, self._products = job.bank.tables("customers", "products")
        self._register = job.bank.register()
        self._limits = settings.thresholds
        bucket_expr = hash_bucket_expr(settings.feeds.buckets, "customer_id")
        self.subtotals = job.table(
            "account_subtotals", SUBTOTALS_SCHEMA, "snapshot_date"
        )
        self.current = job.table(
            "current_segments",
            CURRENT_SEGMENTS_SCHEMA,
            bucket_expr,
            keys=["customer_id"],
        )

    @property
    def as_of(self) -> date | None:
        """The earlier of the feeds' latest snapshot dates, ignoring empty feeds."""
        return min(
            map(date.fromisoformat, self.subtotals.stamp.get("latest", {}).values()),
            default=None,
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        if not is_batch_applied(self.subtotals, batch_id):
            self._record(batch_df, batch_id)
        if not self.catch_up():
            self._refresh_holders(
                batch_df.filter(snapshot_date_filter([self.as_of])), scratch
            )

    def catch_up(self) -> bool:
        """Run a full refresh unless the stored segments match the as-of date. Return whether it ran."""
        if self.current.stamp.get("as_of") == str(self.as_of):
            return False
        segments_df = segment_customers(
            self._customers, self._books(), [self.as_of], self._limits
        )
        self.current.commit(segments_df, self.current.partitions, as_of=str(self.as_of))
        return True

    def _books(self) -> Books:
        return Books(
            self._register, self.subtotals.read([str(self.as_of)]), self._products
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_dates = dict(self.subtotals.stamp.get("latest", {}))
        for book, max_date in (
            batch_df.groupBy("book").agg(F.max("snapshot_date")).collect()
        ):
            latest_dates[book] = max(latest_dates.get(book, ""), max_date.isoformat())
        # Once both feeds have rows, the as-of date only moves forward, so earlier partitions can be dropped.
        cutoff_date = (
            min(latest_dates.values())
            if len(latest_dates) == len(BOOKS)
            else date.min.isoformat()
        )
        expired_partitions = [
            part for part in self.subtotals.partitions if part < cutoff_date
        ]
        subtotals_df = account_balances(
            batch_df.filter(col("snapshot_date") >= cutoff_date)
        )
        self.subtotals.commit(
            subtotals_df, expired_partitions, batch_id=batch_id, latest=latest_dates
        )

    def _refresh_holders(self, updates_df: DataFrame, scratch: Scratch) -> None:
        updates_df = scratch.stage(updates_df.select("book", "account_no").distinct())
        if updates_df.isEmpty():
            return
        holders_df = scratch.stage(
            find_account_holders(updates_df, self._register, self._customers)
        )
        segments_df = segment_customers(
            holders_df,
            filter_books_by_customers(holders_df, self._books(), scratch),
            [self.as_of],
            self._limits,
        )
        self.current.commit(segments_df)


def stream_customer_segments(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each customer's current segment from the two balance feeds.

    A batch that changes the as-of date triggers a full refresh; other batches update only the affected customers.
    """
    job = StreamingJob("customer_segments", spark, location, settings, output)
    segments = StreamingSegments(job, settings)
    job.run(job.feed(BOOKS).select(*SUBTOTALS_SCHEMA), segments.apply)
    segments.catch_up()
    return segments.current.read()
