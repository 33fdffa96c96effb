"""Running totals per book and date, with resent rows deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from twinledger.functions.money import total
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import BOOKS, LEDGER_SCHEMA, TOTAL_TYPE
from twinledger.sources.scratch import Scratch
from twinledger.streaming.feed import StreamingJob, is_batch_applied

# A report is a ledger row without its load timestamp, so resent rows compare equal.
REPORTS_SCHEMA = {
    column: data_type
    for column, data_type in LEDGER_SCHEMA.items()
    if column != "loaded_at"
}
TOTALS_SCHEMA = {
    "book": "string",
    "snapshot_date": "date",
    "reports": "bigint",
    "balance": TOTAL_TYPE,
    "npl_balance": TOTAL_TYPE,
}


def book_totals(reports_df: DataFrame, bad_debt_group: int) -> DataFrame:
    return reports_df.groupBy("book", "snapshot_date").agg(
        expr("count(*) AS reports"),
        total("balance").alias("balance"),
        total("balance", where=col("debt_group") >= bad_debt_group).alias(
            "npl_balance"
        ),
    )


def stream_book_totals(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain total and bad debt balances per book and date, counting resent rows only once.

    Duplicates can arrive at any time, so every distinct report is stored in a date-partitioned table. Each
    batch is deduplicated against its dates' partitions; only new reports are appended and added to the totals.
    """
    job = StreamingJob("book_totals", spark, location, settings, output)
    seen_table = job.table("seen_reports", REPORTS_SCHEMA, "snapshot_date")
    totals_table = job.table("book_totals", TOTALS_SCHEMA, "year(snapshot_date)")

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        if not is_batch_applied(seen_table, batch_id):
            unseen_df = batch_df.distinct()
            if seen_table.partitions:
                # Staging provides size statistics, so a small batch of late rows can filter the stored partitions at scan time.
                unseen_df = scratch.stage(unseen_df)
                unseen_df = unseen_df.subtract(
                    seen_table.read(seen_table.partitions_of(unseen_df)).intersect(
                        unseen_df
                    )
                )
            seen_table.commit(unseen_df, batch_id=batch_id)
        if not is_batch_applied(totals_table, batch_id):
            subtotals_df = totals_table.read().union(
                book_totals(seen_table.last_added(), settings.thresholds.bad_debt_group)
            )
            agg_exprs = F.sum("reports").alias("reports"), *(
                total(name).alias(name) for name in ("balance", "npl_balance")
            )
            totals_table.commit(
                subtotals_df.groupBy("book", "snapshot_date").agg(*agg_exprs),
                totals_table.partitions,
                batch_id=batch_id,
            )

    job.run(job.feed(BOOKS).select(*REPORTS_SCHEMA), process_batch)
    return totals_table.read()
