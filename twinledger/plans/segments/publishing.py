"""The published segment table, `<output>/segments`, partitioned by as-of date.

The publish, backfill and refresh jobs all write to the same table, so they can share an output. Each write
creates a new version of the date partition; `sources.retention.expire` expires the old versions.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twinledger.functions.dates import load_delay_days, snapshot_date_filter
from twinledger.functions.rules import LABEL_COLUMN, PRIORITY_COLUMN, TOTAL_VALUE_COLUMN
from twinledger.operators.books import filter_books_by_customers, find_account_holders
from twinledger.operators.portfolio import balance_aggregates
from twinledger.operators.segmentation import published_rows
from twinledger.plans.run import Run, SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.published import DatePartitionedTable
from twinledger.sources.schemas import SEGMENTS_SCHEMA
from twinledger.sources.scratch import Scratch, resolve_output_folder, stage_dataframe


def segment_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{folder}/segments", SEGMENTS_SCHEMA)


def publish_segments(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    catalog_table: str | None = None,
) -> DataFrame:
    """Publish the segments for the as-of date, replacing only that partition. This is the nightly job.

    If `catalog_table` is set, the current version of every partition can be queried in SQL under that name.
    """
    run = SegmentationRun(spark, location, settings)
    table = segment_table(spark, resolve_output_folder(spark, output, "segments"))
    _publish_date(run, table, run.as_of)
    if catalog_table:
        table.register(catalog_table)
    return table.read([run.as_of])


def load_published_segments(run: Run, folder: str) -> DataFrame:
    """Load the as-of date's segments with each customer's branch and manager, publishing them first if missing."""
    table = segment_table(run.spark, folder)
    if not table.is_complete(run.as_of):
        _publish_date(run, table, run.as_of)
    assignments_df = run.bank["customers"].select(
        "customer_id", "branch_id", "manager_id"
    )
    return table.read([run.as_of]).join(assignments_df, "customer_id", "left")


def materialize_segments(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the previous month-end and the as-of date, rerun the as-of date, and read the table back."""
    run = SegmentationRun(spark, location, settings)
    table = segment_table(spark, resolve_output_folder(spark, output, "segments"))
    for as_of in (*filter(None, [run.close_before(run.as_of)]), run.as_of, run.as_of):
        _publish_date(run, table, as_of)
    return table.read().select(
        "as_of_date", "customer_id", TOTAL_VALUE_COLUMN, PRIORITY_COLUMN, LABEL_COLUMN
    )


def segment_backfill(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill the missing month-end partitions and return totals by date and segment.

    The dates in each batch share one scan of the customer and account tables. An interruption loses
    at most the batch in progress.
    """
    run = SegmentationRun(spark, location, settings)
    table = segment_table(spark, resolve_output_folder(spark, output, "segments"))
    for dates in batched(
        [as_of for as_of in run.closing_dates if not table.is_complete(as_of)],
        dates_per_pass,
    ):
        table.write(run.published(dates), dates)
    segments_df = table.read(run.closing_dates)
    return segments_df.groupBy("as_of_date", PRIORITY_COLUMN).agg(
        expr("count(*) AS customers"), *balance_aggregates()
    )


def upsert_affected_customers(
    run: Run, table: DatePartitionedTable, updates_df: DataFrame
) -> DataFrame:
    """Upsert the as-of date's segments for customers affected by new ledger rows, and return those customers.

    Each customer is recomputed from all their rows in the run's ledger, so the upsert is idempotent.
    """
    books, dates = run.books(), [run.as_of]
    if not table.is_complete(run.as_of):
        raise LookupError(f"no segments are published for {run.as_of}")
    affected_df = stage_dataframe(
        find_account_holders(
            updates_df.filter(snapshot_date_filter(dates)),
            books.register,
            run.bank["customers"],
        )
    )
    with Scratch(run.spark) as scratch:
        recomputed_df = published_rows(
            affected_df,
            filter_books_by_customers(affected_df, books, scratch),
            dates,
            run.settings.thresholds,
        )
        table.write(
            table.read(dates)
            .join(affected_df, "customer_id", "left_anti")
            .unionByName(recomputed_df),
            dates,
        )
    return affected_df


def segment_late_refresh(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Apply late-arriving rows to the as-of date's segments and return each customer's before and after values.

    If the partition is missing, it is first published without the late rows to reproduce the nightly load.
    """
    run = Run(spark, location, settings)
    table = segment_table(spark, resolve_output_folder(spark, output, "segments"))
    books, dates = run.books(), [run.as_of]
    is_late = load_delay_days() > settings.feeds.on_time_days

    if not table.is_complete(run.as_of):
        on_time_books = books._replace(ledger=books.ledger.filter(~is_late))
        table.write(
            published_rows(
                run.bank["customers"], on_time_books, dates, settings.thresholds
            ),
            dates,
        )
    first_run_df = table.read(dates).select(
        "customer_id", TOTAL_VALUE_COLUMN, PRIORITY_COLUMN
    )
    before_df = stage_dataframe(
        first_run_df.toDF("customer_id", "first_value", "first_priority")
    )
    affected_df = upsert_affected_customers(
        run, table, books.ledger.filter(is_late)
    ).selectExpr("customer_id", "true AS touched")
    return (
        table.read(dates)
        .join(before_df, "customer_id")
        .join(affected_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "touched IS NOT NULL AS refreshed",
            "first_value",
            "first_priority",
            TOTAL_VALUE_COLUMN,
            PRIORITY_COLUMN,
        )
    )


def _publish_date(run: Run, table: DatePartitionedTable, as_of: date | None) -> None:
    table.write(run.published([as_of]), [as_of])
