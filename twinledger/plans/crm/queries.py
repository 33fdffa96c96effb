"""The CRM change feed, written to `<output>/crm_feed` with one delivery per pair of published dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.dates import date_literal
from twinledger.operators.changes import CHANGES, segment_changes
from twinledger.plans.run import Run
from twinledger.plans.segments.publishing import segment_table
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.editions import VersionStore
from twinledger.sources.files import StoragePath, literal
from twinledger.sources.published import create_empty_df
from twinledger.sources.schemas import to_ddl
from twinledger.sources.scratch import resolve_output_folder


def crm_change_feed(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    published: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Publish segment changes between two dates to the CRM, with reasons and the care tasks to open, replace or withdraw.

    `to_date` defaults to the as-of date and `from_date` to the last month-end close before `to_date`'s month; if there
    is none, nothing is published and the result is empty. Segments are read from `published`, the output folder of
    `publish_segments` (`output` by default). Only dates missing from it are segmented and published first.

    A rerun replaces the delivery for the same date pair, which becomes visible to `read_delivery` only once complete.
    Manager assignments come from the current customer table.
    """
    run = Run(spark, location, settings)
    output_folder = resolve_output_folder(spark, output, "crm")
    to_date = to_date or run.as_of
    from_date = from_date or run.close_before(to_date)
    if not (from_date and to_date):
        return create_empty_df(spark, CHANGES)
    if from_date >= to_date:
        raise ValueError(
            f"a delivery leads from an earlier date to a later one, not from {from_date} to {to_date}"
        )

    table = segment_table(spark, published or output_folder)
    if missing_dates := [
        day for day in (from_date, to_date) if not table.is_complete(day)
    ]:
        table.write(run.published(missing_dates), missing_dates)
    changes = segment_changes(
        table.read([from_date]), table.read([to_date]), settings.care
    )
    changes_with_manager = changes.join(
        run.bank["customers"].select("customer_id", "manager_id"), "customer_id", "left"
    )
    delivery = changes_with_manager.withColumns(
        {"from_date": date_literal(from_date), "to_date": date_literal(to_date)}
    )
    with _delivery_editions(
        spark, output_folder, from_date, to_date
    ).publishing() as version:
        delivery.select(*CHANGES).hint("rebalance").write.parquet(version.location)
    return read_delivery(spark, output_folder, from_date, to_date)


def list_deliveries(spark: SparkSession, output: str) -> list[tuple[date, date]]:
    """List the date pairs that have a complete delivery, in sorted order."""
    folder_names = (StoragePath(spark, output) / "crm_feed").glob(
        "????-??-??_????-??-??"
    )
    date_pairs = (
        (date.fromisoformat(name[:10]), date.fromisoformat(name[11:]))
        for name in folder_names
    )
    return [
        pair
        for pair in date_pairs
        if _delivery_editions(spark, output, *pair).current()
    ]


def read_delivery(
    spark: SparkSession, output: str, from_date: date, to_date: date
) -> DataFrame:
    """Read the latest complete delivery for a date pair, raising `FileNotFoundError` if there is none."""
    version = _delivery_editions(spark, output, from_date, to_date).require_current()
    return spark.read.schema(to_ddl(CHANGES)).parquet(literal(version.folder.location))


def _delivery_editions(
    spark: SparkSession, output: str, from_date: date, to_date: date
) -> VersionStore:
    return VersionStore(
        StoragePath(spark, output) / "crm_feed" / f"{from_date}_{to_date}"
    )
