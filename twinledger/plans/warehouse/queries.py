"""Queries and jobs on the raw tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.dates import load_delay_days
from twinledger.functions.rules import PRIORITY_COLUMN, TOTAL_VALUE_COLUMN
from twinledger.operators import calendar, cleansing, quality, warehouse
from twinledger.plans.run import Run, SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Layout, Settings
from twinledger.sources.bank import Bank
from twinledger.sources.files import StoragePath, reads_from
from twinledger.sources.published import publish_dataset, publish_datasets
from twinledger.sources.schemas import (
    BOOKS,
    LEDGER_SCHEMA,
    SEGMENTATION_TABLES,
    TABLE_SCHEMAS,
)
from twinledger.sources.scratch import resolve_output_folder
from twinledger.sources.versioned import VersionedTable


def scan_bank_tables(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the six input tables, validate their schemas, and return row and null counts per column.

    Every file is first validated on the executors. A missing column or type mismatch raises an error naming the file.
    """
    tables = Bank(spark, location, settings.layout).tables(*SEGMENTATION_TABLES)
    return reduce(
        DataFrame.union, map(quality.null_profile, SEGMENTATION_TABLES, tables)
    )


def as_of_date(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each book's latest snapshot date and the reporting date that both have reached.

    If the history is partitioned by date, only each book's latest non-empty partition is read.
    """
    run = SegmentationRun(spark, location, settings)
    return calendar.latest_dates(
        *(run.bank.ledger([book], [run.calendar.latest(book)]) for book in BOOKS)
    )


def snapshot_slice(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw deposit and loan balance rows for the as-of date, without forward-filling."""
    return Run(spark, location, settings).snapshot().drop("loaded_at")


def validate_bank_tables(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count duplicate keys, foreign key violations and invalid values per table and check.

    Failing rows are copied to `output/quarantine/<table>`, replacing its previous contents.
    """
    bank = Bank(spark, location, settings.layout)
    bank.tables(*TABLE_SCHEMAS)
    validations = {
        "customers": quality.validate_customers(
            bank["customers"], bank["branches"], bank["managers"]
        )
    }
    for book in BOOKS:
        accounts_table = f"{book}_accounts"
        balances_table = f"{book}_balances"
        validations[accounts_table] = quality.validate_accounts(
            bank[accounts_table], bank["customers"], bank["products"]
        )
        validations[balances_table] = quality.validate_balances(
            bank[balances_table], bank[accounts_table]
        )

    folder = f"{resolve_output_folder(spark, output, 'validation')}/quarantine"
    quarantine_dfs = publish_datasets(
        spark,
        folder,
        {name: validation.failing_rows() for name, validation in validations.items()},
    )
    return reduce(
        DataFrame.union,
        (
            validation.summary(name, quarantine_dfs[name])
            for name, validation in validations.items()
        ),
    )


def snapshot_gaps(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find periods when an open account is missing from its book's snapshots, so its balance counts as zero."""
    run = SegmentationRun(spark, location, settings)
    return quality.snapshot_gaps(
        run.bank.ledger(),
        run.bank.register(),
        {book: run.dates(book) for book in BOOKS},
    )


def cleanse_bank_tables(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write cleansed copies of the six input tables and return each customer's value and segment before and after.

    Normalizes names and statuses, deduplicates account rows and drops superseded balance rows.
    `output` can then be used as the input location for any segmentation job, with the default layout.
    """
    raw_run = Run(spark, location, settings)
    folder = resolve_output_folder(spark, output, "cleansed")
    output_paths = [
        StoragePath(spark, folder) / f"{name}.parquet" for name in SEGMENTATION_TABLES
    ]
    if any(
        reads_from(df, output_paths) for df in raw_run.bank.tables(*SEGMENTATION_TABLES)
    ):
        raise ValueError("the cleansed tables must not replace their input")
    cleansed_dfs = {
        "customers": cleansing.clean_customers(raw_run.bank["customers"]),
        "products": raw_run.bank["products"],
    }
    for book in BOOKS:
        cleansed_dfs[f"{book}_accounts"] = cleansing.clean_accounts(
            raw_run.bank[f"{book}_accounts"]
        )
        cleansed_dfs[f"{book}_balances"] = cleansing.clean_balances(
            raw_run.bank[f"{book}_balances"]
        )
    publish_datasets(
        spark, folder, {f"{name}.parquet": df for name, df in cleansed_dfs.items()}
    )

    before_df = (
        raw_run.segments()
        .select("customer_id", TOTAL_VALUE_COLUMN, PRIORITY_COLUMN)
        .toDF("customer_id", "raw_value", "raw_priority")
    )
    after_df = SegmentationRun(
        spark, folder, replace(settings, layout=Layout())
    ).segments()
    return after_df.join(before_df, "customer_id").selectExpr(
        "customer_id",
        "customer_name",
        "status",
        "raw_value",
        "raw_priority",
        f"{TOTAL_VALUE_COLUMN} AS clean_value",
        f"{PRIORITY_COLUMN} AS clean_priority",
    )


def star_model_load(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the reporting star schema and return its fact table, with one balance per account and date.

    Writes `dim_customers`, `dim_branches`, `dim_products` and `fact_balances`. The fact table is
    partitioned by snapshot date. Nothing is written if any dimension has duplicate keys.
    """
    bank = Bank(spark, location, settings.layout)
    bank.tables(*SEGMENTATION_TABLES, "branches")
    dimensions = {name: bank[name] for name in ("customers", "branches", "products")}
    warehouse.require_unique_keys(dimensions)

    folder = resolve_output_folder(spark, output, "star-model")
    publish_datasets(
        spark, folder, {f"dim_{name}": df for name, df in dimensions.items()}
    )
    fact_df = warehouse.build_balance_fact(
        bank.ledger(), warehouse.account_owners(bank.register(), **dimensions)
    )
    return publish_dataset(
        fact_df, folder, "fact_balances", partition_by="snapshot_date"
    )


def ledger_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the cleansed ledger table, which holds the latest version of each balance line per date."""
    return VersionedTable(
        spark,
        f"{folder}/balance_lines",
        LEDGER_SCHEMA,
        "snapshot_date",
        warehouse.LINE_KEYS,
        warehouse.VERSION_ORDER,
    )


def merge_delivery(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of balance lines, ignoring stale versions. Only the lines in the batch are written."""
    table.commit(warehouse.get_latest_versions(batch_df), rebalance=False)


def balance_restatement_merge(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Merge the nightly loads, then the late-arriving rows, into the cleansed ledger and summarize the restatements."""
    ledger_df = Bank(spark, location, settings.layout).ledger()
    table = ledger_table(spark, resolve_output_folder(spark, output, "restatements"))
    is_late = load_delay_days() > settings.feeds.on_time_days
    merge_delivery(table, ledger_df.filter(~is_late))
    merge_delivery(table, ledger_df.filter(is_late))
    table.compact(settings.feeds.max_folders)
    return warehouse.restatement_summary(ledger_df, table.read())


def balance_reconciliation(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile customer totals with the ledger per date, breaking out unassigned, joint and duplicate accounts."""
    bank = Bank(spark, location, settings.layout)
    return warehouse.reconcile_ledger(bank.ledger(), bank.register(), bank["customers"])
