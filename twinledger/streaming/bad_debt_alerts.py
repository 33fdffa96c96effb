"""Streaming alerts for loans reported as bad debt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from twinledger.operators.joins import lookup_join
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import LOAN
from twinledger.sources.scratch import Scratch
from twinledger.sources.versioned import hash_bucket_expr
from twinledger.streaming.feed import StreamingJob

ALERTS_SCHEMA = {
    "customer_id": "bigint",
    "account_no": "string",
    "manager_id": "bigint",
    "first_bad_date": "date",
    "last_bad_date": "date",
    "bad_dates": "bigint",
    "worst_debt_group": "int",
}
ALERT_KEY = ("customer_id", "account_no")


def summarize_bad_loans(loan_ledger_df: DataFrame, bad_debt_group: int) -> DataFrame:
    """Aggregate each loan's bad debt date range, date count and worst debt group, including recovered loans."""
    return (
        loan_ledger_df.filter(col("debt_group") >= bad_debt_group)
        .groupBy("account_no")
        .agg(
            expr("min(snapshot_date) AS first_bad_date"),
            expr("max(snapshot_date) AS last_bad_date"),
            expr("bigint(size(collect_set(snapshot_date))) AS bad_dates"),
            expr("max(debt_group) AS worst_debt_group"),
        )
    )


def build_holder_alerts(
    loans_df: DataFrame, loan_accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Build one alert per loan and account holder, excluding holders missing from `customers_df`."""
    holders_df = lookup_join(
        loan_accounts_df.select(*ALERT_KEY), loans_df, ["account_no"]
    ).distinct()
    return holders_df.join(customers_df, "customer_id").select(*ALERTS_SCHEMA)


def stream_bad_debt_alerts(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain one alert per customer and loan that has been in bad debt, for their relationship manager.

    Rows below the bad debt threshold are filtered out at the scan. The state store holds one row
    per bad loan, including its bad debt dates.
    """
    job = StreamingJob("bad_debt_alerts", spark, location, settings, output)
    bucket_expr = hash_bucket_expr(settings.feeds.buckets, *ALERT_KEY)
    table = job.table("bad_debt_alerts", ALERTS_SCHEMA, bucket_expr, keys=ALERT_KEY)
    dimension_dfs = job.bank.tables("loan_accounts", "customers")

    def process_batch(
        changed_loans_df: DataFrame, _batch_id: int, scratch: Scratch
    ) -> None:
        table.commit(
            build_holder_alerts(scratch.stage(changed_loans_df), *dimension_dfs)
        )

    job.run(
        summarize_bad_loans(job.feed([LOAN]), settings.thresholds.bad_debt_group),
        process_batch,
        "update",
    )
    return table.read()
