"""Deduplicate, reconcile and model the balance history for the warehouse."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, struct, when

from twinledger.functions.money import total
from twinledger.operators.division import task_count
from twinledger.operators.joins import lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, AMOUNT_COLUMNS

LINE_KEYS = ("book", "snapshot_date", "account_no", "line_no")
# Columns that determine the latest version of a ledger line, in order of precedence.
VERSION_ORDER = ("loaded_at", *AMOUNT_COLUMNS, "debt_group")


class DuplicateKeyError(ValueError):
    """Raised when a master table contains a duplicate key."""


def require_unique_keys(master_tables: Mapping[str, DataFrame]) -> None:
    """Raise `DuplicateKeyError` if the first column of any table contains duplicates."""
    duplicates_per_table = (
        table.groupBy(col(table.columns[0]).alias("key"))
        .count()
        .filter("count > 1")
        .withColumn("table", lit(name))
        for name, table in master_tables.items()
    )
    if duplicate := reduce(DataFrame.union, duplicates_per_table).first():
        raise DuplicateKeyError(
            f"table {duplicate.table} has key {duplicate.key} more than once"
        )


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each key with the `order_by` columns of its highest-sorting row. Nulls sort lowest.

    Using `max` allows partial aggregation before the shuffle, and is deterministic regardless of
    input partitioning, ordering or duplicates.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("newest"))
        .select(*keys, "newest.*")
    )


def get_latest_versions(ledger: DataFrame) -> DataFrame:
    """Deduplicate to the last loaded row per ledger line and date, breaking ties by the greatest values.

    Duplicates are rare, so the rows are repartitioned before aggregation. Each task gets a range
    partition of bounded size, ordered by date.
    """
    num_partitions = task_count(ledger.sparkSession, ledger.count())
    return newest(
        ledger.repartitionByRange(
            num_partitions, "snapshot_date", "account_no", "line_no"
        ),
        LINE_KEYS,
        VERSION_ORDER,
    )


def restatement_summary(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarise received and stored row counts, stored totals and the balance `correction` per book and date."""
    keys = ["book", "snapshot_date"]
    received_totals = received.groupBy(keys).agg(
        expr("count(*) AS received_rows"), total("balance").alias("raw_balance")
    )
    stored_totals = stored.groupBy(keys).agg(
        expr("count(*) AS stored_lines"),
        *(total(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    return received_totals.join(stored_totals, keys).selectExpr(
        *keys,
        "received_rows",
        "stored_lines",
        *AMOUNT_COLUMNS,
        "balance - raw_balance AS correction",
    )


def reconcile_ledger(
    ledger: DataFrame, register: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile totals per book and date: ledger_total - unassigned + overcounted = customer_total.

    Customer totals count an account once for each of its register rows with a known customer.
    """
    holder_counts = (
        register.join(customers, "customer_id", "left_semi")
        .groupBy(*ACCOUNT_KEY)
        .agg(expr("count(*) AS claims"))
    )
    is_unassigned = col("claims").isNull()
    return (
        lookup_join(ledger, holder_counts, ACCOUNT_KEY, "left")
        .groupBy("book", "snapshot_date")
        .agg(
            total("balance").alias("ledger_total"),
            total("balance", where=is_unassigned).alias("unassigned"),
            count_distinct(when(is_unassigned, col("account_no"))).alias(
                "unassigned_accounts"
            ),
            total(expr("balance * (claims - 1)"), where=expr("claims > 1")).alias(
                "overcounted"
            ),
        )
        .withColumn("customer_total", expr("ledger_total - unassigned + overcounted"))
    )


def account_owners(
    register: DataFrame, customers: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve each account's dimension keys: the lowest known customer ID, with that customer's branch and product.

    Keys missing from their dimension table become null.
    """
    known_branches = branches.selectExpr("branch_id", "branch_id AS known_branch")
    known_products = products.selectExpr(
        "product_code", "product_code AS known_product"
    )
    customer_branches = customers.join(known_branches, "branch_id", "left").select(
        "customer_id", "known_branch"
    )
    return (
        register.join(known_products, "product_code", "left")
        .join(customer_branches, "customer_id")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            expr(
                "min(struct(customer_id, product_code IS NULL, product_code, known_branch, known_product)) AS o"
            )
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "o.customer_id",
            "o.known_branch AS branch_id",
            "o.known_product AS product_code",
        )
    )


def build_balance_fact(ledger: DataFrame, owners: DataFrame) -> DataFrame:
    """Build the balance fact table at account and date grain, so it sums to the ledger total along any dimension."""
    return (
        ledger.groupBy("snapshot_date", *ACCOUNT_KEY)
        .agg(total("balance").alias("balance"), F.max("debt_group").alias("debt_group"))
        .join(owners, list(ACCOUNT_KEY), "left")
        .select("snapshot_date", *owners.columns, "balance", "debt_group")
    )
