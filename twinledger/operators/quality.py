"""Data quality checks for raw tables. Failing rows are reported and quarantined, but segmentation still uses them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    when,
)

from twinledger.functions.dates import Dates, date_array
from twinledger.operators.books import account_balances
from twinledger.operators.joins import lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, AMOUNT_COLUMNS
from twinledger.sources.scratch import stage_dataframe

LINE_KEYS = ["snapshot_date", "account_no", "line_no"]


def null_profile(name: str, table: DataFrame) -> DataFrame:
    """Return the row count and null count for each column of a table."""
    null_counts = [
        f"count(*) - count({column}) AS {column}" for column in table.columns
    ]
    return (
        table.selectExpr("count(*) AS row_count", *null_counts)
        .unpivot("row_count", table.columns, "column_name", "null_count")
        .select(lit(name).alias("table_name"), "column_name", "row_count", "null_count")
    )


@dataclass(frozen=True)
class TableValidation:
    """A table, its rows enriched with the columns the checks need (`evidence`), and each check's failure condition."""

    table: DataFrame
    evidence: DataFrame
    checks: dict[str, str]

    def failing_rows(self) -> DataFrame:
        """Return the rows that fail any check, with the check names in `failed_checks`."""
        check_names_sql = ", ".join(
            f"if({condition}, '{check}', NULL)"
            for check, condition in self.checks.items()
        )
        invalid_df = self.evidence.filter(" OR ".join(self.checks.values()))
        return invalid_df.selectExpr(
            *self.table.columns,
            f"array_compact(array({check_names_sql})) AS failed_checks",
        )

    def summary(self, name: str, failing_rows: DataFrame) -> DataFrame:
        """Return the checked and failed row counts for each check."""
        checked = self.table.selectExpr("true AS checked")
        outcomes = checked.unionByName(
            failing_rows.select("failed_checks"), allowMissingColumns=True
        )
        failure_counts = [
            f"count_if(array_contains(failed_checks, '{check}')) AS {check}"
            for check in self.checks
        ]
        return (
            outcomes.selectExpr("count_if(checked) AS checked_rows", *failure_counts)
            .unpivot("checked_rows", list(self.checks), "check_name", "failed_rows")
            .select(
                lit(name).alias("table_name"),
                "check_name",
                "checked_rows",
                "failed_rows",
            )
        )


def validate_customers(
    customers: DataFrame, branches: DataFrame, managers: DataFrame
) -> TableValidation:
    """Check the referential integrity of branch and manager ids. Nulls are allowed."""
    enriched = _with_found_flag(
        _with_found_flag(customers, branches, "branch_id"), managers, "manager_id"
    )
    checks = {
        "unknown_branch": "branch_id IS NOT NULL AND branch_id_found IS NULL",
        "unknown_manager": "manager_id IS NOT NULL AND manager_id_found IS NULL",
    }
    return TableValidation(customers, enriched, checks)


def validate_accounts(
    accounts: DataFrame, customers: DataFrame, products: DataFrame
) -> TableValidation:
    """Validate accounts. All rows of a duplicate account fail, even a joint one, since each adds its balance again."""
    duplicates = accounts.groupBy("account_no").count().filter("count > 1")
    enriched = lookup_join(accounts, duplicates, ["account_no"], "left")
    enriched = _with_found_flag(
        _with_found_flag(enriched, products, "product_code"), customers, "customer_id"
    )
    checks = {
        "repeated_account": "count > 1",
        "no_customer": "customer_id_found IS NULL",
        "no_product": "product_code_found IS NULL",
        "no_open_date": "open_date IS NULL",
        "closed_before_open": "close_date < open_date",
    }
    return TableValidation(accounts, enriched, checks)


def validate_balances(balances: DataFrame, accounts: DataFrame) -> TableValidation:
    """Validate balances. Invalid keys are staged first, which avoids shuffling the full rows when such keys are few."""
    duplicates = stage_dataframe(
        balances.groupBy(LINE_KEYS).count().filter("count > 1")
    )
    unregistered = stage_dataframe(
        balances.select("account_no")
        .distinct()
        .join(accounts, "account_no", "left_anti")
    )
    flagged = unregistered.withColumn("is_unregistered", lit(True))
    enriched = balances.join(duplicates, LINE_KEYS, "left").join(
        flagged, "account_no", "left"
    )
    checks = {
        "repeated_line": "count > 1",
        "no_account": "is_unregistered",
        "null_amount": " OR ".join(f"{amount} IS NULL" for amount in AMOUNT_COLUMNS),
        "negative_balance": "balance < 0",
    }
    if "debt_group" in balances.columns:
        checks["invalid_debt_group"] = "coalesce(debt_group, 0) NOT IN (1, 2, 3, 4, 5)"
    return TableValidation(balances, enriched, checks)


def snapshot_gaps(
    ledger: DataFrame, register: DataFrame, dates_by_book: Mapping[str, Dates]
) -> DataFrame:
    """Find ranges of a book's snapshot dates on which an open, previously reported account has no row.

    Each reported date is compared with the account's next one, which avoids a cross join of accounts and dates.
    """
    calendar = coalesce(
        *(
            when(col("book") == book, date_array(days))
            for book, days in dates_by_book.items()
        )
    )
    account_status = register.groupBy(*ACCOUNT_KEY).agg(
        expr("bool_or(close_date IS NULL) AS is_open"),
        expr("max(close_date) AS last_closed"),
    )
    resumed_on = lead("snapshot_date").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("snapshot_date")
    )

    def is_missing(day: Column) -> Column:
        is_between = (day > col("snapshot_date")) & coalesce(
            day < col("resumed_on"), lit(True)
        )
        return is_between & (col("is_open") | (day < col("last_closed")))

    next_date = get(
        calendar, array_position(calendar, col("snapshot_date")).cast("int")
    )
    return (
        account_balances(ledger)
        .withColumn("resumed_on", resumed_on)
        .filter(~col("resumed_on").eqNullSafe(next_date))
        .join(account_status, list(ACCOUNT_KEY))
        .withColumn("missing", F.filter(calendar, is_missing))
        .filter("size(missing) > 0")
        .selectExpr(
            *ACCOUNT_KEY,
            "array_min(missing) AS gap_start",
            "array_max(missing) AS gap_end",
            "bigint(size(missing)) AS missing_dates",
            "balance AS last_balance",
            "resumed_on",
        )
    )


def _with_found_flag(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    return df.join(reference_df.selectExpr(key, f"true AS {key}_found"), key, "left")
