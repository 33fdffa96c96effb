"""Snapshot dates and the reporting dates derived from them."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def latest_dates(deposit_balances: DataFrame, loan_balances: DataFrame) -> DataFrame:
    """Return one row with each book's latest snapshot date and the earlier of the two, ignoring empty books."""
    deposits = deposit_balances.selectExpr("max(snapshot_date) AS deposit")
    loans = loan_balances.selectExpr("max(snapshot_date) AS loan")
    return deposits.unionByName(loans, allowMissingColumns=True).selectExpr(
        "max(deposit) AS latest_deposit_date",
        "max(loan) AS latest_loan_date",
        "least(max(deposit), max(loan)) AS as_of_date",
    )


def rows_by_date(tables: Mapping[str, DataFrame]) -> dict[str, dict[date, int]]:
    """Count each table's rows per snapshot date, in date order, with a single scan of that column."""
    counts: dict[str, dict[date, int]] = {name: {} for name in tables}
    date_dfs = (
        table.select(lit(name).alias("name"), "snapshot_date").dropna()
        for name, table in tables.items()
    )
    for name, day, row_count in sorted(
        reduce(DataFrame.union, date_dfs)
        .groupBy("name", "snapshot_date")
        .count()
        .collect()
    ):
        counts[name][day] = row_count
    return counts


def month_ends(dates: Iterable[date]) -> list[date]:
    """Return the latest of `dates` in each calendar month, in ascending order."""
    return list({(day.year, day.month): day for day in sorted(dates)}.values())
