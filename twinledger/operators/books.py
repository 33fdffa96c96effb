"""Aggregate, join and filter accounts and their balances."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twinledger.functions.dates import Dates, snapshot_date_filter
from twinledger.functions.money import total
from twinledger.operators.division import KeyPartitioner
from twinledger.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, AMOUNT_COLUMNS
from twinledger.sources.scratch import Scratch


class Books(NamedTuple):
    """Input tables for customer features. `products` is required only to count product groups."""

    register: DataFrame
    ledger: DataFrame
    products: DataFrame | None = None


def account_balances(ledger: DataFrame, dates: Dates | None = None) -> DataFrame:
    """Return the summed amounts and highest debt group per account and date, treating nulls as 0.

    The ledger is always aggregated this way before a join, so a pooled account's many rows are
    combined map-side. A multi-date history is repartitioned by account number into partitions of
    bounded size.
    """

    def aggregate_balances(df: DataFrame) -> DataFrame:
        return df.groupBy("snapshot_date", *ACCOUNT_KEY).agg(
            *(total(amount).alias(amount) for amount in AMOUNT_COLUMNS),
            expr("max(coalesce(debt_group, 0)) AS debt_group"),
        )

    filtered_ledger = (
        ledger if dates is None else ledger.filter(snapshot_date_filter(dates))
    )
    if dates is not None and len(dates) <= 1:
        return aggregate_balances(filtered_ledger)
    return KeyPartitioner(filtered_ledger, "account_no").aggregate(
        filtered_ledger, aggregate_balances
    )


def join_account_history(
    holders: DataFrame, history: DataFrame, register: DataFrame
) -> DataFrame:
    """Join `holders`, which has one row per account and holder in `register`, to the account history."""
    if hot_keys := find_hot_keys(register, ACCOUNT_KEY):
        return salted_lookup_join(
            holders, history, ACCOUNT_KEY, hot_keys, spread_by="customer_id"
        )
    # An equality predicate would make `book` a join key and reshuffle a history already partitioned by account number.
    joined = holders.join(history.withColumnRenamed("book", "its_book"), "account_no")
    return joined.filter("book BETWEEN its_book AND its_book").drop("its_book")


def filter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the register or ledger rows whose account key appears in `accounts`."""
    return lookup_join(
        df, accounts.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi"
    )


def find_account_holders(
    ledger: DataFrame, register: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the customers who hold an account that appears in `ledger`."""
    return customers.join(
        filter_by_accounts(register, ledger).select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )


def filter_books_by_customers(
    customers: DataFrame, books: Books, scratch: Scratch
) -> Books:
    """Filter the books to a staged subset of customers.

    Their accounts are staged too, so the planner has size statistics for both. When they are small,
    it filters the register and the ledger during the scan instead of shuffling either.
    """
    accounts = scratch.stage(books.register.join(customers, "customer_id", "left_semi"))
    return books._replace(
        register=accounts, ledger=filter_by_accounts(books.ledger, accounts)
    )
