"""Compute customer features for both books with one join of accounts to balances and one aggregation.

Every aggregate has a bounded size, and large customers are aggregated map-side, so even one with a third of all
accounts adds no cost beyond processing their rows. The plan includes only the steps the requested features need.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from twinledger.functions.dates import Dates, date_array, date_literal, start_date
from twinledger.functions.features import (
    ACCOUNT_COUNT_COLUMNS,
    REGISTER_COLUMNS,
    account_flags,
    register_features,
    snapshot_features,
)
from twinledger.operators import breadth
from twinledger.operators.books import Books, account_balances, join_account_history
from twinledger.operators.division import KeyPartitioner
from twinledger.operators.joins import lookup_join
from twinledger.settings import Thresholds
from twinledger.sources.schemas import ACCOUNT_KEY


def holder_features(
    books: Books, as_of: date | None, thresholds: Thresholds, names: Sequence[str]
) -> DataFrame:
    """Compute the requested features for every `customer_id` in the register, including unknown customers."""
    return _FeatureAggregator(books, [as_of], thresholds, names).on_one_date()


def customer_features(
    customers: DataFrame,
    books: Books,
    dates: Dates,
    thresholds: Thresholds,
    names: Sequence[str],
) -> DataFrame:
    """Compute the requested features per customer and `as_of_date`. Without accounts, numeric features are 0."""
    if not dates:
        customers, dates = customers.limit(0), [None]
    aggregator = _FeatureAggregator(books, dates, thresholds, names)
    if len(dates) == 1:
        result = customers.withColumn("as_of_date", date_literal(dates[0]))
        result = result.join(aggregator.on_one_date(), "customer_id", "left")
    else:
        result = aggregator.on_every_date(customers)
    feature_exprs = (
        name if name == "first_relationship_date" else f"coalesce({name}, 0) AS {name}"
        for name in names
    )
    return result.selectExpr("as_of_date", *customers.columns, *feature_exprs)


class _FeatureAggregator:
    """Prepares the register for a set of features and aggregates it per customer, for one date or many."""

    def __init__(
        self, books: Books, dates: Dates, thresholds: Thresholds, names: Sequence[str]
    ):
        self._register = books.register
        self._dates = dates
        self._names = names
        self._balances = account_balances(books.ledger, dates)
        self._snapshot_features = snapshot_features() | breadth.breadth_features()

        flags = account_flags(dates, thresholds)
        derived_columns = {"start_date": start_date(), "copies": lit(1), **flags}
        self._accounts = breadth.with_product_arrays(books, names).withColumns(
            derived_columns
        )
        if len(dates) > 1 or not ACCOUNT_COUNT_COLUMNS.isdisjoint(names):
            # Deduplicate to one row per account and holder, so distinct account counts become row counts
            # and duplicates do not fan out across dates.
            self._accounts = self._accounts.groupBy("customer_id", *ACCOUNT_KEY).agg(
                expr("min(start_date) AS start_date"),
                expr("count(*) AS copies"),
                *(expr(f"bool_or({flag}) AS {flag}") for flag in flags),
                *breadth.array_union_aggregates(names),
            )

    def on_one_date(self) -> DataFrame:
        accounts = self._accounts
        if not REGISTER_COLUMNS.issuperset(self._names):
            accounts = lookup_join(accounts, self._balances, ACCOUNT_KEY, "left")
        features = _select_features(
            self._snapshot_features | register_features(0, self._dates[0]), self._names
        )
        return accounts.groupBy("customer_id").agg(*features)

    def on_every_date(self, customers: DataFrame) -> DataFrame:
        """Aggregate register and snapshot features separately to avoid replicating accounts per date.

        Both are joined to the customer master as one row per customer and only then exploded by date, so the result
        is already partitioned by customer for windows over their history. Balances are shuffled twice in total:
        by account, then by holder.
        """
        names = set(self._names)
        if "worst_debt_group" in names:
            names |= {"num_loan_accounts", "num_historical_loan_accounts"}
        partitioner = KeyPartitioner(
            self._register, "customer_id", times=len(self._dates)
        )
        joined, feature_exprs = customers, []
        if register_names := sorted(names & REGISTER_COLUMNS):
            feature_array = array(
                *(
                    struct(
                        *_select_features(
                            register_features(*indexed_date), register_names
                        )
                    )
                    for indexed_date in enumerate(self._dates)
                )
            )
            per_customer = partitioner.aggregate(
                self._accounts,
                lambda df: df.groupBy("customer_id").agg(
                    feature_array.alias("by_position")
                ),
            )
            joined = joined.join(per_customer, "customer_id", "left")
            feature_exprs += [
                f"by_position[position].{name} AS {name}" for name in register_names
            ]
        if snapshot_names := sorted(names - REGISTER_COLUMNS):
            account_history = join_account_history(
                self._accounts, self._balances, self._register
            )
            features = _select_features(self._snapshot_features, snapshot_names)
            per_date = partitioner.aggregate(
                account_history,
                lambda df: df.groupBy("customer_id", "snapshot_date").agg(*features),
            )
            feature_map = map_from_entries(
                collect_list(struct("snapshot_date", struct(*snapshot_names)))
            )
            per_customer = per_date.groupBy("customer_id").agg(
                feature_map.alias("by_date")
            )
            joined = joined.join(per_customer, "customer_id", "left")
            feature_exprs += [
                f"by_date[as_of_date].{name} AS {name}" for name in snapshot_names
            ]

        result = joined.select(
            "*", posexplode(date_array(self._dates)).alias("position", "as_of_date")
        )
        result = result.selectExpr(*customers.columns, "as_of_date", *feature_exprs)
        if "worst_debt_group" in names:
            # The inner join drops loans without a balance snapshot, which count as debt group 0.
            default_debt_group = expr(
                "if(num_loan_accounts < num_historical_loan_accounts, 0, NULL)"
            )
            result = result.withColumn(
                "worst_debt_group", greatest("worst_debt_group", default_debt_group)
            )
        return result


def _select_features(
    features: Mapping[str, Column], names: Sequence[str]
) -> list[Column]:
    return [features[name].alias(name) for name in names]
