"""Groups of customers connected by joint accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from twinledger.functions.money import total
from twinledger.operators.graph import connected_components
from twinledger.operators.joins import lookup_join
from twinledger.sources.schemas import ACCOUNT_KEY, LOAN
from twinledger.sources.scratch import get_scoped_scratch


def joint_account_edges(holders: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) from each account's lowest customer id to its other holders: n - 1 edges for n holders."""
    joint_accounts = (
        holders.groupBy(*ACCOUNT_KEY)
        .agg(expr("min(customer_id) AS a"), expr("max(customer_id) AS highest"))
        .filter("a < highest")
    )
    return (
        lookup_join(holders, joint_accounts, ACCOUNT_KEY)
        .filter("a < customer_id")
        .selectExpr("a", "customer_id AS b")
        .distinct()
    )


def linked_groups(
    customers: DataFrame, register: DataFrame, loan_balances: DataFrame
) -> DataFrame:
    """Return each customer with their group's id (its lowest customer id), size, loan exposure and worst debt group."""
    ids = customers.select("customer_id")
    holders = register.select("customer_id", *ACCOUNT_KEY).join(
        ids, "customer_id", "left_semi"
    )
    labels = connected_components(
        joint_account_edges(holders), get_scoped_scratch(ids.sparkSession)
    ).toDF("customer_id", "label")
    members = ids.join(labels, "customer_id", "left").withColumn(
        "label", coalesce("label", "customer_id")
    )

    group_sizes = labels.groupBy("label").agg(
        expr("min(customer_id) AS lowest_id"), expr("count(*) AS size")
    )
    loans = register.filter(col("book") == LOAN)
    group_loans = (
        lookup_join(loans, members, ["customer_id"])
        .select("label", *ACCOUNT_KEY)
        .distinct()
    )
    group_exposures = (
        group_loans.join(loan_balances, list(ACCOUNT_KEY))
        .groupBy("label")
        .agg(total("balance").alias("exposure"), expr("max(debt_group) AS worst"))
    )
    return lookup_join(
        members, group_sizes.join(group_exposures, "label", "full"), ["label"], "left"
    ).selectExpr(
        "customer_id",
        "coalesce(lowest_id, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(exposure, 0) AS group_exposure",
        "coalesce(worst, 0) AS group_worst_debt_group",
    )
