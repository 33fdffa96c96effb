"""Operators for the risk dashboard: at-risk customers, debt ageing and loan loss provisions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    trunc,
    when,
    zeroifnull,
)

from twinledger.functions.dates import date_literal, start_date
from twinledger.functions.labels import Risk, FinalSegment
from twinledger.functions.money import provision, provision_rate, ratio, total
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LABEL_COLUMN,
    LOAN_BALANCE_COLUMN,
    PRIORITY_COLUMN,
    is_at_risk,
)
from twinledger.operators import markov
from twinledger.operators.books import join_account_history
from twinledger.operators.joins import lookup_join
from twinledger.operators.summaries import (
    box_plot,
    customer_mix,
    histogram,
    with_cumulative_shares,
)
from twinledger.settings import ProvisionRates
from twinledger.sources.schemas import ACCOUNT_KEY, BOOKS, DEPOSIT, LOAN


def at_risk_kpis(segments: DataFrame) -> DataFrame:
    """Compute the count and loan exposure of at-risk customers: overall, requiring provision, and with collateral."""
    subsets = {
        "at_risk": lit(True),
        "provision": col(PRIORITY_COLUMN) == FinalSegment.PROVISION.priority,
        "collateral": col("has_collateral_loan") == 1,
    }
    agg_exprs = []
    for name, condition in subsets.items():
        agg_exprs += [
            count_if(condition).alias(f"{name}_customers"),
            total(LOAN_BALANCE_COLUMN, condition).alias(f"{name}_exposure"),
        ]
    return segments.filter(is_at_risk()).agg(*agg_exprs)


def at_risk_mix(segments: DataFrame) -> DataFrame:
    """Compute each risk segment's share of at-risk customers."""
    return customer_mix(segments.filter(is_at_risk()), [PRIORITY_COLUMN, LABEL_COLUMN])


def find_unflagged_borrowers(segments: DataFrame) -> DataFrame:
    """Find borrowers who are neither low risk nor in a risk segment: unscored, or low-scoring with small secured loans."""
    unflagged = segments.filter(
        ~is_at_risk() & (col(LOAN_BALANCE_COLUMN) > 0) & (col("risk_flag") != Risk.LOW)
    )
    risk_cols = ("risk_flag", "risk_score", "worst_debt_group", "has_collateral_loan")
    return unflagged.select(
        "customer_id",
        "manager_id",
        PRIORITY_COLUMN,
        *risk_cols,
        col(LOAN_BALANCE_COLUMN).alias("exposure"),
    )


def score_box_plots(customers: DataFrame) -> DataFrame:
    """Compute box plot statistics of risk scores per tier. A null tier is treated as its own group."""
    return box_plot(customers, "tier_code", "risk_score")


def debt_group_trend(loan_register: DataFrame, balances: DataFrame) -> DataFrame:
    """Aggregate borrower counts and total exposure by snapshot date and each borrower's worst debt group on that date."""
    holders = (
        loan_register.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", *ACCOUNT_KEY)
        .count()
    )
    return (
        join_account_history(holders, balances, loan_register)
        .groupBy("snapshot_date", "customer_id")
        .agg(
            expr("max(debt_group) AS worst_debt_group"),
            expr("sum(balance * count) AS exposure"),
        )
        .groupBy("snapshot_date", "worst_debt_group")
        .agg(expr("count(*) AS customers"), total("exposure").alias("exposure"))
    )


def exposure_by_group(loan_ledger: DataFrame) -> DataFrame:
    """Sum ledger exposure by row-level debt group, treating a null group as 0."""
    return loan_ledger.groupBy(zeroifnull("debt_group").alias("debt_group")).agg(
        total("balance").alias("exposure")
    )


def npl_provision(
    loan_ledger: DataFrame, bad_debt_group: int, rates: ProvisionRates
) -> DataFrame:
    """Compute exposure, share of total exposure and provision per debt group. Collateral is not deducted."""
    debt_group = col("debt_group")
    exposure = col("exposure")
    return exposure_by_group(loan_ledger).select(
        debt_group,
        (debt_group >= bad_debt_group).alias("is_npl"),
        exposure,
        expr("try_divide(double(exposure), double(sum(exposure) OVER ())) AS share"),
        provision(exposure, debt_group, rates).alias("provision"),
    )


def provision_forecast(
    loan_ledger: DataFrame,
    transitions: DataFrame,
    months: int,
    bad_debt_group: int,
    rates: ProvisionRates,
) -> DataFrame:
    """Forecast monthly exposure and provisions from the observed debt group `transitions`, assuming no new lending."""
    initial_exposure = exposure_by_group(loan_ledger).toDF("state", "amount")
    transition_counts = (
        transitions.filter("from_group IS NOT NULL")
        .groupBy("from_group", "to_group")
        .count()
    )
    projected = markov.project_markov_chain(
        initial_exposure,
        transition_counts.toDF("from_state", "to_state", "seen"),
        months,
    )
    month_spine = loan_ledger.sparkSession.range(
        months + 1, numPartitions=1
    ).selectExpr("int(id)", "0", "0D")
    debt_group = col("state")
    amount = col("amount")
    return (
        projected.union(month_spine)
        .groupBy(col("step").alias("months_ahead"))
        .agg(
            F.sum(amount).alias("exposure"),
            F.sum(when(debt_group >= bad_debt_group, amount).otherwise(0.0)).alias(
                "npl_exposure"
            ),
            F.sum(amount * provision_rate(debt_group, rates)).alias("provision"),
        )
    )


def vintage_npl(
    loan_register: DataFrame, balances: DataFrame, bad_debt_group: int
) -> DataFrame:
    """Compute non-performing loan (NPL) metrics by origination quarter and snapshot date. Joint accounts count once."""
    vintages = loan_register.groupBy(*ACCOUNT_KEY).agg(
        trunc(F.min(start_date()), "quarter").alias("vintage")
    )
    is_npl = col("debt_group") >= bad_debt_group
    return (
        balances.join(vintages, list(ACCOUNT_KEY), "left")
        .groupBy("vintage", "snapshot_date")
        .agg(
            expr("count(*) AS accounts"),
            total("balance").alias("exposure"),
            count_if(is_npl).alias("bad_accounts"),
            total("balance", where=is_npl).alias("bad_exposure"),
        )
        .withColumn("npl_ratio", ratio("bad_exposure", "exposure"))
    )


def balance_concentration(features: DataFrame) -> DataFrame:
    """Rank all depositors and borrowers by balance within each book, with their cumulative share of its total."""
    book_balances = features.select(
        "customer_id",
        col(DEPOSIT_BALANCE_COLUMN).alias(DEPOSIT),
        col(LOAN_BALANCE_COLUMN).alias(LOAN),
    )
    funded = book_balances.unpivot("customer_id", BOOKS, "book", "balance").filter(
        "balance > 0"
    )
    ranked = with_cumulative_shares(
        funded.select("book", "customer_id", "balance"),
        "book",
        "balance",
        "customer_id",
    )
    return ranked.withColumnRenamed("rank", "balance_rank")


def bad_dates(
    loan_register: DataFrame, loan_ledger: DataFrame, bad_debt_group: int
) -> DataFrame:
    """Collect each customer's `bad_dates`: the snapshot dates on which any of their loans was non-performing."""
    npl_rows = loan_ledger.filter(col("debt_group") >= bad_debt_group)
    per_account = npl_rows.groupBy(*ACCOUNT_KEY).agg(
        collect_set("snapshot_date").alias("days")
    )
    customer_dates = lookup_join(loan_register, per_account, ACCOUNT_KEY).select(
        "customer_id", explode("days").alias("day")
    )
    return customer_dates.groupBy("customer_id").agg(
        collect_set("day").alias("bad_dates")
    )


def first_bad_dates(
    loan_register: DataFrame,
    loan_ledger: DataFrame,
    as_of: date | None,
    bad_debt_group: int,
) -> DataFrame:
    """Return each customer's earliest date with a non-performing loan, on or before `as_of`."""
    npl_rows = loan_ledger.filter(
        (col("debt_group") >= bad_debt_group)
        & (col("snapshot_date") <= date_literal(as_of))
    )
    per_account = npl_rows.groupBy(*ACCOUNT_KEY).agg(
        expr("min(snapshot_date) AS first_bad_date")
    )
    per_customer = lookup_join(loan_register, per_account, ACCOUNT_KEY).groupBy(
        "customer_id"
    )
    return per_customer.agg(expr("min(first_bad_date) AS first_bad_date"))


def with_score_outliers(customers: DataFrame, box_plot_stats: DataFrame) -> DataFrame:
    """Add `score_outlier`: whether the score is outside its tier's box plot whiskers, or null if unscored."""
    whiskers = box_plot_stats.selectExpr(
        "tier_code AS box_tier", "whisker_low", "whisker_high"
    )
    return (
        customers.join(whiskers, expr("tier_code <=> box_tier"), "left")
        .withColumn(
            "score_outlier",
            expr("risk_score < whisker_low OR risk_score > whisker_high"),
        )
        .drop(*whiskers.columns)
    )


def build_case_list(
    segments: DataFrame,
    box_plot_stats: DataFrame,
    first_npl_dates: DataFrame,
    rates: ProvisionRates,
) -> DataFrame:
    """Build one case per at-risk customer, provisioning all their loans at the rate of their worst debt group."""
    return (
        with_score_outliers(segments.filter(is_at_risk()), box_plot_stats)
        .join(first_npl_dates, "customer_id", "left")
        .select(
            "customer_id",
            PRIORITY_COLUMN,
            "tier_code",
            "risk_score",
            "worst_debt_group",
            "has_collateral_loan",
            col(LOAN_BALANCE_COLUMN).alias("exposure"),
            provision(col(LOAN_BALANCE_COLUMN), col("worst_debt_group"), rates).alias(
                "provision"
            ),
            "score_outlier",
            "first_bad_date",
        )
    )


def risk_scoring(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Build each customer's risk profile. `tier_percentile` is the fraction of their tier scoring lower, counting ties as half."""
    percentiles = histogram(customers, "tier_code", "risk_score").selectExpr(
        "tier_code AS ranked_tier",
        "risk_score AS ranked_score",
        "(below + frequency / 2) / n AS tier_percentile",
    )
    return (
        with_score_outliers(segments, score_box_plots(customers))
        .join(
            percentiles,
            expr("tier_code <=> ranked_tier AND risk_score = ranked_score"),
            "left",
        )
        .select(
            "customer_id",
            "tier_code",
            "risk_score",
            "tier_percentile",
            "score_outlier",
            "worst_debt_group",
            "risk_flag",
            "risk_segment",
            is_at_risk().alias("at_risk"),
        )
    )
