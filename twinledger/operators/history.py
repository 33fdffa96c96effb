"""Customer history metrics. Inputs have one row per customer and date, so there is no skew by customer."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lead,
    least,
    map_from_entries,
    max_by,
    min_by,
    size,
    struct,
)

from twinledger.functions.dates import Dates, date_array
from twinledger.functions.labels import FinalSegment
from twinledger.functions.money import ratio, total
from twinledger.functions.rules import (
    DEPOSIT_BALANCE_COLUMN,
    LOAN_BALANCE_COLUMN,
    PRIORITY_COLUMN,
    TOTAL_VALUE_COLUMN,
    averages,
)
from twinledger.operators import markov
from twinledger.operators.summaries import customer_mix
from twinledger.sources.schemas import DEPOSIT

SPELL_SCHEMA = {
    "customer_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    PRIORITY_COLUMN: "int",
    "closings": "bigint",
    "is_current": "boolean",
}
_LEAD_COLUMNS = {
    "to_date": "as_of_date",
    "later_deposits": DEPOSIT_BALANCE_COLUMN,
    "later_basket": "basket",
}


def customer_date_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by date."""
    return Window.partitionBy("customer_id").orderBy("as_of_date")


def balance_series(base: DataFrame) -> DataFrame:
    """Return deposits and loans by date, with the deposit change, trend and `drawdown` from the running peak."""
    deposits = col(DEPOSIT_BALANCE_COLUMN)
    peak = F.max(deposits).over(
        customer_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return base.select(
        "customer_id",
        col("as_of_date").alias("snapshot_date"),
        deposits.alias("deposits"),
        col(LOAN_BALANCE_COLUMN).alias("loans"),
        (deposits - lag(deposits).over(customer_date_window())).alias("deposit_change"),
        ratio(*averages(DEPOSIT)).alias("deposit_trend_ratio"),
        ratio(peak - deposits, peak).alias("drawdown"),
    )


def migration(segments: DataFrame) -> DataFrame:
    """Summarise customer migration and value change between segments, given snapshots for two dates."""
    transitions = segments.groupBy("customer_id").agg(
        min_by(PRIORITY_COLUMN, "as_of_date").alias("from_priority"),
        max_by(PRIORITY_COLUMN, "as_of_date").alias("to_priority"),
        F.min("as_of_date").alias("from_date"),
        (
            max_by(TOTAL_VALUE_COLUMN, "as_of_date")
            - min_by(TOTAL_VALUE_COLUMN, "as_of_date")
        ).alias("change"),
    )
    keys = ["from_priority", "to_priority", "from_date"]
    return customer_mix(
        transitions,
        keys,
        total("change").alias("value_change"),
        within=["from_priority"],
    )


def transition_counts(segments: DataFrame) -> DataFrame:
    """Count transitions between priorities as `seen`. `to_state` is null on a customer's last date."""
    transitions = segments.select(
        col(PRIORITY_COLUMN).alias("from_state"),
        lead(PRIORITY_COLUMN).over(customer_date_window()).alias("to_state"),
    )
    return transitions.groupBy("from_state", "to_state").agg(expr("count(*) AS seen"))


def project_segment_mix(transitions: DataFrame, steps: int) -> DataFrame:
    """Project the expected size of every segment, including empty ones, from historical transition rates."""
    latest = transitions.filter("to_state IS NULL").withColumn(
        "state", expr(f"explode(sequence(1, {len(FinalSegment)}))")
    )
    initial_amounts = latest.selectExpr(
        "state", "if(state = from_state, seen, 0) AS amount"
    )
    projected = markov.project_markov_chain(
        initial_amounts, transitions.filter("to_state IS NOT NULL"), steps
    )
    return projected.toDF("steps_ahead", PRIORITY_COLUMN, "expected_customers")


def outcomes(
    segments: DataFrame,
    baskets: DataFrame,
    bad_debt_dates: DataFrame,
    horizon: int,
    bad_debt_group: int,
) -> DataFrame:
    """Count customer outcomes over the next `horizon` dates, per date and segment.

    The outcomes are entering bad debt, withdrawing over half of deposits and acquiring a new product.
    `baskets` has the holdings by customer and date, and `bad_debt_dates` has each customer's dates in bad debt.
    Both are joined on customer only, to avoid shuffling segments that are already partitioned by customer.
    """
    baskets_by_date = map_from_entries(collect_list(struct("snapshot_date", "basket")))
    holdings = baskets.groupBy("customer_id").agg(baskets_by_date.alias("baskets"))
    # A full outer join has no known output partitioning, so the result is shuffled to match the segments.
    events = holdings.join(bad_debt_dates, "customer_id", "full")
    lead_columns = {
        name: lead(column, horizon).over(customer_date_window())
        for name, column in _LEAD_COLUMNS.items()
    }
    is_performing = expr(f"have_borrowed = 1 AND worst_debt_group < {bad_debt_group}")
    enters_bad_debt = expr(
        "exists(bad_dates, day -> day > as_of_date AND day <= to_date)"
    )
    return (
        segments.join(events, "customer_id", "left")
        .withColumn("basket", expr("baskets[as_of_date]"))
        .withColumns(lead_columns)
        .filter("to_date IS NOT NULL")
        .groupBy(col("as_of_date").alias("from_date"), PRIORITY_COLUMN, "to_date")
        .agg(
            expr("count(*) AS customers"),
            count_if(is_performing).alias("sound_borrowers"),
            count_if(is_performing & enters_bad_debt).alias("went_bad"),
            expr(f"count_if({DEPOSIT_BALANCE_COLUMN} > 0) AS depositors"),
            expr(
                f"count_if({DEPOSIT_BALANCE_COLUMN} > 0 AND later_deposits < {DEPOSIT_BALANCE_COLUMN} - later_deposits) AS withdrew"
            ),
            expr(
                "count_if(size(array_except(later_basket, coalesce(basket, array()))) > 0) AS took_product"
            ),
        )
    )


def truncate_spells(open_spells: DataFrame, dates: Dates) -> DataFrame:
    """Truncate spells that extend beyond `dates` to their length as of the last date."""
    elapsed_closings = size(
        F.filter(date_array(dates), lambda day: day >= col("valid_from"))
    )
    return open_spells.withColumn(
        "closings", least("closings", elapsed_closings)
    ).filter("closings > 0")


def extend_spells(current_spells: DataFrame, segments: DataFrame) -> DataFrame:
    """Apply later segment snapshots to `current_spells` as an SCD Type 2 update.

    An unchanged segment extends the spell, a changed segment closes it and opens a new one, and a new
    customer starts their first spell. Spells of customers missing from `segments` are left unchanged.
    """
    existing = current_spells.selectExpr(
        "customer_id", "valid_from AS as_of_date", PRIORITY_COLUMN, "closings"
    )
    return _merge_adjacent_spells(
        existing.union(
            segments.selectExpr("customer_id", "as_of_date", PRIORITY_COLUMN, "1L")
        )
    )


def _merge_adjacent_spells(spells: DataFrame) -> DataFrame:
    """Merge consecutive spells of equal priority. Each input spell starts on `as_of_date` and spans `closings` dates."""
    running_total = F.sum("closings").over(
        customer_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    spell_starts = spells.withColumns(
        {
            "previous": lag(PRIORITY_COLUMN).over(customer_date_window()),
            "elapsed": running_total - col("closings"),
            "overall": F.sum("closings").over(Window.partitionBy("customer_id")),
        }
    ).filter(f"previous IS DISTINCT FROM {PRIORITY_COLUMN}")
    valid_to = lead("as_of_date").over(customer_date_window())
    return spell_starts.select(
        "customer_id",
        col("as_of_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        PRIORITY_COLUMN,
        (
            coalesce(lead("elapsed").over(customer_date_window()), "overall")
            - col("elapsed")
        ).alias("closings"),
        valid_to.isNull().alias("is_current"),
    )
