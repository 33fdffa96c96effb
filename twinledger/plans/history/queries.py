"""Customer history by closing date: the last date in each month with both a deposit and a loan snapshot.

The customer master and account registers store only current values, so historical results combine
that date's balances with current scores, statuses and accounts.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.features import BALANCE_COLUMNS_BY_BOOK
from twinledger.functions.rules import LOAN_BALANCE_COLUMN
from twinledger.operators import history, survival
from twinledger.operators.estimates import baskets_by_date
from twinledger.operators.risk import bad_dates
from twinledger.plans.run import Run, SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.schemas import DEPOSIT, LOAN
from twinledger.sources.scratch import resolve_output_folder, stage_dataframe
from twinledger.sources.versioned import VersionedTable


def customer_balance_history(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's deposit and loan balances per closing date, with change, trend and drawdown."""
    run = SegmentationRun(spark, location, settings)
    return history.balance_series(
        run.base(
            [*BALANCE_COLUMNS_BY_BOOK[DEPOSIT], LOAN_BALANCE_COLUMN],
            dates=run.closing_dates,
        )
    )


def segment_migration(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 90,
) -> DataFrame:
    """Aggregate customers and value by segment transition since the latest common snapshot at least `days` earlier."""
    run = SegmentationRun(spark, location, settings)
    baseline_date = run.as_of and run.calendar.last_in_common(
        run.as_of - timedelta(max(days, 1))
    )
    return history.migration(
        run.segments(dates=[baseline_date, run.as_of] if baseline_date else [])
    )


def segment_mix_projection(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Project monthly customer counts per segment from the transitions between closing dates."""
    run = SegmentationRun(spark, location, settings)
    return history.project_segment_mix(
        stage_dataframe(
            history.transition_counts(run.segments(dates=run.closing_dates))
        ),
        months,
    )


def segment_outcomes(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 3,
) -> DataFrame:
    """Backtest each month's segments against subsequent bad debt, deposit attrition and product uptake."""
    run = SegmentationRun(spark, location, settings)
    bad_debt_group = settings.thresholds.bad_debt_group
    dates = run.closing_dates
    books = run.books(dates=dates)
    baskets = baskets_by_date(books.ledger, books.register, dates)
    bad_debt_dates = bad_dates(
        run.bank.register([LOAN]), run.bank.ledger([LOAN]), bad_debt_group
    )
    return history.outcomes(
        run.segments("have_borrowed", dates=dates),
        baskets,
        bad_debt_dates,
        months,
        bad_debt_group,
    )


def relationship_survival(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = ("tier_code",),
) -> DataFrame:
    """Compute survival curves per tier: churned customers and survival probability for each month of tenure.

    Customers who have not churned are right-censored at their current tenure. Use `by` to group by other
    columns of the customer master.
    """
    return survival.survival_curves(
        _load_relationship_spans(SegmentationRun(spark, location, settings), by), by
    )


def leaving_risk(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    by: Sequence[str] = ("tier_code",),
    months: int = 12,
) -> DataFrame:
    """Estimate each current customer's churn probability within `months`, given their `by` group and tenure."""
    spans = stage_dataframe(
        _load_relationship_spans(SegmentationRun(spark, location, settings), by)
    )
    return survival.estimate_churn_risk(
        spans, stage_dataframe(survival.survival_curves(spans, by)), by, months
    )


def history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the segment history table, partitioned by `valid_to` so merges skip spells ending before their dates."""
    return VersionedTable(
        spark, f"{folder}/segment_history", history.SPELL_SCHEMA, "valid_to"
    )


def segment_history_merge(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge new closing dates into the segment history (SCD Type 2) and return it.

    If the table does not exist, it is first backfilled through the second-to-last date. The table records each
    book's row count per merged date. If late-arriving rows change a count, or a month's closing date advances
    to a later snapshot, the history is reprocessed from the earliest affected date.
    """
    run = SegmentationRun(spark, location, settings)
    table = history_table(spark, resolve_output_folder(spark, output, "history"))
    if not table.version:
        _merge_history(run, table, run.closing_dates[:-1])
    _merge_history(run, table, run.closing_dates)
    return table.read()


def _load_relationship_spans(run: Run, by: Sequence[str]) -> DataFrame:
    spans = survival.relationship_spans(run.bank.register(), run.as_of)
    return run.bank["customers"].select("customer_id", *by).join(spans, "customer_id")


def _merge_history(
    run: Run, table: VersionedTable, closing_dates: Sequence[date]
) -> None:
    """Sync the history table to the given closing dates in a single commit. No-op if it is up to date."""
    loads = [
        [
            day.isoformat(),
            *(row_counts[day] for row_counts in run.rows_by_date.values()),
        ]
        for day in closing_dates
    ]
    committed_loads = table.stamp.get("loads", [])
    if committed_loads == loads:
        return
    first_changed_index = next(
        i
        for i, (old, new) in enumerate(zip_longest(committed_loads, loads))
        if old != new
    )
    unchanged_dates = closing_dates[:first_changed_index]
    pending_dates = closing_dates[first_changed_index:]
    affected_partitions = [
        partition
        for partition in table.partitions
        if not unchanged_dates or partition > unchanged_dates[-1].isoformat()
    ]
    truncated_spells = history.truncate_spells(
        table.read(affected_partitions), unchanged_dates
    )
    table.commit(
        history.extend_spells(truncated_spells, run.segments(dates=pending_dates)),
        affected_partitions,
        loads=loads,
    )
