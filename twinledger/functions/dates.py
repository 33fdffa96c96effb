"""Date expressions and predicates for account and balance rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct, trunc

# The as-of date is None when both books are empty.
Dates = Sequence[date | None]


def date_literal(day: date | None) -> Column:
    return expr(_date_to_sql(day))


def date_array(dates: Dates) -> Column:
    return expr(f"CAST(array({', '.join(map(_date_to_sql, dates))}) AS ARRAY<DATE>)")


def snapshot_date_filter(dates: Dates) -> Column:
    """Build a `snapshot_date` predicate from literals to enable partition pruning and row group skipping."""
    return expr(f"snapshot_date IN ({', '.join(map(_date_to_sql, dates or [None]))})")


def explode_periods(day: str) -> Column:
    """Explode each row into two, with `grain` and `period` columns for the month and quarter containing `day`."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period"))
        for grain in ("month", "quarter")
    ]
    return inline(array(*periods))


def start_date() -> Column:
    """Return an account's relationship start date: a loan's first disbursement date, otherwise the open date."""
    return coalesce("first_disbursement_date", "open_date")


def is_active(as_of: date | None) -> Column:
    """Check that an account was not closed on or before `as_of`. The open date is ignored."""
    return expr(
        f"close_date IS NULL OR coalesce(close_date > {_date_to_sql(as_of)}, false)"
    )


def closed_within(days: int, as_of: date | None) -> Column:
    """Check whether an account was closed in the `days` days up to and including `as_of`."""
    return expr(
        f"close_date > date_sub({_date_to_sql(as_of)}, {days}) AND close_date <= {_date_to_sql(as_of)}"
    )


def load_delay_days() -> Column:
    """Return the number of days from a balance row's snapshot date to its load date."""
    return expr("datediff(CAST(loaded_at AS DATE), snapshot_date)")


def _date_to_sql(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)"
