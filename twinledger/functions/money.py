"""Exact arithmetic on monetary amounts."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partialmethod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from twinledger.settings import ProvisionRates
from twinledger.sources.schemas import TOTAL_TYPE


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` exactly over the rows matching `where`. Return 0 if there are no non-null values."""
    if where is not None:
        amount = when(where, _to_column(amount))
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null unless `denominator` is positive. Use for display, not in rules."""
    denominator = _to_column(denominator)
    return _to_column(numerator).cast("double") / when(
        denominator > 0, denominator.cast("double")
    )


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return `(current - previous) / previous`, or null unless `previous` is positive.

    Both operands are scaled by 100 to integers, which doubles represent exactly, so equal changes compare equal.
    """
    current = _to_column(current)
    previous = _to_column(previous)
    return ratio((current - previous) * 100, previous * 100)


@dataclass(frozen=True, eq=False)
class Proportion:
    """The ratio `part / whole`, for exact comparison with a threshold. Comparisons are true only if `whole` > 0.

    Decimal division rounds, which would make 1.1999999999999 meet a threshold of 1.2.
    Cross-multiplying by integers avoids the rounding.
    """

    part: Column
    whole: Column

    def _compare(
        self, op: Callable[[Column, Column], Column], threshold: Decimal
    ) -> Column:
        numerator, denominator = Decimal(str(threshold)).as_integer_ratio()
        return (self.whole > 0) & op(self.part * denominator, self.whole * numerator)

    __lt__ = partialmethod(_compare, operator.lt)
    __le__ = partialmethod(_compare, operator.le)
    __gt__ = partialmethod(_compare, operator.gt)
    __ge__ = partialmethod(_compare, operator.ge)


def provision_rate(debt_group: Column, rates: ProvisionRates) -> Column:
    """Return the loan loss provision rate for a debt group, as a fraction of exposure."""
    rate = lit(Decimal(0))
    for min_group, group_rate in sorted(rates):
        rate = when(debt_group >= min_group, Decimal(str(group_rate))).otherwise(rate)
    return rate


def provision(exposure: Column, debt_group: Column, rates: ProvisionRates) -> Column:
    """Return the loan loss provision amount, rounded to four decimal places."""
    return (exposure * provision_rate(debt_group, rates)).cast("decimal(38,4)")


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
