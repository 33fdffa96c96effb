"""Feature transformations that turn skewed banking data into model inputs."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit


def signed_log(column: str) -> Column:
    """Return sign(x) * ln(1 + |x|), a log transform that supports zero and negative values."""
    return expr(f"signum(double({column})) * ln(1 + abs(double({column})))")


def linear_spline_basis(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Clamp `value` to each interval between consecutive knots, so a linear model can fit a piecewise linear curve."""
    return {
        f"{name}_{index}": least(greatest(value, lit(low)), lit(high))
        for index, (low, high) in enumerate(pairwise(knots))
    }
