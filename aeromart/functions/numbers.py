"""Ratios, monetary totals and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnOrName, as_column

# Doubles this close to a rounding midpoint count as ties, to absorb floating-point summation error.
_HALF_TOLERANCE = 1e-9


def zero_if_null(col: ColumnOrName) -> Column:
    return F.coalesce(col, F.lit(0))


def null_if_zero(col: ColumnOrName) -> Column:
    col = as_column(col)
    return F.when(col != 0, col)


def money(total: ColumnOrName) -> Column:
    """Cast a monetary total to decimal(20,2), replacing null with 0."""
    return zero_if_null(total).cast("decimal(20,2)")


def mean_of(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count`, or null for no rows. Uses doubles: decimal division loses digits."""
    return F.try_divide(as_column(total).cast("double"), count)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator`, or null if either is null or `denominator` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col)),
    )


def quotient_to_hundredths(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly and round to two places, with ties away from zero.

    Dividing before rounding would lose precision and could move a value onto or off a midpoint.
    `divisor` must be positive or null.
    """
    dividend = as_column(dividend).cast("decimal(32,6)")
    divisor = F.lit(divisor).cast("decimal(20,0)")
    hundredths = F.call_function("div", F.abs(dividend) * 200 + divisor, divisor * 2)
    signed_hundredths = F.when(dividend < 0, -hundredths).otherwise(hundredths)
    return (signed_hundredths.cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def two_decimals_text(col: ColumnOrName) -> Column:
    """Format a double like `1,234.50`, using half-even rounding."""
    col = as_column(col)
    floor_hundredths = F.floor(col * 100)
    midpoint_diff = col - (floor_hundredths + 0.5) / 100
    round_up = F.when(
        F.abs(midpoint_diff) <= _HALF_TOLERANCE, floor_hundredths % 2 != 0
    ).otherwise(midpoint_diff > 0)
    return F.format_number(
        (floor_hundredths + round_up.cast("long")).cast("decimal(20,0)") / 100, 2
    )
