"""Ratios and percentage changes, computed as doubles and safe against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backsight.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null when `denominator` is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `current`, or null when `base` is 0 or null."""
    return (safe_divide(current, base) - 1) * 100


def percent_change_or_zero(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `current`: 0 when `base` is 0, null when it is null."""
    current = as_column(current)
    base = as_column(base)
    return F.when(base == 0, 0.0).otherwise(safe_divide(current - base, base) * 100)
