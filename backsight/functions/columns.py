"""Helpers for conditions and sums over nullable columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are equal, and null differs from any non-null value."""
    return ~as_column(left).eqNullSafe(as_column(right))


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Chain `.otherwise` to set a default."""
    (label, condition), *remaining = conditions.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        remaining,
        F.when(condition, label),
    )


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, as_column(value))))


def sum_each(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
