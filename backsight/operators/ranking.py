"""Top-N rows and quantiles per group, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The rank error of an approximate quantile is at most 1/1000 of the group's row count.
QUANTILE_ACCURACY = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a large group stays distributed.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median to a histogram with one row per group and distinct `value_col`.

    `weight_col` holds each value's row count. For an even total, the two middle values are averaged.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum(weight_col).over(running_window)
    total = F.sum(weight_col).over(group_window)
    is_middle = (2 * (cumulative - F.col(weight_col)) <= total) & (
        2 * cumulative >= total
    )
    with_middle_values = histogram.withColumn(
        output_col, F.when(is_middle, F.col(value_col))
    )
    return with_middle_values.withColumn(
        output_col, F.avg(output_col).over(group_window)
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column
) -> DataFrame:
    """Compute `exact_aggs` per group, plus the named quantiles of `value_col` from a single mergeable sketch."""
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    grouped = df.groupBy(*keys).agg(*exact_aggs, percentiles.alias("_quantiles"))
    return grouped.withColumns(
        {name: F.col("_quantiles")[i] for i, name in enumerate(quantiles)}
    ).drop("_quantiles")
