"""Build gap-filled time series from sparse totals.

Only the sparse rows are shuffled and sorted. Each row is then exploded to fill the gap that follows
it, so the dense grid is never joined, and the result stays partitioned by key for later windows.
A key has at most one row per period, so window size is bounded by the number of periods.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backsight.clock import MonthRange
from backsight.functions.columns import sum_each
from backsight.functions.dates import calendar_months_between
from backsight.operators.partitioning import repartition_by_keys

# Target number of (key, day) rows per task, so that more series require more tasks rather than more memory.
DAYS_PER_TASK = 1_000_000


def monthly_window(*keys: str | Column) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_start")


def rolling_sum(column: str, window: WindowSpec, num_rows: int) -> Column:
    """Sum `column` over the current row and up to `num_rows - 1` preceding rows."""
    return F.sum(column).over(window.rowsBetween(1 - num_rows, 0))


def fill_missing_months(
    sparse: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    total_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and month in the range, filling `total_cols` with 0 for missing months.

    `sparse` must have at most one row per key and `month_start`, all within the range. A key with
    no data may have a single row with a null month, as produced by a left join. All other
    columns must be constant per key, and are copied to the generated rows.
    """
    if not months:
        return sparse.where(F.lit(False))
    window = monthly_window(*keys)
    month_index = calendar_months_between(F.lit(months.first), "month_start")
    fill_ranges = sparse.withColumn("_own", month_index).withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, 0).otherwise(
                F.col("_own")
            ),
            "_until": F.lead("_own", 1, len(months)).over(window),
        }
    )
    dense = fill_ranges.withColumn(
        "_month", F.explode(F.sequence("_from", F.col("_until") - 1))
    )
    is_source_month = F.col("_month") == F.col("_own")
    return dense.withColumns(
        {
            "month_start": F.add_months(F.lit(months.first), "_month"),
            **{
                column: F.zeroifnull(F.when(is_source_month, F.col(column)))
                for column in total_cols
            },
        }
    ).drop("_own", "_from", "_until", "_month")


def trailing_totals(
    daily: DataFrame,
    key: str,
    value_col: str,
    start_date: date,
    end_date: date,
    window_days: Mapping[str, int],
) -> DataFrame:
    """Compute trailing totals for each key and `day` from `start_date` to `end_date`, inclusive.

    `window_days` maps each output column to the length of a window ending on the row's day. `daily` should have
    few rows per key and `day`, all within the range; a key with no data may have a row with a null day.

    A total changes only when a day enters or leaves its window, so the running sum is computed over
    these deltas alone, and the days between them are generated last. A key has at most one delta
    per day, so keys are counted eagerly to choose a partition count that bounds the deltas per task.
    """
    num_output_rows = daily.select(key).distinct().count() * (
        (end_date - start_date).days + 1
    )
    day = F.coalesce("day", F.lit(start_date))
    amount = F.zeroifnull(value_col)

    def build_delta(delta_date: Column, signs: Mapping[str, int]) -> Column:
        return F.struct(
            delta_date.alias("day"),
            *((amount * signs.get(name, 0)).alias(name) for name in window_days),
        )

    deltas = F.array(
        build_delta(F.lit(start_date), {}),
        build_delta(day, dict.fromkeys(window_days, 1)),
        *(
            build_delta(F.date_add(day, num_days), {name: -1})
            for name, num_days in window_days.items()
        ),
    )
    window = Window.partitionBy(key).orderBy("day")
    running_totals = (
        repartition_by_keys(daily, key, at_least=ceil(num_output_rows / DAYS_PER_TASK))
        .select(key, F.inline(deltas))
        .where(F.col("day") <= end_date)
        .groupBy(key, "day")
        .agg(*sum_each(window_days))
        .withColumns(
            {
                "_through": F.coalesce(
                    F.date_sub(F.lead("day").over(window), 1), F.lit(end_date)
                ),
                **{
                    name: F.sum(name).over(
                        window.rowsBetween(Window.unboundedPreceding, 0)
                    )
                    for name in window_days
                },
            }
        )
    )
    dense = running_totals.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.datediff("_through", "day")))
    )
    return dense.select(key, F.date_add("day", "_offset").alias("day"), *window_days)
