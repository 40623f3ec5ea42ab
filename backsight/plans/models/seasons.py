"""Annual seasonality, pooled across all sites because individual sites are too noisy to estimate separately."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.clock import MonthRange, month_start

# Without this floor, seasonal adjustment would inflate individual records in months with almost no activity.
MIN_SEASONAL_INDEX = 0.1


def seasonal_index(monthly_df: DataFrame, months: MonthRange) -> Column:
    """Return the seasonal index of each row's calendar month, estimated from the `activity` in `months`.

    Uses the classical ratio-to-moving-average method: the overall monthly total divided by its centred
    12-month average, so 1 is an average month. Calendar months with too little history default to 1.
    """
    history = monthly_df.where(F.col("month_start").between(months.first, months.last))
    totals_by_month = dict(
        history.groupBy("month_start").agg(F.sum("activity")).collect()
    )
    month_starts = [month_start(months.first, offset) for offset in range(len(months))]
    totals = pd.Series(
        [totals_by_month.get(month, 0) for month in month_starts],
        [month.month for month in month_starts],
        float,
    )

    trend = totals.rolling(12).mean().rolling(2).mean().shift(-6)
    indices = (
        (totals / trend)
        .groupby(level=0)
        .mean()
        .reindex(range(1, 13))
        .fillna(1.0)
        .clip(lower=MIN_SEASONAL_INDEX)
    )
    return F.element_at(F.lit(indices.tolist()), F.month("month_start"))
