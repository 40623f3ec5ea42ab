"""Account activity forecasts using exponential smoothing with a shared seasonal index."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.dates import calendar_months_between
from backsight.functions.ratios import safe_divide
from backsight.operators.series import monthly_window
from backsight.plans.models.seasons import seasonal_index
from backsight.plans.shopfloor.activity import (
    aggregate_account_activity,
    get_closed_months,
)
from backsight.plans.shopfloor.metrics import ACCOUNT_KEY
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Warehouse

HORIZON_MONTHS = 3
# The decay factor is a month's weight relative to the following month.
DECAY_CANDIDATES = (0.3, 0.5, 0.65, 0.8, 0.9)


def smoothed_forecast(cutoff_month: date, decay: float) -> Column:
    """Return the account's smoothed level as of `cutoff_month`, multiplied by the row's seasonal index."""
    age_months = calendar_months_between("month_start", F.lit(cutoff_month))
    weight = F.when(age_months >= 0, F.pow(F.lit(decay), age_months))
    window = Window.partitionBy("crm_account_id")
    level = safe_divide(
        F.sum(weight * F.col("activity")).over(window),
        F.sum(weight * F.col("season")).over(window),
    )
    return F.zeroifnull(level) * F.col("season")


def select_best_decay(history: DataFrame, cutoff_month: date) -> float:
    """Return the decay factor with the lowest absolute error in a backtest on the last months of `history`."""
    backtest_cutoff = month_start(cutoff_month, -HORIZON_MONTHS)
    forecasts = [
        smoothed_forecast(backtest_cutoff, decay) for decay in DECAY_CANDIDATES
    ]
    error_cols = {
        f"error_{i}": F.abs(forecast - F.col("activity"))
        for i, forecast in enumerate(forecasts)
    }
    holdout_df = history.withColumns(error_cols).where(
        F.col("month_start") > backtest_cutoff
    )
    total_errors = holdout_df.agg(
        *(F.zeroifnull(F.sum(name)) for name in error_cols)
    ).first()
    return min(zip(total_errors, DECAY_CANDIDATES))[1]


def forecast_activity(monthly_df: DataFrame, training_months: MonthRange) -> DataFrame:
    """Fit on `training_months` only and forecast the later months. Each account's series must have no gaps."""
    monthly_df = stage(monthly_df.select(*ACCOUNT_KEY, "activity"), "account-months")
    monthly_df = monthly_df.withColumn(
        "season", seasonal_index(monthly_df, training_months)
    )
    decay = select_best_decay(
        monthly_df.where(F.col("month_start") <= training_months.last),
        training_months.last,
    )
    return monthly_df.select(
        *ACCOUNT_KEY,
        "activity",
        F.lag("activity", 12)
        .over(monthly_window("crm_account_id"))
        .alias("prev_year_activity"),
        smoothed_forecast(training_months.last, decay).alias("forecast"),
    ).where(F.col("month_start") > training_months.last)


def account_activity_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return out-of-sample forecasts and actuals for each account's last three closed months."""
    months = get_closed_months(run_date)
    training_months = MonthRange(
        months.first, month_start(months.last, -HORIZON_MONTHS)
    )
    return forecast_activity(
        aggregate_account_activity(Warehouse(spark, data_dir), months), training_months
    )
