"""Monthly and quarterly reports on sales pipeline, forecasts and bookings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.columns import first_matching_label, sum_if
from backsight.functions.dates import month_of, quarter_of
from backsight.functions.ratios import percent_change
from backsight.functions.values import MONEY_TOTAL
from backsight.operators.joins import join_null_safe
from backsight.operators.series import monthly_window, fill_missing_months, rolling_sum
from backsight.plans.sales.fields import (
    AMOUNT,
    CLOSE_DATE,
    FORECAST_ACV,
    LOST,
    STAGE,
    WON,
    is_closed,
    with_function_type,
)
from backsight.plans.sales.snapshots import DEFAULT_RULES
from backsight.plans.sales.stages import compute_win_probabilities
from backsight.plans.sales.states import build_state_history
from backsight.sources.warehouse import Warehouse

FIRST_BOOKINGS_MONTH = date(2020, 1, 1)
FORECAST_DAY = 15


def build_pipeline_waterfall(
    change_log: DataFrame, opportunities: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute opening, added, resized, won, lost and closing pipeline value per month and currency.

    A deal contributes a movement only when its month-end state changes, so deals are not exploded
    per month. Balances are running sums of the movements; all history before the range is
    aggregated into the month preceding it.
    """
    opening_balance_month = month_start(months.first, -1)

    def to_reporting_month(date_column: str) -> Column:
        return F.greatest(month_of(date_column), F.lit(opening_balance_month))

    month_end_states = (
        build_state_history(
            change_log, opportunities, [STAGE, AMOUNT], keep=["opportunity_currency"]
        )
        .withColumn("month_start", to_reporting_month("valid_from"))
        .where(
            F.isnull("valid_to")
            | (to_reporting_month("valid_to") > F.col("month_start"))
        )
        .where(F.col("month_start") <= months.last)
        .withColumn(
            "open_after", F.when(~is_closed("main_stage"), F.zeroifnull("amount"))
        )
        .withColumn(
            "open_before",
            F.lag("open_after").over(
                Window.partitionBy("opportunity_id").orderBy("valid_from")
            ),
        )
    )
    movement_aggs = {
        "added": sum_if(F.isnull("open_before"), "open_after"),
        "resized": F.sum(F.col("open_after") - F.col("open_before")),
        "won": sum_if(F.col("main_stage") == WON, "open_before"),
        "lost": sum_if(F.col("main_stage") == LOST, "open_before"),
    }
    series_keys = ["opportunity_currency"]
    movements = month_end_states.groupBy(*series_keys, "month_start").agg(
        *(total.alias(name) for name, total in movement_aggs.items())
    )
    all_currencies = join_null_safe(
        opportunities.select(*series_keys).distinct(), movements, series_keys, "left"
    )

    net_change = F.expr("added + resized - won - lost")
    balances = (
        fill_missing_months(
            all_currencies,
            series_keys,
            MonthRange(opening_balance_month, months.last),
            list(movement_aggs),
        )
        .withColumn("closing", F.sum(net_change).over(monthly_window(*series_keys)))
        .withColumn("opening", F.col("closing") - net_change)
    )
    money_columns = [
        F.col(name).cast(MONEY_TOTAL) for name in ("opening", *movement_aggs, "closing")
    ]
    return balances.where(F.col("month_start") >= months.first).select(
        "month_start", *series_keys, *money_columns
    )


def compute_forecast_outcomes(
    change_log: DataFrame, opportunities: DataFrame, quarters: list[date]
) -> DataFrame:
    """Aggregate forecast deals by quarter, currency and quarter-end outcome.

    A deal is in a quarter's forecast if, on the forecast day, it was open and due to close in that quarter.
    """

    def is_valid_on(as_of_date: Column) -> Column:
        return (F.col("valid_from") <= as_of_date) & (
            F.isnull("valid_to") | (as_of_date < F.col("valid_to"))
        )

    is_due = quarter_of("close_date") == F.col("quarter_start")
    is_in_forecast = (
        is_valid_on(F.date_add("quarter_start", FORECAST_DAY - 1))
        & is_due
        & ~is_closed("main_stage")
    )
    quarter_end = F.last_day(F.add_months("quarter_start", 2))
    outcome = first_matching_label(
        won=F.col("main_stage") == WON,
        lost=F.col("main_stage") == LOST,
        slipped=F.col("close_date") > quarter_end,
    ).otherwise("overdue")

    deals = (
        build_state_history(
            change_log,
            opportunities,
            [STAGE, CLOSE_DATE, FORECAST_ACV],
            keep=["opportunity_currency"],
        )
        .withColumn("quarter_start", F.explode(F.lit(quarters).cast("array<date>")))
        .where(is_in_forecast | is_valid_on(quarter_end))
        .groupBy("opportunity_id", "quarter_start", "opportunity_currency")
        .agg(
            F.max(F.when(is_in_forecast, F.zeroifnull("forecast_acv"))).alias(
                "called_acv"
            ),
            F.max(F.when(is_valid_on(quarter_end), F.zeroifnull("forecast_acv"))).alias(
                "final_acv"
            ),
            F.max(F.when(is_valid_on(quarter_end), outcome)).alias("outcome"),
        )
        .where("called_acv IS NOT NULL")
    )
    return deals.groupBy("quarter_start", "opportunity_currency", "outcome").agg(
        F.count("*").alias("deals"),
        F.sum("called_acv").alias("called_acv"),
        F.sum("final_acv").alias("final_acv"),
    )


def compute_monthly_bookings(
    opportunities: DataFrame, accounts: DataFrame, months: MonthRange
) -> DataFrame:
    """Build a gap-filled monthly series of won deals, contract value and growth per line of business and currency."""
    series_keys = ["function_type", "opportunity_currency"]
    in_range = F.col("close_date").between(months.first, months.end - timedelta(days=1))
    won_deals = with_function_type(
        opportunities.where((F.col("stage") == WON) & in_range), accounts
    )
    monthly_totals = won_deals.groupBy(
        *series_keys, month_of("close_date").alias("month_start")
    ).agg(F.count("*").alias("won_deals"), F.sum("forecast_acv").alias("won_acv"))
    window = monthly_window(*series_keys)
    return fill_missing_months(
        monthly_totals, series_keys, months, ["won_deals", "won_acv"]
    ).withColumns(
        {
            "rolling_12m_acv": rolling_sum("won_acv", window, 12).cast(MONEY_TOTAL),
            "mom_pct": percent_change("won_acv", F.lag("won_acv", 1).over(window)),
            "yoy_pct": percent_change("won_acv", F.lag("won_acv", 12).over(window)),
        }
    )


def compute_expected_value(
    opportunities: DataFrame, win_probabilities: DataFrame
) -> DataFrame:
    """Aggregate open deals by expected close quarter and currency, weighting amounts by `win_chance`.

    A deal has no win probability if its stage has no outgoing transitions for its deal type. It is
    counted as unrated rather than as lost.
    """
    open_deals = join_null_safe(
        opportunities.where(~is_closed("stage")),
        win_probabilities,
        ["deal_type", "stage"],
        "left",
    )
    return open_deals.groupBy(
        quarter_of("close_date").alias("quarter_start"), "opportunity_currency"
    ).agg(
        F.count("*").alias("open_deals"),
        F.zeroifnull(F.sum("amount")).alias("open_amount"),
        sum_if(F.isnull("win_chance"), "amount").alias("unrated_amount"),
        F.zeroifnull(F.sum(F.col("amount") * F.col("win_chance"))).alias(
            "expected_amount"
        ),
    )


def weighted_open_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report probability-weighted pipeline value per quarter, based on historical stage transitions."""
    tables = Warehouse(spark, data_dir)
    return compute_expected_value(
        tables["opportunity"],
        compute_win_probabilities(tables["field_history"], tables["opportunity"]),
    )


def open_value_waterfall(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each completed month's change in pipeline value, split into added, resized, won and lost."""
    tables = Warehouse(spark, data_dir)
    months = MonthRange(DEFAULT_RULES.first_date, month_start(run_date, -1))
    return build_pipeline_waterfall(
        tables["field_history"], tables["opportunity"], months
    )


def quarter_forecast_accuracy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the deals forecast for each completed quarter, grouped by quarter-end outcome."""
    tables = Warehouse(spark, data_dir)
    completed_months = MonthRange(DEFAULT_RULES.first_date, month_start(run_date, -1))
    quarters = [
        month_start(completed_months.first, 3 * n)
        for n in range(len(completed_months) // 3)
    ]
    return compute_forecast_outcomes(
        tables["field_history"], tables["opportunity"], quarters
    )


def bookings_growth(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report won annual contract value per line of business, with MoM and YoY growth and a rolling 12-month total."""
    tables = Warehouse(spark, data_dir)
    months = MonthRange(FIRST_BOOKINGS_MONTH, month_start(run_date, -1))
    return compute_monthly_bookings(
        tables["opportunity"], tables["crm_account"], months
    )
