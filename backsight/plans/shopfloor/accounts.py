"""Activity reports per CRM account.

Unlike the persisted growth tables, these compare actual calendar months. Duplicate mapping rows are
ignored, a shared site is fully attributed to each of its accounts, and unmapped sites are excluded.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.columns import first_matching_label, sum_if
from backsight.functions.dates import quarter_of
from backsight.functions.ratios import (
    percent_change,
    percent_change_or_zero,
    safe_divide,
)
from backsight.operators.ranking import top_per_group
from backsight.operators.series import monthly_window, fill_missing_months, rolling_sum
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    aggregate_account_activity,
    get_closed_months,
    join_activity_to_accounts,
    aggregate_site_activity,
)
from backsight.plans.shopfloor.metrics import ACCOUNT_KEY
from backsight.sources.warehouse import Tables, Warehouse

RECENT_MONTHS = 3


def compute_calendar_growth(monthly_activity: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per account, month and measure."""
    window = monthly_window("crm_account_id")
    unpivoted = _unpivot_measures(
        monthly_activity,
        total=F.col,
        prev_total=lambda measure: F.lag(measure, 1).over(window),
        prev_year_total=lambda measure: F.lag(measure, 12).over(window),
    )
    return unpivoted.withColumns(
        {
            "mom_pct": percent_change("total", "prev_total"),
            "yoy_pct": percent_change("total", "prev_year_total"),
        }
    )


def compute_full_year_growth(
    monthly_activity: DataFrame, first_month: date
) -> DataFrame:
    """Compute year-over-year growth of rolling 12-month totals per account and measure, for complete windows only."""
    window = monthly_window("crm_account_id")
    rolling_totals = monthly_activity.withColumns(
        {measure: rolling_sum(measure, window, 12) for measure in MEASURE_NAMES}
    )
    unpivoted = _unpivot_measures(
        rolling_totals,
        rolling_12m=F.col,
        prev_rolling_12m=lambda measure: F.lag(measure, 12).over(window),
    )
    complete_periods = unpivoted.where(
        F.col("month_start") >= month_start(first_month, 23)
    )
    return complete_periods.withColumn(
        "yoy_pct", percent_change_or_zero("rolling_12m", "prev_rolling_12m")
    )


def compute_measure_adoption(
    account_site_activity: DataFrame, active_cutoff: date
) -> DataFrame:
    """Compute first and last usage month, month and site counts, and adoption status per account and measure."""
    is_used = F.col("count") > 0
    usage_month = F.when(is_used, F.col("month_start"))
    adoption_status = first_matching_label(
        never=F.col("used_months") == 0, active=F.col("last_month") >= active_cutoff
    )
    return (
        account_site_activity.unpivot(
            ["site_id", *ACCOUNT_KEY], MEASURE_NAMES, "measure", "count"
        )
        .groupBy("crm_account_id", "measure")
        .agg(
            F.min(usage_month).alias("first_month"),
            F.max(usage_month).alias("last_month"),
            F.count_distinct(usage_month).alias("used_months"),
            F.count_distinct(F.when(is_used, F.col("site_id"))).alias("using_sites"),
        )
        .withColumn("adoption", adoption_status.otherwise("lapsed"))
    )


def compute_period_to_date_totals(monthly_activity: DataFrame) -> DataFrame:
    """Compute quarter-to-date and year-to-date activity per account, with growth over the prior year to date."""
    year = F.year("month_start")
    return (
        monthly_activity.select(*ACCOUNT_KEY, "activity")
        .withColumn(
            "qtd",
            F.sum("activity").over(
                monthly_window("crm_account_id", quarter_of("month_start"))
            ),
        )
        .withColumn(
            "ytd", F.sum("activity").over(monthly_window("crm_account_id", year))
        )
        .withColumn("prev_ytd", F.lag("ytd", 12).over(monthly_window("crm_account_id")))
        .withColumn("ytd_pct", percent_change("ytd", "prev_ytd"))
    )


def find_top_movers(monthly_activity: DataFrame, count: int) -> DataFrame:
    """Return each month's top `count` accounts by activity increase and top `count` by decrease."""
    deltas = (
        monthly_activity.withColumn(
            "prev_activity", F.lag("activity").over(monthly_window("crm_account_id"))
        )
        .withColumn("delta", F.expr("activity - prev_activity"))
        .where("delta != 0")
        .withColumn("trend", F.expr("IF(delta > 0, 'up', 'down')"))
    )
    sort_keys = [F.abs("delta").desc(), F.asc("crm_account_id")]
    return top_per_group(
        deltas, ["month_start", "trend"], sort_keys, count, "mover_rank"
    ).select(
        "month_start",
        "trend",
        "mover_rank",
        "crm_account_id",
        "activity",
        "prev_activity",
        "delta",
    )


def build_growth_bridge(tables: Tables, months: MonthRange) -> DataFrame:
    """Break down the year-over-year activity change into its components per account and month."""
    # Emit each site-month twice, as the current value and as next year's baseline, to avoid a self-join.
    stacked_periods = F.expr(
        "stack(2, month_start, activity, 0L, add_months(month_start, 12), 0L, activity) AS (month_start, now, before)"
    )
    site_yoy_activity = (
        aggregate_site_activity(
            tables, MonthRange(month_start(months.first, -12), months.last)
        )
        .select("site_id", stacked_periods)
        .where(F.col("month_start").between(months.first, months.last))
        .groupBy("site_id", "month_start")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current, prior = F.col("now"), F.col("before")
    is_retained = (current > 0) & (prior > 0)
    aggregations = {
        "prev_year_activity": F.sum(prior),
        "started": sum_if(prior == 0, current),
        "grown": sum_if(is_retained & (current > prior), current - prior),
        "shrunk": sum_if(is_retained & (current < prior), prior - current),
        "stopped": sum_if(current == 0, prior),
        "activity": F.sum(current),
        "same_site_base": sum_if(is_retained, prior),
    }
    account_site_activity = join_activity_to_accounts(tables, site_yoy_activity, months)
    account_totals = account_site_activity.groupBy(*ACCOUNT_KEY).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return (
        fill_missing_months(
            account_totals, ["crm_account_id"], months, list(aggregations)
        )
        .withColumn(
            "same_site_pct",
            safe_divide(F.expr("grown - shrunk"), "same_site_base") * 100,
        )
        .drop("same_site_base")
    )


def account_growth_by_calendar(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return corrected account growth, comparing actual calendar months."""
    return compute_calendar_growth(
        aggregate_account_activity(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        )
    )


def rolling_yoy_full_years(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return corrected rolling growth, comparing complete, non-overlapping 12-month windows."""
    months = get_closed_months(run_date)
    return compute_full_year_growth(
        aggregate_account_activity(Warehouse(spark, data_dir), months), months.first
    )


def account_measure_adoption(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the usage period, site count and adoption status per account and measure."""
    tables = Warehouse(spark, data_dir)
    months = get_closed_months(run_date)
    account_site_activity = join_activity_to_accounts(
        tables, aggregate_site_activity(tables, months), months
    )
    return compute_measure_adoption(
        account_site_activity, MonthRange.ending(months.last, RECENT_MONTHS).first
    )


def account_year_to_date(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return quarter-to-date and year-to-date activity per account, with growth over the prior year to date."""
    return compute_period_to_date_totals(
        aggregate_account_activity(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        )
    )


def top_account_movers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    count: int = 10,
) -> DataFrame:
    """Return the accounts with the largest activity increases and decreases in each month."""
    return find_top_movers(
        aggregate_account_activity(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        ),
        count,
    )


def account_growth_bridge(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down each account's year-over-year change by started, stopped, growing and shrinking sites."""
    closed_months = get_closed_months(run_date)
    return build_growth_bridge(
        Warehouse(spark, data_dir),
        MonthRange(month_start(closed_months.first, 12), closed_months.last),
    )


def _unpivot_measures(
    monthly_activity: DataFrame, **metric_fns: Callable[[str], Column]
) -> DataFrame:
    """Apply each metric function to every measure column, then unpivot to one row per measure."""
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(metric_fn(measure).alias(name) for name, metric_fn in metric_fns.items())
        )
        for measure in MEASURE_NAMES
    ]
    return monthly_activity.withColumn("measures", F.array(*measure_structs)).select(
        *ACCOUNT_KEY, F.inline("measures")
    )
