"""Site-level activity reports and tenant hierarchy rollups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.columns import first_matching_label, row_total, sum_each
from backsight.functions.dates import day_of, calendar_months_between
from backsight.functions.ratios import safe_divide
from backsight.operators.series import (
    monthly_window,
    fill_missing_months,
    trailing_totals,
)
from backsight.plans.shopfloor.activity import (
    FIRST_MONTH,
    MEASURE_NAMES,
    get_closed_months,
    select_qualifying_records,
    get_reported_months,
    aggregate_site_activity,
)
from backsight.plans.shopfloor.hierarchy import get_site_ids
from backsight.plans.shopfloor.metrics import site_metrics
from backsight.sources.warehouse import Tables, Warehouse

TRAILING_DAYS = {"activity": 1, "trailing_7d": 7, "trailing_28d": 28}
BASELINE_MONTHS = 12


def roll_up_hierarchy(site_metrics_df: DataFrame) -> DataFrame:
    """Aggregate monthly site metrics by account, by company and overall, including orphans at every level."""
    accounts_df = site_metrics_df.groupBy(
        "month_start", "company_id", "account_id"
    ).agg(
        F.count("*").alias("sites"),
        F.count_if(row_total(MEASURE_NAMES) > 0).alias("active_sites"),
        *sum_each(MEASURE_NAMES),
    )
    grouping_sets = [
        ["month_start", "company_id", "account_id"],
        ["month_start", "company_id"],
        ["month_start"],
    ]
    rollup_level = first_matching_label(
        all=F.grouping("company_id") == 1, company=F.grouping("account_id") == 1
    ).otherwise("account")
    metric_cols = ["sites", "active_sites", *MEASURE_NAMES]
    return (
        accounts_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(rollup_level.alias("rollup_level"), *sum_each(metric_cols))
        .select("month_start", "rollup_level", "company_id", "account_id", *metric_cols)
    )


def build_daily_series(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Build daily activity and trailing totals for every site from `start_date` to `end_date`, inclusive."""
    counts_df = (
        select_qualifying_records(
            tables, start_date, end_date + timedelta(days=1), day_of
        )
        .groupBy("site_id", F.col("period").alias("day"))
        .count()
    )
    daily_df = get_site_ids(tables["org_units"]).join(counts_df, "site_id", "left")
    totals_df = trailing_totals(
        daily_df, "site_id", "count", start_date, end_date, TRAILING_DAYS
    )
    return totals_df.withColumnRenamed("day", "activity_date")


def find_inactive_periods(
    activity_df: DataFrame, months: MonthRange, min_months: int
) -> DataFrame:
    """Find gaps of at least `min_months` months that follow a site's active months."""
    next_active_month = F.coalesce(
        F.lead("month_start").over(monthly_window("site_id")), F.lit(months.end)
    )
    return (
        activity_df.withColumn("comeback", next_active_month)
        .select(
            "site_id",
            F.add_months("month_start", 1).alias("first_month"),
            F.add_months("comeback", -1).alias("last_month"),
            (calendar_months_between("month_start", "comeback") - 1).alias(
                "idle_months"
            ),
            F.col("activity").alias("activity_before"),
            (F.col("comeback") == months.end).alias("ongoing"),
        )
        .where(F.col("idle_months") >= min_months)
    )


def compute_cohort_retention(activity_df: DataFrame, months: MonthRange) -> DataFrame:
    """Compute active sites, activity and retention by cohort (first active month) and cohort age."""
    cohort_activity_df = (
        activity_df.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("site_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_sites"), F.sum("activity").alias("activity"))
    )
    return (
        fill_missing_months(
            cohort_activity_df, ["cohort_month"], months, ["active_sites", "activity"]
        )
        .where("month_start >= cohort_month")
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias("age_months"),
            F.first("active_sites")
            .over(monthly_window("cohort_month"))
            .alias("cohort_sites"),
            "active_sites",
            "activity",
        )
        .withColumn("retention", safe_divide("active_sites", "cohort_sites"))
    )


def find_anomalous_months(
    activity_df: DataFrame, months: MonthRange, threshold: float
) -> DataFrame:
    """Find site months whose absolute z-score against the preceding 12 months exceeds `threshold`."""
    baseline_window = monthly_window("site_id").rowsBetween(-BASELINE_MONTHS, -1)
    return (
        fill_missing_months(
            activity_df.select("site_id", "month_start", "activity"),
            ["site_id"],
            months,
            ["activity"],
        )
        .withColumns(
            {
                "baseline_mean": F.avg("activity").over(baseline_window),
                "baseline_stddev": F.stddev_samp("activity").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            safe_divide(F.expr("activity - baseline_mean"), "baseline_stddev"),
        )
        .where(F.col("month_start") >= month_start(months.first, BASELINE_MONTHS))
        # Round to six decimals so floating-point error doesn't flag a score equal to the threshold.
        .where(F.round(F.abs("z_score"), 6) > threshold)
    )


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up monthly site metrics to tenant accounts, companies and the whole platform."""
    return roll_up_hierarchy(
        site_metrics(Warehouse(spark, data_dir), get_reported_months(run_date))
    )


def site_daily_trailing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a gap-filled daily activity series per site, with trailing 7-day and 28-day totals."""
    return build_daily_series(Warehouse(spark, data_dir), FIRST_MONTH, run_date)


def site_idle_spells(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    min_months: int = 2,
) -> DataFrame:
    """Return the inactive periods of previously active sites, flagging those still ongoing."""
    months = get_closed_months(run_date)
    return find_inactive_periods(
        aggregate_site_activity(Warehouse(spark, data_dir), months), months, min_months
    )


def site_cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly retention for site cohorts defined by first active month."""
    months = get_closed_months(run_date)
    return compute_cohort_retention(
        aggregate_site_activity(Warehouse(spark, data_dir), months), months
    )


def site_activity_anomalies(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = 3.0,
) -> DataFrame:
    """Return site months whose activity is an outlier relative to the site's preceding 12 months."""
    months = get_closed_months(run_date)
    return find_anomalous_months(
        aggregate_site_activity(Warehouse(spark, data_dir), months), months, threshold
    )
