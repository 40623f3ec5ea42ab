"""Schemas and transformations for the three metrics tables: monthly site metrics, account growth and rolling YoY."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.clock import MonthRange, month_start
from backsight.functions.columns import sum_each
from backsight.functions.ratios import percent_change, percent_change_or_zero
from backsight.operators.calendars import explode_months
from backsight.operators.fanout import SkewedJoinSide
from backsight.operators.merging import get_latest_versions
from backsight.operators.ordered import OrderedGroups
from backsight.operators.series import monthly_window, fill_missing_months, rolling_sum
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    SITE_SOURCES,
    count_by_month,
)
from backsight.plans.shopfloor.hierarchy import flatten_hierarchy
from backsight.sources.warehouse import Tables, validate_tables

SITE_KEY = ("site_id", "month_start")
ACCOUNT_KEY = ("crm_account_id", "month_start")
TOTALS = [f"sum_{measure}" for measure in MEASURE_NAMES]

# Existing reports compare each 12-month window with the one that ended 11 months earlier, so the
# windows overlap by one month. A lag of 12 removes the overlap.
ROLLING_LAG = 11


def expand_measure_columns(template: str) -> str:
    """Build a comma-separated column list by substituting each measure name for `{m}` in `template`."""
    return ", ".join(template.format(m=measure) for measure in MEASURE_NAMES)


SITE_SCHEMA = f"""
    month_start date, site_name string, account_name string, company_name string, company_id bigint,
    account_id bigint, site_id bigint, {expand_measure_columns("{m} bigint")}, updated_at timestamp_ntz"""
GROWTH_SCHEMA = f"""
    crm_account_id bigint, month_start date,
    {expand_measure_columns("sum_{m} bigint, prev_{m} bigint, prev_year_{m} bigint, mom_{m} double, yoy_{m} double")},
    updated_at timestamp_ntz"""
ROLLING_SCHEMA = f"""
    crm_account_id bigint, month_start date,
    {expand_measure_columns("sum_{m} bigint, rolling_12m_{m} bigint, prev_year_rolling_12m_{m} bigint, yoy_{m} double")},
    updated_at timestamp_ntz"""


def site_metrics(tables: Tables, months: MonthRange) -> DataFrame:
    """Return one row per site and month, with hierarchy columns and six zero-filled counts."""
    validate_tables(tables, SITE_SOURCES)
    counts = count_by_month(tables, months.first, months.end)
    sparse_counts = flatten_hierarchy(tables["org_units"]).join(
        counts, "site_id", "left"
    )
    return fill_missing_months(sparse_counts, ["site_id"], months, MEASURE_NAMES)


def count_mapping_pairs(mapping: DataFrame) -> SkewedJoinSide:
    """Count the mapping rows for each (site, CRM account) pair as `copies`."""
    return SkewedJoinSide(
        mapping.groupBy("site_id", "crm_account_id").agg(F.count("*").alias("copies")),
        "site_id",
    )


def compute_mapped_totals(
    site_rows: DataFrame, mapping_pairs: SkewedJoinSide
) -> DataFrame:
    """Compute `sum_<measure>` per site, CRM account and month, given one row per site and month.

    Unmapped sites get a null account, and each duplicate mapping row counts the site again.
    Duplicates are pre-aggregated and applied as a multiplier, so they cause no join fan-out.
    """
    return mapping_pairs.join_to(site_rows, "left").selectExpr(
        "site_id",
        *ACCOUNT_KEY,
        *(
            f"{measure} * coalesce(copies, 1) AS sum_{measure}"
            for measure in MEASURE_NAMES
        ),
    )


def with_lagged_totals(
    totals: DataFrame, mapping_pairs: SkewedJoinSide, months: MonthRange, **lags: int
) -> DataFrame:
    """Add `<prefix>_<measure>` for each `prefix=n`: the site's total lagged by `n` rows.

    Each site's rows are ordered by month, then account with nulls last. Lags count rows rather than
    calendar months, so a site with two accounts interleaves them. `mapping_pairs` and `months` are
    only used to estimate which sites are skewed.
    """
    unmapped_flag = {"unmapped": F.isnull("crm_account_id")}
    order_by = ["month_start", "unmapped", "crm_account_id"]
    lag_specs = {
        f"{prefix}_{measure}": (f"sum_{measure}", -lag)
        for prefix, lag in lags.items()
        for measure in MEASURE_NAMES
    }
    site_groups = OrderedGroups(
        ["site_id"], order_by, totals.withColumns(unmapped_flag)
    )
    if mapping_pairs.is_crowded:
        expected_rows = mapping_pairs.rows.select(
            "*", explode_months(months)
        ).withColumns(unmapped_flag)
        site_groups = OrderedGroups.of(
            site_groups.rows, site_groups.keys, order_by, stand_in=expected_rows
        )
    return site_groups.shift(**lag_specs).rows.drop("unmapped")


def account_growth(
    site_rows: DataFrame, mapping: DataFrame, months: MonthRange
) -> DataFrame:
    """Aggregate each measure per CRM account and month, with month-over-month and year-over-year changes."""
    mapping_pairs = count_mapping_pairs(mapping)
    lagged = with_lagged_totals(
        compute_mapped_totals(site_rows, mapping_pairs),
        mapping_pairs,
        months,
        prev=1,
        prev_year=12,
    )
    metric_columns = [
        column for column in lagged.columns if column not in ("site_id", *ACCOUNT_KEY)
    ]
    changes = {
        f"{change}_{measure}": percent_change(f"sum_{measure}", f"{base}_{measure}")
        for change, base in (("mom", "prev"), ("yoy", "prev_year"))
        for measure in MEASURE_NAMES
    }
    return (
        lagged.groupBy(*ACCOUNT_KEY).agg(*sum_each(metric_columns)).withColumns(changes)
    )


def get_latest_closed_totals(growth_versions: DataFrame, run_date: date) -> DataFrame:
    """Return the latest stored totals per account and month, for months before the run month."""
    closed_versions = growth_versions.where(
        F.col("month_start") < month_start(run_date)
    )
    # Partitioning by account alone lets the rolling windows reuse this shuffle.
    latest = get_latest_versions(
        closed_versions.repartition("crm_account_id"),
        ACCOUNT_KEY,
        ["updated_at", *TOTALS],
    )
    return latest.select(*ACCOUNT_KEY, *TOTALS)


def with_rolling_totals(totals: DataFrame) -> DataFrame:
    """Add each measure's 12-row rolling sum per account. The first 11 rows have partial windows."""
    window = monthly_window("crm_account_id")
    return totals.withColumns(
        {f"rolling_12m_{m}": rolling_sum(f"sum_{m}", window, 12) for m in MEASURE_NAMES}
    )


def with_lagged_rolling_totals(
    rolling_totals: DataFrame, lag: int = ROLLING_LAG
) -> DataFrame:
    """Add each rolling total lagged by `lag` rows."""
    window = monthly_window("crm_account_id")
    return rolling_totals.withColumns(
        {
            f"prev_year_rolling_12m_{m}": F.lag(f"rolling_12m_{m}", lag).over(window)
            for m in MEASURE_NAMES
        }
    )


def compute_rolling_growth(totals: DataFrame, lag: int = ROLLING_LAG) -> DataFrame:
    """Compute each measure's rolling 12-month total and its year-over-year change per account and month."""
    return with_lagged_rolling_totals(with_rolling_totals(totals), lag).withColumns(
        {
            f"yoy_{m}": percent_change_or_zero(
                f"rolling_12m_{m}", f"prev_year_rolling_12m_{m}"
            )
            for m in MEASURE_NAMES
        }
    )


def compute_rolling_from_sources(tables: Tables, months: MonthRange) -> DataFrame:
    """Compute the rolling metrics that an initial load would store, without writing intermediate tables."""
    totals = compute_mapped_totals(
        site_metrics(tables, months), count_mapping_pairs(tables["crm_mapping"])
    )
    return compute_rolling_growth(totals.groupBy(*ACCOUNT_KEY).agg(*sum_each(TOTALS)))
