"""Monthly customer overview that joins deals from the sales job with usage from the shop floor job."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_AT, MonthRange, month_start
from backsight.operators.calendars import ReportingCalendar, explode_months
from backsight.plans.sales.fields import LOST, WON, is_closed
from backsight.plans.sales.snapshots import (
    SOURCE_TABLES,
    SnapshotRules,
    build_indexed_intervals,
    build_snapshot_spans,
)
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    SITE_SOURCES,
    get_closed_months,
)
from backsight.plans.shopfloor.metrics import (
    ACCOUNT_KEY,
    expand_measure_columns,
    compute_rolling_from_sources,
)
from backsight.sources.scratch import new_folder
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Tables, Warehouse, validate_tables

OVERVIEW_SCHEMA = f"""
    crm_account_id bigint, month_start date, account_name string, function_type string, open_deals bigint,
    won_deals bigint, lost_deals bigint, earliest_open_close date,
    {expand_measure_columns("rolling_12m_{m} bigint, yoy_{m} double")}"""


class _MonthStartSnapshots(SnapshotRules):
    """Snapshot rules restricted to the 1st of each month, which closes the previous month."""

    def calendar(self, run_date: date) -> ReportingCalendar:
        return replace(super().calendar(run_date), weekday=None, month_days=(1,))


def summarise_monthly_deals(tables: Tables, run_date: date) -> DataFrame:
    """Aggregate deals by outcome per CRM account and month, as of the snapshot on the 1st of the next month."""
    rules = _MonthStartSnapshots()
    deal_stage = F.col("main_stage")
    spans = build_snapshot_spans(
        tables, build_indexed_intervals(tables, run_date, rules)
    )
    deals = spans.select("*", rules.calendar(run_date).each_date("start", "stop"))
    keys = [
        F.col("account_id").alias("crm_account_id"),
        F.add_months("scaffold_date", -1).alias("month_start"),
    ]
    return deals.groupBy(*keys).agg(
        F.count_if(~is_closed(deal_stage)).alias("open_deals"),
        F.count_if(deal_stage == WON).alias("won_deals"),
        F.count_if(deal_stage == LOST).alias("lost_deals"),
        F.min(F.when(~is_closed(deal_stage), F.col("close_date"))).alias(
            "earliest_open_close"
        ),
    )


def build_monthly_overview(tables: Tables, run_date: date) -> DataFrame:
    """Build one row per CRM account and closed month since snapshots began, with deal counts and rolling usage."""
    validate_tables(tables, (*SOURCE_TABLES, *SITE_SOURCES, "crm_mapping"))
    months = MonthRange(SnapshotRules.first_date, month_start(run_date, -1))
    accounts = tables["crm_account"].selectExpr(
        "id AS crm_account_id", "name AS account_name", "function_type"
    )
    metric_cols = [
        f"{prefix}_{measure}"
        for measure in MEASURE_NAMES
        for prefix in ("rolling_12m", "yoy")
    ]
    usage = compute_rolling_from_sources(tables, get_closed_months(run_date)).where(
        F.col("month_start") >= months.first
    )
    return (
        accounts.select("*", explode_months(months))
        .join(summarise_monthly_deals(tables, run_date), list(ACCOUNT_KEY), "left")
        .join(usage.select(*ACCOUNT_KEY, *metric_cols), list(ACCOUNT_KEY), "left")
        .fillna(0, ["open_deals", "won_deals", "lost_deals"])
    )


def account_monthly_overview(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Overwrite and return the stored table of monthly deals and usage growth per customer."""
    table = StoredTable(
        spark, target or new_folder(spark, "account-overview"), OVERVIEW_SCHEMA
    )
    table.replace(build_monthly_overview(Warehouse(spark, data_dir), run_at.date()))
    return table.read()
