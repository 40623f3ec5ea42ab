"""Totals and rankings over the snapshots.

Spans with the same date range are pre-aggregated before being exploded into reporting dates. The calendar
bounds the number of distinct ranges, so few rows are exploded regardless of the number of deals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import sum_each
from backsight.functions.ratios import safe_divide
from backsight.functions.values import MONEY_TOTAL
from backsight.operators.calendars import ReportingCalendar
from backsight.operators.joins import join_null_safe
from backsight.operators.ranking import top_per_group
from backsight.plans.sales.fields import is_closed
from backsight.plans.sales.snapshots import (
    DEFAULT_RULES,
    build_indexed_intervals,
    build_snapshot_spans,
)
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Warehouse


def total_by_stage(spans: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Aggregate deal counts and values by reporting date, line of business, currency and stage."""
    group_keys = ["function_type", "opportunity_currency", "main_stage"]
    money_cols = ["amount", "forecast_acv"]
    total_cols = [
        F.sum(column).cast(MONEY_TOTAL).alias(f"total_{column}")
        for column in money_cols
    ]
    return (
        spans.groupBy(*group_keys, "start", "stop")
        .agg(F.count("*").alias("opportunities"), *sum_each(money_cols))
        .select("*", calendar.each_date("start", "stop"))
        .groupBy("scaffold_date", *group_keys)
        .agg(F.sum("opportunities").alias("opportunities"), *total_cols)
    )


def largest_deals(
    spans: DataFrame, calendar: ReportingCalendar, top_n: int
) -> DataFrame:
    """Return the `top_n` largest deals per reporting date and currency, with their share of the total value."""
    span_keys = ["opportunity_currency", "start", "stop"]
    date_keys = ["scaffold_date", "opportunity_currency"]
    sort_order = [F.desc("amount"), F.asc("opportunity_id")]
    reporting_dates = calendar.each_date("start", "stop")

    candidates = top_per_group(spans, span_keys, sort_order, top_n, "span_rank").select(
        "*", reporting_dates
    )
    top_deals = top_per_group(candidates, date_keys, sort_order, top_n, "deal_rank")
    span_totals = (
        spans.groupBy(*span_keys)
        .agg(F.sum("amount").alias("total"))
        .select("*", reporting_dates)
    )
    date_totals = span_totals.groupBy(*date_keys).agg(F.sum("total").alias("total"))
    return join_null_safe(top_deals, date_totals, date_keys).select(
        *date_keys,
        "deal_rank",
        "opportunity_id",
        "main_stage",
        "amount",
        safe_divide("amount", "total").alias("value_share"),
    )


def snapshot_stage_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the number and value of opportunities in each stage on each reporting date."""
    tables = Warehouse(spark, data_dir)
    spans = build_snapshot_spans(tables, build_indexed_intervals(tables, run_date))
    return total_by_stage(spans, DEFAULT_RULES.calendar(run_date))


def top_open_deals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    count: int = 10,
) -> DataFrame:
    """Return the largest open deals per currency on each reporting date, with their share of the total open value."""
    tables = Warehouse(spark, data_dir)
    open_spans = (
        build_snapshot_spans(tables, build_indexed_intervals(tables, run_date))
        .where((F.col("amount") > 0) & ~is_closed("main_stage"))
        .select(
            "opportunity_id",
            "opportunity_currency",
            "main_stage",
            "amount",
            "start",
            "stop",
        )
    )
    return largest_deals(
        stage(open_spans, "open-deals"), DEFAULT_RULES.calendar(run_date), count
    )
