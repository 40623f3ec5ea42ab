"""End-of-day field values for each opportunity.

This module implements the corrected rules. Unlike the original snapshots, it uses the latest value
rather than the maximum, treats a cleared field as null, and processes opportunities independently.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import is_distinct_from, first_matching_label
from backsight.functions.dates import day_of
from backsight.operators.calendars import ReportingCalendar
from backsight.operators.joins import union_all
from backsight.operators.partitioning import repartition_by_keys
from backsight.operators.spans import diff_spans
from backsight.plans.sales.fields import (
    LOG_ORDER,
    TRACKED_FIELDS,
    TRACKED_SCHEMA,
    TrackedField,
    filter_field_changes,
    with_owner,
)
from backsight.plans.sales.snapshots import (
    DEFAULT_RULES,
    VALUE_COLUMNS,
    build_indexed_intervals,
    build_snapshot_spans,
)
from backsight.plans.sales.split_log import SkewSplitLog
from backsight.plans.sales.versions import CHANGE_COLUMNS
from backsight.sources.scratch import new_folder
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Tables, Warehouse

HISTORY_SCHEMA = (
    f"opportunity_id bigint, valid_from date, valid_to date, {TRACKED_SCHEMA}"
)


def compute_daily_net_changes(
    change_log: DataFrame, fields: Sequence[TrackedField]
) -> DataFrame:
    """Return the first `old_value` and last `new_value` per opportunity, field and `day`.

    This limits an opportunity to one row per field and day, regardless of its change volume.
    """
    sort_key = F.struct(*LOG_ORDER)
    return (
        filter_field_changes(change_log, fields)
        .groupBy("opportunity_id", "field", day_of("createddate").alias("day"))
        .agg(
            F.min_by("old_value", sort_key).alias("old_value"),
            F.max_by("new_value", sort_key).alias("new_value"),
        )
    )


def build_state_history(
    change_log: DataFrame | SkewSplitLog,
    opportunities: DataFrame,
    fields: Sequence[TrackedField],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 history with one row per opportunity state, valid for `valid_from <= day < valid_to`.

    History starts on the creation date, and the current row has a null `valid_to`. Each field takes
    the new value of its latest change as of that day, or the first change's old value on earlier days.
    Fields with no changes use the current value. Opportunity columns in `keep` are passed through.
    """
    creation_events = opportunities.selectExpr("opportunity_id", "created_date AS day")
    if isinstance(change_log, SkewSplitLog):
        # Only the last event per day is kept below, so non-skewed changes need no daily pre-aggregation.
        non_skewed = filter_field_changes(change_log.ordinary, fields).select(
            *CHANGE_COLUMNS, day_of("createddate").alias("day")
        )
        change_dfs = [non_skewed, compute_daily_net_changes(change_log.floods, fields)]
        intraday_order = LOG_ORDER
    else:
        change_dfs = [compute_daily_net_changes(change_log, fields)]
        intraday_order = ()
    events = repartition_by_keys(
        union_all([*change_dfs, creation_events]), "opportunity_id"
    )

    day_window = Window.partitionBy("opportunity_id").orderBy("day")
    event_window = day_window.orderBy("day", *intraday_order)
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_logged_value(field: TrackedField) -> Column:
        # Wrap the values in an array to distinguish a null value from the absence of a change.
        change = F.when(field.is_changed, F.array("old_value", "new_value"))
        latest = F.slice(F.last(change, ignorenulls=True).over(running_window), 2, 1)
        initial = F.slice(
            F.first(change, ignorenulls=True).over(unbounded_window), 1, 1
        )
        return F.coalesce(latest, initial).alias(f"logged_{field.column}")

    def resolve_value(field: TrackedField) -> Column:
        logged_value = F.col(f"logged_{field.column}")
        return (
            F.when(logged_value.isNull(), F.col(field.current_column))
            .otherwise(field.parse(logged_value[0]))
            .alias(field.column)
        )

    end_of_day_states = (
        events.select(
            "opportunity_id",
            "day",
            F.lead("day").over(event_window).alias("next_day"),
            *map(get_logged_value, fields),
        )
        .where(is_distinct_from("day", "next_day"))
        .join(opportunities, "opportunity_id")
        .where("day >= created_date")
        .select(
            "opportunity_id",
            "day",
            F.struct(*map(resolve_value, fields)).alias("state"),
            *keep,
        )
    )
    state_changes = end_of_day_states.withColumn(
        "previous", F.lag("state").over(day_window)
    ).where(is_distinct_from("state", "previous"))
    return state_changes.select(
        "opportunity_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(day_window).alias("valid_to"),
        "state.*",
        *keep,
    )


def build_tracked_field_history(
    tables: Tables, split_log: SkewSplitLog | None = None
) -> DataFrame:
    """Build the state history for all six tracked fields."""
    opportunities = with_owner(tables["opportunity"], tables["crm_user"])
    return build_state_history(
        split_log or tables["field_history"], opportunities, TRACKED_FIELDS
    )


def build_end_of_day_spans(
    tables: Tables, calendar: ReportingCalendar, split_log: SkewSplitLog | None = None
) -> DataFrame:
    """Build the state history with each state's range of reporting date indexes, `start <= n < stop`."""
    bounds = {
        "start": calendar.position("valid_from"),
        "stop": calendar.position("valid_to"),
    }
    return build_tracked_field_history(tables, split_log).withColumns(bounds)


def compare_spans(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the spans where two sets of snapshot spans differ, with the mismatch type in `difference`."""
    difference_type = first_matching_label(
        missing=F.isnull("before"), extra=F.isnull("after")
    ).otherwise("values")
    differing_columns = [
        F.when(is_distinct_from(f"before.{name}", f"after.{name}"), name)
        for name in sorted(VALUE_COLUMNS)
    ]
    return (
        diff_spans(original, corrected, "opportunity_id", VALUE_COLUMNS)
        .withColumn("difference", difference_type)
        .withColumn(
            "differing_columns",
            F.when(
                F.col("difference") == "values", F.concat_ws(",", *differing_columns)
            ),
        )
    )


def find_snapshot_changes(
    spans: DataFrame, calendar: ReportingCalendar, columns: Sequence[str]
) -> DataFrame:
    """Return the opportunities that are new, or whose `columns` changed, since the previous reporting date."""
    window = Window.partitionBy("opportunity_id").orderBy("start")
    value_columns = [
        F.col(f"{side}.{column}").alias(f"{side}_{column}")
        for column in columns
        for side in ("old", "new")
    ]
    return (
        spans.where("start < stop")
        .withColumn("new", F.struct(*columns))
        .withColumn("old", F.lag("new").over(window))
        .where((F.col("start") > 0) & is_distinct_from("old", "new"))
        .withColumn("is_new", F.isnull("old"))
        .select(
            calendar.each_date("start", F.col("start") + 1),
            "opportunity_id",
            "is_new",
            *value_columns,
        )
    )


def opportunity_wide_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 opportunity history table for point-in-time lookups."""
    table = StoredTable(
        spark, target or new_folder(spark, "opportunity-history"), HISTORY_SCHEMA
    )
    table.replace(build_tracked_field_history(Warehouse(spark, data_dir)))
    return table.read()


def opportunity_end_of_day(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return corrected snapshots with each opportunity's end-of-day values per reporting date."""
    calendar = DEFAULT_RULES.calendar(run_date)
    spans = build_end_of_day_spans(Warehouse(spark, data_dir), calendar)
    return spans.select(
        calendar.each_date("start", "stop"), "opportunity_id", *VALUE_COLUMNS
    )


def snapshot_rule_differences(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dates and opportunities where the original and corrected snapshots differ."""
    tables = Warehouse(spark, data_dir)
    calendar = DEFAULT_RULES.calendar(run_date)
    split_log = SkewSplitLog.of(tables["field_history"])
    original = build_snapshot_spans(
        tables, build_indexed_intervals(tables, run_date, split=split_log), split_log
    )
    return compare_spans(
        original, build_end_of_day_spans(tables, calendar, split_log)
    ).select(
        calendar.each_date("start", "stop"),
        "opportunity_id",
        "difference",
        "differing_columns",
    )


def deal_movements(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the deals that are new, or changed stage, amount or close date, between consecutive reporting dates."""
    calendar = DEFAULT_RULES.calendar(run_date)
    spans = build_end_of_day_spans(Warehouse(spark, data_dir), calendar)
    return find_snapshot_changes(
        spans, calendar, ["main_stage", "amount", "close_date"]
    )
