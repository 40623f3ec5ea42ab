"""Debugging views for the intermediate steps of the snapshot job.

Use them to trace an unexpected snapshot value back through intervals, versions and ties to the
change log. Each view is built from the same code as the job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import is_distinct_from, first_matching_label
from backsight.functions.dates import day_of, start_of_day, ceil_to_day
from backsight.operators.joins import not_in, union_all
from backsight.operators.ordered import OrderedGroups
from backsight.operators.spans import flatten_spans
from backsight.plans.sales import snapshots, versions
from backsight.plans.sales.fields import (
    CLOSE_DATE,
    LOG_ORDER,
    LOST,
    MONEY_FIELDS,
    TRACKED_FIELDS,
    WON,
    filter_field_changes,
)
from backsight.plans.sales.snapshots import (
    DEFAULT_RULES,
    SNAPSHOT_COLUMNS,
    VALUE_COLUMNS,
)
from backsight.sources.warehouse import Warehouse

CHANGE_BASE_COLUMNS = ("id", "opportunity_id", "field", "createddate")
INTERVAL = ("opportunity_id", "field", "origin", "valid_from", "valid_to")


def raw_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log as the job does: validated and limited to its declared columns."""
    return Warehouse(spark, data_dir)["field_history"]


def changes_per_day(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count changes for every day in the snapshot date range. Consecutive zeros indicate a feed outage."""
    calendar = DEFAULT_RULES.calendar(run_date)
    scaffold_date = F.explode(
        F.sequence(F.lit(calendar.first), F.lit(calendar.last))
    ).alias("scaffold_date")
    date_spine = (
        spark.range(1)
        .select(scaffold_date)
        .where(F.col("scaffold_date").between(calendar.first, calendar.last))
    )
    counts = (
        raw_change_log(spark, data_dir)
        .groupBy(day_of("createddate").alias("scaffold_date"))
        .count()
    )
    return date_spine.join(counts, "scaffold_date", "left").select(
        "scaffold_date", F.zeroifnull("count").alias("changes")
    )


def changes_per_reporting_date(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count changes per reporting date since the previous one. The first date includes all earlier changes."""
    calendar = DEFAULT_RULES.calendar(run_date)
    counts = (
        raw_change_log(spark, data_dir)
        .groupBy(calendar.position(day_of("createddate")).alias("position"))
        .count()
    )
    positions = spark.range(len(calendar.dates)).selectExpr("int(id) AS position")
    return positions.join(counts, "position", "left").select(
        calendar.each_date("position", F.col("position") + 1),
        F.zeroifnull("count").alias("changes"),
    )


def change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's date, its effective time if untied (midnight), and its first effective date if tied."""
    return raw_change_log(spark, data_dir).select(
        "id",
        "createddate",
        day_of("createddate").alias("change_day"),
        start_of_day(day_of("createddate")).alias("day_start"),
        ceil_to_day("createddate").alias("first_whole_day"),
    )


def changes_by_calendar_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by year, day of month and weekday (0 is Sunday) to help choose reporting dates."""
    day = day_of("createddate")
    date_parts = {
        "change_year": F.year(day),
        "day_of_month": F.dayofmonth(day),
        "weekday": F.dayofweek(day) - 1,
    }
    return (
        raw_change_log(spark, data_dir)
        .withColumns(date_parts)
        .groupBy(*date_parts)
        .agg(F.count("*").alias("changes"))
    )


def unset_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes from null, which provide no starting value, and to null, which the snapshots ignore."""
    flagged = raw_change_log(spark, data_dir).select(
        *CHANGE_BASE_COLUMNS,
        F.isnull("old_value").alias("was_unset"),
        F.isnotnull("new_value").alias("is_set")
    )
    return flagged.where("was_unset OR NOT is_set")


def typed_new_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to date and money fields, with `new_value` parsed to the field's data type."""
    fields = [CLOSE_DATE, *MONEY_FIELDS]
    changes = filter_field_changes(raw_change_log(spark, data_dir), fields)
    typed_columns = [field.typed("new_value").alias(field.column) for field in fields]
    return changes.select("id", "field", "new_value", *typed_columns)


def neighbouring_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the previous and next change timestamps for the same opportunity and field."""
    field_groups = OrderedGroups.of(
        raw_change_log(spark, data_dir).select(*CHANGE_BASE_COLUMNS),
        ["opportunity_id", "field"],
        LOG_ORDER,
    )
    return field_groups.shift(
        previous_change=("createddate", -1), next_change=("createddate", 1)
    ).rows


def change_time_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank changes by descending timestamp within each opportunity, field and day."""
    changes = raw_change_log(spark, data_dir).select(
        *CHANGE_BASE_COLUMNS, day_of("createddate").alias("day")
    )
    is_new_timestamp = is_distinct_from("createddate", "previous").cast("int")
    ranked = (
        OrderedGroups.of(changes, versions.FIELD_DAY_KEY, LOG_ORDER)
        .shift(previous=("createddate", -1))
        .running_sum("times_so_far", is_new_timestamp)
        .overall("times", F.sum(is_new_timestamp))
    )
    return ranked.rows.selectExpr(
        *CHANGE_BASE_COLUMNS, "times - times_so_far + 1 AS time_rank"
    )


def tied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes tied for the latest timestamp within their opportunity, field and day."""
    return superseded_changes(spark, data_dir).drop("superseded")


def superseded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tied changes, flagging those whose new value is a neighbouring tied change's old value."""
    flagged = versions.flag_changes(raw_change_log(spark, data_dir))
    return flagged.where("tied").select(
        *CHANGE_BASE_COLUMNS, "old_value", "new_value", "superseded"
    )


def untied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with all its columns, excluding tied changes."""
    return not_in(raw_change_log(spark, data_dir), "id", tied_changes(spark, data_dir))


def starting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's inferred value at opportunity creation."""
    starting_versions = versions.field_version_log(spark, data_dir).where(
        F.col("origin") == versions.STARTING_VALUE
    )
    return starting_versions.select(
        "opportunity_id", "field", "valid_from", "new_value"
    )


def last_changes_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last untied change per opportunity, field and day, effective from the start of that day."""
    changes = versions.flag_changes(raw_change_log(spark, data_dir)).where(
        "last_untied"
    )
    valid_from = start_of_day(day_of("createddate")).alias("valid_from")
    return changes.select(
        "opportunity_id", "field", valid_from, "new_value", "old_value"
    )


def opportunity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join opportunities to their non-null versions, keeping one placeholder row for those with none."""
    tables = Warehouse(spark, data_dir)
    opportunities = tables["opportunity"]
    return versions.join_versions(
        opportunities, versions.field_versions(tables["field_history"], opportunities)
    )


def current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of the tracked fields, aliased to their snapshot column names."""
    profiles = snapshots.build_opportunity_profiles(Warehouse(spark, data_dir))
    value_columns = [
        F.col(field.current_column).alias(field.column) for field in TRACKED_FIELDS
    ]
    return profiles.select("opportunity_id", *value_columns)


def opportunity_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, account and deal columns that are constant across an opportunity's snapshots."""
    profiles = snapshots.build_opportunity_profiles(Warehouse(spark, data_dir))
    return profiles.select(
        *(
            name
            for name in SNAPSHOT_COLUMNS
            if name not in ("scaffold_date", *VALUE_COLUMNS)
        )
    )


def opportunity_statuses(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each opportunity as won, lost, overdue or open. The snapshots include all four statuses."""
    status = first_matching_label(
        won=F.col("stage") == WON,
        lost=F.col("stage") == LOST,
        overdue=F.col("close_date") < run_date,
    )
    return Warehouse(spark, data_dir)["opportunity"].select(
        "opportunity_id", status.otherwise("open").alias("status")
    )


def interval_values(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each interval's typed value, falling back to current values for fields without history."""
    tables = Warehouse(spark, data_dir)
    intervals = snapshots.build_indexed_intervals(tables, run_date).withColumns(
        snapshots.logged_value_columns()
    )
    profiles = versions.with_missing_history_flags(
        snapshots.build_opportunity_profiles(tables), tables["field_history"]
    )
    value_columns = snapshots.reported_value_columns()
    return (
        intervals.join(profiles, "opportunity_id")
        .withColumns(value_columns)
        .select(*INTERVAL, *value_columns)
    )


def intervals_by_date(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each reporting date with every interval that covers it, or with nulls if none does."""
    calendar = DEFAULT_RULES.calendar(run_date)
    intervals = snapshots.build_indexed_intervals(Warehouse(spark, data_dir), run_date)
    spans = union_all([intervals, snapshots.find_uncovered_span(intervals, calendar)])
    return spans.select(calendar.each_date("start", "stop"), *INTERVAL)


def logged_values_by_date(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each field's maximum logged value per reporting date and opportunity, before any fallback."""
    logged_columns = snapshots.logged_value_columns()
    intervals = snapshots.build_indexed_intervals(
        Warehouse(spark, data_dir), run_date
    ).withColumns(logged_columns)
    reporting_date = DEFAULT_RULES.calendar(run_date).each_date("start", "stop")
    return flatten_spans(intervals, "opportunity_id", list(logged_columns)).select(
        reporting_date, "opportunity_id", *logged_columns
    )


def stage_listing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each opportunity's stage per reporting date, in snapshot output order."""
    sorted_snapshots = snapshots.opportunity_snapshots(spark, data_dir, run_date)
    return sorted_snapshots.select(
        "opportunity_name", "scaffold_date", "opportunity_id", "main_stage"
    )
