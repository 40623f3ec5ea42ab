"""Change log checks for completeness, ordering and abnormal volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import any_of, is_distinct_from
from backsight.functions.dates import day_of, month_of, in_time_range
from backsight.functions.sketches import distinct_sketch, estimate_distinct
from backsight.operators.calendars import ReportingCalendar
from backsight.operators.chains import order_by_chain
from backsight.operators.joins import join_null_safe, prepare_for_skew_join
from backsight.operators.ordered import OrderedGroups
from backsight.plans.sales.fields import (
    LOG_ORDER,
    TRACKED_FIELDS,
    filter_field_changes,
    with_owner,
)
from backsight.plans.sales.snapshots import DEFAULT_RULES
from backsight.sources.warehouse import Warehouse


def find_chain_breaks(change_log: DataFrame) -> DataFrame:
    """Return changes whose old value differs from the new value of the field's previous change."""
    change_cols = ["id", "opportunity_id", "field", "createddate", "old_value"]
    field_groups = OrderedGroups.of(
        change_log.select(*change_cols, "new_value"),
        ["opportunity_id", "field"],
        LOG_ORDER,
    )
    lagged = field_groups.shift(
        previous_id=("id", -1),
        previous_new_value=("new_value", -1),
        previous_at=("createddate", -1),
    )
    return lagged.rows.where(
        F.isnotnull("previous_id") & is_distinct_from("old_value", "previous_new_value")
    ).selectExpr(
        *change_cols,
        "previous_id",
        "previous_new_value",
        "previous_at = createddate AS same_instant"
    )


def find_value_drift(
    change_log: DataFrame, opportunities: DataFrame, users: DataFrame
) -> DataFrame:
    """Return tracked fields whose latest logged value, once parsed, differs from the opportunity's current value."""
    latest_changes = (
        filter_field_changes(change_log)
        .groupBy("opportunity_id", "field")
        .agg(F.max(F.struct(*LOG_ORDER, "new_value")).alias("last"))
        .selectExpr(
            "opportunity_id",
            "field",
            "last.id AS change_id",
            "last.new_value AS logged_value",
        )
    )
    has_drifted = any_of(
        field.is_changed
        & is_distinct_from(field.parse("logged_value"), field.current_column)
        for field in TRACKED_FIELDS
    )
    current_values = [
        F.when(field.is_changed, F.col(field.current_column).cast("string"))
        for field in TRACKED_FIELDS
    ]
    joined_df = latest_changes.join(with_owner(opportunities, users), "opportunity_id")
    return joined_df.where(has_drifted).select(
        *latest_changes.columns, F.coalesce(*current_values).alias("current_value")
    )


def find_duplicate_names(change_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Return opportunities with duplicate names, counting their fields that also changed on a same-named one.

    Both counts come from aggregating by name, which avoids a pairwise self-join.
    """
    name_col = "opportunity_name"
    opportunity_names = opportunities.select("opportunity_id", name_col)
    duplicate_names = (
        opportunity_names.groupBy(name_col)
        .agg((F.count("*") - 1).alias("namesakes"))
        .where("namesakes > 0")
    )

    changed_fields = (
        change_log.where("new_value IS NOT NULL")
        .select("opportunity_id", "field")
        .distinct()
    )
    fields_with_names = changed_fields.join(opportunity_names, "opportunity_id")
    conflicting_fields = (
        fields_with_names.groupBy(name_col, "field").count().where("count > 1")
    )
    conflict_counts = (
        join_null_safe(
            fields_with_names,
            prepare_for_skew_join(conflicting_fields),
            [name_col, "field"],
            "left_semi",
        )
        .groupBy("opportunity_id")
        .agg(F.count("*").alias("contested_fields"))
    )
    duplicates = join_null_safe(
        opportunity_names, prepare_for_skew_join(duplicate_names), [name_col]
    )
    return duplicates.join(conflict_counts, "opportunity_id", "left").fillna(
        0, ["contested_fields"]
    )


def find_heavy_hitters(change_log: DataFrame, min_percent: float) -> DataFrame:
    """Return opportunities that account for at least `min_percent` of a month's changes.

    Counts are partially aggregated within each task, so exact counts cost no more than a sketch.
    """
    monthly_changes = change_log.select(
        month_of("createddate").alias("month_start"), "opportunity_id"
    )
    change_counts = monthly_changes.groupBy("month_start", "opportunity_id").agg(
        F.count("*").alias("changes_estimate")
    )
    monthly_totals = change_counts.groupBy("month_start").agg(
        F.sum("changes_estimate").alias("month_changes")
    )
    # The totals are safe to broadcast: there is only one row per month.
    joined_df = change_counts.join(F.broadcast(monthly_totals), "month_start")
    return joined_df.where(
        F.col("changes_estimate") * 100 >= F.col("month_changes") * min_percent
    )


def estimate_edited_deals(
    change_log: DataFrame, calendar: ReportingCalendar, days: int
) -> DataFrame:
    """Count changes and estimate distinct opportunities per reporting date and field over the trailing `days` days.

    The log is scanned once to build one sketch per field and day. Only these daily aggregates are
    exploded across reporting dates.
    """
    daily_sketches = (
        change_log.where(
            in_time_range(
                "createddate",
                calendar.first - timedelta(days - 1),
                calendar.last + timedelta(1),
            )
        )
        .groupBy("field", day_of("createddate").alias("day"))
        .agg(
            F.count("*").alias("changes"),
            distinct_sketch("opportunity_id").alias("sketch"),
        )
    )
    reporting_dates = calendar.each_date(
        calendar.position("day"), calendar.position(F.date_add("day", days))
    )
    return (
        daily_sketches.select("*", reporting_dates)
        .groupBy("scaffold_date", "field")
        .agg(
            F.sum("changes").alias("changes"),
            estimate_distinct("sketch").alias("opportunities_estimate"),
        )
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that don't continue from the previous value, a sign of missing, duplicate or out-of-order rows."""
    return find_chain_breaks(Warehouse(spark, data_dir)["field_history"])


def current_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields where replaying the change log doesn't reproduce the opportunity's current value."""
    tables = Warehouse(spark, data_dir)
    return find_value_drift(
        tables["field_history"], tables["opportunity"], tables["crm_user"]
    )


def namesake_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opportunities that share a name and therefore truncate each other's history in the snapshots."""
    tables = Warehouse(spark, data_dir)
    return find_duplicate_names(tables["field_history"], tables["opportunity"])


def tie_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the order of any number of changes to one field that share a timestamp."""
    return order_by_chain(
        Warehouse(spark, data_dir)["field_history"],
        ["opportunity_id", "field", "createddate"],
    )


def runaway_opportunities(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find opportunities with excessive changes in a month, e.g. from integrations overwriting each other."""
    return find_heavy_hitters(Warehouse(spark, data_dir)["field_history"], min_percent)


def approx_edited_deals_rolling(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 90,
) -> DataFrame:
    """Estimate the rolling distinct count of edited opportunities per reporting date and field."""
    return estimate_edited_deals(
        Warehouse(spark, data_dir)["field_history"],
        DEFAULT_RULES.calendar(run_date),
        days,
    )
