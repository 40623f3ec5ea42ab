"""Revisions to previously reported sales values caused by late-arriving changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import is_distinct_from
from backsight.functions.dates import day_of
from backsight.operators.calendars import ReportingCalendar
from backsight.plans.sales.fields import LOG_ORDER, filter_field_changes
from backsight.plans.sales.snapshots import DEFAULT_RULES
from backsight.sources.warehouse import Warehouse


def find_revised_values(
    change_log: DataFrame, opportunities: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Find tracked fields whose value known on a reporting date differs from the value now known for that date.

    Each change takes effect on one reporting date and is loaded by the same or a later one. The log is
    pre-aggregated to one row per opportunity, field and such date, so the calendar bounds the window partition size.
    """
    event_index = calendar.position(day_of("createddate"))
    load_index = calendar.position(day_of(F.greatest("createddate", "loaded_at")))
    change = F.struct(*LOG_ORDER, "new_value", "loaded_at")
    field_keys = ["opportunity_id", "field"]
    changes_by_date = (
        filter_field_changes(change_log)
        .withColumn("learned", load_index)
        .withColumn(
            "start", F.explode(F.array_distinct(F.array(event_index, "learned")))
        )
        .groupBy(*field_keys, "start")
        .agg(
            F.max(change).alias("revised"),
            F.max(F.when(F.expr("start = learned"), change)).alias("known"),
            F.min(F.struct(*LOG_ORDER, "old_value")).alias("first"),
        )
    )
    running_window = Window.partitionBy(*field_keys).orderBy("start")
    agg_funcs = {"revised": F.max, "known": F.max, "first": F.min}
    running_aggs = {
        name: agg_func(name).over(running_window)
        for name, agg_func in agg_funcs.items()
    }
    known_value = F.expr("IF(known IS NULL, first.old_value, known.new_value)")
    return (
        changes_by_date.repartition("opportunity_id")
        .withColumns(
            {
                **running_aggs,
                "stop": F.lead("start", 1, len(calendar.dates)).over(running_window),
            }
        )
        .where(is_distinct_from(known_value, "revised.new_value"))
        .join(opportunities.select("opportunity_id", "created_date"), "opportunity_id")
        .select(
            calendar.each_date(
                F.greatest("start", calendar.position("created_date")), "stop"
            ),
            *field_keys,
            known_value.alias("known_value"),
            F.col("revised.new_value").alias("revised_value"),
            F.col("revised.id").alias("change_id"),
            F.col("revised.loaded_at").alias("revised_at"),
        )
    )


def late_change_revisions(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the deal values known on each reporting date that late-arriving changes have since revised."""
    tables = Warehouse(spark, data_dir)
    return find_revised_values(
        tables["field_history"], tables["opportunity"], DEFAULT_RULES.calendar(run_date)
    )
