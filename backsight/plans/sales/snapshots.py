"""Point-in-time snapshots of every opportunity on each reporting date.

Snapshots are computed as spans: one row per opportunity and range of reporting dates with the
same values. There are far fewer spans than snapshot rows, so joins and sorts run on spans,
which are exploded into individual dates last.

Passing `split`, the `SkewSplitLog` of the tables' change log, produces the same rows with one less shuffle
of the log. Building it requires additional, smaller scans, so a job builds it once and reuses it across steps.
"""

from calendar import MONDAY
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import is_true
from backsight.functions.dates import day_of, timestamp_ntz_lit, ceil_to_day
from backsight.operators.calendars import ReportingCalendar
from backsight.operators.joins import union_all
from backsight.operators.partitioning import repartition_by_keys, repartition_sorted
from backsight.operators.spans import flatten_spans
from backsight.plans.sales.fields import TRACKED_FIELDS, with_function_type, with_owner
from backsight.plans.sales.split_log import SkewSplitLog
from backsight.plans.sales.versions import (
    flag_duplicate_or_null,
    build_validity_intervals,
    with_missing_history_flags,
)
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Tables, Warehouse, validate_tables

SOURCE_TABLES = ("field_history", "opportunity", "crm_user", "crm_account")
SNAPSHOT_COLUMNS = {
    "scaffold_date": "date",
    "function_type": "string",
    "opportunity_id": "bigint",
    "opportunity_name": "string",
    "opportunity_currency": "string",
    "opportunity_created_date": "date",
    "opportunity_record_type": "string",
    "opportunity_owner_name": "string",
    "opportunity_owner_role": "string",
    "opportunity_owner_active": "boolean",
    "opportunity_deal_type": "string",
    "revenue_type": "string",
    "existing_acv": "decimal(18,2)",
    "owner": "string",
    "close_date": "date",
    "amount": "decimal(18,2)",
    "forecast_acv": "decimal(18,2)",
    "forecast_total_acv_backup": "decimal(18,2)",
    "main_stage": "string",
}
VALUE_COLUMNS = [
    name
    for name in SNAPSHOT_COLUMNS
    if name in {field.column for field in TRACKED_FIELDS}
]


@dataclass(frozen=True)
class SnapshotRules:
    """Snapshot configuration. Existing reports depend on the defaults.

    `sequence_by`: the opportunity column that versions are partitioned by; see `build_validity_intervals`.
    `half_open`: whether a version's interval excludes the instant the next one starts. By default
    both versions are valid on that date, and the larger value is reported.
    """

    first_date: date = date(2023, 1, 1)
    days_ahead: int = 1
    weekday: int = MONDAY
    sequence_by: str = "opportunity_name"
    half_open: bool = False

    def calendar(self, run_date: date) -> ReportingCalendar:
        """Return the reporting calendar for a run. Open intervals end on its last day."""
        return ReportingCalendar(
            self.first_date, run_date + timedelta(self.days_ahead), self.weekday
        )


DEFAULT_RULES = SnapshotRules()


def build_opportunity_profiles(tables: Tables) -> DataFrame:
    """Return the current state of each opportunity, enriched with its owner and line of business."""
    profiles = with_function_type(
        with_owner(tables["opportunity"], tables["crm_user"]), tables["crm_account"]
    )
    return profiles.withColumnsRenamed(
        {
            "created_date": "opportunity_created_date",
            "deal_type": "opportunity_deal_type",
        }
    )


def build_indexed_intervals(
    tables: Tables,
    run_date: date,
    rules: SnapshotRules = DEFAULT_RULES,
    split: SkewSplitLog | None = None,
) -> DataFrame:
    """Build validity intervals with the index range `[start, stop)` of reporting dates whose midnight they cover."""
    calendar = rules.calendar(run_date)
    change_log = split or tables["field_history"]
    intervals = build_validity_intervals(
        change_log, tables["opportunity"], calendar.last, rules.sequence_by
    )
    exclusive_end = F.date_add(day_of("valid_to"), 1)
    if rules.half_open:
        exclusive_end = F.when(F.col("is_open"), exclusive_end).otherwise(
            ceil_to_day("valid_to")
        )
    return intervals.withColumns(
        {
            "start": calendar.position(ceil_to_day("valid_from")),
            "stop": calendar.position(exclusive_end),
        }
    )


def logged_value_columns() -> dict[str, Column]:
    """Return expressions that parse each version's value into the `logged_` column for its field."""
    return {
        f"logged_{field.column}": field.typed("new_value") for field in TRACKED_FIELDS
    }


def reported_value_columns() -> dict[str, Column]:
    """Return expressions for each field's logged value, falling back to the current value if it has no history."""
    return {
        field.column: F.expr(
            f"IF({field.no_history_flag}, {field.current_column}, logged_{field.column})"
        )
        for field in TRACKED_FIELDS
    }


def build_snapshot_spans(
    tables: Tables, intervals: DataFrame, split: SkewSplitLog | None = None
) -> DataFrame:
    """Build the snapshot columns per opportunity and reporting date index range `[start, stop)`.

    Versions of untracked fields contribute no values, but still produce rows for the opportunity.
    """
    logged_columns = logged_value_columns()
    spans = flatten_spans(
        intervals.withColumns(logged_columns), "opportunity_id", list(logged_columns)
    )
    profiles = with_missing_history_flags(
        build_opportunity_profiles(tables), split or tables["field_history"]
    )
    # Use a sort-merge join even if one side could be broadcast, to preserve parallelism when exploding dates.
    return spans.join(
        repartition_by_keys(profiles, "opportunity_id").hint("merge"), "opportunity_id"
    ).withColumns(reported_value_columns())


def find_uncovered_span(intervals: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return the reporting dates not covered by any interval as a single, possibly empty, span.

    Interval sequences are contiguous up to the calendar's end, so only dates before the first interval are uncovered.
    If any interval starts on or before the calendar's first day, all dates are covered and the scan can stop early.
    """
    if (
        not intervals.where(F.col("valid_from") <= timestamp_ntz_lit(calendar.first))
        .select("start")
        .isEmpty()
    ):
        return intervals.sparkSession.sql("SELECT 0 AS start, 0 AS stop")
    first_covered_index = F.coalesce(F.min("start"), F.lit(len(calendar.dates)))
    return intervals.agg(F.lit(0).alias("start"), first_covered_index.alias("stop"))


def flag_duplicate_names(spans: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add a `shared` flag: true if the opportunity name is null or duplicated, and null otherwise.

    Spans are already partitioned by the join key, `opportunity_id`. Spark eliminates the join if `shared` is unused.
    """
    duplicate_name_ids = (
        flag_duplicate_or_null(opportunities, "opportunity_name")
        .where("shared")
        .select("opportunity_id")
        .distinct()
    )
    return spans.join(
        duplicate_name_ids.withColumn("shared", F.lit(True)), "opportunity_id", "left"
    )


def build_all_spans(
    tables: Tables,
    run_date: date,
    rules: SnapshotRules = DEFAULT_RULES,
    split: SkewSplitLog | None = None,
) -> DataFrame:
    """Validate the source tables, then build all opportunity spans plus the span of uncovered dates."""
    validate_tables(tables, SOURCE_TABLES)
    intervals = build_indexed_intervals(tables, run_date, rules, split)
    spans = flag_duplicate_names(
        build_snapshot_spans(tables, intervals, split), tables["opportunity"]
    )
    return union_all([spans, find_uncovered_span(intervals, rules.calendar(run_date))])


def sort_spans(spans: DataFrame) -> DataFrame:
    """Sort spans so that exploding them yields rows ordered by name (nulls last), then date.

    Spans with a unique name do not overlap, so they can be sorted as is. Only spans with `shared`
    names interleave and must be split into single dates first. This sorts a small fraction of the
    rows and distributes even the most frequent name across many tasks. The spans are staged because
    a sort evaluates its input twice: once to sample range boundaries and once to shuffle the rows.
    """
    name_column = "opportunity_name"
    has_unique_name = F.isnotnull(name_column) & ~is_true("shared")
    columns = [column for column in SNAPSHOT_COLUMNS if column != "scaffold_date"]
    sortable_spans = (
        stage(
            spans.where("start < stop").select(*columns, "start", "stop", "shared"),
            "spans",
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    "start",
                    F.when(has_unique_name, F.col("start")).otherwise(
                        F.col("stop") - 1
                    ),
                )
            ),
        )
        .withColumn(
            "stop", F.when(has_unique_name, F.col("stop")).otherwise(F.col("start") + 1)
        )
    )
    return repartition_sorted(
        sortable_spans, F.asc_nulls_last(name_column), "start", "opportunity_id"
    )


def explode_spans(spans: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Explode each span into one row per reporting date, preserving span order."""
    return spans.select("*", calendar.each_date("start", "stop")).selectExpr(
        *SNAPSHOT_COLUMNS
    )


def build_snapshots(
    tables: Tables, run_date: date, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per reporting date and opportunity, sorted by name (nulls last), then date.

    A date with no opportunities gets a single row with all other columns null.
    """
    validate_tables(tables, SOURCE_TABLES)
    spans = sort_spans(
        build_all_spans(
            tables, run_date, rules, SkewSplitLog.of(tables["field_history"])
        )
    )
    return explode_spans(spans, rules.calendar(run_date))


def opportunity_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconstruct every opportunity's state as of each reporting date from the change log."""
    return build_snapshots(Warehouse(spark, data_dir), run_date, rules)


def snapshot_half_open(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build snapshots with two corrections: half-open intervals, and versions partitioned by id instead of name."""
    return opportunity_snapshots(
        spark,
        data_dir,
        run_date,
        SnapshotRules(sequence_by="opportunity_id", half_open=True),
    )
