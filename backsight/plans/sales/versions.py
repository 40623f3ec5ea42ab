"""Derive field versions and their validity intervals from the raw change log.

The log is first reduced to at most three changes per opportunity, field and day. This distributes a
skewed opportunity across partitions by day and bounds its row count in downstream steps.
With a `SkewSplitLog`, only skewed keys are distributed this way; other changes are shuffled once.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import any_of, is_distinct_from, is_true
from backsight.functions.dates import day_of, timestamp_ntz_lit, start_of_day
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.operators.ordered import OrderedGroups
from backsight.plans.sales.fields import (
    LOG_ORDER,
    OWNER,
    TRACKED_FIELDS,
    TrackedField,
    filter_field_changes,
)
from backsight.plans.sales.split_log import SkewSplitLog, missing_history_aggregates
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Warehouse

FIELD_DAY_KEY = ("opportunity_id", "field", "day")
CHANGE_COLUMNS = (
    "id",
    "opportunity_id",
    "field",
    "createddate",
    "old_value",
    "new_value",
)

# A change can become a version only if one of these flags is set.
VERSION_FLAGS = ("first_untied", "last_untied", "wins_tie")

# Version origin codes. When two versions have the same `valid_from`, the lower origin sorts first.
STARTING_VALUE, LAST_OF_DAY, TIE_WINNER = 0, 1, 2

# A tied change is compared with the tied changes up to two rows before and after it.
TIE_NEIGHBOUR_OFFSETS = {
    "second_previous": -2,
    "previous": -1,
    "next": 1,
    "second_next": 2,
}


def flag_changes(change_log: DataFrame) -> DataFrame:
    """Add non-null flags that classify each change within its opportunity, field and day.

    `tied`: shares the day's latest timestamp with another change. Owner changes are never tied.
    `superseded`: its new value is the old value of a neighbouring change with the same timestamp.
    `wins_tie`: the non-superseded tied change with the highest id or, in a cycle, the tied
    change with the highest id.
    `first_untied`, `last_untied`: the day's first or last untied change.
    """
    changes = change_log.select(*CHANGE_COLUMNS).withColumn(
        "day", day_of("createddate")
    )
    return _flag_daily_changes(OrderedGroups.of(changes, FIELD_DAY_KEY, LOG_ORDER))


def _flag_daily_changes(
    daily_groups: OrderedGroups, keep: Sequence[str] = ()
) -> DataFrame:
    timestamp_shifts = {
        f"{neighbour}_time": ("createddate", offset)
        for neighbour, offset in TIE_NEIGHBOUR_OFFSETS.items()
    }
    old_value_shifts = {
        f"{neighbour}_start": ("old_value", offset)
        for neighbour, offset in TIE_NEIGHBOUR_OFFSETS.items()
    }
    superseded_conditions = [
        F.expr(f"{neighbour}_time = createddate AND {neighbour}_start = new_value")
        for neighbour in TIE_NEIGHBOUR_OFFSETS
    ]
    is_superseded = is_true(any_of(superseded_conditions))
    with_neighbours = daily_groups.shift(
        **timestamp_shifts, **old_value_shifts
    ).overall("closing", F.max(F.struct("createddate", ~is_superseded, "id")))
    can_tie = ~OWNER.is_changed
    is_tied = is_true(
        can_tie
        & F.expr(
            "createddate = closing.createddate AND createddate IN (previous_time, next_time)"
        )
    )
    next_is_tied = is_true(
        can_tie
        & F.expr("next_time = closing.createddate AND second_next_time IS NOT NULL")
    )
    return with_neighbours.rows.select(
        *CHANGE_COLUMNS,
        *keep,
        is_tied.alias("tied"),
        is_superseded.alias("superseded"),
        (is_tied & F.expr("id = closing.id")).alias("wins_tie"),
        (~is_tied & F.isnull("previous_time")).alias("first_untied"),
        (~is_tied & (F.isnull("next_time") | next_is_tied)).alias("last_untied"),
    )


def select_version_changes(change_log: DataFrame | SkewSplitLog) -> DataFrame:
    """Return the changes with any of the `VERSION_FLAGS` set, partitioned by opportunity."""
    has_version_flag = any_of(map(F.col, VERSION_FLAGS))
    if not isinstance(change_log, SkewSplitLog):
        return (
            flag_changes(change_log)
            .where(has_version_flag)
            .repartition("opportunity_id")
        )

    # Flag and filter skewed changes before the shuffle, and preserve those flags. Flag the rest after the shuffle.
    skewed_changes = (
        flag_changes(change_log.floods)
        .where(has_version_flag)
        .select(*CHANGE_COLUMNS, F.struct(*VERSION_FLAGS).alias("early"))
    )
    changes = union_all(
        [change_log.ordinary.select(*CHANGE_COLUMNS), skewed_changes]
    ).repartition("opportunity_id")
    daily_groups = OrderedGroups(
        FIELD_DAY_KEY, LOG_ORDER, changes.withColumn("day", day_of("createddate"))
    )
    flag_columns = [
        F.expr(f"IF(early IS NULL, {flag}, early.{flag})").alias(flag)
        for flag in VERSION_FLAGS
    ]
    return (
        _flag_daily_changes(daily_groups, keep=["early"])
        .select(*CHANGE_COLUMNS, *flag_columns)
        .where(has_version_flag)
    )


def find_tie_winners(change_log: DataFrame) -> DataFrame:
    """Return the winning change for each tie, with the number of tied changes in `tied_rows`."""
    winner = F.max(
        F.when(F.col("wins_tie"), F.struct("id", "old_value", "new_value"))
    ).alias("winner")
    tie_keys = ["opportunity_id", "field", "createddate"]
    ties = (
        flag_changes(change_log)
        .where("tied")
        .groupBy(*tie_keys)
        .agg(winner, F.count("*").alias("tied_rows"))
    )
    return ties.select(
        "winner.id", *tie_keys, "winner.old_value", "winner.new_value", "tied_rows"
    )


def field_versions(
    change_log: DataFrame | SkewSplitLog, opportunities: DataFrame
) -> DataFrame:
    """Build each field's versions from its starting value, last untied change per day, and tie winners.

    The starting value is the old value of the first untied change, effective from the opportunity's
    creation date. Untied changes are effective from the start of their day, while tie winners keep
    their exact timestamp. Changes that would duplicate the starting version are dropped.
    """
    creation_times = opportunities.select(
        "opportunity_id", start_of_day("created_date").alias("created")
    )
    first_change = F.min(
        F.when(F.col("first_untied"), F.struct(*LOG_ORDER, "old_value"))
    )
    changes = (
        select_version_changes(change_log)
        .withColumn(
            "first", first_change.over(Window.partitionBy("opportunity_id", "field"))
        )
        .join(creation_times, "opportunity_id", "left")
    )
    starting_version = F.expr(
        "struct(created AS valid_from, first.old_value AS new_value, string(NULL) AS old_value)"
    )
    valid_from = F.when(F.col("wins_tie"), F.col("createddate")).otherwise(
        start_of_day(day_of("createddate"))
    )
    change_version = F.struct(valid_from.alias("valid_from"), "new_value", "old_value")
    is_new_version = F.isnull("first") | is_distinct_from(
        change_version, starting_version
    )
    origins = F.array(
        F.when(F.expr("id = first.id"), STARTING_VALUE),
        F.when(F.col("last_untied") & is_new_version, LAST_OF_DAY),
        F.when(F.col("wins_tie") & is_new_version, TIE_WINNER),
    )
    return (
        changes.withColumn("origin", F.explode(origins))
        .where("origin IS NOT NULL")
        .withColumn(
            "version",
            F.when(F.col("origin") == STARTING_VALUE, starting_version).otherwise(
                change_version
            ),
        )
        .select("opportunity_id", "field", "version.*", "origin")
    )


def build_validity_intervals(
    change_log: DataFrame | SkewSplitLog,
    opportunities: DataFrame,
    horizon: date,
    sequence_by: str = "opportunity_name",
) -> DataFrame:
    """Return non-null versions with `valid_to` set to the next version's start, or to `horizon` if `is_open`.

    Versions are sequenced per `sequence_by` and field. By default, opportunities with the same name
    truncate each other's intervals; pass "opportunity_id" to sequence them independently. An
    opportunity without versions gets one interval with a null field, starting on its creation date.

    Single-opportunity sequences are resolved in the task that builds their versions. Only shared
    sequences are checked for skew and shuffled again.
    """
    if sequence_by == "opportunity_id":
        flagged = opportunities.withColumn("shared", F.lit(False))
    else:
        flagged = flag_duplicate_or_null(opportunities, sequence_by)
    versions = join_versions(
        flagged, field_versions(change_log, opportunities), keep=["shared"]
    )
    partition_keys = [sequence_by, "field"]
    sort_keys = ["valid_from", "origin", "opportunity_id"]
    # Put `shared` first so the partitioned write can reuse the window's sort order.
    opportunity_window = Window.partitionBy(
        "shared", "opportunity_id", *partition_keys
    ).orderBy(*sort_keys)
    with_next_start = versions.withColumn(
        "next_start", F.lead("valid_from").over(opportunity_window)
    )
    staged = stage(with_next_start, "field-versions", partition_by="shared")
    shared_groups = OrderedGroups.of(
        staged.where("shared").drop("next_start"), partition_keys, sort_keys
    )
    sequenced = staged.where("NOT shared").unionByName(
        shared_groups.shift(next_start=("valid_from", 1)).rows
    )
    next_start = F.when(F.col("field").isNotNull(), F.col("next_start"))
    return sequenced.select(
        *versions.drop("shared").columns,
        F.coalesce(next_start, timestamp_ntz_lit(horizon)).alias("valid_to"),
        next_start.isNull().alias("is_open"),
    )


def flag_duplicate_or_null(opportunities: DataFrame, column: str) -> DataFrame:
    """Add a `shared` flag that is true where `column` is null or duplicated."""
    duplicate_keys = (
        opportunities.groupBy(column).agg(F.count("*").alias("uses")).where("uses > 1")
    )
    with_counts = opportunities.join(
        prepare_for_skew_join(duplicate_keys), column, "left"
    )
    return with_counts.withColumn(
        "shared", F.isnull(column) | F.isnotnull("uses")
    ).drop("uses")


def join_versions(
    opportunities: DataFrame, versions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Left join opportunities to their non-null versions, so a cleared field retains its last value.

    Opportunity columns in `keep` are passed through.
    """
    return opportunities.join(
        versions.where("new_value IS NOT NULL"), "opportunity_id", "left"
    ).select(
        "opportunity_id",
        "opportunity_name",
        "field",
        "origin",
        "new_value",
        F.coalesce("valid_from", start_of_day("created_date")).alias("valid_from"),
        *keep,
    )


def with_missing_history_flags(
    opportunities: DataFrame,
    change_log: DataFrame | SkewSplitLog,
    fields: Sequence[TrackedField] = TRACKED_FIELDS,
) -> DataFrame:
    """Add a flag per field that is true when the change log has no rows for that opportunity and field."""
    flag_names = [field.no_history_flag for field in fields]
    if isinstance(change_log, SkewSplitLog):
        history_flags = change_log.flags.select("opportunity_id", *flag_names)
    else:
        history_flags = (
            filter_field_changes(change_log, fields)
            .groupBy("opportunity_id")
            .agg(*missing_history_aggregates(fields))
        )
    return opportunities.join(history_flags, "opportunity_id", "left").fillna(
        True, flag_names
    )


def change_tie_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner among changes tied for the latest timestamp within an opportunity, field and day."""
    return find_tie_winners(Warehouse(spark, data_dir)["field_history"])


def field_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the change log to starting values, last changes per day and tie winners."""
    tables = Warehouse(spark, data_dir)
    return field_versions(tables["field_history"], tables["opportunity"])


def field_validity_intervals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each field version with the validity interval used by the snapshots."""
    tables = Warehouse(spark, data_dir)
    horizon = run_date + timedelta(days=1)
    return build_validity_intervals(
        tables["field_history"], tables["opportunity"], horizon
    ).drop("is_open")


def missing_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each opportunity's tracked fields that have no history, where snapshots fall back to the current value."""
    tables = Warehouse(spark, data_dir)
    return with_missing_history_flags(
        tables["opportunity"].select("opportunity_id"), tables["field_history"]
    )
