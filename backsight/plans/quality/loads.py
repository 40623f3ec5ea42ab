"""Loads that parse, validate or deduplicate a source and quarantine its invalid rows.

Every load overwrites its target tables, so reruns are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.columns import first_matching_label
from backsight.functions.dates import day_of, month_of
from backsight.functions.values import parse_money
from backsight.operators.joins import union_all
from backsight.operators.ordered import OrderedGroups
from backsight.plans.sales.fields import CLOSE_DATE, MONEY_FIELDS
from backsight.plans.shopfloor.activity import union_activity_records
from backsight.plans.shopfloor.hierarchy import get_site_ids
from backsight.sources.schemas import SCHEMAS
from backsight.sources.scratch import discarding_staged, new_folder, stage
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Warehouse

TYPED_CHANGE_SCHEMA = """
    id bigint, opportunity_id bigint, field string, createddate timestamp_ntz,
    old_money decimal(18,2), new_money decimal(18,2), old_date date, new_date date"""
QUARANTINED_CHANGE_SCHEMA = (
    f"{TYPED_CHANGE_SCHEMA}, old_value string, new_value string, problem string"
)
RECORD_SCHEMA = """
    record_type string, record_id bigint, site_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz"""


def load_with_quarantine(
    validated_df: DataFrame, target_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Overwrite `target_table` with the rows that have no `problem`, and `quarantine_table` with the rest."""
    with discarding_staged(validated_df.sparkSession):
        staged_df = stage(validated_df, "checked-rows")
        quarantine_table.replace(staged_df.where("problem IS NOT NULL"))
        target_table.replace(staged_df.where("problem IS NULL"))


def parse_and_validate_changes(
    change_log: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Parse the change log's money and date values, and set `problem` to each row's first validation error."""
    is_money = F.col("field").isin([field.name for field in MONEY_FIELDS])

    def is_unparseable(prefix: str) -> Column:
        is_unparsed = F.expr(
            f"{prefix}_value IS NOT NULL AND {prefix}_money IS NULL AND {prefix}_date IS NULL"
        )
        return (is_money | CLOSE_DATE.is_changed) & is_unparsed

    parsed_cols = {
        "old_money": F.when(is_money, parse_money("old_value")),
        "new_money": F.when(is_money, parse_money("new_value")),
        "old_date": CLOSE_DATE.typed("old_value"),
        "new_date": CLOSE_DATE.typed("new_value"),
    }
    validation_error = first_matching_label(
        unknown_opportunity=F.isnull("created_date"),
        bad_new_value=is_unparseable("new"),
        bad_old_value=is_unparseable("old"),
        before_creation=day_of("createddate") < F.col("created_date"),
    )
    created_dates = opportunities.select("opportunity_id", "created_date")
    return (
        change_log.join(created_dates, "opportunity_id", "left")
        .withColumns(parsed_cols)
        .withColumn("problem", validation_error)
    )


def validate_records(records: DataFrame, org_units: DataFrame) -> DataFrame:
    """Set `problem` to each row's first validation error. A record's valid rows, except the latest, are duplicates."""
    validation_error = first_matching_label(
        no_id=F.isnull("record_id"),
        no_site=F.isnull("site_id"),
        unknown_site=F.col("site_unknown"),
        no_time=F.isnull("created_at"),
        future=F.col("created_at") > F.col("loaded_at"),
    )
    # There are usually few unknown sites, so joining on them instead of all sites avoids shuffling the records.
    unknown_sites = (
        records.select("site_id")
        .distinct()
        .join(get_site_ids(org_units), "site_id", "left_anti")
    )
    unknown_sites = stage(unknown_sites, "unknown-sites").withColumn(
        "site_unknown", F.lit(True)
    )
    # `copy_no` is only a tiebreaker that lets a skewed group of identical rows be split; any of them may be kept.
    numbered_df = records.withColumn("copy_no", F.monotonically_increasing_id())
    validated_df = numbered_df.join(unknown_sites, "site_id", "left").withColumn(
        "problem", validation_error
    )
    record_groups = OrderedGroups.of(
        validated_df.where("problem IS NULL"),
        keys=["record_type", "record_id"],
        order=["loaded_at", "created_at", "site_id", "copy_no"],
        stand_in=numbered_df.where("record_id IS NOT NULL"),
    )
    duplicate_label = first_matching_label(repeat=F.isnotnull("next_copy"))
    flagged_df = record_groups.shift(next_copy=("copy_no", 1)).rows.withColumn(
        "problem", duplicate_label
    )
    return union_all([flagged_df, validated_df.where("problem IS NOT NULL")]).select(
        *records.columns, "problem"
    )


def distinct_changes(change_log: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the lowest id, the earliest load time and the row count as `copies`."""
    return change_log.groupBy(
        "opportunity_id", "field", "createddate", "old_value", "new_value"
    ).agg(
        F.min("id").alias("id"),
        F.min("loaded_at").alias("loaded_at"),
        F.count("*").alias("copies"),
    )


def change_log_typed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw change log into a typed table, quarantine invalid rows, and return the union of both tables."""
    tables = Warehouse(spark, data_dir)
    output_dir = target or new_folder(spark, "typed-changes")
    typed_table = StoredTable(spark, f"{output_dir}/typed_changes", TYPED_CHANGE_SCHEMA)
    quarantine_table = StoredTable(
        spark, f"{output_dir}/change_quarantine", QUARANTINED_CHANGE_SCHEMA
    )
    load_with_quarantine(
        parse_and_validate_changes(tables["field_history"], tables["opportunity"]),
        typed_table,
        quarantine_table,
    )
    return union_all(
        [typed_table.read(), quarantine_table.read().drop("old_value", "new_value")]
    )


def activity_ledger_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load shop-floor records into a month-partitioned ledger, quarantine invalid and duplicate rows, and return both."""
    tables = Warehouse(spark, data_dir)
    output_dir = target or new_folder(spark, "activity-ledger")
    ledger_table = StoredTable(
        spark,
        f"{output_dir}/ledger",
        f"{RECORD_SCHEMA}, month_start date",
        "month_start",
    )
    quarantine_table = StoredTable(
        spark, f"{output_dir}/record_quarantine", f"{RECORD_SCHEMA}, problem string"
    )
    validated_df = validate_records(union_activity_records(tables), tables["org_units"])
    load_with_quarantine(
        validated_df.withColumn("month_start", month_of("created_at")),
        ledger_table,
        quarantine_table,
    )
    return union_all([ledger_table.read().drop("month_start"), quarantine_table.read()])


def change_log_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate changes logged under multiple ids, then write and return the result."""
    schema = f"{SCHEMAS['field_history']}, copies bigint"
    table = StoredTable(spark, target or new_folder(spark, "distinct-changes"), schema)
    table.replace(distinct_changes(Warehouse(spark, data_dir)["field_history"]))
    return table.read()
