"""Source table audits that report which rows the metrics exclude, and why."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange
from backsight.functions.columns import any_of, first_matching_label, is_true
from backsight.functions.dates import month_of, seconds_between, in_time_range
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.operators.ranking import approximate_quantiles
from backsight.plans.shopfloor.activity import (
    ACTIVITY_TABLES,
    FIRST_MONTH,
    MEASURES,
    PALLETS,
    RECORD_IDS,
    SHIPMENTS,
    SITE_SOURCES,
    select_qualifying_records,
    get_produced_pallet_ids,
    get_reported_months,
)
from backsight.plans.shopfloor.hierarchy import get_site_ids, with_site_known
from backsight.sources.warehouse import Tables, Warehouse, validate_tables

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p98_seconds": 0.98}
COUNTED_WITHOUT_ID = ("shipments", "receipts")


class ForeignKey(NamedTuple):
    """A column that should reference the ids of `target` rows matching `condition`."""

    table: str
    column: str
    target: str
    target_id: str
    condition: str = "true"


FOREIGN_KEYS = (
    ForeignKey("field_history", "opportunity_id", "opportunity", "opportunity_id"),
    ForeignKey("opportunity", "account_id", "crm_account", "id"),
    ForeignKey("opportunity", "opportunity_owner", "crm_user", "id"),
    ForeignKey("crm_mapping", "crm_account_id", "crm_account", "id"),
    ForeignKey("org_units", "parent_id", "org_units", "unit_id"),
    ForeignKey("pallet_lines", "pallet_id", "pallets", "pallet_id"),
    *(
        ForeignKey(table, "site_id", "org_units", "unit_id", "kind = 'site'")
        for table in ("crm_mapping", *ACTIVITY_TABLES)
    ),
)


def find_orphan_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return the non-null foreign key values missing from the target table, with their row counts."""
    key_counts = (
        tables[fk.table]
        .groupBy(F.col(fk.column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
    )
    target_ids = (
        tables[fk.target]
        .where(fk.condition)
        .select(F.col(fk.target_id).alias("missing_id"))
        .distinct()
    )
    orphan_keys = key_counts.where("missing_id IS NOT NULL").join(
        target_ids, "missing_id", "left_anti"
    )
    return orphan_keys.select(
        F.lit(fk.table).alias("source_table"),
        F.lit(fk.column).alias("source_column"),
        "*",
    )


def reconcile_activity(tables: Tables, months: MonthRange) -> DataFrame:
    """Count rows per source table and outcome, which is either "counted" or the first exclusion reason."""
    validate_tables(tables, SITE_SOURCES)
    counts = union_all(
        _count_rows_and_records(tables, table).withColumn("source_table", F.lit(table))
        for table in RECORD_IDS
    )
    exclusion_reason = first_matching_label(
        no_time=F.isnull("month_start"),
        before_start=F.col("month_start") < months.first,
        after_end=F.col("month_start") > months.last,
        no_site=F.isnull("site_id"),
        unknown_site=~F.col("site_known"),
        no_id=~F.col("has_id") & ~F.col("source_table").isin(*COUNTED_WITHOUT_ID),
        not_qualifying=~F.col("qualifies"),
    )
    outcomes = (
        with_site_known(counts, tables["org_units"])
        .withColumn("reason", exclusion_reason)
        .selectExpr(
            "source_table",
            "stack(2, coalesce(reason, 'counted'), records, coalesce(reason, 'repeat'), copies - records)"
            " AS (outcome, row_count)",
        )
    )
    return (
        outcomes.groupBy("source_table", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .where("row_count > 0")
    )


def _count_rows_and_records(tables: Tables, table: str) -> DataFrame:
    """Count a table's raw rows (`copies`) and countable `records`, grouped by the columns that determine the outcome."""
    source_df = tables[table].withColumn("month_start", month_of("created_at"))
    if table == PALLETS.table:
        produced_ids = get_produced_pallet_ids(tables["pallet_lines"]).withColumn(
            "qualifies", F.lit(True)
        )
        pallets = source_df.groupBy("pallet_id", "site_id", "month_start").agg(
            F.count("*").alias("copies")
        )
        records = pallets.join(prepare_for_skew_join(produced_ids), "pallet_id", "left")
    else:
        qualifies = any_of(
            F.expr(measure.condition) for measure in MEASURES if measure.table == table
        )
        records = source_df.withColumns({"qualifies": qualifies, "copies": F.lit(1)})
    return records.groupBy(
        "site_id",
        "month_start",
        F.isnotnull(RECORD_IDS[table]).alias("has_id"),
        is_true("qualifies").alias("qualifies"),
    ).agg(F.count("*").alias("records"), F.sum("copies").alias("copies"))


def audit_mapping(tables: Tables) -> DataFrame:
    """Return each site's CRM mapping status and shipment count."""
    known_accounts = tables["crm_account"].selectExpr(
        "id AS crm_account_id", "true AS known"
    )
    mapping_stats = (
        tables["crm_mapping"]
        .groupBy("site_id", "crm_account_id")
        .count()
        .join(known_accounts, "crm_account_id", "left")
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("mapping_rows"),
            F.count("crm_account_id").alias("accounts"),
            (F.count("crm_account_id") - F.count("known")).alias("unknown_accounts"),
        )
    )
    shipments = select_qualifying_records(tables, FIRST_MONTH, measures=[SHIPMENTS])
    shipment_counts = shipments.groupBy("site_id").agg(
        F.count("*").alias(SHIPMENTS.name)
    )
    mapping_status = first_matching_label(
        unmapped=F.col("accounts") == 0,
        several_accounts=F.col("accounts") > 1,
        extra_rows=F.col("mapping_rows") > 1,
        unknown_account=F.col("unknown_accounts") > 0,
    ).otherwise("ok")
    sites = (
        get_site_ids(tables["org_units"])
        .join(mapping_stats, "site_id", "left")
        .join(shipment_counts, "site_id", "left")
    )
    return sites.fillna(0).select(
        *mapping_stats.columns, mapping_status.alias("verdict"), SHIPMENTS.name
    )


def summarise_load_delays(tables: Tables) -> DataFrame:
    """Summarise ingestion latency per activity table and month."""
    validate_tables(tables, ACTIVITY_TABLES)
    load_times = union_all(
        tables[table].select(
            F.lit(table).alias("source_table"), "created_at", "loaded_at"
        )
        for table in ACTIVITY_TABLES
    )
    delays = load_times.where(
        in_time_range("created_at", FIRST_MONTH)
        & (F.col("created_at") <= F.col("loaded_at"))
    ).withColumns(
        {
            "month_start": month_of("created_at"),
            "seconds": seconds_between("created_at", "loaded_at"),
        }
    )
    return approximate_quantiles(
        delays,
        ["source_table", "month_start"],
        "seconds",
        DELAY_QUANTILES,
        F.count("*").alias("row_count"),
        F.count_if(month_of("loaded_at") > F.col("month_start")).alias("missed_close"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the source tables. Reports silently drop such rows or fill them with nulls."""
    tables = Warehouse(spark, data_dir)
    validate_tables(
        tables, {table for fk in FOREIGN_KEYS for table in (fk.table, fk.target)}
    )
    return union_all(find_orphan_keys(tables, fk) for fk in FOREIGN_KEYS)


def activity_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how many activity rows the site metrics include, and how many they exclude for each reason."""
    return reconcile_activity(Warehouse(spark, data_dir), get_reported_months(run_date))


def crm_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sites whose CRM mapping would drop, double-count or misattribute account metrics, with the volume affected."""
    return audit_mapping(Warehouse(spark, data_dir))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency quantiles per source, to decide how long to wait before freezing a month."""
    return summarise_load_delays(Warehouse(spark, data_dir))
