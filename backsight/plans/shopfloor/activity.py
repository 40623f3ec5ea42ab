"""Define the six shop-floor measures and aggregate them per site and period.

All activity tables feed a single aggregation, with map-side partial aggregation before the shuffle.
High-volume sites therefore cause no skew, and sites are joined only to the small aggregated result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.clock import MonthRange, month_start
from backsight.functions.columns import any_of, row_total, sum_each
from backsight.functions.dates import month_of, in_time_range
from backsight.operators.fanout import salted_join
from backsight.operators.joins import union_all
from backsight.operators.series import fill_missing_months
from backsight.plans.shopfloor.hierarchy import get_account_sites, filter_known_sites
from backsight.sources.warehouse import Tables, validate_tables

FIRST_MONTH = date(2020, 1, 1)


@dataclass(frozen=True)
class Measure:
    """A count of the rows in `table` that match `condition`, grouped by site and creation time."""

    name: str
    table: str
    condition: str


# Pallets also require a production line and are deduplicated per site and period. Other measures count every matching row.
PALLETS = Measure("finished_good_pallets_produced", "pallets", "pallet_id IS NOT NULL")
SHIPMENTS = Measure("shipments_shipped", "shipments", "shipped")
RECEIPTS = Measure("receipts_received", "receipts", "status = 'completed'")
WORK_ORDERS = Measure("work_orders_created", "work_orders", "work_order_id IS NOT NULL")
INBOUND = Measure(
    "ist_count",
    "stock_transfers",
    "direction = 'inbound' AND transfer_status = 'completed' AND transfer_id IS NOT NULL",
)
OUTBOUND = Measure(
    "ost_count",
    "stock_transfers",
    "direction = 'outbound' AND status = 1 AND transfer_id IS NOT NULL",
)
MEASURES = (PALLETS, SHIPMENTS, RECEIPTS, WORK_ORDERS, INBOUND, OUTBOUND)
MEASURE_NAMES = [measure.name for measure in MEASURES]

# Record id column for each source table of the measures.
RECORD_IDS = {
    "pallets": "pallet_id",
    "shipments": "shipment_id",
    "receipts": "receipt_id",
    "work_orders": "work_order_id",
    "stock_transfers": "transfer_id",
}
# SQL expression for each table's record type label.
RECORD_TYPES = {
    "pallets": "'pallet'",
    "shipments": "'shipment'",
    "receipts": "'receipt'",
    "work_orders": "'work_order'",
    "stock_transfers": "concat(direction, '_transfer')",
}
ACTIVITY_TABLES = (*RECORD_IDS, "pallet_lines")
SITE_SOURCES = ("org_units", *ACTIVITY_TABLES)


def get_reported_months(run_date: date, months_ahead: int = 1) -> MonthRange:
    """Return the reporting month range, which by default ends with the month after `run_date`."""
    return MonthRange(FIRST_MONTH, month_start(run_date, months_ahead))


def get_closed_months(run_date: date) -> MonthRange:
    """Return the range of completed months as of `run_date`."""
    return get_reported_months(run_date, months_ahead=-1)


def union_activity_records(tables: Tables) -> DataFrame:
    """Union the five record tables into a common schema, without filtering by status."""
    validate_tables(tables, RECORD_TYPES)
    return union_all(
        tables[table].selectExpr(
            f"{record_type} AS record_type",
            f"{RECORD_IDS[table]} AS record_id",
            "site_id",
            "created_at",
            "loaded_at",
        )
        for table, record_type in RECORD_TYPES.items()
    )


def get_produced_pallet_ids(pallet_lines: DataFrame) -> DataFrame:
    """Return the distinct `pallet_id` values that have a production line."""
    return (
        pallet_lines.where("kind = 'production' AND pallet_id IS NOT NULL")
        .select("pallet_id")
        .distinct()
    )


def filter_produced_pallets(pallets: DataFrame, pallet_lines: DataFrame) -> DataFrame:
    """Filter to pallets that have a production line, regardless of the line's site or timestamp.

    The lines are deduplicated on more columns than the join key, so both sides of the join read
    directly from a shuffle. This lets adaptive query execution (AQE) split a skewed pallet id.
    """
    production_lines = (
        pallet_lines.where("kind = 'production'").select("pallet_id", "kind").distinct()
    )
    return pallets.join(production_lines, "pallet_id", "left_semi")


def select_qualifying_records(
    tables: Tables,
    start: date,
    end: date | None = None,
    period_of: Callable[[str], Column] = month_of,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Return the records created in `start <= day < end` that qualify for at least one measure.

    Each row has `site_id`, `period` and one boolean column per measure, true where the record qualifies.
    """

    def select_table_records(table: str) -> DataFrame:
        conditions = {
            measure.name: F.expr(measure.condition)
            for measure in measures
            if measure.table == table
        }
        records = tables[table].where(
            in_time_range("created_at", start, end) & any_of(conditions.values())
        )
        records = records.withColumn("period", period_of("created_at"))
        if table == PALLETS.table:
            records = filter_produced_pallets(
                records.select("pallet_id", "site_id", "period"), tables["pallet_lines"]
            ).distinct()
        return records.select(
            "site_id",
            "period",
            *(condition.alias(name) for name, condition in conditions.items()),
        )

    return union_all(
        map(select_table_records, dict.fromkeys(measure.table for measure in measures))
    )


def count_by_month(
    tables: Tables,
    start: date,
    end: date | None = None,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Count each measure per `site_id` and `month_start`, including unknown sites. Inactive months have no row."""
    records = select_qualifying_records(tables, start, end, measures=measures)
    counts = [F.count_if(measure.name).alias(measure.name) for measure in measures]
    return records.groupBy("site_id", F.col("period").alias("month_start")).agg(*counts)


def aggregate_site_activity(tables: Tables, months: MonthRange) -> DataFrame:
    """Aggregate the measures and their total, `activity`, per known site and active month."""
    validate_tables(tables, SITE_SOURCES)
    counts = filter_known_sites(
        count_by_month(tables, months.first, months.end), tables["org_units"]
    )
    return counts.withColumn("activity", row_total(MEASURE_NAMES))


def join_activity_to_accounts(
    tables: Tables, site_activity: DataFrame, months: MonthRange
) -> DataFrame:
    """Join monthly site activity to every CRM account mapped to the site.

    A site without activity gets a row of nulls in the first month, so its account is not dropped.
    """
    account_site_activity = salted_join(
        site_activity, get_account_sites(tables), "site_id", "right"
    )
    return account_site_activity.withColumn(
        "month_start", F.coalesce("month_start", F.lit(months.first))
    )


def aggregate_account_activity(tables: Tables, months: MonthRange) -> DataFrame:
    """Sum the measures and `activity` per CRM account for every month. Shared sites are fully attributed to each account."""
    sum_columns = [*MEASURE_NAMES, "activity"]
    account_site_activity = join_activity_to_accounts(
        tables, aggregate_site_activity(tables, months), months
    )
    account_totals = account_site_activity.groupBy("crm_account_id", "month_start").agg(
        *sum_each(sum_columns)
    )
    return fill_missing_months(account_totals, ["crm_account_id"], months, sum_columns)
