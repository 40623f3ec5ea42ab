"""Site metrics from the shop-floor system's native schema: one table per record type, without load timestamps."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from backsight.operators.joins import union_all
from backsight.plans.shopfloor.activity import SITE_SOURCES
from backsight.plans.shopfloor.refresh import SITE_STAGE, MetricsStore, refresh_metrics
from backsight.sources.schemas import SCHEMAS, parse_schema
from backsight.sources.warehouse import Tables, open_table


class Source(NamedTuple):
    """A source table's schema, the warehouse table it maps to, and the expressions that derive the warehouse columns."""

    schema: str
    part_of: str
    derived: tuple[str, ...] = ()


_SITE_TIME_SCHEMA = "site_id bigint, created_at timestamp_ntz"
SEPARATE_SOURCES = {
    "sites": Source(
        "site_id bigint, name string, account_id bigint",
        "org_units",
        ("site_id AS unit_id", "'site' AS kind", "account_id AS parent_id"),
    ),
    "accounts": Source(
        "account_id bigint, name string, company_id bigint",
        "org_units",
        ("account_id AS unit_id", "'account' AS kind", "company_id AS parent_id"),
    ),
    "companies": Source(
        "company_id bigint, name string",
        "org_units",
        ("company_id AS unit_id", "'company' AS kind"),
    ),
    "productions": Source(
        "pallet_id bigint", "pallet_lines", ("'production' AS kind",)
    ),
    "receipt_items": Source(
        "pallet_id bigint", "pallet_lines", ("'receipt_item' AS kind",)
    ),
    "pallets": Source(f"{_SITE_TIME_SCHEMA}, pallet_id bigint", "pallets"),
    "shipments": Source(f"{_SITE_TIME_SCHEMA}, shipped boolean", "shipments"),
    "receipts": Source(f"{_SITE_TIME_SCHEMA}, status string", "receipts"),
    "work_orders": Source(f"{_SITE_TIME_SCHEMA}, work_order_id bigint", "work_orders"),
    "inbound_stock_transfers": Source(
        f"{_SITE_TIME_SCHEMA}, inbound_stock_transfer_id bigint, transfer_status string",
        "stock_transfers",
        ("inbound_stock_transfer_id AS transfer_id", "'inbound' AS direction"),
    ),
    "outbound_stock_transfers": Source(
        f"{_SITE_TIME_SCHEMA}, outbound_stock_transfer_id bigint, status int",
        "stock_transfers",
        ("outbound_stock_transfer_id AS transfer_id", "'outbound' AS direction"),
    ),
}


def combine_sources(spark: SparkSession, locations: Mapping[str, str]) -> Tables:
    """Map the eleven source tables, each at a Parquet path or `catalog:<table>`, to the warehouse tables.

    No data is copied. `kind` and `direction` are literals, so filtering on them prunes the union to one table scan.
    Columns missing from the sources are null, and no measure reads them.
    """

    def read_source(name: str) -> DataFrame:
        source = SEPARATE_SOURCES[name]
        df = open_table(spark, locations[name], name, source.schema).selectExpr(
            "*", *source.derived
        )
        return df.to(parse_schema(SCHEMAS[source.part_of]))

    with ThreadPoolExecutor() as pool:
        source_dfs = list(
            zip(SEPARATE_SOURCES.values(), pool.map(read_source, SEPARATE_SOURCES))
        )
    return {
        table: union_all(df for source, df in source_dfs if source.part_of == table)
        for table in SITE_SOURCES
    }


def load_separate_sources(
    spark: SparkSession, locations: Mapping[str, str], target: str, run_at: datetime
) -> DataFrame:
    """Refresh the site table under `target` from the eleven source tables and return it."""
    store = MetricsStore(spark, target)
    refresh_metrics(combine_sources(spark, locations), store, run_at, SITE_STAGE)
    return store.site_metrics.read()
