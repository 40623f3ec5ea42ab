"""Pallet counts by origin, and distinct-count sketches that can be merged across sites and months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.columns import sum_each
from backsight.functions.dates import month_of, in_time_range
from backsight.functions.sketches import distinct_sketch, estimate_distinct
from backsight.operators.fanout import salted_join
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.plans.shopfloor.activity import (
    FIRST_MONTH,
    PALLETS,
    filter_produced_pallets,
)
from backsight.plans.shopfloor.hierarchy import filter_known_sites, deduplicate_mapping
from backsight.plans.shopfloor.metrics import SITE_KEY
from backsight.sources.scratch import new_folder
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Warehouse

LINE_COUNTS = {"production_lines": "production", "receipt_item_lines": "receipt_item"}

SKETCH_SCHEMA = "site_id bigint, month_start date, sketch binary, created_year int"


def get_pallet_site_months(pallets: DataFrame) -> DataFrame:
    """Return distinct (`pallet_id`, `site_id`, `month_start`) rows from the first reporting month onward."""
    eligible_pallets = pallets.where(in_time_range("created_at", FIRST_MONTH)).where(
        PALLETS.condition
    )
    return eligible_pallets.select(
        "pallet_id", "site_id", month_of("created_at").alias("month_start")
    ).distinct()


def with_line_counts(pallets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add production and receipt item line counts per pallet. Pre-aggregating avoids join fan-out."""
    counts = lines.groupBy("pallet_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in LINE_COUNTS.items()
        )
    )
    return pallets.join(prepare_for_skew_join(counts), "pallet_id", "left").fillna(
        0, list(LINE_COUNTS)
    )


def count_origins(pallets: DataFrame, lines: DataFrame) -> DataFrame:
    """Count pallets per site and month, classified by the kinds of line recorded for them."""
    is_produced = F.col("production_lines") > 0
    is_received = F.col("receipt_item_lines") > 0
    return (
        with_line_counts(get_pallet_site_months(pallets), lines)
        .groupBy(*SITE_KEY)
        .agg(
            F.count_if(is_produced & ~is_received).alias("produced_only"),
            F.count_if(is_received & ~is_produced).alias("received_only"),
            F.count_if(is_produced & is_received).alias("produced_and_received"),
            F.count_if(~is_produced & ~is_received).alias("neither"),
            *sum_each(LINE_COUNTS),
        )
    )


def sketch_produced_pallets(pallets: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of produced pallet IDs per site and month."""
    produced_pallets = filter_produced_pallets(get_pallet_site_months(pallets), lines)
    sketches = produced_pallets.groupBy(*SITE_KEY).agg(
        distinct_sketch("pallet_id").alias("sketch")
    )
    return sketches.withColumn("created_year", F.year("month_start"))


def estimate_pallets(sketches: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate distinct pallets per account and year, per account, per year and overall. Rolled-up keys are null."""
    keys = ["crm_account_id", "created_year"]
    mapped_sketches = salted_join(sketches, deduplicate_mapping(mapping), "site_id")
    yearly = mapped_sketches.groupBy(*keys).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.zeroifnull(estimate_distinct("sketch")).alias("pallets_estimate")
    # Grouping sets return no rows for empty input, so the grand total is aggregated separately.
    return union_all(
        [
            yearly.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(estimate),
            yearly.agg(estimate),
        ]
    )


def pallet_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's monthly pallets by origin: produced, received, both or neither."""
    tables = Warehouse(spark, data_dir)
    return filter_known_sites(
        count_origins(tables["pallets"], tables["pallet_lines"]), tables["org_units"]
    )


def approx_pallets_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct produced pallets per CRM account and year."""
    tables = Warehouse(spark, data_dir)
    sketch_table = StoredTable(
        spark,
        target or new_folder(spark, "pallet-sketches"),
        SKETCH_SCHEMA,
        "created_year",
    )
    sketch_table.replace(
        sketch_produced_pallets(tables["pallets"], tables["pallet_lines"])
    )
    return estimate_pallets(sketch_table.read(), tables["crm_mapping"])
