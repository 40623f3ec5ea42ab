"""Test the physical plan properties that the jobs need in order to scale to large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from backsight.catalog import reports
from backsight.operators.fanout import SALT_THRESHOLD_SETTING
from backsight.operators.joins import prepare_for_skew_join
from backsight.plans.shopfloor import refresh
from backsight.plans.shopfloor.activity import (
    FIRST_MONTH,
    PALLETS,
    SITE_SOURCES,
    count_by_month,
)
from backsight.sources.warehouse import Warehouse
from tests.support import physical_plan, spark_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_report_plan(spark, data_dir, name):
    with spark_settings(spark, NO_BROADCAST):
        return physical_plan(reports()[name](spark, data_dir))


def find_table_scan(plan, table):
    (scan,) = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return scan


@pytest.mark.parametrize(
    "name",
    [
        "account_changes",
        "account_growth_bridge",
        "namesake_opportunities",
        "open_value_waterfall",
        "opportunity_snapshots",
        "rolling_changes",
        "shipments_around_wins",
        "site_daily_trailing",
        "snapshot_rule_differences",
        "untied_changes",
    ],
)
def test_plan_has_no_cross_join_broadcast_python_udf_or_global_window(
    spark, awkward_dir, name
):
    plan = get_report_plan(spark, awkward_dir, name)
    assert not re.search(
        "CartesianProduct|NestedLoop|BroadcastExchange|Python|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_activity_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_report_plan(spark, awkward_dir, "zero_filled_counts")
    shipments_scan = find_table_scan(plan, "shipments")
    assert (
        "GreaterThanOrEqual(created_at,2020-01-01T00:00)" in shipments_scan
        and "notes" not in shipments_scan
    )
    assert "EqualTo(status,completed)" in find_table_scan(plan, "receipts")
    assert "EqualTo(direction,inbound)" in find_table_scan(plan, "stock_transfers")


def test_incremental_refresh_reads_only_current_month(spark, awkward_dir):
    tables = Warehouse(spark, awkward_dir)
    store = refresh.replay_refreshes(
        tables, [datetime(2020, 5, 10)], refresh.SITE_STAGE
    )
    plan = physical_plan(
        refresh.build_incremental_site_rows(tables, store, datetime(2020, 6, 14))
    )
    assert "GreaterThanOrEqual(created_at,2020-06-01T00:00)" in find_table_scan(
        plan, "shipments"
    )


def test_backfill_reads_history_only_for_new_sites(spark, awkward_dir):
    tables = Warehouse(spark, awkward_dir)
    store = refresh.MetricsStore(spark)
    initial_tables = {name: tables[name] for name in SITE_SOURCES} | {
        "org_units": tables["org_units"].where("unit_id < 20")
    }
    refresh.refresh_site_metrics(initial_tables, store, datetime(2020, 5, 10))
    plan = physical_plan(
        refresh.build_incremental_site_rows(tables, store, datetime(2020, 6, 14))
    )
    backfill_scans = "\n".join(
        line
        for line in plan.splitlines()
        if "GreaterThanOrEqual(created_at,2020-01-01" in line
    )
    assert "GreaterThanOrEqual(site_id,20)" in find_table_scan(
        backfill_scans, "shipments"
    )


def test_future_activity_filter_is_pushed_down(spark, awkward_dir):
    assert (
        get_report_plan(spark, awkward_dir, "future_activity").count(
            "GreaterThanOrEqual(created_at,2024-07-01T00:00)"
        )
        == 5
    )


def test_pallets_produced_uses_four_shuffles(spark, awkward_dir):
    assert (
        get_report_plan(spark, awkward_dir, "pallets_produced").count("Exchange") == 4
    )


def test_hot_pallet_id_triggers_skew_join(spark):
    ids_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(rand(1) < 0.7, 0, id) AS pallet_id", "id AS site_id"
    )
    tables = {
        "pallets": ids_df.withColumn(
            "created_at", F.expr("TIMESTAMP_NTZ '2021-01-01'")
        ),
        "pallet_lines": ids_df.withColumn(
            "kind", F.expr("IF(site_id % 9 = 0, 'receipt_item', 'production')")
        ),
    }
    with spark_settings(spark, NO_BROADCAST | SMALL_SKEW_LIMITS):
        counts_df = count_by_month(tables, FIRST_MONTH, measures=[PALLETS]).agg(
            F.sum(PALLETS.name)
        )
        counts_df.collect()
        assert "skew=true" in physical_plan(counts_df)


def test_site_with_many_mapping_rows_is_salted(spark, awkward_dir):
    with spark_settings(spark, {SALT_THRESHOLD_SETTING: "1"}):
        assert "_salt" in get_report_plan(spark, awkward_dir, "mapped_site_months")


@pytest.mark.parametrize("name", ["snapshot_refresh", "stream_shipment_upsert"])
def test_reading_upserted_table_needs_no_shuffle_or_join(spark, awkward_dir, name):
    assert not re.search("Exchange|Join", get_report_plan(spark, awkward_dir, name))


def test_snapshot_rows_are_generated_after_last_shuffle(spark, awkward_dir):
    assert (
        "Generate"
        in get_report_plan(spark, awkward_dir, "opportunity_snapshots").split(
            "Exchange"
        )[0]
    )


@pytest.mark.parametrize("name", ["top_open_deals", "top_account_movers"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_report_plan(spark, awkward_dir, name)
    )


def test_hot_key_joined_to_own_aggregate_triggers_skew_join(spark):
    df = spark.range(0, 200_000, 1, 8).select(
        F.expr("IF(rand(1) < 0.7, 0, id DIV 100)").alias("key"), "id"
    )
    with spark_settings(spark, NO_BROADCAST | SMALL_SKEW_LIMITS):
        joined_df = df.join(
            prepare_for_skew_join(df.groupBy("key").count()), "key"
        ).agg(F.sum("id"), F.max("count"))
        joined_df.collect()
        assert "skew=true" in physical_plan(joined_df)
