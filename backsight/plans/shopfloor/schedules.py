"""Alternative metrics refresh scenarios, each replayed against the sources to show the resulting tables."""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_TIMES
from backsight.functions.columns import sum_each
from backsight.functions.dates import timestamp_ntz_lit
from backsight.operators.joins import union_all
from backsight.plans.shopfloor.activity import MEASURE_NAMES, SITE_SOURCES
from backsight.plans.shopfloor.hierarchy import get_units_as_of
from backsight.plans.shopfloor.maintenance import compact_versions
from backsight.plans.shopfloor.metrics import ACCOUNT_KEY, SITE_KEY
from backsight.plans.shopfloor.refresh import (
    SITE_STAGE,
    STAGES,
    MetricsStore,
    RefreshRules,
    refresh_metrics,
)
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Warehouse, validate_tables

# (run time, table name) pairs that refresh each table on its own schedule.
SINGLE_STAGE_CALLS = (
    *((run_at, "site_metrics") for run_at in DEFAULT_RUN_TIMES),
    *(
        (datetime(2024, month, day, 13), "account_growth")
        for month, day in ((5, 10), (6, 3), (6, 14))
    ),
    *(
        (datetime(2024, month, day, 14), "rolling_yoy")
        for month, day in ((5, 24), (6, 3))
    ),
)


def site_metrics_new_site(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Refresh and return the site table using each run's point-in-time hierarchy, as sites are added and moved."""
    warehouse = Warehouse(spark, data_dir)
    store = MetricsStore(spark, target)
    validate_tables(warehouse, (*SITE_SOURCES, "org_unit_changes"))
    for snapshot, run_at in warehouse.replay(run_times):
        tables = {name: snapshot[name] for name in SITE_SOURCES}
        if snapshot.seen_at:
            tables["org_units"] = stage(
                get_units_as_of(
                    snapshot["org_units"], warehouse["org_unit_changes"], run_at
                ),
                "units",
            )
        refresh_metrics(tables, store, run_at, SITE_STAGE)
    return store.site_metrics.read()


def account_growth_null_safe(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Refresh and return both account tables, using null-safe matching for the null account of unmapped sites."""
    store = MetricsStore(spark, target, RefreshRules(null_accounts_match=True))
    for tables, run_at in Warehouse(spark, data_dir).replay(run_times):
        refresh_metrics(tables, store, run_at)
    prefixes = (
        "sum",
        "prev",
        "prev_year",
        "rolling_12m",
        "prev_year_rolling_12m",
        "mom",
        "yoy",
    )
    metric_columns = [
        f"{prefix}_{measure}" for measure in MEASURE_NAMES for prefix in prefixes
    ]
    table_names = ("account_growth", "rolling_yoy")
    account_dfs = (
        store.tables[name].read().withColumn("table_name", F.lit(name))
        for name in table_names
    )
    return union_all(account_dfs).selectExpr(
        "table_name", *ACCOUNT_KEY, *metric_columns, "updated_at"
    )


def refresh_single_stage(
    spark: SparkSession,
    data_dir: str,
    calls: Sequence[tuple[datetime, str]] = SINGLE_STAGE_CALLS,
    target: str | None = None,
) -> DataFrame:
    """Refresh one table per call, and aggregate all three tables by month after each call."""
    warehouse = Warehouse(spark, data_dir)
    store = MetricsStore(spark, target)
    reports = []
    last_run_by_table = {table_name: run_at for run_at, table_name in sorted(calls)}
    for run_at, table_to_refresh in sorted(calls):
        tables = (
            warehouse
            if run_at == last_run_by_table[table_to_refresh]
            else warehouse.as_of(run_at)
        )
        refresh_metrics(tables, store, run_at, [STAGES[table_to_refresh]])
        for name, prefix in zip(store.tables, ("", "sum_", "rolling_12m_")):
            reports.append(
                _select_measures(store.tables[name].read(), name, prefix).withColumn(
                    "run_at", timestamp_ntz_lit(run_at)
                )
            )
    written_count = F.count_if(F.expr("updated_at = run_at")).alias("written_rows")
    by_month = union_all(reports).groupBy("run_at", "table_name", "month_start")
    return by_month.agg(
        F.count("*").alias("stored_rows"), written_count, *sum_each(MEASURE_NAMES)
    )


def metrics_named_tables(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Query the catalog views with SQL after each refresh and after a compaction, and aggregate the results."""
    namespace = namespace or f"metrics_{uuid4().hex}"
    store = MetricsStore(spark, target, namespace=namespace)
    reports = []

    def snapshot_views(step: str) -> None:
        for name, prefix in zip(store.tables, ("", "sum_", "sum_")):
            df = spark.sql(f"SELECT * FROM {namespace}.{name}")
            reports.append(
                _select_measures(df, name, prefix).withColumn("read_after", F.lit(step))
            )

    for run_number, (tables, run_at) in enumerate(
        Warehouse(spark, data_dir).replay(run_times), 1
    ):
        refresh_metrics(tables, store, run_at)
        snapshot_views(f"run_{run_number}")
    compact_versions(store.site_metrics, store.site_archive, SITE_KEY)
    snapshot_views("compaction")
    by_version = union_all(reports).groupBy(
        "read_after", "table_name", "month_start", "updated_at"
    )
    return by_version.agg(F.count("*").alias("stored_rows"), *sum_each(MEASURE_NAMES))


def _select_measures(df: DataFrame, table_name: str, prefix: str) -> DataFrame:
    measure_exprs = [f"{prefix}{measure} AS {measure}" for measure in MEASURE_NAMES]
    return df.selectExpr(
        f"'{table_name}' AS table_name", "month_start", "updated_at", *measure_exprs
    )
