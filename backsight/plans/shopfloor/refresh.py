"""Incremental refresh of the three metrics tables.

The site and growth tables are versioned: each run appends missing months and a new version of
the current month, so a closed month keeps the values from its last run. The rolling table is upserted.

Each stage makes a single write, tagged with the run time. That write acts as a checkpoint, so
resubmitting the same run time resumes an interrupted run and skips a completed one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import (
    DEFAULT_RUN_AT,
    DEFAULT_RUN_TIMES,
    MonthRange,
    month_start,
    format_run_id,
)
from backsight.functions.columns import sum_if, sum_each
from backsight.functions.dates import timestamp_ntz_lit
from backsight.operators.joins import union_all
from backsight.operators.merging import (
    upsert_rows,
    select_new_or_current,
    get_latest_versions,
    with_updated_at,
    anti_join,
)
from backsight.plans.shopfloor import metrics
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    RECORD_IDS,
    SITE_SOURCES,
    get_closed_months,
    get_reported_months,
)
from backsight.plans.shopfloor.hierarchy import get_site_ids
from backsight.plans.shopfloor.metrics import (
    ACCOUNT_KEY,
    GROWTH_SCHEMA,
    ROLLING_SCHEMA,
    SITE_KEY,
    SITE_SCHEMA,
)
from backsight.sources.scratch import new_folder, stage
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Tables, Warehouse, validate_tables


@dataclass(frozen=True)
class RefreshRules:
    """Refresh settings. The defaults match the behaviour that existing reports rely on.

    `months_ahead`: number of months after the run month to pre-populate in the site table.
    `null_accounts_match`: whether to match stored rows with null-safe equality. By default the null
    account (unmapped sites) never matches, so every run inserts its full history again.
    `rolling_lag`: number of months between the ends of the two compared 12-month windows.
    """

    months_ahead: int = 1
    null_accounts_match: bool = False
    rolling_lag: int = metrics.ROLLING_LAG


class MetricsStore:
    """The metrics tables under one root folder, which defaults to a new subfolder of the shared folder.

    If `namespace` is set, the three `tables` are also published as same-named views in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: RefreshRules | None = None,
        namespace: str | None = None,
    ):
        folder = folder or new_folder(spark, "metrics")
        self.rules = rules or RefreshRules()

        def open_stored_table(name: str, schema: str, **layout: str) -> StoredTable:
            view = f"{namespace}.{name}" if namespace and name in STAGES else None
            return StoredTable(spark, f"{folder}/{name}", schema, view=view, **layout)

        self.site_metrics = open_stored_table(
            "site_metrics", SITE_SCHEMA, partition_by="month_start"
        )
        self.site_archive = open_stored_table(
            "site_archive", SITE_SCHEMA, partition_by="month_start"
        )
        # Each run adds a null-account row to every month, so partitioning by month would create many one-row files.
        self.account_growth = open_stored_table(
            "account_growth", GROWTH_SCHEMA, cluster_by="month_start"
        )
        self.growth_archive = open_stored_table(
            "growth_archive", GROWTH_SCHEMA, cluster_by="month_start"
        )
        self.rolling_yoy = open_stored_table(
            "rolling_yoy", ROLLING_SCHEMA, cluster_by="month_start"
        )
        self.tables = dict(
            zip(STAGES, (self.site_metrics, self.account_growth, self.rolling_yoy))
        )

    def contents(self) -> dict[str, DataFrame]:
        """Return a snapshot of each table's `month_start`, `updated_at` and six measures, unaffected by later runs."""
        total_exprs = [f"sum_{measure} AS {measure}" for measure in MEASURE_NAMES]
        return {
            "site_metrics": self.site_metrics.read().selectExpr(
                "month_start", "updated_at", *MEASURE_NAMES
            ),
            "account_growth": self.account_growth.read().selectExpr(
                "month_start", "updated_at", *total_exprs
            ),
            "rolling_yoy": self.rolling_yoy.read().selectExpr(
                "month_start", "updated_at", *total_exprs
            ),
        }


Stage = Callable[[Tables, MetricsStore, datetime], None]


def build_incremental_site_rows(
    tables: Tables, store: MetricsStore, run_at: datetime
) -> DataFrame:
    """Build the rows that a run appends to the site table.

    A site's months are stored without gaps, so only sites missing the previous month need a backfill.
    All other sites are computed from the current month onward, and the scans skip their history.
    """
    months = get_reported_months(run_at, store.rules.months_ahead)
    current_month = month_start(run_at)
    if not store.site_metrics.live_loads():
        return with_updated_at(metrics.site_metrics(tables, months), run_at)

    stored = store.site_metrics.read()
    closed_months = get_closed_months(run_at)
    backfill_sites = anti_join(
        get_site_ids(tables["org_units"]),
        stored.where(F.col("month_start") == closed_months.last),
        ["site_id"],
    )
    min_site_id, max_site_id = backfill_sites.agg(
        F.min("site_id"), F.max("site_id")
    ).first()
    in_backfill_range = F.col("site_id").between(min_site_id, max_site_id)

    computed = metrics.site_metrics(
        tables, MonthRange(max(current_month, months.first), months.last)
    )
    if min_site_id is not None:
        computed = computed.unionByName(
            metrics.site_metrics(
                _filter_sources_by_site(tables, backfill_sites), closed_months
            ).where(in_backfill_range)
        )
    stored_in_scope = stored.where(
        (F.col("month_start") >= current_month) | in_backfill_range
    )
    return with_updated_at(
        select_new_or_current(computed, stored_in_scope, SITE_KEY, current_month),
        run_at,
    )


def _filter_sources_by_site(tables: Tables, sites: DataFrame) -> Tables:
    """Filter source records and site units to `sites`. Pallet lines are unfiltered, as they count regardless of site."""
    sites, units = stage(sites, "sites"), tables["org_units"]
    site_units = units.join(sites, F.expr("unit_id = site_id"), "left_semi").where(
        "kind = 'site'"
    )
    records = {
        table: tables[table].join(sites, "site_id", "left_semi") for table in RECORD_IDS
    }
    parent_units = units.where("kind != 'site'")
    return records | {
        "org_units": site_units.union(parent_units),
        "pallet_lines": tables["pallet_lines"],
    }


def build_incremental_growth_rows(
    tables: Tables, store: MetricsStore, run_at: datetime
) -> DataFrame:
    """Build the rows that a run appends to the growth table, from the latest stored site rows.

    An account's months are stored without gaps. A site whose accounts all have the previous month
    therefore contributes only to the current month, which needs at most a 12-month lookback.
    """
    current_month = month_start(run_at)
    stored = store.account_growth.read()
    month = F.col("month_start")
    versions = store.site_metrics.read().where(month <= current_month)
    if store.account_growth.last_load():
        up_to_date_accounts = stored.where(month == month_start(run_at, -1)).select(
            *ACCOUNT_KEY
        )
        mapping = tables["crm_mapping"].join(
            up_to_date_accounts, "crm_account_id", "left"
        )
        up_to_date_sites = (
            mapping.groupBy("site_id")
            .agg(F.bool_and(month.isNotNull()).alias("settled"))
            .where("settled")
        )
        in_lookback = month >= month_start(run_at, -12)
        versions = versions.where(in_lookback).unionByName(
            versions.where(~in_lookback).join(up_to_date_sites, "site_id", "left_anti")
        )
    site_rows = get_latest_versions(
        versions.repartition("site_id"), SITE_KEY, ["updated_at"]
    )
    computed = metrics.account_growth(
        site_rows, tables["crm_mapping"], get_reported_months(run_at, months_ahead=0)
    )
    rows_to_append = select_new_or_current(
        computed, stored, ACCOUNT_KEY, current_month, store.rules.null_accounts_match
    )
    return with_updated_at(rows_to_append, run_at)


def merge_rolling_rows(store: MetricsStore, run_at: datetime) -> DataFrame:
    """Return the rolling table's rows with the run's closed months upserted."""
    totals = metrics.get_latest_closed_totals(store.account_growth.read(), run_at)
    updates = with_updated_at(
        metrics.compute_rolling_growth(totals, store.rules.rolling_lag), run_at
    )
    return upsert_rows(
        store.rolling_yoy.read(), updates, ACCOUNT_KEY, store.rules.null_accounts_match
    )


def refresh_site_metrics(tables: Tables, store: MetricsStore, run_at: datetime) -> None:
    """Append missing months and the current month to the site table."""
    if not store.site_metrics.has_load(format_run_id(run_at)):
        store.site_metrics.append(
            build_incremental_site_rows(tables, store, run_at), format_run_id(run_at)
        )


def refresh_account_growth(
    tables: Tables, store: MetricsStore, run_at: datetime
) -> None:
    """Append missing months and the current month to the growth table, excluding future months."""
    if not store.account_growth.has_load(format_run_id(run_at)):
        store.account_growth.append(
            build_incremental_growth_rows(tables, store, run_at), format_run_id(run_at)
        )


def refresh_rolling_yoy(_tables: Tables, store: MetricsStore, run_at: datetime) -> None:
    """Upsert all closed months into the rolling table. Every month gets a new `updated_at`, so this is a full rewrite."""
    if not store.rolling_yoy.has_load(format_run_id(run_at)):
        store.rolling_yoy.replace(
            merge_rolling_rows(store, run_at), format_run_id(run_at)
        )


SITE_STAGE = (refresh_site_metrics,)
GROWTH_STAGES = (*SITE_STAGE, refresh_account_growth)
ALL_STAGES = (*GROWTH_STAGES, refresh_rolling_yoy)
# The stage that writes each table, and the source tables that each stage reads.
STAGES = dict(zip(("site_metrics", "account_growth", "rolling_yoy"), ALL_STAGES))
STAGE_SOURCES = {
    refresh_site_metrics: SITE_SOURCES,
    refresh_account_growth: ("crm_mapping",),
}


def refresh_metrics(
    tables: Tables,
    store: MetricsStore,
    run_at: datetime,
    stages: Sequence[Stage] = ALL_STAGES,
) -> None:
    """Validate the required source tables, then run the stages in order, stopping at the first failure."""
    validate_tables(
        tables,
        [source for refresh in stages for source in STAGE_SOURCES.get(refresh, ())],
    )
    # A previous run may have failed between writing a table and publishing its view, or the catalog may be new.
    for table in store.tables.values():
        table.publish()
    for refresh in stages:
        refresh(tables, store, run_at)


def replay_refreshes(
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    stages: Sequence[Stage],
    target: str | None = None,
) -> MetricsStore:
    """Refresh once per run time, using only the data loaded as of that time."""
    store = MetricsStore(warehouse.spark, target)
    for tables, run_at in warehouse.replay(run_times):
        refresh_metrics(tables, store, run_at, stages)
    return store


def describe_run(store: MetricsStore, run_at: datetime) -> DataFrame:
    """Return each table's current row count, plus the count and measure totals of the rows written by the run."""
    written_by_run = F.col("updated_at") == timestamp_ntz_lit(run_at)
    aggregates = [
        F.count("*").alias("stored_rows"),
        F.count_if(written_by_run).alias("written_rows"),
        *(sum_if(written_by_run, measure).alias(measure) for measure in MEASURE_NAMES),
    ]
    return union_all(
        df.agg(
            timestamp_ntz_lit(run_at).alias("run_at"),
            F.lit(name).alias("table_name"),
            *aggregates,
        )
        for name, df in store.contents().items()
    )


def site_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Load the site table: six zero-filled activity counts for every site and month."""
    return site_metrics_refresh(spark, data_dir, [run_at], target)


def account_period_growth(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Load the growth table: CRM account totals with month-over-month and year-over-year changes."""
    return account_growth_refresh(spark, data_dir, [run_at], target)


def account_rolling_yoy(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Load the rolling table: 12-month totals per CRM account and their year-over-year change."""
    return rolling_yoy_merge(spark, data_dir, [run_at], target)


def site_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Replay the refreshes and return the versioned site table."""
    return replay_refreshes(
        Warehouse(spark, data_dir), run_times, SITE_STAGE, target
    ).site_metrics.read()


def account_growth_refresh(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Replay the refreshes and return the versioned growth table."""
    return replay_refreshes(
        Warehouse(spark, data_dir), run_times, GROWTH_STAGES, target
    ).account_growth.read()


def rolling_yoy_merge(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Replay the refreshes and return the rolling table."""
    return replay_refreshes(
        Warehouse(spark, data_dir), run_times, ALL_STAGES, target
    ).rolling_yoy.read()


def refresh_chain(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Refresh all three tables at each run time, and report what each run wrote."""
    store, reports = MetricsStore(spark, target), []
    for tables, run_at in Warehouse(spark, data_dir).replay(run_times):
        refresh_metrics(tables, store, run_at)
        reports.append(describe_run(store, run_at))
    return union_all(reports)


def refresh_chain_restart(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Simulate failure recovery by interrupting and resubmitting refreshes, then aggregate the tables.

    The second run is interrupted after one stage and the third after two. Each is then resubmitted
    with a new store on the same folder. The last run is submitted once more after it completes.
    """
    folder = target or new_folder(spark, "metrics")
    runs = list(Warehouse(spark, data_dir).replay(run_times))
    for stages_before_stop, (tables, run_at) in enumerate(runs):
        refresh_metrics(
            tables, MetricsStore(spark, folder), run_at, ALL_STAGES[:stages_before_stop]
        )
        refresh_metrics(tables, MetricsStore(spark, folder), run_at)
    tables, run_at = runs[-1]
    store = MetricsStore(spark, folder)
    refresh_metrics(tables, store, run_at)

    stored = union_all(
        df.withColumn("table_name", F.lit(name))
        for name, df in store.contents().items()
    )
    return stored.groupBy("table_name", "month_start", "updated_at").agg(
        F.count("*").alias("stored_rows"), *sum_each(MEASURE_NAMES)
    )
