"""Diagnostic views for the individual steps of the metrics refresh.

Use these to trace a suspect stored metric back through lags, mappings and counts to the
source rows. Each view is built from the same code as the refresh.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import (
    DEFAULT_RUN_AT,
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_TIMES,
    FIRST_AND_LAST_RUN,
    MonthRange,
    month_start,
    format_run_id,
)
from backsight.functions.columns import first_matching_label
from backsight.functions.dates import day_of, month_of, seconds_between, in_time_range
from backsight.operators.calendars import explode_months
from backsight.operators.fanout import salted_join
from backsight.operators.joins import union_all
from backsight.operators.merging import with_updated_at, anti_join
from backsight.plans.shopfloor import activity, metrics, refresh
from backsight.plans.shopfloor.activity import (
    ACTIVITY_TABLES,
    FIRST_MONTH,
    MEASURE_NAMES,
    Measure,
    get_closed_months,
    get_reported_months,
)
from backsight.plans.shopfloor.hierarchy import (
    flatten_hierarchy,
    get_site_names,
    get_site_ids,
)
from backsight.plans.shopfloor.metrics import (
    ACCOUNT_KEY,
    SITE_KEY,
    compute_rolling_from_sources,
)
from backsight.plans.shopfloor.pallets import (
    LINE_COUNTS,
    get_pallet_site_months,
    with_line_counts,
)
from backsight.sources.scratch import new_folder, stage
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Tables, Warehouse

FRESHNESS_SCHEMA = """
    source_table string, row_count bigint, last_loaded_at timestamp_ntz, updated_at timestamp_ntz, age_seconds bigint"""


def activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five record tables, including duplicates."""
    return activity.union_activity_records(Warehouse(spark, data_dir))


def record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by type, creation month and load month."""
    return (
        activity_records(spark, data_dir)
        .groupBy(
            "record_type",
            month_of("created_at").alias("month_start"),
            month_of("loaded_at").alias("loaded_month"),
        )
        .agg(F.count("*").alias("records"))
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving records, loaded after their creation month ended. Frozen months omit them."""
    month_end = F.date_add(F.add_months(month_of("created_at"), 1), -1)
    records_df = activity_records(spark, data_dir).withColumn("last_day", month_end)
    return records_df.withColumn(
        "days_late", F.datediff(day_of("loaded_at"), "last_day")
    ).where("days_late > 0")


def future_activity(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count records dated after the run month. These explain nonzero values in next month's row."""
    records_df = activity_records(spark, data_dir).where(
        in_time_range("created_at", month_start(run_date, 1))
    )
    future_df = records_df.withColumn("month_start", month_of("created_at"))
    return future_df.groupBy("record_type", *SITE_KEY).agg(
        F.count("*").alias("records")
    )


def counted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that qualifies for a measure since the first reporting month."""
    measure_label = first_matching_label(
        **{name: F.col(name) for name in MEASURE_NAMES}
    )
    qualifying_df = activity.select_qualifying_records(
        Warehouse(spark, data_dir), FIRST_MONTH
    )
    return qualifying_df.select(
        "site_id", F.col("period").alias("month_start"), measure_label.alias("measure")
    )


def completed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed inbound and outbound stock transfers. Transfers with a null status are excluded."""
    is_completed = F.expr(activity.INBOUND.condition) | F.expr(
        activity.OUTBOUND.condition
    )
    return Warehouse(spark, data_dir)["stock_transfers"].where(is_completed)


def pallet_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pallet's site (null if unknown), line counts by kind, and the fan-out from joining both kinds."""
    tables = Warehouse(spark, data_dir)
    pallets_df = with_line_counts(
        get_pallet_site_months(tables["pallets"]), tables["pallet_lines"]
    )
    sites_df = get_site_names(tables["org_units"]).withColumn(
        "known_site_id", F.col("site_id")
    )
    return pallets_df.join(sites_df, "site_id", "left").selectExpr(
        "pallet_id",
        "known_site_id AS site_id",
        "site_name",
        "month_start",
        *LINE_COUNTS,
        "greatest(production_lines, 1) * greatest(receipt_item_lines, 1) AS joined_rows",
    )


def pallets_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct produced pallets per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.PALLETS)


def shipments_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped shipments per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.SHIPMENTS)


def receipts_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed receipts per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.RECEIPTS)


def work_orders_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work orders per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.WORK_ORDERS)


def inbound_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed inbound transfers per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.INBOUND)


def outbound_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed outbound transfers per site and month, including unknown sites."""
    return _count_measure(Warehouse(spark, data_dir), activity.OUTBOUND)


def staged_counts(
    spark: SparkSession, data_dir: str, view: str = "site_month_counts"
) -> DataFrame:
    """Materialize the counts for all measures and create or replace a temporary view over them."""
    counts_df = activity.count_by_month(Warehouse(spark, data_dir), FIRST_MONTH)
    staged_df = stage(counts_df, "site-month-counts")
    staged_df.createOrReplaceTempView(view)
    # Return the DataFrame directly, since another call in this session may have replaced the view.
    return staged_df


def active_sites_per_month(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count active sites for every reported month, including months with no activity."""
    months = get_reported_months(run_date)
    activity_df = activity.aggregate_site_activity(Warehouse(spark, data_dir), months)
    counts_df = activity_df.groupBy("month_start").agg(
        F.count("*").alias("active_sites")
    )
    return (
        spark.range(1)
        .select(explode_months(months))
        .join(counts_df, "month_start", "left")
        .fillna(0)
    )


def site_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with its tenant account and company."""
    return flatten_hierarchy(Warehouse(spark, data_dir)["org_units"])


def site_month_grid(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the expected rows of the site table: one per site and reported month."""
    return site_hierarchy(spark, data_dir).select(
        explode_months(get_reported_months(run_date)), "*"
    )


def zero_filled_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the six measures for every site and reported month from the source tables."""
    return metrics.site_metrics(
        Warehouse(spark, data_dir), get_reported_months(run_date)
    ).select(*SITE_KEY, *MEASURE_NAMES)


def mapped_site_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Left join site months to the CRM mapping, giving one row per match or a null account if unmapped."""
    mapping_df = Warehouse(spark, data_dir)["crm_mapping"]
    # Add a unique ID so that salting also distributes duplicate mapping rows across tasks.
    staged_mapping_df = stage(
        mapping_df.withColumn("link", F.monotonically_increasing_id()), "links"
    )
    return salted_join(
        zero_filled_counts(spark, data_dir, run_date),
        staged_mapping_df,
        "site_id",
        "left",
    ).drop("link")


def site_month_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's monthly contribution to each of its CRM accounts."""
    return _compute_totals(Warehouse(spark, data_dir), get_reported_months(run_date))


def prior_month_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return site totals with the lagged totals used as their prior-month values."""
    return _compute_lagged_totals(
        Warehouse(spark, data_dir), get_reported_months(run_date), prev=1
    )


def prior_year_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return site totals with the lagged totals used as their prior-year values."""
    return _compute_lagged_totals(
        Warehouse(spark, data_dir), get_reported_months(run_date), prev_year=12
    )


def account_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute current and prior-period totals per CRM account and month from the source tables."""
    return _select_measures(
        _compute_growth(Warehouse(spark, data_dir), get_reported_months(run_date)),
        "sum",
        "prev",
        "prev_year",
    )


def account_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return month-over-month and year-over-year percentages per CRM account, null where the baseline is 0."""
    return _select_measures(
        _compute_growth(Warehouse(spark, data_dir), get_reported_months(run_date)),
        "mom",
        "yoy",
    )


def rolling_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute rolling 12-month totals per CRM account and closed month from the source tables."""
    return _select_measures(
        compute_rolling_from_sources(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        ),
        "rolling_12m",
    )


def earlier_rolling_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the prior-year rolling 12-month totals used as the baseline for each closed month."""
    return _select_measures(
        compute_rolling_from_sources(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        ),
        "prev_year_rolling_12m",
    )


def rolling_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return year-over-year percentages for the rolling 12-month totals, 0 where the baseline is 0."""
    return _select_measures(
        compute_rolling_from_sources(
            Warehouse(spark, data_dir), get_closed_months(run_date)
        ),
        "yoy",
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return each activity table's row count and the time between its last load and `run_at`."""
    return _compute_freshness(Warehouse(spark, data_dir), run_at)


def feed_freshness_log(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Build an audit table by appending each activity table's freshness metrics for every run."""
    audit_table = StoredTable(
        spark, new_folder(spark, "feed-freshness"), FRESHNESS_SCHEMA
    )
    for tables, run_at in Warehouse(spark, data_dir).replay(run_times):
        audit_table.append(_compute_freshness(tables, run_at), format_run_id(run_at))
    return audit_table.read()


def pending_site_rows(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the rows that the last run would append to the site table (dry run)."""
    tables = Warehouse(spark, data_dir)
    store = _replay_until_last_stage(tables, run_times, refresh.SITE_STAGE)
    return store.site_metrics.conform(
        refresh.build_incremental_site_rows(tables, store, run_times[-1])
    )


def pending_growth_rows(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the rows that the last run would append to the growth table (dry run)."""
    tables = Warehouse(spark, data_dir)
    store = _replay_until_last_stage(tables, run_times, refresh.GROWTH_STAGES)
    return store.account_growth.conform(
        refresh.build_incremental_growth_rows(tables, store, run_times[-1])
    )


def pending_rolling_table(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the rolling table as it would be after the last run's merge (dry run)."""
    store = _replay_until_last_stage(
        Warehouse(spark, data_dir), run_times, refresh.ALL_STAGES
    )
    return refresh.merge_rolling_rows(store, run_times[-1])


def unstored_growth_keys(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = FIRST_AND_LAST_RUN,
) -> DataFrame:
    """Return the last run's keys with no match in the growth table: new months, new accounts and the null account."""
    tables = Warehouse(spark, data_dir)
    store = refresh.MetricsStore(spark)
    for run_at in run_times[:-1]:
        refresh.refresh_metrics(
            tables.as_of(run_at), store, run_at, refresh.GROWTH_STAGES
        )
    accounts_df = (
        get_site_ids(tables["org_units"])
        .join(tables["crm_mapping"], "site_id", "left")
        .select("crm_account_id")
    )
    keys_df = accounts_df.distinct().select(
        "*", explode_months(get_reported_months(run_times[-1], months_ahead=0))
    )
    return anti_join(keys_df, store.account_growth.read(), ACCOUNT_KEY)


def newest_growth_versions(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the latest versions of the growth table's totals, which feed the last run's rolling metrics."""
    return metrics.get_latest_closed_totals(
        refresh.account_growth_refresh(spark, data_dir, run_times), run_times[-1]
    )


def _count_measure(tables: Tables, measure: Measure) -> DataFrame:
    return activity.count_by_month(tables, FIRST_MONTH, measures=[measure])


def _select_measures(df: DataFrame, *prefixes: str) -> DataFrame:
    return df.select(
        *ACCOUNT_KEY,
        *(f"{prefix}_{measure}" for measure in MEASURE_NAMES for prefix in prefixes),
    )


def _compute_totals(tables: Tables, months: MonthRange) -> DataFrame:
    return metrics.compute_mapped_totals(
        metrics.site_metrics(tables, months),
        metrics.count_mapping_pairs(tables["crm_mapping"]),
    )


def _compute_lagged_totals(
    tables: Tables, months: MonthRange, **lag_offsets: int
) -> DataFrame:
    mapping_counts_df = metrics.count_mapping_pairs(tables["crm_mapping"])
    totals_df = metrics.compute_mapped_totals(
        metrics.site_metrics(tables, months), mapping_counts_df
    )
    return metrics.with_lagged_totals(
        totals_df, mapping_counts_df, months, **lag_offsets
    )


def _compute_growth(tables: Tables, months: MonthRange) -> DataFrame:
    return metrics.account_growth(
        metrics.site_metrics(tables, months), tables["crm_mapping"], months
    )


def _compute_freshness(tables: Tables, run_at: datetime) -> DataFrame:
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    stats_df = union_all(
        tables[table].agg(F.lit(table).alias("source_table"), *agg_exprs)
        for table in ACTIVITY_TABLES
    )
    return with_updated_at(stats_df, run_at).withColumn(
        "age_seconds", seconds_between("last_loaded_at", "updated_at")
    )


def _replay_until_last_stage(
    warehouse: Warehouse, run_times: Sequence[datetime], stages: Sequence[refresh.Stage]
) -> refresh.MetricsStore:
    """Replay all runs into a new store, skipping the final stage of the last run."""
    store = refresh.MetricsStore(warehouse.spark)
    for tables, run_at in warehouse.replay(run_times):
        refresh.refresh_metrics(
            tables, store, run_at, stages[:-1] if run_at == run_times[-1] else stages
        )
    return store
