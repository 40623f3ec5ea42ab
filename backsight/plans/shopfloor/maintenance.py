"""Maintenance of the versioned tables: compaction, plus drift audits and restatement of frozen months."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_TIMES, FIRST_AND_LAST_RUN, format_run_id
from backsight.operators.joins import join_null_safe
from backsight.operators.merging import (
    DELETED,
    compute_changes,
    get_latest_versions,
    with_updated_at,
    superseded,
    anti_join,
)
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    get_closed_months,
    count_by_month,
    get_reported_months,
)
from backsight.plans.shopfloor.metrics import (
    ACCOUNT_KEY,
    SITE_KEY,
    SITE_SCHEMA,
    site_metrics,
)
from backsight.plans.shopfloor.refresh import (
    GROWTH_STAGES,
    SITE_STAGE,
    MetricsStore,
    replay_refreshes,
)
from backsight.sources.scratch import new_folder
from backsight.sources.stored import KeyedTable, StoredTable
from backsight.sources.warehouse import Tables, Warehouse


def compact_versions(
    table: StoredTable, archive: StoredTable, keys: Sequence[str]
) -> None:
    """Move all but the latest version of each key from a monthly `table` to `archive`.

    The archive is written first and skips versions it already has, so an interruption loses no data
    and retries are idempotent. A table with no appends since its last compaction is not rewritten.
    """
    if all(load.full for load in table.live_loads()):
        table.publish()
        return
    versions = table.read()
    # Only months written by multiple runs can have multiple versions, so skip ranking the others.
    month_flags = versions.groupBy("month_start").agg(
        (F.min("updated_at") < F.max("updated_at")).alias("rewritten")
    )
    is_rewritten = F.col("month_start").isin(
        month_flags.where("rewritten").agg(F.collect_list("month_start")).first()[0]
    )

    old_versions = superseded(versions.where(is_rewritten), keys, ["updated_at"])
    archive.append(
        anti_join(
            old_versions,
            archive.read().where(is_rewritten),
            [*keys, "updated_at"],
            nulls_match=True,
        )
    )
    table.replace(
        get_latest_versions(
            versions.where(is_rewritten), keys, ["updated_at"]
        ).unionByName(versions.where(~is_rewritten))
    )


def with_archived_version_counts(
    table: StoredTable, archive: StoredTable, keys: Sequence[str]
) -> DataFrame:
    """Read a compacted table and add the `archived_versions` count for each key."""
    archived_counts = (
        archive.read().groupBy(*keys).agg(F.count("*").alias("archived_versions"))
    )
    return join_null_safe(table.read(), archived_counts, keys, "left").fillna(
        0, ["archived_versions"]
    )


def open_restated_table(
    spark: SparkSession, path: str, namespace: str | None = None
) -> KeyedTable:
    """Open the restated site table, which has one row per site and month and allows updates to closed months."""
    view = f"{namespace}.restated_site_metrics" if namespace else None
    return KeyedTable(spark, path, SITE_SCHEMA, SITE_KEY, "month_start", view)


def restate_site_metrics(tables: Tables, target: KeyedTable, run_at: datetime) -> None:
    """Recompute all months and upsert rows that are new or whose measures changed. Reruns are idempotent."""
    if target.has_load(format_run_id(run_at)):
        target.publish()
        return
    recomputed = site_metrics(tables, get_reported_months(run_at))
    changes = compute_changes(target.read(), recomputed, SITE_KEY, MEASURE_NAMES).where(
        ~F.col(DELETED)
    )
    target.upsert(with_updated_at(changes, run_at), format_run_id(run_at))


def find_count_drift(stored_counts: DataFrame, source_counts: DataFrame) -> DataFrame:
    """Return one row per site, month and measure whose stored count differs from the source count."""
    joined = stored_counts.alias("stored").join(
        source_counts.alias("source"), list(SITE_KEY), "left"
    )
    comparisons = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col("updated_at").alias("frozen_at"),
            F.col(f"stored.{measure}").alias("stored_count"),
            F.zeroifnull(f"source.{measure}").alias("source_count"),
        )
        for measure in MEASURE_NAMES
    ]
    unpivoted = joined.select(*SITE_KEY, F.inline(F.array(*comparisons)))
    return unpivoted.withColumn("missed", F.expr("source_count - stored_count")).where(
        "missed != 0"
    )


def audit_drift(tables: Tables, site_table: StoredTable, run_at: datetime) -> DataFrame:
    """Compare the closed months of a stored site table with the sources. This is read-only."""
    if not site_table.last_load():
        raise FileNotFoundError(
            f"There is no site table to audit at {site_table.path}."
        )
    months = get_closed_months(run_at)
    stored_counts = get_latest_versions(
        site_table.read().where(F.col("month_start") <= months.last),
        SITE_KEY,
        ["updated_at"],
    )
    return find_count_drift(
        stored_counts, count_by_month(tables, months.first, months.end)
    )


def site_metrics_compaction(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Refresh and compact the site table, then return it with archived version counts."""
    store = replay_refreshes(Warehouse(spark, data_dir), run_times, SITE_STAGE, target)
    compact_versions(store.site_metrics, store.site_archive, SITE_KEY)
    return with_archived_version_counts(
        store.site_metrics, store.site_archive, SITE_KEY
    )


def account_growth_compaction(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Refresh, compact and return the growth table. Compaction also deduplicates the null account's history."""
    store = replay_refreshes(
        Warehouse(spark, data_dir), run_times, GROWTH_STAGES, target
    )
    compact_versions(store.account_growth, store.growth_archive, ACCOUNT_KEY)
    return with_archived_version_counts(
        store.account_growth, store.growth_archive, ACCOUNT_KEY
    )


def site_metrics_restatement(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = FIRST_AND_LAST_RUN,
    target: str | None = None,
) -> DataFrame:
    """Replay the runs and return the restated site table, with late-arriving activity counted in its event month."""
    table = open_restated_table(
        spark, target or new_folder(spark, "restated-site-metrics")
    )
    for tables, run_at in Warehouse(spark, data_dir).replay(run_times):
        restate_site_metrics(tables, table, run_at)
    return table.read()


def frozen_month_drift(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    target: str | None = None,
) -> DataFrame:
    """Report the drift between the frozen counts of closed months and the source tables.

    The store at `target` is audited read-only, as of the last run time. Without one, the runs are replayed into a new store.
    """
    tables = Warehouse(spark, data_dir)
    if not target and len(run_times) < 2:
        raise ValueError(
            "A table cannot drift in a single run. Name a target, or several run times to replay."
        )
    store = (
        MetricsStore(spark, target)
        if target
        else replay_refreshes(tables, run_times, SITE_STAGE)
    )
    return audit_drift(tables, store.site_metrics, run_times[-1])
