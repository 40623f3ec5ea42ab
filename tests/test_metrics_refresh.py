"""Tests for the three metrics tables across successive refreshes, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from backsight.clock import month_start
from backsight.plans.shopfloor import refresh
from backsight.plans.shopfloor.maintenance import (
    compact_versions,
    restate_site_metrics,
    open_restated_table,
)
from backsight.plans.shopfloor.metrics import SITE_KEY
from backsight.plans.shopfloor.refresh import (
    SITE_STAGE,
    MetricsStore,
    RefreshRules,
    refresh_metrics,
)
from backsight.sources.schemas import SCHEMAS, SchemaError
from backsight.sources.stored import StoredTable
from backsight.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_tables

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)
RUNS = [datetime(2020, 1, 20), datetime(2020, 1, 25), datetime(2020, 2, 3)]


def warehouse(spark, path, shipments, sites=(1,), mapping=()):
    """Build a Warehouse from `shipments` as (site_id, created_at, loaded_at) and `mapping` as (site_id, account_id)."""
    data_dir = write_tables(
        path,
        org_units=[{"unit_id": site_id, "kind": "site"} for site_id in sites],
        crm_mapping=[
            {"site_id": site_id, "crm_account_id": account_id}
            for site_id, account_id in mapping
        ],
        shipments=[
            {
                "site_id": site_id,
                "created_at": created_at,
                "loaded_at": loaded_at,
                "shipped": True,
            }
            for site_id, created_at, loaded_at in shipments
        ],
    )
    return Warehouse(spark, data_dir)


def monthly_shipments(site_id, counts):
    months = [
        datetime.combine(month_start(JANUARY, offset), datetime.min.time())
        for offset in range(len(counts))
    ]
    return [
        (site_id, month, month)
        for month, count in zip(months, counts)
        for _ in range(count)
    ]


def collect_monthly_values(table, account_id, column):
    return [
        value
        for _, value in collect_sorted_rows(
            table.read().where(f"crm_account_id = {account_id}"), "month_start", column
        )
    ]


@pytest.fixture(scope="module")
def trickling(spark, tmp_path_factory):
    """One unmapped site with late-arriving data. The runs see 3, 4 and 5 January shipments; the last also sees 1 for February."""
    january_shipments = [
        (1, datetime(2020, 1, 5), datetime(2020, 1, day)) for day in (5, 5, 5, 22, 30)
    ]
    february_shipments = [(1, datetime(2020, 2, 2), datetime(2020, 2, 2))]
    return warehouse(
        spark,
        tmp_path_factory.mktemp("trickling"),
        january_shipments + february_shipments,
    )


def test_closed_month_retains_metrics_from_its_last_refresh(trickling):
    store = refresh.replay_refreshes(trickling, RUNS, SITE_STAGE)
    assert collect_sorted_rows(
        store.site_metrics.read(), "updated_at", "month_start", "shipments_shipped"
    ) == [
        (RUNS[0], JANUARY, 3),
        (RUNS[0], FEBRUARY, 0),
        (RUNS[1], JANUARY, 4),
        (RUNS[2], FEBRUARY, 1),
        (RUNS[2], MARCH, 0),
    ]


def test_new_site_is_fully_backfilled(spark, tmp_path):
    shipments = monthly_shipments(1, [1, 1]) + monthly_shipments(2, [7, 8])
    store = MetricsStore(spark)
    first_run_at = datetime(2020, 3, 5)
    second_run_at = datetime(2020, 3, 6)
    refresh_metrics(
        warehouse(spark, tmp_path / "before", shipments, sites=[1]),
        store,
        first_run_at,
        SITE_STAGE,
    )
    refresh_metrics(
        warehouse(spark, tmp_path / "after", shipments, sites=[1, 2]),
        store,
        second_run_at,
        SITE_STAGE,
    )
    rows = collect_sorted_rows(
        store.site_metrics.read(),
        "updated_at",
        "site_id",
        "month_start",
        "shipments_shipped",
    )
    appended_rows = [
        (site_id, month.month, count)
        for run_at, site_id, month, count in rows
        if run_at == second_run_at
    ]
    assert appended_rows == [(1, 3, 0), (2, 1, 7), (2, 2, 8), (2, 3, 0), (2, 4, 0)]


def test_growth_rates_handle_zero_counts_and_partial_years(spark, tmp_path):
    counts_by_site = {1: [10, 15, 0, 5], 2: [10] * 24, 3: [0] + [10] * 11}
    shipments = [
        shipment
        for site_id, counts in counts_by_site.items()
        for shipment in monthly_shipments(site_id, counts)
    ]
    tables = warehouse(
        spark, tmp_path, shipments, counts_by_site, zip(counts_by_site, counts_by_site)
    )
    store = MetricsStore(spark)
    refresh_metrics(tables, store, datetime(2022, 1, 10))

    assert collect_monthly_values(store.account_growth, 1, "mom_shipments_shipped")[
        :4
    ] == [None, 50, -100, None]
    constant_volume_yoy = collect_monthly_values(
        store.rolling_yoy, 2, "yoy_shipments_shipped"
    )
    assert (constant_volume_yoy[:13], constant_volume_yoy[22:]) == (
        [None] * 11 + [1100, 500],
        [0, 0],
    )
    assert (
        collect_monthly_values(store.rolling_yoy, 3, "yoy_shipments_shipped")[11] == 0
    )


@pytest.mark.parametrize(
    ("rules", "sizes"),
    [
        (RefreshRules(), [6, 8, 6]),
        (RefreshRules(months_ahead=0, null_accounts_match=True), [5, 5, 3]),
    ],
)
def test_unmapped_sites_are_reinserted_unless_null_accounts_match(
    spark, trickling, rules, sizes
):
    store = MetricsStore(spark, rules=rules)
    for run_at in (datetime(2020, 4, 5), datetime(2020, 4, 6)):
        refresh_metrics(trickling, store, run_at)
    assert [df.count() for df in store.contents().values()] == sizes


def test_twelve_month_lag_compares_non_overlapping_years(spark, tmp_path):
    tables = warehouse(
        spark, tmp_path, monthly_shipments(1, [10] * 13), mapping=[(1, 1)]
    )
    store = MetricsStore(spark, rules=RefreshRules(rolling_lag=12))
    refresh_metrics(tables, store, datetime(2021, 2, 10))
    assert collect_monthly_values(
        store.rolling_yoy, 1, "prev_year_rolling_12m_shipments_shipped"
    ) == [None] * 12 + [10]


def test_invalid_source_schema_fails_refresh_before_any_write(
    spark, trickling, tmp_path
):
    tables = {name: trickling[name] for name in SCHEMAS}
    tables["crm_mapping"] = tables["crm_mapping"].drop("crm_account_id")
    with pytest.raises(SchemaError, match="crm_mapping: missing column crm_account_id"):
        refresh_metrics(tables, MetricsStore(spark, str(tmp_path)), RUNS[0])
    assert list(tmp_path.iterdir()) == []


def test_failed_refresh_resumes_from_uncommitted_write(spark, trickling, tmp_path):
    def fail_before_commit(tables, store, run_at):
        refresh.refresh_account_growth(tables, store, run_at)
        next(tmp_path.glob("account_growth/*/_SUCCESS")).unlink()
        raise ConnectionError

    store = MetricsStore(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        refresh_metrics(
            trickling,
            store,
            RUNS[2],
            [*SITE_STAGE, fail_before_commit, refresh.refresh_rolling_yoy],
        )
    assert [df.count() for df in store.contents().values()] == [3, 0, 0]

    refresh_metrics(trickling, store, RUNS[2])
    assert [df.count() for df in store.contents().values()] == [3, 2, 1]

    files_before = set(tmp_path.rglob("*"))
    refresh_metrics(trickling, store, RUNS[2])
    assert set(tmp_path.rglob("*")) == files_before


def test_compaction_recovers_from_failure_and_is_idempotent(
    trickling, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    store = refresh.replay_refreshes(trickling, RUNS, SITE_STAGE, str(tmp_path))
    table = store.site_metrics
    archive = store.site_archive
    rows_before = collect_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "replace", raise_connection_error)
        compact_versions(table, archive, SITE_KEY)
    assert collect_sorted_rows(table.read()) == rows_before

    compact_versions(table, archive, SITE_KEY)
    assert collect_sorted_rows(table.read(), "month_start", "shipments_shipped") == [
        (JANUARY, 4),
        (FEBRUARY, 1),
        (MARCH, 0),
    ]
    assert collect_sorted_rows(table.read().unionByName(archive.read())) == rows_before

    files_before = set(tmp_path.rglob("*"))
    compact_versions(table, archive, SITE_KEY)
    refresh_metrics(trickling, store, RUNS[-1], SITE_STAGE)
    assert set(tmp_path.rglob("*")) == files_before


def test_restatement_updates_only_changed_months(spark, trickling, tmp_path):
    table = open_restated_table(spark, str(tmp_path))
    later_run_at = datetime(2020, 2, 4)
    for tables, run_at in [
        *trickling.replay([RUNS[0], RUNS[2]]),
        (trickling, RUNS[2]),
        (trickling, later_run_at),
    ]:
        restate_site_metrics(tables, table, run_at)
    assert collect_sorted_rows(
        table.read(), "month_start", "shipments_shipped", "updated_at"
    ) == [
        (JANUARY, 5, RUNS[2]),
        (FEBRUARY, 1, RUNS[2]),
        (MARCH, 0, RUNS[2]),
    ]
