"""Test the scan and shuffle volume of the snapshot jobs, and their optimizations on edge cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from backsight.operators.ordered import SLICE_ROWS_SETTING
from backsight.plans.sales import split_log
from backsight.plans.sales.fields import TRACKED_FIELDS, with_owner
from backsight.plans.sales.snapshot_table import SnapshotTable
from backsight.plans.sales.snapshots import opportunity_snapshots, snapshot_half_open
from backsight.plans.sales.split_log import SkewSplitLog
from backsight.plans.sales.states import snapshot_rule_differences, build_state_history
from backsight.plans.sales.versions import (
    field_versions,
    build_validity_intervals,
    with_missing_history_flags,
)
from backsight.sources.warehouse import Warehouse
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    count_shuffled_rows,
    spark_settings,
    write_tables,
)

DEALS, CHANGES_EACH = 200, 500
TOTAL_CHANGES = DEALS * CHANGES_EACH
RUN_AT = datetime(2023, 1, 22, 12)


def deal(opportunity_id, name, created_date=date(2023, 1, 2)):
    return {
        "opportunity_id": opportunity_id,
        "opportunity_name": name,
        "created_date": created_date,
    }


def change(change_id, opportunity_id, changed_at, old, new, field="StageName"):
    values = {
        "field": field,
        "old_value": old,
        "new_value": new,
        "createddate": changed_at,
        "loaded_at": changed_at,
    }
    return {"id": change_id, "opportunity_id": opportunity_id, **values}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write opportunities with daily changes, nearly all before the first reporting date."""
    start_time = datetime(2023, 1, 20, 9) - timedelta(CHANGES_EACH)
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        opportunity=[
            deal(n, f"deal {max(n, 1)}", start_time.date()) for n in range(DEALS)
        ],
        field_history=[
            change(
                n * CHANGES_EACH + day,
                n,
                start_time + timedelta(day),
                str(day),
                str(day + 1),
            )
            for n in range(DEALS)
            for day in range(CHANGES_EACH)
        ],
    )


def test_refresh_scans_field_versions_once(spark, busy_dir, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    log_scans, version_scans = 3, 1
    scanned_rows = count_scanned_rows(
        spark, lambda: table.refresh(Warehouse(spark, busy_dir), RUN_AT)
    )
    assert scanned_rows < (log_scans + version_scans + 0.75) * TOTAL_CHANGES


def test_rule_comparison_shuffles_change_log_once_per_rule_set(spark, busy_dir):
    assert (
        count_shuffled_rows(
            spark, lambda: snapshot_rule_differences(spark, busy_dir).collect()
        )
        < 2.1 * TOTAL_CHANGES
    )


def test_half_open_snapshots_shuffle_change_log_once_and_sort_spans_in_one_shuffle(
    spark, busy_dir
):
    assert (
        count_shuffled_rows(
            spark, lambda: snapshot_half_open(spark, busy_dir).collect()
        )
        < 1.1 * TOTAL_CHANGES
    )
    assert physical_plan(snapshot_half_open(spark, busy_dir)).count("Exchange") == 1


def test_preserves_rows_and_order_with_duplicate_names_null_names_and_duplicate_ids(
    spark, tmp_path
):
    id_name_pairs = [
        (1, "b"),
        (2, None),
        (3, "b"),
        (4, "a"),
        (4, "a"),
        (5, "b"),
        (5, "c"),
        (6, None),
        (7, "d"),
    ]
    data_dir = write_tables(
        tmp_path,
        opportunity=[
            deal(opportunity_id, name, date(2023, 1, 15))
            for opportunity_id, name in id_name_pairs
        ],
    )
    rows = snapshot_half_open(spark, data_dir, RUN_AT.date()).collect()
    expected = [
        (name, day, opportunity_id)
        for opportunity_id, name in id_name_pairs
        for day in (15, 16, 23)
    ]
    expected += [(None, day, None) for day in (1, 2, 9)]
    expected.sort(key=lambda row: (row[0] is None, row))
    assert [
        (row.opportunity_name, row.scaffold_date.day, row.opportunity_id)
        for row in rows
    ] == expected


@pytest.mark.parametrize("max_floods", [0, 3, 1000])
def test_skew_split_log_matches_unsplit_log_for_any_hot_key_limit(
    spark, awkward_dir, monkeypatch, max_floods
):
    tables = Warehouse(spark, awkward_dir)
    opportunities_df = with_owner(tables["opportunity"], tables["crm_user"])
    opportunities_df = opportunities_df.unionAll(
        opportunities_df.where("opportunity_id % 9 = 0")
    )
    null_every_n = {"opportunity_id": 7, "field": 11, "createddate": 13}
    log_df = tables["field_history"].withColumns(
        {c: F.expr(f"IF(id % {n} = 0, NULL, {c})") for c, n in null_every_n.items()}
    )
    monkeypatch.setattr(split_log, "MAX_FLOODS", max_floods)
    with spark_settings(spark, {SLICE_ROWS_SETTING: "1"}):
        skew_split_log = SkewSplitLog.of(log_df)
    hot_key_count = skew_split_log.floods.select("opportunity_id").distinct().count()
    assert hot_key_count == min(
        max_floods, log_df.select("opportunity_id").distinct().count()
    )

    for transform in (
        lambda changes: field_versions(changes, opportunities_df),
        lambda changes: with_missing_history_flags(opportunities_df, changes),
        lambda changes: build_state_history(changes, opportunities_df, TRACKED_FIELDS),
    ):
        assert collect_sorted_rows(transform(skew_split_log)) == collect_sorted_rows(
            transform(log_df)
        )


def test_null_names_and_duplicate_ids_are_sequenced_by_name(spark, tmp_path):
    opportunities = [
        deal(1, None),
        deal(2, None),
        deal(3, "one"),
        deal(3, "other"),
        deal(4, "twice"),
        deal(4, "twice"),
    ]
    change_log = [
        change(n, n, datetime(2023, 1, 10 + n), None, "A") for n in range(1, 5)
    ]
    tables = Warehouse(
        spark,
        write_tables(tmp_path, opportunity=opportunities, field_history=change_log),
    )
    intervals_df = build_validity_intervals(
        tables["field_history"], tables["opportunity"], date(2023, 1, 31)
    )
    days_df = intervals_df.selectExpr(
        "opportunity_name", "opportunity_id", "day(valid_from)", "day(valid_to)"
    )
    assert collect_sorted_rows(days_df) == [
        (None, 1, 11, 12),
        (None, 2, 12, 31),
        *[
            ("one", 3, 13, 13),
            ("one", 3, 13, 31),
            ("other", 3, 13, 13),
            ("other", 3, 13, 31),
        ],
        *[("twice", 4, 14, 14)] * 3,
        ("twice", 4, 14, 31),
    ]


@pytest.mark.parametrize(
    ("number", "created", "empty_days"), [(1, 1, []), (1, 3, [1, 2]), (None, 3, [1, 2])]
)
def test_only_dates_before_first_interval_get_null_row(
    spark, tmp_path, number, created, empty_days
):
    data_dir = write_tables(
        tmp_path, opportunity=[deal(number, "only", date(2023, 1, created))]
    )
    null_rows_df = opportunity_snapshots(spark, data_dir, RUN_AT.date()).where(
        "opportunity_name IS NULL"
    )
    assert [
        day.day for (day,) in collect_sorted_rows(null_rows_df, "scaffold_date")
    ] == empty_days
