"""Test the snapshot rules on individual opportunities against hand-computed results."""

import shutil
from calendar import SUNDAY
from datetime import date, datetime
from decimal import Decimal

import pytest

from backsight.plans.sales.snapshot_table import SnapshotTable
from backsight.plans.sales.snapshots import (
    DEFAULT_RULES,
    SnapshotRules,
    opportunity_snapshots,
)
from backsight.plans.sales.states import opportunity_end_of_day
from backsight.sources.stored import KeyedTable
from backsight.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, count_shuffled_rows, write_tables

# The reporting dates of this run are January 1, 2, 9, 15, 16 and 23.
RUN_DATE = date(2023, 1, 22)

# Changes for each opportunity, as (field, old value, new value, day in January, hour).
CHANGE_LOG_CASES = {
    "no history": [],
    "change on a reporting date": [("Amount", "900", "100", 9, 10)],
    "chain": [("StageName", "B", "C", 9, 10), ("StageName", "A", "B", 9, 10)],
    "cycle": [("StageName", "A", "B", 9, 10), ("StageName", "B", "A", 9, 10)],
    "two changes in a day": [
        ("StageName", "A", "Z", 10, 9),
        ("StageName", "Z", "C", 10, 17),
    ],
    "cleared": [("Amount", "50", None, 10, 10)],
    "first set": [("Amount", None, "70", 10, 10)],
    "older namesake": [("StageName", "A", "B", 3, 10)],
    "younger namesake": [("StageName", "X", "Y", 11, 10)],
}
CASE_IDS = {case: case_id for case_id, case in enumerate(CHANGE_LOG_CASES)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    opportunities = [
        {
            "opportunity_id": CASE_IDS[case],
            "opportunity_name": "namesake" if "namesake" in case else case,
            "created_date": date(2023, 1, 10 if case == "younger namesake" else 2),
            "stage": "Today",
            "amount": Decimal(5),
        }
        for case in CHANGE_LOG_CASES
    ]
    changes = [
        {
            "id": CASE_IDS[case] * 10 + index,
            "opportunity_id": CASE_IDS[case],
            "field": field,
            "old_value": old,
            "new_value": new,
            "createddate": datetime(2023, 1, day, hour),
            "loaded_at": datetime(2023, 1, day, hour),
        }
        for case, change_log in CHANGE_LOG_CASES.items()
        for index, (field, old, new, day, hour) in enumerate(change_log)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        opportunity=opportunities,
        field_history=changes,
    )


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    return opportunity_snapshots(spark, data_dir, RUN_DATE).collect()


def get_values_by_day(rows, case, column):
    return {
        row.scaffold_date.day: row[column]
        for row in rows
        if row.opportunity_id == CASE_IDS[case]
    }


@pytest.mark.parametrize(
    ("case", "column", "expected"),
    [
        ("no history", "main_stage", dict.fromkeys([2, 9, 15, 16, 23], "Today")),
        (
            "change on a reporting date",
            "amount",
            {2: 900, 9: 900, 15: 100, 16: 100, 23: 100},
        ),
        ("chain", "main_stage", {15: "C", 16: "C", 23: "C"}),
        ("cycle", "main_stage", {15: "A", 16: "A", 23: "A"}),
        (
            "two changes in a day",
            "main_stage",
            {2: "A", 9: "A", 15: "C", 16: "C", 23: "C"},
        ),
        ("cleared", "amount", dict.fromkeys([2, 9, 15, 16, 23], 50)),
        ("first set", "amount", {15: 70, 16: 70, 23: 70}),
        ("older namesake", "main_stage", {2: "A", 9: "B"}),
        ("younger namesake", "main_stage", {15: "Y", 16: "Y", 23: "Y"}),
    ],
)
def test_default_rules(snapshots, case, column, expected):
    assert get_values_by_day(snapshots, case, column) == expected


def test_date_without_opportunities_has_one_null_row(snapshots):
    assert [tuple(row) for row in snapshots if row.opportunity_id is None] == [
        (date(2023, 1, 1), *[None] * 18)
    ]


def test_optional_rules_report_newer_value_and_separate_same_name_opportunities(
    spark, data_dir
):
    rules = SnapshotRules(half_open=True, sequence_by="opportunity_id")
    rows = opportunity_snapshots(spark, data_dir, RUN_DATE, rules).collect()
    assert get_values_by_day(rows, "change on a reporting date", "amount") == {
        2: 900,
        9: 100,
        15: 100,
        16: 100,
        23: 100,
    }
    assert get_values_by_day(rows, "older namesake", "main_stage") == {
        2: "A",
        9: "B",
        15: "B",
        16: "B",
        23: "B",
    }


def test_end_of_day_values_are_null_for_cleared_and_unset_fields(spark, data_dir):
    rows = opportunity_end_of_day(spark, data_dir, RUN_DATE).collect()
    assert get_values_by_day(rows, "cleared", "amount") == {
        2: 50,
        9: 50,
        15: None,
        16: None,
        23: None,
    }
    assert get_values_by_day(rows, "first set", "amount") == {
        2: None,
        9: None,
        15: 70,
        16: 70,
        23: 70,
    }


def test_calendar_follows_snapshot_rules():
    assert [day.day for day in DEFAULT_RULES.calendar(RUN_DATE).dates] == [
        1,
        2,
        9,
        15,
        16,
        23,
    ]
    sunday_rules = SnapshotRules(weekday=SUNDAY, days_ahead=0)
    assert [day.day for day in sunday_rules.calendar(RUN_DATE).dates] == [1, 8, 15, 22]


def test_run_before_first_reporting_date_returns_no_rows(spark, data_dir):
    assert opportunity_snapshots(spark, data_dir, date(2022, 6, 1)).collect() == []


def test_rows_are_sorted_by_name_nulls_last_then_date(spark, awkward_dir):
    rows = opportunity_snapshots(spark, awkward_dir).collect()
    sort_keys = [
        (row.opportunity_name is None, row.opportunity_name, row.scaffold_date)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_refresh_writes_only_changed_rows(spark, data_dir, snapshots, tmp_path):
    tables = Warehouse(spark, data_dir)
    table = SnapshotTable(spark, str(tmp_path))
    first_run = datetime(2023, 1, 8, 12)
    second_run = datetime(2023, 1, 22, 12)
    third_run = datetime(2023, 1, 22, 13)
    table.refresh(tables.as_of(first_run), first_run)
    assert get_values_by_day(table.read().collect(), "chain", "main_stage") == {
        2: "Today",
        9: "Today",
    }

    for run_at in (second_run, second_run, third_run):
        table.refresh(tables, run_at)
    stored_rows = table.read().collect()
    assert {row[:-1] for row in stored_rows} == set(map(tuple, snapshots))
    assert get_values_by_day(stored_rows, "no history", "updated_at") == {
        2: first_run,
        9: first_run,
        15: second_run,
        16: second_run,
        23: second_run,
    }
    assert set(get_values_by_day(stored_rows, "cleared", "updated_at").values()) == {
        second_run
    }

    storage = table.rows.storage
    assert len(storage.live_loads()) == 3
    assert collect_sorted_rows(storage.read_load(table.rows.last_label())) == []


def test_refresh_recovers_from_failed_run_that_was_never_retried(
    spark, data_dir, snapshots, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise ConnectionError

    tables = Warehouse(spark, data_dir)
    table = SnapshotTable(spark, str(tmp_path))
    table.refresh(tables.as_of(datetime(2023, 1, 8)), datetime(2023, 1, 8))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        table.refresh(tables, datetime(2023, 1, 16))
    table.refresh(tables, datetime(2023, 1, 22))
    assert {row[:-1] for row in table.read().collect()} == set(map(tuple, snapshots))


@pytest.mark.parametrize(
    ("earlier_rules", "earlier_run"),
    [
        (SnapshotRules(weekday=SUNDAY), datetime(2023, 1, 20)),
        (SnapshotRules(days_ahead=30), datetime(2023, 1, 20)),
        (DEFAULT_RULES, datetime(2023, 2, 20)),
    ],
)
def test_refresh_deletes_dates_no_longer_in_calendar(
    spark, data_dir, snapshots, tmp_path, earlier_rules, earlier_run
):
    tables = Warehouse(spark, data_dir)
    table = SnapshotTable(spark, str(tmp_path))
    SnapshotTable(spark, str(tmp_path), earlier_rules).refresh(tables, earlier_run)
    table.refresh(tables, datetime(2023, 1, 22))
    assert {row[:-1] for row in table.read().collect()} == set(map(tuple, snapshots))


def test_refresh_avoids_shuffling_dense_rows_and_compresses_repeated_values(
    spark, tmp_path
):
    first_run = datetime(2024, 5, 10)
    second_run = datetime(2024, 6, 14)
    opportunities = [
        {
            "opportunity_id": n,
            "opportunity_name": f"deal {n}",
            "created_date": date(2022, 12, 1),
            "amount": Decimal(n),
        }
        for n in range(2000)
    ]
    late_change = {
        "id": 1,
        "opportunity_id": 7,
        "field": "Amount",
        "old_value": "1",
        "new_value": "2",
    }
    late_change |= {
        "createddate": datetime(2023, 2, 2),
        "loaded_at": datetime(2024, 6, 1),
    }
    tables = Warehouse(
        spark,
        write_tables(
            tmp_path / "sources", opportunity=opportunities, field_history=[late_change]
        ),
    )
    table = SnapshotTable(spark, str(tmp_path / "snapshots"))
    old_date_count, total_date_count = (
        len(DEFAULT_RULES.calendar(run_at.date()).dates)
        for run_at in (first_run, second_run)
    )

    assert (
        0
        < count_shuffled_rows(
            spark, lambda: table.refresh(tables.as_of(first_run), first_run)
        )
        < 2000 * old_date_count / 4
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: table.refresh(tables, second_run))
        < 2000 * old_date_count / 4
    )
    counts_by_run = collect_sorted_rows(table.read().groupBy("updated_at").count())
    assert counts_by_run == [
        (first_run, 1999 * old_date_count),
        (second_run, 2000 * total_date_count - 1999 * old_date_count),
    ]
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "snapshots").rglob("*.parquet")
    )
    assert stored_bytes < 5 * 2000 * (old_date_count + total_date_count)


def test_date_partitioned_table_is_readable_and_migrated_on_refresh(
    spark, data_dir, tmp_path
):
    first_run = datetime(2023, 1, 8, 12)
    second_run = datetime(2023, 1, 22, 12)
    tables = Warehouse(spark, data_dir)
    expected = SnapshotTable(spark, str(tmp_path / "by quarter"))
    expected.refresh(tables.as_of(first_run), first_run)
    table = SnapshotTable(spark, str(tmp_path / "by date"))
    table.rows_by_date.upsert(expected.read(), expected.rows.last_label())
    shutil.copytree(expected.spans.path, table.spans.path)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected.read())

    for run_at in (first_run, second_run):
        expected.refresh(tables, run_at)
        table.refresh(tables, run_at)
        assert collect_sorted_rows(table.rows.read()) == collect_sorted_rows(
            expected.read()
        )
