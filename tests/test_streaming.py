"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backsight.catalog import reports
from backsight.sources.stored import KeyedTable, StoredTable
from backsight.sources.warehouse import Warehouse
from backsight.streaming import activity, changes, shipments
from tests.awkward import generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)

JOBS = {
    "stream_site_month_counts": activity.SiteMonthCounts,
    "stream_pallets_produced": activity.PalletsProduced,
    "stream_month_close": activity.MonthClose,
    "stream_account_trailing_week": shipments.AccountTrailingWeek,
    "stream_shipment_upsert": shipments.ShipmentUpsert,
    "stream_opportunity_state": changes.OpportunityState,
    "stream_field_intervals": changes.FieldIntervals,
    "stream_edit_sessions": changes.EditSessions,
}


def write_inbox_file(inbox, table, rows):
    """Write a Parquet file under a hidden name, then rename it so a running job never reads a partial file."""
    table_dir = inbox / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", JOBS)
def test_replay_in_load_order(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_same_rows(
        reports()[name](spark, data_dir), run_reference_query(name, data_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_arrival_with_failure_after_each_write_in_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name](spark, Warehouse(spark, awkward_dir), str(tmp_path / "tables"))
    inbox = tmp_path / "inbox"
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=1)
    shuffled = {
        table: rng.sample(tables[table], len(tables[table])) for table in job.feeds
    }
    original_write_load = StoredTable.write_load

    def write_then_fail(*args):
        original_write_load(*args)
        raise ConnectionError("stopped after a write")

    def write_input_batch(batch_index):
        for table, rows in shuffled.items():
            write_inbox_file(inbox, table, rows[batch_index::3])

    def process_available():
        job.start(str(inbox)).awaitTermination()

    write_input_batch(0)
    process_available()
    write_input_batch(1)
    for _ in filter(
        lambda attr: isinstance(attr, StoredTable | KeyedTable), vars(job).values()
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after a write"
        ):
            patch.setattr(StoredTable, "write_load", write_then_fail)
            process_available()
    write_input_batch(2)
    process_available()

    expected = run_reference_query(name, awkward_dir)
    assert_same_rows(job.result(), expected)
    if isinstance(job, activity.MonthClose):
        assert (
            job.late_receipts.read().count()
            == sum(expected["late_count"].to_pylist())
            > 0
        )
    if isinstance(job, shipments.ShipmentUpsert):
        assert (
            job.quarantine.read().count()
            == sum(row["shipment_id"] is None for row in tables["shipments"])
            > 0
        )


def test_late_change_merges_two_sessions_in_running_job(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12)
    inbox = tmp_path / "inbox"
    job = changes.EditSessions(spark, {}, str(tmp_path / "tables"))

    def write_changes(*minutes):
        rows = [
            {
                "opportunity_id": 1,
                "field": "Amount",
                "createddate": noon + timedelta(minutes=n),
            }
            for n in minutes
        ]
        write_inbox_file(inbox, "field_history", rows)

    write_changes()
    query = job.start(str(inbox), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == []
        write_changes(0, 60)
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "changes") == [(1,), (1,)]
        write_changes(30)
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            (1, noon, noon + timedelta(hours=1), 3, 0)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["stream_field_intervals", "stream_edit_sessions"])
def test_current_changes_skip_old_partitions_and_late_changes_are_applied(
    spark, tmp_path, name
):
    job = JOBS[name](spark, {}, str(tmp_path / "tables"))
    inbox = tmp_path / "inbox"
    change_log = []

    def ingest_changes(*event_times):
        rows = [
            {"opportunity_id": opportunity_id, "field": "Amount", "createddate": ts}
            for ts in event_times
            for opportunity_id in (1, 9**9)
        ]
        change_log.extend(
            row | {"id": change_id}
            for change_id, row in enumerate(rows, len(change_log))
        )
        write_inbox_file(inbox, "field_history", change_log[-len(rows) :])
        job.start(str(inbox)).awaitTermination()

    ingest_changes(
        datetime(2023, 1, 5),
        datetime(2023, 1, 31, 23, 40),
        datetime(2023, 2, 1, 0, 30),
        datetime(2024, 5, 1),
    )
    old_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("tables/*/*/*=2023-*/*.parquet")
    }
    assert old_files
    # Deliberately corrupt the old month partitions so that any read of them fails.
    for file in old_files:
        file.write_bytes(b"unreadable")
    ingest_changes(datetime(2024, 6, 10))
    for file, content in old_files.items():
        file.write_bytes(content)
    ingest_changes(datetime(2023, 2, 1, 0, 5))
    ingest_changes(datetime(2023, 1, 20))
    assert_same_rows(
        job.result(),
        run_reference_query(
            name, write_tables(tmp_path / "all", field_history=change_log)
        ),
    )
