"""Tests for the CLI, run in the shared test Spark session."""

import shutil

import pytest

from backsight.catalog import reports
from backsight.cli import main
from backsight.plans.sales.snapshot_table import SnapshotTable
from backsight.plans.shopfloor.maintenance import open_restated_table
from backsight.plans.shopfloor.refresh import MetricsStore
from backsight.plans.shopfloor.separate_sources import SEPARATE_SOURCES
from backsight.sources.schemas import SchemaError, parse_schema
from backsight.streaming.activity import MonthClose
from tests.support import assert_same_rows, run_reference_query, collect_sorted_rows

RUN_AT_ARGS = ["--run-at", "2024-06-14T12:00"]


def test_list_describes_every_report(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(reports())


def test_report_writes_its_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "report",
            "field_validity_intervals",
            "--data",
            awkward_dir,
            "--output",
            output_path,
            *RUN_AT_ARGS,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_query("field_validity_intervals", awkward_dir),
    )


def test_load_writes_to_target_and_other_reports_reject_target(
    spark, awkward_dir, tmp_path
):
    main(
        ["report", "change_log_dedup", "--data", awkward_dir, "--target", str(tmp_path)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("load"),
        run_reference_query("change_log_dedup", awkward_dir),
    )
    with pytest.raises(SystemExit, match="takes no target"):
        main(
            ["report", "stage_stays", "--data", awkward_dir, "--target", str(tmp_path)]
        )


def test_metrics_are_refreshed_by_stage_compacted_and_registered(
    spark, awkward_dir, tmp_path
):
    target_args = ["--target", str(tmp_path / "tables"), "--namespace", "by_command"]
    mapping_only_dir = tmp_path / "mapping"
    mapping_only_dir.mkdir()
    shutil.copy(f"{awkward_dir}/crm_mapping.parquet", mapping_only_dir)
    main(
        [
            "refresh-metrics",
            "--stages",
            "site_metrics",
            "--data",
            awkward_dir,
            *target_args,
            *RUN_AT_ARGS,
        ]
    )
    main(
        [
            "refresh-metrics",
            "--stages",
            "account_growth",
            "--data",
            str(mapping_only_dir),
            *target_args,
            *RUN_AT_ARGS,
        ]
    )
    main(["refresh-metrics", "--stages", "rolling_yoy", *target_args, *RUN_AT_ARGS])
    main(["compact-metrics", *target_args])
    assert_same_rows(
        spark.table("by_command.site_metrics"),
        run_reference_query("site_monthly_metrics", awkward_dir),
    )
    assert_same_rows(
        spark.table("by_command.rolling_yoy"),
        run_reference_query("account_rolling_yoy", awkward_dir),
    )


def test_drift_is_detected_without_writing_to_store(spark, awkward_dir, tmp_path):
    store_dir = tmp_path / "tables"
    output_path = str(tmp_path / "drift")
    common_args = ["--data", awkward_dir, "--target", str(store_dir), *RUN_AT_ARGS]
    with pytest.raises(FileNotFoundError):
        main(["audit-drift", *common_args])
    main(
        [
            "report",
            "site_metrics_refresh",
            *common_args,
            "--earlier-runs",
            "2024-05-10T12:00",
            "2024-05-24T12:00",
        ]
    )
    files_before = set(store_dir.rglob("*"))
    main(["report", "frozen_month_drift", *common_args, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_query("frozen_month_drift", awkward_dir),
    )
    assert set(store_dir.rglob("*")) == files_before


def test_separate_sources_distinguish_units_with_same_id(spark, tmp_path):
    # Every ID in these synthetic tables is 1.
    overrides = {
        "created_at": "TIMESTAMP_NTZ '2021-01-05'",
        "shipped": "true",
        "name": "'{}'",
    }
    for name, source in SEPARATE_SOURCES.items():
        schema = parse_schema(source.schema)
        string_defaults = {
            field.name: "'completed'"
            for field in schema
            if field.dataType.typeName() == "string"
        }
        select_exprs = [
            f"{(string_defaults | overrides).get(column, '1').format(name)} AS {column}"
            for column in schema.names
        ]
        spark.range(1).selectExpr(*select_exprs).to(schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    command = [
        "load-separate-sources",
        "--data",
        str(tmp_path),
        "--target",
        str(tmp_path / "tables"),
        *RUN_AT_ARGS,
    ]
    main(command)
    active_month_df = (
        MetricsStore(spark, str(tmp_path / "tables"))
        .site_metrics.read()
        .where("month_start = '2021-01-01'")
    )
    assert [row[1:-1] for row in collect_sorted_rows(active_month_df)] == [
        ("sites", "accounts", "companies", *[1] * 9)
    ]

    spark.range(1).write.mode("overwrite").parquet(
        str(tmp_path / "receipt_items.parquet")
    )
    with pytest.raises(SchemaError, match="receipt_items: missing column pallet_id"):
        main(command)


def test_site_metrics_are_restated(spark, awkward_dir, tmp_path):
    main(
        [
            "restate-site-metrics",
            "--data",
            awkward_dir,
            "--target",
            str(tmp_path),
            "--namespace",
            "late",
            *RUN_AT_ARGS,
        ]
    )
    assert_same_rows(
        spark.table("late.restated_site_metrics"),
        run_reference_query("site_monthly_metrics", awkward_dir),
    )
    assert_same_rows(
        open_restated_table(spark, str(tmp_path)).read(),
        run_reference_query("site_monthly_metrics", awkward_dir),
    )


def test_snapshots_are_refreshed(spark, awkward_dir, tmp_path):
    command = [
        "refresh-snapshots",
        "--data",
        awkward_dir,
        "--target",
        str(tmp_path),
        *RUN_AT_ARGS,
    ]
    main(command)
    stored_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.drop("updated_at"),
        run_reference_query("opportunity_snapshots", awkward_dir),
    )

    files_before = set(tmp_path.rglob("*"))
    main([*command, "--namespace", "sales"])
    catalog_df = spark.table("sales.opportunity_snapshots")
    assert_same_rows(
        catalog_df.drop("updated_at"),
        run_reference_query("opportunity_snapshots", awkward_dir),
    )
    assert (
        catalog_df.dtypes == stored_df.dtypes
        and set(tmp_path.rglob("*")) == files_before
    )


def test_stream_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    inbox_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "tables")
    (inbox_dir / "receipts").mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/receipts.parquet", inbox_dir / "receipts")
    main(
        [
            "stream",
            "MonthClose",
            "--data",
            awkward_dir,
            "--inbox",
            str(inbox_dir),
            "--target",
            target_dir,
        ]
    )
    assert_same_rows(
        MonthClose(spark, {}, target_dir).result(),
        run_reference_query("stream_month_close", awkward_dir),
    )
