"""Tests for the data persisted by validated loads."""

import pytest

from backsight.plans.quality.loads import activity_ledger_load, change_log_typed_load
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows


def test_change_quarantine_preserves_raw_values(spark, awkward_dir, tmp_path):
    loaded_df = change_log_typed_load(spark, awkward_dir, str(tmp_path))
    raw_values = {
        row["id"]: (row["old_value"], row["new_value"])
        for row in generate_edge_case_tables(seed=1)["field_history"]
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "change_quarantine"))
    assert collect_sorted_rows(
        quarantine_df, "id", "problem", "old_value", "new_value"
    ) == [
        (change_id, problem, *raw_values[change_id])
        for change_id, problem in collect_sorted_rows(loaded_df, "id", "problem")
        if problem
    ]


def test_ledger_month_partition_can_be_read_directly(spark, awkward_dir, tmp_path):
    loaded_df = activity_ledger_load(spark, awkward_dir, str(tmp_path))
    expected = collect_sorted_rows(
        loaded_df.where(
            "problem IS NULL AND trunc(created_at, 'month') = '2023-01-01'"
        ).drop("problem")
    )
    assert expected
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                str(next(tmp_path.glob("ledger/*/month_start=2023-01-01")))
            )
        )
        == expected
    )


@pytest.mark.parametrize("load", [activity_ledger_load, change_log_typed_load])
def test_load_is_idempotent(spark, awkward_dir, tmp_path, load):
    assert collect_sorted_rows(
        load(spark, awkward_dir, str(tmp_path))
    ) == collect_sorted_rows(load(spark, awkward_dir, str(tmp_path)))
