"""Test source table reads, staging and stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter

from backsight.sources.schemas import SchemaError
from backsight.sources.scratch import discarding_staged, shared_folder, stage
from backsight.sources.stored import (
    IDS_PER_RANGE,
    OPEN_FILES_SETTING,
    KeyedTable,
    StoredTable,
)
from backsight.sources.warehouse import Warehouse
from tests.support import physical_plan, collect_sorted_rows, count_shuffled_rows

SCHEMA = "id int, note string"


def values(spark, rows_sql, columns="id, note"):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t({columns})")


def create_mapping_table(spark, data_dir, **columns):
    pq.write_table(pa.table(columns), data_dir / "crm_mapping.parquet")
    return Warehouse(spark, str(data_dir))["crm_mapping"]


def test_missing_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="missing column crm_account_id"):
        create_mapping_table(spark, tmp_path, site_id=[1])


def test_incompatible_type_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="column site_id is string, not bigint"):
        create_mapping_table(spark, tmp_path, site_id=["1"], crm_account_id=[2])


def test_extra_columns_are_dropped_and_narrow_integers_widened(spark, tmp_path):
    mapping_df = create_mapping_table(
        spark,
        tmp_path,
        remark=["x"],
        crm_account_id=[2],
        site_id=pa.array([1], pa.int32()),
    )
    assert mapping_df.dtypes == [("site_id", "bigint"), ("crm_account_id", "bigint")]
    assert collect_sorted_rows(mapping_df) == [(1, 2)]


def test_reads_tables_from_catalog(spark):
    values(spark, "(2, 1, 'x')", "crm_account_id, site_id, remark").write.saveAsTable(
        "default.crm_mapping"
    )
    assert collect_sorted_rows(Warehouse(spark, "catalog:default")["crm_mapping"]) == [
        (1, 2)
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_cleanup_deletes_only_files_staged_inside_context(spark):
    def create_staged_file():
        return Path(
            stage(spark.range(1), "numbers").inputFiles()[0].removeprefix("file://")
        )

    retained_file = create_staged_file()
    with discarding_staged(spark):
        discarded_file = create_staged_file()
    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists() and not discarded_file.exists()


def test_table_starts_empty_and_supports_append_and_replace(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "new table"), SCHEMA, partition_by="id")
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["id", "note"],
        [],
    )
    table.append(values(spark, "(1, 'a')"), "first")
    table.append(values(spark, "(1, 'again')"), "first")
    table.append(values(spark, "('b', 2)", "note, id"))
    before_df = table.read()
    table.replace(before_df.where("id = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(before_df) == [(1, "a"), (2, "b")]
    assert len(table.obsolete_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.append(values(spark, "(1, 'a')"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("int(id)", "string(assert_true(id < 8)) AS note"),
            "retried",
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.replace(values(spark, "(2, 'b')"), "retried")
    assert collect_sorted_rows(table.read()) == [(2, "b")]


def test_append_rejects_missing_column_or_invalid_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(AnalysisException):
        table.append(values(spark, "(1)", "id"))
    with pytest.raises(ValueError, match="label"):
        table.append(values(spark, "(1, 'a')"), "../elsewhere")


@pytest.mark.parametrize("layout", [{}, {"partition_by": "id"}])
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, layout):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], **layout)
    batches = [
        "(1, 'a', false), (2, 'b', false), (3, 'c', false), (NULL, 'd', false), (9, 'x', true)",
        "(1, 'e', false), (2, NULL, true), (3, NULL, true)",
        "(3, 'f', false), (NULL, 'g', false), (4, 'h', false)",
        "(4, NULL, true), (5, 'i', false)",
    ]
    for batch_id, batch in [*enumerate(batches), (1, batches[1])]:
        table.upsert(values(spark, batch, "id, note, deleted"), f"batch-{batch_id}")
    assert collect_sorted_rows(table.read()) == [
        (None, "g"),
        (1, "e"),
        (3, "f"),
        (5, "i"),
    ]
    assert "Exchange" not in physical_plan(table.read())
    assert table.obsolete_folders()
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


def test_upsert_rewrites_only_affected_key_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(values(spark, f"(1, 'a'), (2, 'b'), ({IDS_PER_RANGE}, 'c')"), "first")
    files_before = set(table.read().inputFiles())
    table.upsert(values(spark, "(2, 'd')"), "second")
    assert collect_sorted_rows(table.read(), "note") == [("a",), ("c",), ("d",)]
    assert [
        "key_range=1" in file for file in files_before & set(table.read().inputFiles())
    ] == [True]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("backsight.sources.stored.MAX_BROADCAST_KEYS", broadcast_keys)
    table = KeyedTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.upsert(
        spark.range(50_000).selectExpr("nullif(id, 0) AS id", "'old' AS note"), "first"
    )
    # The changes include a null key and use a narrower key type than the target table.
    changed_ids_df = spark.range(0, 50_000, 100)
    changes_df = changed_ids_df.selectExpr(
        "id % 200 = 100 AS deleted", "int(nullif(id, 0)) AS id", "'new' AS note"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: table.upsert(changes_df, "second"))
        < 5000
    )
    expected = [
        (n or None, "old" if n % 100 else "new")
        for n in range(50_000)
        if n % 200 != 100
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_upsert_is_correct_when_key_filter_is_saturated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("backsight.sources.stored.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("backsight.operators.joins.MAX_FILTER_WORDS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(spark.range(300).selectExpr("id", "'old' AS note"), "first")
    table.upsert(spark.range(0, 300, 3).selectExpr("id", "'new' AS note"), "second")
    assert collect_sorted_rows(table.read()) == [
        (n, "old" if n % 3 else "new") for n in range(300)
    ]


def test_upsert_does_not_leak_config_to_other_writes(spark, tmp_path, monkeypatch):
    observed_settings = []
    original_write = DataFrameWriter.parquet

    def record_setting_and_write(*args, **kwargs):
        observed_settings.append(spark.conf.get(OPEN_FILES_SETTING, None))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_setting_and_write)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(
        values(spark, "(1, 'a')"), "first"
    )
    assert observed_settings == [None]


def test_view_reflects_append_and_replace(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "named"), SCHEMA, partition_by="id", view="shown.notes"
    )
    table.append(values(spark, "(1, 'a')").limit(0))
    assert (
        spark.table("shown.notes").dtypes,
        collect_sorted_rows(spark.table("shown.notes")),
    ) == (table.read().dtypes, [])
    table.append(values(spark, "(1, 'a'), (2, 'b')"))
    table.replace(table.read().where("id = 2"))
    table.append(values(spark, "(3, 'c')"))
    assert collect_sorted_rows(spark.newSession().sql("SELECT * FROM shown.notes")) == [
        (2, "b"),
        (3, "c"),
    ]


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": "id"}, {"partition_by": "note"}]
)
def test_view_reflects_upserts(spark, tmp_path, layout):
    table = KeyedTable(
        spark,
        str(tmp_path),
        f"{SCHEMA}, size int",
        ["id", "note"],
        view="shown.keyed",
        **layout,
    )
    table.publish()
    assert (
        spark.table("shown.keyed").dtypes,
        collect_sorted_rows(spark.table("shown.keyed")),
    ) == (table.read().dtypes, [])
    batches = [
        r"(1, 'a', 1, false), (2, 'b', 1, false), (3, 'it\'s', 1, false), (NULL, NULL, 1, false)",
        "(1, 'a', 2, false), (2, 'b', NULL, true)",
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(
            values(spark, batch, "id, note, size, deleted"), f"batch-{batch_id}"
        )
    view_df = spark.newSession().table("shown.keyed")
    assert collect_sorted_rows(view_df) == [
        (None, None, 1),
        (1, "a", 2),
        (3, "it's", 1),
    ]
    assert view_df.dtypes == table.read().dtypes
    assert (
        "concat("
        in physical_plan(view_df).partition("PartitionFilters: [")[2].partition("]")[0]
    )


def test_key_lookup_reads_only_matching_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id int, day date", ["id", "day"], "day")
    rows_sql = "(1, DATE '2024-01-01'), (1, DATE '2024-01-02'), (2, DATE '2024-01-02')"
    table.upsert(values(spark, rows_sql, "id, day"), "all")
    matched_df = table.matching(
        values(spark, "(1, DATE '2024-01-02')", "id, day"), table.keys
    )
    assert collect_sorted_rows(matched_df) == [(1, date(2024, 1, 2))]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "day=2024-01-02"
    }
