"""Test exact deduplication against its reference SQL, and Bloom filter candidate selection."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backsight.llm import queries
from backsight.llm.definitions import EXACT_DUPLICATES_SQL
from backsight.llm.exact_dedup import (
    MAX_BROADCAST_WORDS,
    drop_duplicates,
    find_duplicate_groups,
    split_by_bloom_filter,
)
from tests.llm.corpus import (
    build_edge_case_rows,
    documents,
    documents_table,
    preserves_colliding_columns,
    write_documents,
)
from tests.support import assert_same_rows, physical_plan

DUPLICATE_ROWS = [
    (5001, "a b"),
    (5002, "a\tb"),
    (5003, "ab"),
    (5004, "a\u00a0b"),
    (None, "a\nb"),
    (5005, "twice"),
    (5005, "twice"),
    (5005, "other"),
    *((6000 + i, "hot" + " " * (i % 7)) for i in range(600)),
]


def run_reference_query(rows):
    with duckdb.connect() as connection:
        return pa.table(
            connection.register("documents", documents_table(rows)).sql(
                EXACT_DUPLICATES_SQL
            )
        )


@pytest.mark.parametrize("filled", [True, False])
def test_query_matches_reference_sql(spark, tmp_path, filled):
    rows = build_edge_case_rows("sf0.01") + DUPLICATE_ROWS if filled else []
    result_df = queries.exact_duplicates(spark, write_documents(tmp_path, rows))
    assert_same_rows(result_df, run_reference_query(rows))
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_undersized_bloom_filter_does_not_change_duplicate_groups(spark):
    rows = build_edge_case_rows() + DUPLICATE_ROWS
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows), broadcast_words=2),
        run_reference_query(rows),
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    deduplicated = drop_duplicates(
        documents(spark, [*DUPLICATE_ROWS, (1, None), (2, "")])
    ).toArrow()
    assert sorted(deduplicated["doc_id"].to_pylist()) == [
        1,
        5001,
        5004,
        5005,
        5005,
        6006,
    ]
    assert preserves_colliding_columns(deduplicated)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    row_id = F.col("id")
    # Duplicate groups of size 2, 3 and 1,000, followed by unique values.
    value = (
        F.when(row_id < 400, row_id % 200)
        .when(row_id < 1000, 400 + row_id % 200)
        .when(row_id < 2000, 1000)
    )
    df = spark.range(20_000).withColumn(
        "digest", F.sha2(value.otherwise(row_id).cast("string"), 256)
    )
    candidate_ids = {
        row.id
        for row in split_by_bloom_filter(df, df, MAX_BROADCAST_WORDS)[1].collect()
    }
    assert candidate_ids >= set(range(2000))
    assert len(candidate_ids) < 2000 + 0.03 * 18_000
