"""Test the generic operators against plain Python or SQL references on small edge-case inputs."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from backsight.clock import MonthRange
from backsight.operators import ordered
from backsight.operators.components import connected_components
from backsight.operators.fanout import salted_join
from backsight.operators.joins import not_in
from backsight.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from backsight.operators.ranking import with_median
from backsight.operators.series import fill_missing_months, trailing_totals
from backsight.operators.spans import flatten_spans
from tests.support import collect_sorted_rows, spark_settings


def apply_window_steps(groups):
    return (
        groups.shift(back_3=("value", -3), back_1=("value", -1), ahead_2=("value", 2))
        .running_max("peak", F.col("value"))
        .where(F.col("value").isNull() | (F.col("value") != 2))
        .number("place")
        .number("visit", per=["value"])
        .overall("lowest", F.min("value"))
        .rows
    )


@pytest.mark.parametrize("slice_rows", [1, 40])
def test_sliced_groups_match_unsliced_groups(spark, slice_rows):
    choice = random.Random(slice_rows).choice
    df = spark.createDataFrame(
        [
            (
                choice(["hot", "hot", None, f"cold {n % 90}"]),
                choice([None, 1, 2]),
                n,
                choice([None, 1, 2, n]),
            )
            for n in range(600)
        ],
        "key string, time int, id int, value int",
    )
    with spark_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        sliced = OrderedGroups.of(df, ["key"], ["time", "id"])
    assert sliced.crowded is not None
    assert collect_sorted_rows(apply_window_steps(sliced)) == collect_sorted_rows(
        apply_window_steps(OrderedGroups(["key"], ["time", "id"], df))
    )


@pytest.mark.parametrize(("max_cuts", "expected_slices"), [(2000, 100), (20, 10)])
def test_skewed_key_is_split_into_bounded_number_of_slices(
    spark, monkeypatch, max_cuts, expected_slices
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    df = spark.range(300_000).selectExpr(
        "IF(id < 100000, -1, id) AS key", "0 AS time", "id"
    )
    with spark_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    slice_sizes = [
        size
        for _, size in collect_sorted_rows(groups.crowded.groupBy("_slice").count())
    ]
    assert (sum(slice_sizes), groups.ordinary.count()) == (100_000, 200_000)
    assert len(slice_sizes) == pytest.approx(expected_slices, rel=0.3)
    assert max(slice_sizes) < 3 * 100_000 / expected_slices


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_spreads_skewed_key_across_partitions(spark, how):
    left_df = spark.sql(
        "SELECT * FROM VALUES (0L, 'hot'), (1, 'cold'), (-1, 'alone'), (NULL, 'null') AS t(key, label)"
    )
    right_df = spark.range(6000).selectExpr(
        "CASE WHEN id >= 4000 THEN 0 WHEN id < 3000 THEN id END AS key", "id"
    )
    joined_df = salted_join(left_df, right_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    rows_per_task = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 4


@pytest.mark.parametrize("excluded", ["id < 0", "id = 1", "id = 1 OR id IS NULL"])
def test_not_in_follows_sql_null_semantics(spark, excluded):
    df = spark.sql("SELECT * FROM VALUES (1), (1), (2), (2), (NULL) AS t(id)")
    expected_df = spark.sql(
        f"SELECT * FROM {{t}} WHERE id NOT IN (SELECT id FROM {{t}} WHERE {excluded})",
        t=df,
    )
    assert collect_sorted_rows(
        not_in(df, "id", df.where(excluded))
    ) == collect_sorted_rows(expected_df)


def test_flatten_spans_matches_per_position_aggregation(spark):
    rng = random.Random(0)
    spans = [
        (n % 30, rng.randrange(12), rng.randrange(12), rng.choice([None, 1, 2, 3]))
        for n in range(150)
    ]
    values_by_position = {}
    for key, start, stop, value in spans:
        for position in range(start, stop):
            values_by_position.setdefault((key, position), []).append(value)

    segments = collect_sorted_rows(
        flatten_spans(
            spark.createDataFrame(spans, "key int, start int, stop int, value int"),
            "key",
            ["value"],
        )
    )
    assert [
        (key, position, value)
        for key, start, stop, value in segments
        for position in range(start, stop)
    ] == [
        (*key_position, max(filter(None, values), default=None))
        for key_position, values in sorted(values_by_position.items())
    ]


def test_fill_missing_months_fills_leading_interior_and_trailing_gaps(spark):
    sparse_df = spark.createDataFrame(
        [("a", date(2023, 12, 1), 5), ("a", date(2024, 2, 1), 7), (None, None, None)],
        "key string, month_start date, n int",
    )
    filled = collect_sorted_rows(
        fill_missing_months(
            sparse_df, ["key"], MonthRange(date(2023, 11, 1), date(2024, 3, 1)), ["n"]
        )
    )
    assert [month.month for _, month, _ in filled] == [11, 12, 1, 2, 3] * 2
    assert [n for _, _, n in filled] == [0, 0, 0, 0, 0, 0, 5, 0, 7, 0]
    assert (
        collect_sorted_rows(
            fill_missing_months(
                sparse_df,
                ["key"],
                MonthRange(date(2024, 1, 1), date(2023, 12, 1)),
                ["n"],
            )
        )
        == []
    )


def test_histogram_median_is_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-3, 4) for _ in range(size)] for size in range(1, 25)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value int"
    )
    medians_df = with_median(
        df.groupBy("key", "value").count(), ["key"], "value", "count", "median"
    )
    assert dict(collect_sorted_rows(medians_df, "key", "median")) == {
        key: statistics.median(groups[key]) for key in groups
    }


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
        (1500, 1000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 300)
    ] + [(node, 1000) for node in range(1001, 2000)]


@pytest.mark.parametrize("keys", [1500, 4500])
def test_trailing_totals_bounds_partition_size_as_key_count_grows(spark, keys):
    start_date = date(2020, 1, 1)
    end_date = date(2023, 12, 31)
    daily_df = spark.range(keys).selectExpr(
        "nullif(id, 0) AS key", "DATE '2020-01-01' + int(id % 999) AS day", "2L AS n"
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        totals_df = trailing_totals(
            daily_df, "key", "n", start_date, end_date, {"week": 7}
        )
        partition_stats_df = totals_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("days"), F.sum("week").alias("total")
        )
        row_counts, partition_totals = zip(
            *collect_sorted_rows(partition_stats_df, "days", "total")
        )
    assert max(row_counts) < 1_200_000
    assert (sum(row_counts), sum(partition_totals)) == (keys * 1461, keys * 2 * 7)
