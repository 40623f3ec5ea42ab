"""Test multi-probe LSH nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from backsight.llm import queries
from backsight.llm.multiprobe import MultiProbeLSH, tune_lsh
from backsight.llm.neighbours import (
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.llm.corpus import read_sample_rows, with_colliding_columns
from tests.support import collect_sorted_rows, sample_dir


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_colliding_columns(spark.createDataFrame(table))


def brute_force_neighbours(rows, query_ids, k=10):
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    result = []
    for query_id in query_ids:
        distances = sorted(
            (np.linalg.norm(v - vectors[query_id]), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, pytest.approx(distance))
            for rank, (distance, vec_id) in enumerate(distances[:k], 1)
        ]
    return result


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_has_high_recall_and_exact_scores(spark, scale):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", scale=scale)
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir(scale)))
    vectors = dict(rows)
    expected = brute_force_neighbours(rows, range(0, len(rows), 100))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[neighbour_id])),
            rel=1e-12,
        )


def test_search_across_shards_and_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    expected = brute_force_neighbours(rows, range(0, 1500, 5))
    query_df = embeddings_df.where("vec_id % 5 = 0")
    approximate_df = nearest_neighbours(
        embeddings_df, query_df, sample_rows=500, task_components=64 * 200
    )
    assert collect_sorted_rows(approximate_df.where("query_id % 3 = 0")) == [
        row for row in expected if row[0] % 3 == 0
    ]
    exact_df = exact_neighbours(embeddings_df, query_df)
    assert collect_sorted_rows(exact_df) == expected
    assert measure_recall(approximate_df, exact_df) == pytest.approx(
        recall(collect_sorted_rows(approximate_df), expected)
    )
    assert recall(collect_sorted_rows(approximate_df), expected) >= 0.95


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, [1e9, 1e9])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (2, [5.0, 5.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert collect_sorted_rows(nearest_neighbours(df, df)) == brute_force_neighbours(
        valid_rows, range(4)
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(embeddings(spark, []), embeddings(spark, [])).collect() == []
    )


def test_buckets_are_probed_in_order_of_boundary_distance():
    lsh = MultiProbeLSH(width=2.0, probes=30, tables=3, projections=4)
    query = np.array([[0.3, -1.2, 0.8]])
    (base_keys,), (offsets,), strides = lsh._locate(query)
    probes = []
    for table, perturbation in product(
        range(3), map(np.array, product((-1, 0, 1), repeat=4))
    ):
        cost = (np.where(perturbation < 0, offsets[table], 1 - offsets[table]) ** 2)[
            perturbation != 0
        ].sum()
        probes.append(
            (cost, (base_keys[table : table + 1] + perturbation @ strides[table])[0])
        )
    expected, (actual,) = [key for _, key in sorted(probes)[:30]], lsh.probe_keys(
        query
    ).tolist()
    assert set(actual[:3]) == set(expected[:3]) and actual[3:] == expected[3:]


def test_lsh_returns_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=4000)] + rng.normal(
        0, 0.1, (4000, 32)
    )
    candidates = tune_lsh(vectors, 10, 0.98).candidates(vectors, vectors[-50:])
    assert np.mean([len(indices) for indices in candidates]) < 0.03 * len(vectors)
