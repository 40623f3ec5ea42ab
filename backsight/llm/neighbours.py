"""Approximate nearest neighbour search by Euclidean distance, with multi-probe LSH and exact reranking.

Vectors are hash-partitioned into shards by id, so large groups of identical vectors don't cause skew.
Each task indexes one shard, probes it with one block of queries and returns only the top k per query.

Both tables have `vec_id` and `embedding`. A row is dropped if its id or vector is null, or if the
vector is zero or has a null or non-finite component. Vectors are compared only with those of the same
dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. A query never
matches its own id. Other columns are ignored.
"""

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from backsight.llm.multiprobe import MultiProbeLSH, euclidean_distances, tune_lsh
from backsight.llm.tasks import prepare_tasks
from backsight.operators.partitioning import repartition_by_keys
from backsight.sources.scratch import stage

# Target number of vector components per shard and per query block: 32 MB each.
COMPONENTS_PER_TASK = 1 << 22
_MIN_SHARD_ROWS = 8192
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 4096,
    task_components: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and exact distance as `score`.

    Ties are broken by the smaller id. Every vector is indexed; only the slot width and probe count are
    tuned for `recall`, on a hash-based sample of at most `sample_rows` vectors. A query with fewer than
    `k` candidates falls back to exact search, so it returns fewer rows only if no more neighbours exist.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    tuning_vectors = max(
        (matrix for _, matrix in _group_by_dimension(sample).values()),
        key=len,
        default=np.empty((0, 1)),
    )
    ann_results = stage(
        _search(
            vectors, queries, k, tune_lsh(tuning_vectors, k, recall), task_components
        ),
        "neighbours",
    )

    complete_query_ids = ann_results.where(F.col("rank") == k).select("query_id")
    fallback_queries = queries.join(
        complete_query_ids, F.col("vec_id") == F.col("query_id"), "anti"
    )
    if fallback_queries.isEmpty():
        return ann_results
    return ann_results.join(complete_query_ids, "query_id", "semi").union(
        _search(vectors, fallback_queries, k, None, task_components)
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the ground truth for `nearest_neighbours` by brute force, comparing each query block with each shard."""
    return _search(
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
        k,
        None,
        COMPONENTS_PER_TASK,
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in `results`, or 1 if `ground_truth` is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return stage(by_id.agg(F.min(vector).alias("embedding")), "vectors")


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh: MultiProbeLSH | None,
    task_components: int,
) -> DataFrame:
    spark = vectors.sparkSession
    prepare_tasks(spark)
    (num_vectors, vector_components), (_, query_components) = (
        df.agg(F.count("*"), _effective_dimension()).first()
        for df in (vectors, queries)
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_vectors // _MIN_SHARD_ROWS
    )
    num_shards = max(1, parallelism, ceil(vector_components / task_components))
    num_blocks = max(1, ceil(query_components / task_components))

    def assign_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        columns = [
            np.concatenate(chunks)
            for chunks in zip(*_top_k_in_shard(shard, query_block, k, lsh))
        ]
        return (
            pa.table(columns, schema=_NEIGHBOUR_SCHEMA)
            if columns
            else _NEIGHBOUR_SCHEMA.empty_table()
        )

    tile_keys = ("shard", "block")
    tiled_vectors = repartition_by_keys(
        vectors.select(
            "*",
            assign_partition(num_shards).alias("shard"),
            explode_partitions(num_blocks).alias("block"),
        ),
        *tile_keys
    )
    tiled_queries = repartition_by_keys(
        queries.select(
            "*",
            explode_partitions(num_shards).alias("shard"),
            assign_partition(num_blocks).alias("block"),
        ),
        *tile_keys
    )
    tile_results = (
        tiled_vectors.groupBy(*tile_keys)
        .cogroup(tiled_queries.groupBy(*tile_keys))
        .applyInArrow(search_tile, from_arrow_schema(_NEIGHBOUR_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _effective_dimension() -> Column:
    """Sum vector dimensions, counting at least 64 per vector since its hash table entries use about that much memory."""
    return F.coalesce(F.sum(F.greatest(F.size("embedding"), F.lit(64))), F.lit(0))


def _top_k_in_shard(
    shard: pa.Table, query_block: pa.Table, k: int, lsh: MultiProbeLSH | None
) -> Iterator[tuple]:
    vectors_by_dim = _group_by_dimension(shard)
    for dim, (query_ids, queries) in _group_by_dimension(query_block).items():
        if dim not in vectors_by_dim:
            continue
        ids, vectors = vectors_by_dim[dim]
        candidates = (
            lsh.candidates(vectors, queries) if lsh else repeat(np.arange(len(ids)))
        )
        for query_id, query, candidate_indices in zip(query_ids, queries, candidates):
            non_self_indices = candidate_indices[ids[candidate_indices] != query_id]
            scores = euclidean_distances(vectors[non_self_indices], query)
            shortlist = np.flatnonzero(
                scores <= (np.partition(scores, k)[k] if len(scores) > k else np.inf)
            )
            top_k = shortlist[
                np.lexsort((ids[non_self_indices[shortlist]], scores[shortlist]))[:k]
            ]
            yield np.full(len(top_k), query_id), ids[non_self_indices[top_k]], scores[
                top_k
            ]


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the ids and a float64 matrix for each group."""
    dims = pc.list_value_length(table["embedding"])
    groups = {
        dim: table.filter(pc.equal(dims, dim))
        for dim in sorted(dims.unique().to_pylist())
    }
    return {
        dim: (
            group["vec_id"].to_numpy(),
            np.asarray(pc.list_flatten(group["embedding"]), float).reshape(-1, dim),
        )
        for dim, group in groups.items()
    }
