"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Two texts match if the probability Jaccard similarity of their count-weighted word shingles meets the
threshold. A cluster is a connected component of the match graph. The pipeline has four steps:

1. Collapse texts with identical shingles into one node, so exact duplicates add no further cost.
2. Assign nodes to LSH buckets by signature band.
3. Compare each bucket's members with its most central node, which resolves most of a large cluster.
4. Compare members outside the centre's cluster with the other clusters in their bucket, block by block.

Within the join, pairs are filtered by the number of matching registers in two longer sketches, then by an exact
upper bound on similarity. Only pairs that could still meet the threshold are emitted and verified against
their full texts. Neither bucket size nor the number of pairs per node is capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from backsight.llm import probminhash
from backsight.llm.groups import (
    broadcast_if_small,
    salted_lookup_join,
    row_key,
    with_group_totals,
)
from backsight.llm.tasks import map_texts, mix64, release_memory
from backsight.operators.components import connected_components
from backsight.operators.partitioning import repartition_by_keys
from backsight.sources.scratch import stage

# Only nodes that share a bucket get a sketch. It stores bit 0 of every register, followed by bit 1 of every register.
SKETCH_REGISTERS = 512
_WORDS_PER_BIT = SKETCH_REGISTERS // 64
_PARITY_BITS = 4096
_SUMMARY_SCHEMA = "sketch array<long>, outline struct<parity: array<long>, shingles: double, weight: double>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    `miss_chance` bounds the false negative rate for a pair exactly at the threshold, separately for banding
    and the sketch filter; the rate drops steeply above it. The default bands suit thresholds of 0.75 and up.
    `block_nodes` is the number of bucket members that one task compares against.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4
    miss_chance: float = 3e-5
    block_nodes: int = 256

    def __post_init__(self) -> None:
        if (self.bands * self.band_registers).bit_count() != 1:
            raise ValueError(
                "The number of registers in all bands together must be a power of two."
            )
        if not self.shared_bands:
            raise ValueError(
                "These bands would miss links at this threshold. Use more bands, or narrower ones."
            )

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands a matching pair shares, with probability at least 1 - `miss_chance`."""
        return self._least_successes(self.bands, self.threshold**self.band_registers)

    @property
    def agreeing_registers(self) -> int:
        """Minimum number of equal sketch registers in a matching pair, with probability at least 1 - `miss_chance`."""
        return self._least_successes(
            SKETCH_REGISTERS, self.threshold + (1 - self.threshold) / 4
        )

    def _least_successes(self, trials: int, probability: float) -> int:
        cdf = accumulate(
            comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
            for k in range(trials + 1)
        )
        return sum(cumulative <= self.miss_chance for cumulative in cdf)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster), `class_size` and `kept` for every row.

    Exactly one row per cluster is marked `kept`, even among identical rows: the one with the smallest id,
    nulls last. A text shorter than one shingle matches only texts with the same words, so null,
    empty and blank texts form one cluster. Other columns are ignored.
    """
    clusters = _assign_clusters(docs, similarity)
    return clusters.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as `kept`, with all their columns."""
    duplicates = _assign_clusters(docs, similarity).where("class_size > 1")
    keep_flags = stage(
        duplicates.select(
            "key", (F.col("key") == F.col("first")).alias("stays")
        ).distinct(),
        "fates",
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    flagged = keyed_docs.join(broadcast_if_small(keep_flags), "key", "left")
    return (
        flagged.where(F.isnull("stays"))
        .union(flagged.where("stays").dropDuplicates(["key"]))
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed_docs = docs.select(row_key().alias("key"), "text")
    banded = stage(_with_lsh_buckets(keyed_docs, similarity), "bands")
    nodes = stage(
        banded.dropDuplicates(["content"]).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "nodes",
    )
    candidate_nodes = stage(_find_bucket_candidates(nodes, similarity), "sharing")
    candidates = stage(
        _with_sketches(keyed_docs, candidate_nodes, similarity), "candidates"
    )

    members = stage(_with_bucket_centres(candidates), "bucket-members")
    centre_edges = _verify_pairs(
        _find_centre_pairs(members, candidates, similarity), candidates, similarity
    )
    initial_components = connected_components(centre_edges, "left", "right")
    cross_edges = _verify_pairs(
        _find_cross_cluster_pairs(members, candidates, initial_components, similarity),
        candidates,
        similarity,
    )
    components = connected_components(
        cross_edges.union(initial_components), "left", "right"
    )

    labels = _with_component(nodes.select("content", "node"), components).select(
        "content", "component"
    )
    labelled = salted_lookup_join(
        banded.select("key", "content"), labels, "content", "key"
    )
    aggregations = {"first": (F.min, F.col("key")), "class_size": (F.sum, F.lit(1))}
    clusters = with_group_totals(
        stage(labelled.drop("content"), "labels"), "component", "key", **aggregations
    )
    is_first_in_partition = (
        F.row_number().over(Window.partitionBy("component", "_salt").orderBy("key"))
        == 1
    )
    return clusters.withColumn(
        "kept", is_first_in_partition & (F.col("key") == F.col("first"))
    )


def _with_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's `content` (a hash of its weighted shingles) and `buckets` (one per band)."""

    def hash_bands(texts: pa.StringArray) -> pa.StructArray:
        shingles = probminhash.build_shingles(texts, similarity.shingle_words)
        content_hashes = [
            xxh3_128_digest(keys.tobytes() + weights.tobytes())
            for keys, weights in shingles.per_text()
        ]
        signatures = probminhash.compute_signatures(
            shingles, similarity.bands * similarity.band_registers
        )
        buckets = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
        for registers in np.hsplit(signatures, similarity.band_registers):
            buckets = mix64(buckets ^ registers)
        return pa.StructArray.from_arrays(
            [pa.array(content_hashes, pa.binary()), _pack_bit_rows(buckets)],
            ["content", "buckets"],
        )

    bands_udf = map_texts(
        docs.sparkSession, hash_bands, "content binary, buckets array<long>"
    )
    return docs.select("key", bands_udf("text").alias("banded")).select(
        "key", "banded.*"
    )


def _with_sketches(
    docs: DataFrame, candidate_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `text`, `sketch` and `outline` to the candidate nodes. Sketches are computed before the shuffle by node."""
    texts = docs.join(broadcast_if_small(candidate_nodes.select("key", "node")), "key")
    summary = map_texts(
        docs.sparkSession, partial(_compute_sketches, similarity), _SUMMARY_SCHEMA
    )("text")
    sketched = texts.select("node", "text", summary.alias("summary")).dropDuplicates(
        ["node"]
    )
    return sketched.select("node", "text", "summary.*").join(
        candidate_nodes.drop("key"), "node"
    )


def _compute_sketches(
    similarity: SimilarityConfig, texts: pa.StringArray
) -> pa.StructArray:
    """Compute each text's `sketch` and `outline`.

    The outline holds the shingle count, the total weight, and a parity bitmap in which each distinct shingle flips one bit.
    """
    shingles = probminhash.build_shingles(texts, similarity.shingle_words)
    signatures = probminhash.compute_signatures(shingles, SKETCH_REGISTERS)
    flip_counts = (
        np.bincount(keys.view(np.int64) % _PARITY_BITS, None, _PARITY_BITS)
        for keys, _ in shingles.per_text()
    )
    parity = [counts % 2 > 0 for counts in flip_counts]
    shingle_stats = np.diff(shingles.bounds).astype(float), np.add.reduceat(
        shingles.weights, shingles.bounds[:-1], dtype=float
    )
    outline = pa.StructArray.from_arrays(
        [_pack_bit_rows(np.packbits(parity, 1)), *shingle_stats],
        ["parity", "shingles", "weight"],
    )
    sketch = _pack_bit_rows(np.packbits(np.hstack([signatures & 1, signatures & 2]), 1))
    return pa.StructArray.from_arrays([sketch, outline], ["sketch", "outline"])


def _pack_bit_rows(matrix: np.ndarray) -> pa.ListArray:
    """Reinterpret the bits of each row as a list of 64-bit integers."""
    words = matrix.view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.ravel()
    )


def _find_bucket_candidates(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may have a match, with their `centrality` and the `buckets` to search.

    A pair that shares t buckets still shares one after each node drops its t - 1 largest. This prunes
    the oversized buckets caused by boilerplate without losing any such pair.
    """
    bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        bucket_entries.groupBy("bucket").count().where("count > 1"), "shared-buckets"
    )
    buckets_by_size = F.array_sort(F.collect_list(F.struct("count", "bucket")))
    by_node = bucket_entries.join(broadcast_if_small(shared_buckets), "bucket").groupBy(
        "node"
    )
    prefix_length = F.size("by_size") - (similarity.shared_bands - 1)
    return (
        by_node.agg(
            buckets_by_size.alias("by_size"), F.sum("count").alias("centrality")
        )
        .where(prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice("by_size.bucket", 1, prefix_length).alias("buckets"),
        )
        .join(nodes.select("node", "key"), "node")
    )


def _with_bucket_centres(candidates: DataFrame) -> DataFrame:
    bucket_entries = stage(
        candidates.select("node", "centrality", F.explode("buckets").alias("bucket")),
        "bucket-entries",
    )
    aggregations = {
        "central": (F.max, F.struct("centrality", "node")),
        "size": (F.sum, F.lit(1)),
    }
    members = with_group_totals(bucket_entries, "bucket", "node", **aggregations)
    return members.where("size > 1").select(
        "bucket", "size", "node", F.col("central.node").alias("centre")
    )


def _find_centre_pairs(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.where("node != centre")
        .selectExpr("node AS left", "centre AS right")
        .distinct()
    )
    return (
        _join_pair_endpoints(pairs, candidates, "sketch")
        .where(_passes_sketch_filter(similarity))
        .select("left", "right")
    )


def _find_cross_cluster_pairs(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs that share a bucket but not yet a cluster, each from its first shared bucket only."""
    centre_components = components.selectExpr(
        "node AS centre", "component AS centre_component"
    )
    non_centres = _with_component(
        members.where("size > 2 AND node != centre"), components
    ).join(centre_components, "centre", "left")
    outside_centre_cluster = F.col("component") != F.coalesce(
        "centre_component", "centre"
    )
    num_blocks = F.ceil(F.col("size") / similarity.block_nodes)
    flagged = non_centres.select(
        "bucket",
        "node",
        "component",
        outside_centre_cluster.alias("outside"),
        num_blocks.alias("blocks"),
    )
    bucket_entries = stage(flagged, "open-members").join(
        candidates.select("node", "buckets", "sketch", "outline"), "node"
    )

    def prepare_join_side(df: DataFrame, side: str, block: Column) -> DataFrame:
        prefixed_cols = [
            F.col(n).alias(f"{side}_{n}")
            for n in ("component", "outside", "buckets", "sketch", "outline")
        ]
        return repartition_by_keys(
            df.select(
                "bucket",
                block.alias("block"),
                F.col("node").alias(side),
                *prefixed_cols,
            ),
            "bucket",
            "block",
        )

    left = prepare_join_side(
        bucket_entries.where("outside"),
        "left",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
    )
    right = prepare_join_side(
        bucket_entries, "right", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    is_cross_cluster = ~F.col("right_outside") | (
        F.col("left_component") < F.col("right_component")
    )
    is_first_shared_bucket = F.get(
        F.array_intersect("left_buckets", "right_buckets"), 0
    ) == F.col("bucket")
    pairs = left.join(right, ["bucket", "block"]).where(
        is_cross_cluster & _passes_sketch_filter(similarity) & is_first_shared_bucket
    )
    return pairs.where(_passes_parity_filter(similarity)).select("left", "right")


def _passes_sketch_filter(similarity: SimilarityConfig) -> Column:
    """Check whether `left_sketch` and `right_sketch` have enough equal registers for a match."""

    # Keep this expression short: the JVM doesn't JIT-compile generated methods larger than 8,000 bytes.
    def mismatch_mask_sql(word: int) -> str:
        return " | ".join(
            f"(get(left_sketch, {n}) ^ get(right_sketch, {n}))"
            for n in (word, word + _WORDS_PER_BIT)
        )

    mismatch_count = F.expr(
        " + ".join(
            f"bit_count({mismatch_mask_sql(word)})" for word in range(_WORDS_PER_BIT)
        )
    )
    return mismatch_count <= SKETCH_REGISTERS - similarity.agreeing_registers


def _passes_parity_filter(similarity: SimilarityConfig) -> Column:
    """Check whether the similarity upper bound from `left_outline` and `right_outline` meets the threshold.

    Each differing parity bit implies a shingle unique to one text. If a and b are each text's ratio of
    unshared to shared shingle weight, the similarity is at most 1 / (1 + a + b).
    """
    left = F.col("left_outline")
    right = F.col("right_outline")
    diff_counts = F.zip_with(
        left["parity"], right["parity"], lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    size_diff = left["shingles"] - right["shingles"]

    def can_meet_threshold(hamming_distance: Column) -> Column:
        unshared_counts = [
            (F.greatest(hamming_distance, F.abs(size_diff)) + sign * size_diff) / 2
            for sign in (1, -1)
        ]
        odds = sum(
            F.try_divide(count, side["weight"] - count)
            for count, side in zip(unshared_counts, (left, right))
        )
        return odds <= 1 / similarity.threshold - 1 + 1e-6

    return F.aggregate(
        diff_counts, F.lit(0), lambda acc, count: acc + count, can_meet_threshold
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            scores = np.fromiter(
                probminhash.compute_similarities(left, right, similarity.shingle_words),
                float,
            )
            yield pa.array(scores >= similarity.threshold - 1e-9)
        release_memory()

    with_texts = _join_pair_endpoints(pairs, texts, "text")
    # Evaluate the UDF as a nondeterministic column so Spark doesn't push it into the join condition.
    flagged = with_texts.withColumn(
        "linked", is_match.asNondeterministic()("left_text", "right_text")
    )
    return flagged.where("linked").select("left", "right")


def _join_pair_endpoints(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from the staged nodes onto both sides of each pair. Adaptive query execution handles skewed nodes."""
    for side in ("right", "left"):
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
