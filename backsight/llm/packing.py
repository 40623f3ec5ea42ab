"""Bin-pack documents into training sequences with large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first: the longest
with the longest that still fits. The remaining pieces go, longest first, into the smallest gap that fits them.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram. This has at
most `capacity` entries for any corpus and gives the same packing as placing pieces one at a time. Spark
then ranks the pieces within each length and joins them to their placements.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backsight.llm.groups import with_salt
from backsight.llm.tasks import map_texts
from backsight.llm.tokenizing import ID_TYPE, Vocabulary, document_encoder
from backsight.sources.scratch import stage


class Placement(NamedTuple):
    """Assignment of `pieces` equal-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian 32-bit integers. A null text
    is treated as empty and yields only `end_id`. Each row is chunked independently, regardless of `doc_id`.
    """
    vocabulary = Vocabulary.send(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(texts: pa.StringArray) -> pa.Array:
        token_ids, offsets = document_encoder(vocabulary).encode(texts, end_id)
        pieces = [
            [
                token_ids[start : min(start + capacity, doc_end)].tobytes()
                for start in range(doc_start, doc_end, capacity)
            ]
            for doc_start, doc_end in zip(offsets.tolist(), offsets[1:].tolist())
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    chunk_udf = map_texts(docs.sparkSession, tokenize_and_chunk, "array<binary>")
    # Every document has at least one piece. The outer explode avoids Spark's non-empty check, which would tokenize twice.
    pieces = docs.select(
        "doc_id", F.posexplode_outer(chunk_udf("text")).alias("piece", "ids")
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Raise ValueError unless every `length` is from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously. Existing `sequence_id` and `offset` columns are
    replaced and all others are preserved. Pieces of equal length are ordered by row hash, so the
    result doesn't depend on partitioning. Duplicate rows are each packed separately.
    """
    row = F.struct("*")
    staged_pieces = stage(
        pieces.drop("sequence_id", "offset").select("length", row.alias("row")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}."
        )
    schema = pa.schema({name: pa.int64() for name in Placement._fields})
    placements = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )
    plan = pieces.sparkSession.createDataFrame(placements)

    relative_rank = F.col("rank") - F.col("first_rank")
    placed = (
        _rank_within_length(staged_pieces)
        .join(F.broadcast(plan), "length")
        .where((relative_rank >= 0) & (relative_rank < F.col("pieces")))
    )
    return placed.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated `ids`, plus `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from a histogram of their lengths.

    Each length adds a few ranges of equally filled sequences, and filling a range at least halves its
    gap, so the number of placements is `O(capacity * log(capacity))`.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        num_fitting = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (plan.left[longest] == 1),
        )
        pair = [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        plan.open_with(
            pair, min(plan.left[length] // pair.count(length) for length in pair)
        )
        for length in set(pair):
            if not plan.left[length]:
                large_lengths.remove(length)
    for length in sorted(histogram, reverse=True):
        while plan.left[length]:
            plan.fill_best_gap(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Open sequences are stored as (first_sequence, count) ranges, keyed by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._sequences = 0
        self._gaps: list[int] = []
        self._ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open_with(self, lengths: list[int], count: int) -> None:
        """Open `count` new sequences, each with one piece per entry in `lengths`."""
        first_sequence = self._open(count)
        gap = self._capacity
        for length in lengths:
            gap = self._place(length, 1, first_sequence, count, gap)
        self._keep(first_sequence, count, gap)

    def fill_best_gap(self, length: int) -> None:
        """Place pieces of `length` into one range of sequences with the smallest gap that fits them."""
        gap_index = bisect_left(self._gaps, length)
        gap = self._gaps[gap_index] if gap_index < len(self._gaps) else self._capacity
        per_sequence = min(gap // length, self.left[length])
        num_needed = self.left[length] // per_sequence
        if gap == self._capacity:
            first_sequence = self._open(num_needed)
            count = num_needed
        else:
            first_sequence, count = self._ranges[gap].pop()
            if not self._ranges[gap]:
                del self._gaps[gap_index]
        num_used = min(count, num_needed)
        self._keep(first_sequence + num_used, count - num_used, gap)
        self._keep(
            first_sequence,
            num_used,
            self._place(length, per_sequence, first_sequence, num_used, gap),
        )

    def _open(self, count: int) -> int:
        self._sequences += count
        return self._sequences - count

    def _place(
        self, length: int, per_sequence: int, first_sequence: int, count: int, gap: int
    ) -> int:
        first_rank = self._histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                per_sequence * count,
                first_sequence,
                per_sequence,
                self._capacity - gap,
            )
        )
        self.left[length] -= per_sequence * count
        return gap - per_sequence * length

    def _keep(self, first_sequence: int, count: int, gap: int) -> None:
        if count and gap:
            if not self._ranges[gap]:
                insort(self._gaps, gap)
            self._ranges[gap].append((first_sequence, count))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based `rank` within each length, salting to avoid skew from full-length pieces and duplicates."""
    salted = with_salt(pieces.withColumn("draw", F.xxhash64(F.to_json("row"))), "draw")
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("_salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "_salt")
        .count()
        .select("length", "_salt", preceding_count.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "_salt").orderBy(F.xxhash64("draw"))
    )
    return salted.join(salt_offsets, ["length", "_salt"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )
