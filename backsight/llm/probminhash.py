"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

Signatures use the first algorithm in Ertl, "ProbMinHash" (2019), with elements interleaved. Each shingle
generates Poisson arrivals at a rate equal to its weight, and each arrival is assigned to a random register.
A register stores the shingle with the earliest arrival, and a shingle is dropped once it can no longer update
any register. The per-register collision probability of two texts equals their probability Jaccard similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from backsight.llm.tasks import (
    SLICE_ROWS,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    text_slices,
)

# Reserve the high bits of each shingle hash for the text index, so one sort orders a slice by text and shingle.
_KEY_BITS = np.uint64(64 - SLICE_ROWS.bit_length())
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """Distinct shingle hashes for a batch of texts, sorted within each text, with their occurrence counts."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the keys and weights of each text."""
        return (
            (self.keys[start:stop], self.weights[start:stop])
            for start, stop in zip(self.bounds, self.bounds[1:])
        )


def build_shingles(texts: pa.StringArray, shingle_size: int) -> Shingles:
    """Build lowercase word n-grams for a slice of texts, split on whitespace. Texts with too few words get one shingle."""
    # Trim first, because Arrow can otherwise return trailing whitespace as a word.
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts)))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().dictionary_encode().filter(non_empty)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(
        pc.list_parent_indices(word_lists).filter(non_empty), minlength=len(texts)
    )

    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes[concat_ranges(offsets[:-1], word_counts)] = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64
    )[words.indices]
    shingle_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * _STEP + word_hashes[shift : shift + len(shingle_hashes)]
        )

    shingle_counts = np.diff(offsets) - shingle_size + 1
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << _KEY_BITS
    key_mask = (np.uint64(1) << _KEY_BITS) - np.uint64(1)
    packed_keys = np.repeat(text_prefixes[:-1], shingle_counts) | (
        mix64(shingle_hashes[concat_ranges(offsets[:-1], shingle_counts)]) & key_mask
    )
    unique_keys, weights = np.unique(packed_keys, return_counts=True)
    return Shingles(
        unique_keys & key_mask, weights, np.searchsorted(unique_keys, text_prefixes)
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one row per text, with 32 bits of each register's earliest shingle. `n_registers` must be a power of two."""
    n_texts = len(shingles.bounds) - 1
    # Pack the arrival time into the high bits and the shingle hash into the low bits, so one minimum updates both.
    registers = np.full((n_texts, n_registers), np.iinfo(np.uint64).max)
    keys = shingles.keys
    inv_weights = (1 / shingles.weights).astype(np.float32)
    text_indices = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))
    elapsed = np.zeros(len(keys), np.float32)
    n_drawn = 0
    while len(keys):
        # Short texts need many arrivals per shingle, so draw them in increasingly large batches.
        steps = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 4, dtype=np.uint64
        )
        random_bits = mix64(keys + steps[:, None] * _STEP)
        uniform = (
            (random_bits >> np.uint64(41)).astype(np.int32).astype(np.float32)
            + np.float32(0.5)
        ) / (1 << 23)
        times = -np.log(uniform)
        for step_times in times:
            step_times += elapsed
            elapsed = step_times
        arrivals = (times * inv_weights).view(np.uint32).astype(
            np.uint64
        ) << _HALF_BITS | keys.astype(np.uint32)
        register_indices = text_indices * n_registers + (
            random_bits.view(np.int64) & n_registers - 1
        )
        np.minimum.at(registers.reshape(-1), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < registers.max(1)[text_indices])
        if len(active) < len(keys):
            keys = keys[active]
            inv_weights = inv_weights[active]
            text_indices = text_indices[active]
            elapsed = elapsed[active]
    return registers.astype(np.uint32)


def compute_similarities(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> Iterator[float]:
    """Compute the exact probability Jaccard similarity of each pair of texts."""
    sides = [
        (
            shingles
            for texts in text_slices(side)
            for shingles in build_shingles(texts, shingle_size).per_text()
        )
        for side in (left, right)
    ]
    return (
        _probability_jaccard(*left_shingles, *right_shingles)
        for left_shingles, right_shingles in zip(*sides)
    )


def _probability_jaccard(
    x_keys: np.ndarray, x_weights: np.ndarray, y_keys: np.ndarray, y_weights: np.ndarray
) -> float:
    """Sum 1 / sum_j max(x_j / x_i, y_j / y_i) over shared keys i. Sorting by x / y determines each maximum."""
    y_indices = np.minimum(np.searchsorted(y_keys, x_keys), len(y_keys) - 1)
    is_shared = y_keys[y_indices] == x_keys
    x = x_weights[is_shared]
    y = y_weights[y_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (x_weights.sum() - x.cumsum()) / x
                + (y_weights.sum() - y.sum() + y.cumsum()) / y
            )
        )
    )
