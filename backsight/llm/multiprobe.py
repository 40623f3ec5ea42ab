"""Multi-probe locality-sensitive hashing (LSH) with p-stable projections (Datar et al., 2004; Lv et al., 2007).

Each table quantises several Gaussian projections into fixed-width slots. A neighbour outside the query's
bucket is most likely just across the slot boundaries nearest to the query, so buckets are probed in order
of the sum of squared distances to the boundaries crossed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from backsight.llm.tasks import concat_ranges

_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class MultiProbeLSH:
    """LSH with `tables` hash tables of `projections` projections each, probing `probes` buckets in total per query."""

    width: float
    probes: int
    tables: int = 24
    projections: int = 12
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return np.concatenate(
            [
                self._locate(batch)[0]
                for batch in np.array_split(vectors, 1 + len(vectors) // 4096)
            ]
        )

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, lowest cost first."""
        base_keys, slot_offsets, strides = self._locate(queries)
        keys, costs = base_keys, np.zeros(base_keys.shape)
        table_ids = np.broadcast_to(np.arange(self.tables), base_keys.shape)
        # Crossing a boundary only adds cost, so it is safe to prune to the best probes after each projection.
        for projection in range(self.projections):
            offset = np.take_along_axis(slot_offsets[..., projection], table_ids, 1)
            stride = strides[table_ids, projection]
            costs = np.hstack([costs, costs + offset**2, costs + (1 - offset) ** 2])
            keys, table_ids = np.hstack([keys, keys - stride, keys + stride]), np.tile(
                table_ids, 3
            )
            if costs.shape[1] > self.probes:
                best_indices = np.argpartition(costs, self.probes, 1)[:, : self.probes]
                keys, costs, table_ids = (
                    np.take_along_axis(values, best_indices, 1)
                    for values in (keys, costs, table_ids)
                )
        return np.take_along_axis(keys, np.argsort(costs, 1), 1)

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the indices of the vectors in each query's probed buckets, deduplicated across tables."""
        bucket_keys = self.keys(vectors).ravel()
        sort_order = np.argsort(bucket_keys)
        buckets, starts, sizes = np.unique(
            bucket_keys[sort_order], return_index=True, return_counts=True
        )
        vector_indices = sort_order // self.tables
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for probes in self.probe_keys(
                queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            ):
                bucket_indices = np.minimum(
                    np.searchsorted(buckets, probes), len(buckets) - 1
                )
                hits = bucket_indices[buckets[bucket_indices] == probes]
                is_candidate = np.zeros(len(vectors), bool)
                is_candidate[
                    vector_indices[concat_ranges(starts[hits], sizes[hits])]
                ] = True
                yield np.flatnonzero(is_candidate)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket keys, the fractional offsets within each slot, and the key strides between adjacent slots."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        shifts = rng.random(shape)
        strides = rng.integers(1 << 62, size=shape) * 2 + 1
        table_offsets = rng.integers(1 << 62, size=self.tables)
        projection_matrix = rng.normal(
            size=(vectors.shape[1], self.tables * self.projections)
        )
        projected = (
            (vectors @ projection_matrix).reshape(-1, *shape) / self.width + shifts
        ).clip(-1e18, 1e18)
        slots = np.floor(projected)
        return (
            table_offsets + (slots.astype(np.int64) * strides).sum(2),
            projected - slots,
            strides,
        )


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances directly from differences, so identical vectors get identical distances."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(1))


def tune_lsh(
    sample: np.ndarray, k: int, target_recall: float, num_queries: int = 128
) -> MultiProbeLSH:
    """Tune the slot width and probe count to reach `target_recall` for the `k` nearest neighbours in a sample.

    The width starts at three times the 90th percentile of the k-th neighbour distance and grows only if the
    maximum probe count misses the target. Neighbours are closer in the full table, so recall is higher there.
    """
    vectors = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    if len(vectors) < 2:
        return MultiProbeLSH(width=1.0, probes=MultiProbeLSH.tables)
    queries = vectors[:num_queries]
    distances = np.stack([euclidean_distances(vectors, query) for query in queries])
    neighbour_indices = np.argsort(distances, 1)[:, 1 : k + 1]
    width = (
        3
        * float(
            np.quantile(
                np.take_along_axis(distances, neighbour_indices[:, -1:], 1), 0.9
            )
        )
        or 1.0
    )
    probe_counts = [
        MultiProbeLSH.tables * per_table
        for per_table in (8, 12, 16, 24, 32, 48, 64, 96, 128)
    ]
    # A wide enough slot contains every vector, so the loop returns well before its last iteration.
    for width_factor in 1.5 ** np.arange(200):
        lsh = MultiProbeLSH(width * width_factor, probe_counts[-1])
        neighbour_keys = lsh.keys(vectors[neighbour_indices.ravel()]).reshape(
            *neighbour_indices.shape, -1
        )
        probe_sequences = lsh.probe_keys(queries)
        for num_probes in probe_counts:
            if (
                np.mean(
                    [
                        np.isin(keys, probes[:num_probes]).any(1)
                        for keys, probes in zip(neighbour_keys, probe_sequences)
                    ]
                )
                >= target_recall
            ):
                return MultiProbeLSH(lsh.width, num_probes)
    return lsh
