"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

A vector's bucket is its cell in a grid of Gaussian projections (Datar et al., 2004). A query also
probes adjacent cells, most likely first (Lv et al., 2007). An extra coordinate maps all indexed
vectors onto a sphere, where maximising the inner product is equivalent to minimising distance.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np

# Parameter grid for tuning. Widths are multiples of the distance to a true neighbour.
HASH_COUNTS = (1, 3, 6, 9, 12)
WIDTHS = (2.0, 3.5)
MAX_PROBES = 128
# Probing a bucket costs about as much as scoring this many of its vectors.
PROBE_COST = 20


@dataclass(frozen=True)
class HashTables:
    """LSH tables with ``hashes`` projections each. Zero gives a single bucket and exact search."""

    dimensions: int
    max_norm: float
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    def on_sphere(self, vectors: np.ndarray, are_queries: bool = False) -> np.ndarray:
        """Map vectors onto the unit sphere using an extra coordinate, which is zero for queries."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = norms if are_queries else self.max_norm
        return np.hstack(
            [vectors / scale, np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))]
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._cells(self.on_sphere(vectors))[0]

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per query and table, by ascending squared boundary distance.

        That distance is a sum over projections, so the best perturbations can be extended one
        projection at a time.
        """
        keys, offsets, strides = self._cells(self.on_sphere(queries, are_queries=True))
        keys, costs = keys[..., None], np.zeros((*keys.shape, 1))
        for projection in range(self.hashes):
            offset = offsets[..., projection, None]
            stride = strides[:, projection, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=-1
            )
            keys = np.concatenate([keys, keys - stride, keys + stride], axis=-1)
            best_indices = np.argsort(costs, kind="stable")[..., : self.probes]
            costs, keys = (
                np.take_along_axis(values, best_indices, -1) for values in (costs, keys)
            )
        return keys

    def _cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return cell keys, offsets within each cell, and key strides between adjacent cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal((self.dimensions + 1, *shape)) / self.width
        coords = np.tensordot(points, directions, 1) + rng.random(shape)
        strides, base_keys = (
            rng.integers(1 << 62, size=size) for size in (shape, self.tables)
        )
        cells = np.floor(coords)
        return (
            base_keys + (cells.astype(np.int64) * strides).sum(axis=-1),
            coords - cells,
            strides,
        )


def tune_hash_tables(
    base_tables: HashTables,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    num_rows: int,
    target_recall: float,
) -> tuple[HashTables, float]:
    """Return the lowest-cost tables that reach ``target_recall``, and their measured recall.

    ``neighbours[i]`` is a true neighbour of ``queries[query_indices[i]]``. Costs are estimated from
    a ``sample`` of the ``num_rows`` indexed vectors. Falls back to exact search if no configuration
    reaches the target.
    """
    deltas = base_tables.on_sphere(queries, are_queries=True)[
        query_indices
    ] - base_tables.on_sphere(neighbours)
    distance = max(np.quantile(np.linalg.norm(deltas, axis=1), 0.9), 1e-3)
    best = np.inf, replace(base_tables, tables=1, hashes=0, probes=1), 1.0
    for hashes, width in itertools.product(HASH_COUNTS, WIDTHS):
        trial = replace(
            base_tables, hashes=hashes, width=width * distance, probes=MAX_PROBES
        )
        sequences = trial.probe_sequences(queries)
        is_hit = (sequences[query_indices] == trial.buckets(neighbours)[..., None]).any(
            axis=1
        )
        recall_curve = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recall_curve[-1] < target_recall:
            continue
        probes = max(int(np.argmax(recall_curve >= target_recall)) + 1, 2)
        sample_keys = np.sort(trial.buckets(sample), axis=None)
        probe_keys = sequences[..., :probes]
        bucket_sizes = np.searchsorted(
            sample_keys, probe_keys, "right"
        ) - np.searchsorted(sample_keys, probe_keys)
        cost = (
            bucket_sizes.sum() * num_rows / len(sample) + PROBE_COST * probe_keys.size
        )
        if cost < best[0]:
            best = cost, replace(trial, probes=probes), float(recall_curve[probes - 1])
    return best[1:]
