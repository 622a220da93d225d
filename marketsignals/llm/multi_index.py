"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012): a grid of cells with one codebook per vector half."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

ROW_BATCH_SIZE = 512

_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 1000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, avoiding overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (codebook * codebook).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm. Centroids of empty clusters are left unchanged."""
    codebook = points[rng.choice(len(points), n_centroids, replace=False)]
    batches = np.array_split(points, -(-len(points) // ROW_BATCH_SIZE))
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        codebook = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), codebook
        )
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Assigns a unit vector to cell ``i * side + j``, where i and j are the nearest centroids of its two halves."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    @property
    def side(self) -> int:
        """The number of centroids per codebook."""
        return len(self.first)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, nearest first, using a vectorised multi-sequence algorithm.

        With both halves' centroids sorted by distance, the visited cells form a prefix of each grid row, so the next
        cell is always the nearest on the frontier. ``frontier`` holds the distance to each row's first unvisited cell.
        """
        halves = np.split(vectors, [self.first.shape[1]], axis=1)
        row_dist = _distances(halves[0], self.first)
        col_dist = _distances(halves[1], self.second)
        row_order = np.argsort(row_dist, kind="stable")
        col_order = np.argsort(col_dist, kind="stable")
        row_dist = np.sort(row_dist)
        col_dist = np.pad(np.sort(col_dist), ((0, 0), (0, 1)), constant_values=np.inf)
        vec_ids = np.arange(len(vectors))
        next_col = np.zeros(row_dist.shape, np.int64)
        frontier = row_dist + col_dist[:, :1]
        for step in range(self.side**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield row_order[vec_ids, row] * self.side + col_order[
                vec_ids, next_col[vec_ids, row]
            ]
            next_col[vec_ids, row] += 1
            frontier[vec_ids, row] = (
                row_dist[vec_ids, row] + col_dist[vec_ids, next_col[vec_ids, row]]
            )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``probes`` nearest cells for each vector, starting with its assigned cell."""
        return np.column_stack(list(islice(self.traverse(vectors), self.probes)))


def fit_multi_index(
    sample: np.ndarray, n_centroids: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit the codebooks on unit vectors and tune the probe count to reach ``target_recall`` on worst-case pairs.

    Each pair is a sampled vector and a copy rotated towards another vector until the pair's cosine similarity equals
    ``threshold``. The probe count therefore does not rely on the sample containing near-duplicates.
    """
    rng = np.random.default_rng(0)
    halves = np.split(sample, [sample.shape[1] // 2], axis=1)
    index = MultiIndex(
        *(_fit_codebook(half, min(n_centroids, len(sample)), rng) for half in halves)
    )

    anchors, directions = (
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
    )
    directions = directions + rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
    anchor_cells = next(index.traverse(anchors))
    neighbor_cells = next(index.traverse(neighbors))
    is_retrieved = np.zeros(len(anchors), bool)
    probes = 0
    for anchor_probe, neighbor_probe in zip(
        index.traverse(anchors), index.traverse(neighbors), strict=True
    ):
        is_retrieved |= (anchor_probe == neighbor_cells) | (
            neighbor_probe == anchor_cells
        )
        probes += 1
        if is_retrieved.mean() >= target_recall:
            break
    return replace(index, probes=probes)
