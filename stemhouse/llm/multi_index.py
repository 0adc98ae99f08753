"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of centroids. A vector's squared
distance to a cell is the sum over both halves, and its *home cell* is the nearest one.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

LLOYD_ITERATIONS = 8
ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, resolution: float) -> Self:
        """Fit a codebook of up to `centroids` entries for each half of the vectors.

        The squared distance between any two initial centroids in a codebook exceeds `resolution`.
        """
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_fit_codebook(half, centroids, resolution) for half in halves))

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def detours(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distance to every centroid, minus that to the nearest."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _excess_distances(first, self.first), _excess_distances(
            second, self.second
        )

    def slack_needed(
        self,
        vectors: np.ndarray,
        other_vectors: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return each pair's minimum slack for both rows to probe the higher-numbered home cell."""
        sides = [
            (*self.detours(vectors), pairs[0]),
            (*self.detours(other_vectors), pairs[1]),
        ]
        home_cells = [
            (a.argmin(axis=1)[rows], b.argmin(axis=1)[rows]) for a, b, rows in sides
        ]
        forward, reverse = (
            a[rows, i] + b[rows, j]
            for (a, b, rows), (i, j) in zip(sides, home_cells[::-1])
        )
        return np.where(
            self._cell(*home_cells[0]) < self._cell(*home_cells[1]), forward, reverse
        )

    def visit(self, vectors: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, cells) for cells at most `slack` farther than the home cell, nearest first.

        Uses the multi-sequence algorithm, vectorized over all rows. With each half's centroids
        sorted by distance, the next cell is the nearest on the frontier of those already visited.
        """
        first, second = self.detours(vectors)
        first_order, second_order = (
            np.argsort(half, kind="stable") for half in (first, second)
        )
        first, second = (
            np.sort(first),
            np.c_[np.sort(second), np.full(len(vectors), np.inf)],
        )
        cursors = np.zeros(first.shape, np.int64)
        rows = np.arange(len(vectors))
        width = 1
        probes = [np.empty((2, 0), np.int64)]
        while len(rows):
            frontier = (
                first[rows, :width] + second[rows[:, None], cursors[rows, :width]]
            )
            within_slack = frontier.min(axis=1) <= slack
            rows = rows[within_slack]
            rank = frontier.argmin(axis=1)[within_slack]
            cells = self._cell(
                first_order[rows, rank], second_order[rows, cursors[rows, rank]]
            )
            probes.append(np.stack([rows, cells]))
            cursors[rows, rank] += 1
            width = max(width, rank.max(initial=0) + 2)
        return tuple(np.hstack(probes))

    def _cell(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.second) + second


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_codebook(
    points: np.ndarray, max_centroids: int, resolution: float
) -> np.ndarray:
    """Run k-means++, seeding only one centroid per cluster of near duplicates of any size."""
    rng = np.random.default_rng(0)
    seeds = [points[0]]
    min_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < max_centroids and min_distances.max() > resolution:
        weights = np.where(min_distances > resolution, min_distances, 0)
        seeds.append(points[rng.choice(len(points), p=weights / weights.sum())])
        min_distances = np.minimum(
            min_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )

    centroids = np.array(seeds)
    blocks = np.split(points, range(ROWS_PER_BATCH, len(points), ROWS_PER_BATCH))
    for _ in range(LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [_excess_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
