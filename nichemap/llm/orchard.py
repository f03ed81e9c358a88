"""Vectorised nearest-centroid search using Orchard's algorithm (1991)."""

from typing import NamedTuple

import numpy as np

from nichemap.llm.grid import widen_if_needed


class NearestCentroids(NamedTuple):
    """Per-point results: nearest centroid index, squared distance to it, and number of distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class OrchardIndex:
    """Index storing, for each centroid, all other centroids sorted by distance. Coordinates must be integers.

    The search scans the neighbour list of a point's current best centroid, switching lists when it finds a better one.
    By the triangle inequality, it can stop at the first neighbour more than twice as far from that centroid as the
    point is. A neighbour at exactly twice the distance may tie, so it is still evaluated.
    """

    def __init__(self, centroids: np.ndarray):
        # Coordinate bound within which four times any squared distance fits in int64.
        self._limit = 2**29 / centroids.shape[1] ** 0.5
        self._centroids = widen_if_needed(centroids, self._limit)
        # Coordinate bound within which squared distances are exact in float32, which is much faster.
        self._single_limit = 2**11 / centroids.shape[1] ** 0.5
        self._singles = (
            centroids.astype(np.float32)
            if np.abs(centroids).max() <= self._single_limit
            else None
        )
        pairwise_distances = np.stack(
            [
                _squared_lengths(self._centroids - centroid)
                for centroid in self._centroids
            ]
        )
        np.fill_diagonal(pairwise_distances, -1)
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")[
            :, 1:
        ].astype(np.int32)
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)

        self._axis = centroids.std(axis=0).argmax()
        self._along_axis = np.argsort(centroids[:, self._axis], kind="stable")
        coordinates = centroids[self._along_axis, self._axis]
        self._halfway = (coordinates[1:] + coordinates[:-1]) / 2

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each point, breaking ties by lowest centroid index.

        Each search starts from the closest centroid along the axis with the highest centroid variance.
        """
        best = self._along_axis[np.searchsorted(self._halfway, points[:, self._axis])]
        (points, centroids), active = self._in_exact_type(points), np.arange(
            len(points)
        )
        distances = _squared_lengths(points - centroids[best])
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._centroids)), bool)
        visited[active, best] = True

        while len(active := active[cursors[active] < self._neighbours.shape[1]]):
            active = active[
                self._gaps[best[active], cursors[active]] <= 4 * distances[active]
            ]
            candidates = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1
            is_unvisited = ~visited[active, candidates]
            rows = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[rows, candidates] = True

            new_distances = _squared_lengths(
                points.take(rows, axis=0) - centroids.take(candidates, axis=0)
            )
            is_better = (new_distances < distances[rows]) | (
                (new_distances == distances[rows]) & (candidates < best[rows])
            )
            rows = rows[is_better]
            best[rows], distances[rows], cursors[rows] = (
                candidates[is_better],
                new_distances[is_better],
                0,
            )
        return NearestCentroids(best, distances, visited.sum(axis=1))

    def _in_exact_type(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points and centroids in the fastest dtype that represents their squared distances exactly."""
        if (
            self._singles is not None
            and np.abs(points).max(initial=0) <= self._single_limit
        ):
            return points.astype(np.float32), self._singles
        return widen_if_needed(points, self._limit), self._centroids


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.vecdot(vectors, vectors)
    return (
        squared_norms.astype(np.int64)
        if squared_norms.dtype == np.float32
        else squared_norms
    )
