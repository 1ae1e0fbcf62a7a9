"""Exact nearest-centroid search using ball clusters (Xia et al., "Ball k-Means", IEEE TPAMI 2022).

The points currently assigned to a centroid form its ball, whose radius is the distance to the furthest of them.
By the triangle inequality, a point at distance d from its centroid can only be reassigned to a centroid within 2d
of that one, so a ball's *neighbours* are the centroids within twice its radius. Points closer to the centroid than
half the distance to the nearest neighbour form the *stable area* and need no comparisons. A new *annulus* (ring)
starts at half the distance to each neighbour, and points in the m-th ring only check the m nearest neighbours.

Squared distances are integers and the bounds include ties, so the result exactly matches a brute-force search.
"""

from itertools import pairwise

import numpy as np

from duecard.llm.arrays import find_run_offsets

# Doubles represent integers exactly up to this value, and their matrix products are much faster than integer ones.
_MAX_EXACT_DOUBLE_INT = 2**53


class Codebook:
    """Integer centroids, each with a precomputed list of the other centroids sorted by distance."""

    def __init__(self, centroids: np.ndarray):
        self.entries = centroids.astype(np.int64)
        self._norms = _squared_norms(self.entries)
        sq_distances = (
            self._norms[:, None] + self._norms - 2 * self.entries @ self.entries.T
        )
        np.fill_diagonal(sq_distances, -1)
        self._others = sq_distances.argsort(axis=1, kind="stable")[:, 1:].astype(
            np.int32
        )
        self._gaps = np.take_along_axis(sq_distances, self._others, axis=1)

    def first_homes(self, points: np.ndarray) -> np.ndarray:
        """Return an initial assignment for each unassigned point. The centroid is close but may not be the nearest."""
        centroids = self.entries.astype(np.float32)
        return (
            points.astype(np.float32) @ centroids.T - _squared_norms(centroids) / 2
        ).argmax(axis=1)

    def errors(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        return _squared_norms(points - self.entries[assignments])

    def rings(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return each point's ring index, which is its number of candidate neighbours (0 in the stable area)."""
        sq_search_radii = 4 * self.errors(points, assignments)
        rings = np.zeros(len(points), np.int64)
        cluster_order = assignments.argsort(kind="stable")
        for start, stop in pairwise(find_run_offsets(assignments[cluster_order])):
            point_indices = cluster_order[start:stop]
            sq_distances = self._gaps[assignments[point_indices[0]]]
            neighbour_sq_distances = sq_distances[
                : sq_distances.searchsorted(
                    sq_search_radii[point_indices].max(), "right"
                )
            ]
            rings[point_indices] = neighbour_sq_distances.searchsorted(
                sq_search_radii[point_indices], "right"
            )
        return rings

    def reassign(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid, starting from any `assignments`. Ties go to the lowest index.

        Rings 1, 2-3, 4-7... of a ball are bucketed. Each bucket is searched in one matrix product, using the
        candidates of its outermost point.
        """
        rings = self.rings(points, assignments)
        nearest = assignments.copy()
        buckets = np.frexp(rings)[1]
        active = np.flatnonzero(rings)
        active = active[np.lexsort((rings[active], assignments[active]))]
        max_abs = int(
            max(np.abs(points).max(initial=0), np.abs(self.entries).max(initial=0))
        )
        dtype = (
            np.float64
            if 3 * points.shape[1] * max_abs**2 < _MAX_EXACT_DOUBLE_INT
            else np.int64
        )
        doubled, centroids, norms = (
            values.astype(dtype)
            for values in (2 * points[active], self.entries, self._norms)
        )
        for start, stop in pairwise(
            find_run_offsets(assignments[active], buckets[active])
        ):
            outermost = active[stop - 1]
            candidates = np.sort(
                np.append(
                    self._others[assignments[outermost], : rings[outermost]],
                    assignments[outermost],
                )
            )
            distances = (
                norms[candidates] - doubled[start:stop] @ centroids[candidates].T
            )
            nearest[active[start:stop]] = candidates[distances.argmin(axis=1)]
        return nearest


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
