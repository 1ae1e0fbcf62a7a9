"""Vectorized DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a quarter plane with weight and rank axes, averaging one dart per unit area. Dart positions
are derived from hashes alone, so they are the same for all sets. A dart hits a set if it lies below the set's
weight for that element. Each dart is assigned to one signature coordinate, which keeps the hit with the lowest
rank. The probability that two sets agree in a coordinate then equals their weighted Jaccard similarity.

The plane is tiled with unit cells, each with a Poisson-distributed number of darts. Cells are only evaluated up
to the rank at which all coordinates are likely to have a hit. For weights near 1, this takes O(n + k log k) time
for n elements and k coordinates.
"""

import math
from typing import NamedTuple

import numpy as np

from duecard.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

# Odd multipliers that decorrelate the hashes of a cell's weight level, its period (rank interval) and its darts.
_LEVEL = 0xD1B54A32D192ED03
_PERIOD = 0x8CB92BA72F3D8DD7
_DART = 0x9E3779B97F4A7C15

# Poisson(1) quantile table that maps the top 16 bits of a cell's hash to its dart count.
_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Sets are processed in batches of about this many cells so that the arrays fit in the CPU cache.
_GROUP_CELLS = 1 << 14


class WeightedSets(NamedTuple):
    """A batch of sets, where set `i` holds the distinct `elements[bounds[i]:bounds[i + 1]]` and their positive `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(
            parent_indices(np.diff(self.bounds)), self.weights, len(self.bounds) - 1
        )

    def pick(self, set_indices: np.ndarray) -> "WeightedSets":
        sizes = self.bounds[set_indices + 1] - self.bounds[set_indices]
        element_indices = concat_ranges(self.bounds[set_indices], sizes)
        return WeightedSets(
            self.elements[element_indices],
            self.weights[element_indices],
            sizes_to_offsets(sizes),
        )


def compute_dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return one signature of `size` dart hashes per set. Empty sets get all zeros."""
    total_weights = sets.totals()
    signatures = np.zeros((len(total_weights), size), np.uint64)
    # This budget fills every coordinate for about 90% of sets. The rest are retried with a larger budget.
    dart_budget = size * (math.log(size) + 2.25)
    pending = np.flatnonzero(total_weights)
    while len(pending):
        for batch in iter_bounded_slices(
            (total_weights[pending] + dart_budget).astype(np.int64), _GROUP_CELLS
        ):
            set_indices = pending[batch]
            signatures[set_indices] = _find_earliest_darts(
                sets.pick(set_indices), dart_budget / total_weights[set_indices], size
            )
        pending = pending[~signatures[pending].all(axis=1)]
        dart_budget = 1.5 * dart_budget
    return signatures


def _find_earliest_darts(
    sets: WeightedSets, rank_limits: np.ndarray, size: int
) -> np.ndarray:
    """Compute signatures from the darts below each set's rank limit. Coordinates without a hit are 0."""
    # A strip is one unit of an element's weight axis. `residual_weights` is the weight above the strip's lower edge.
    level_counts = np.ceil(sets.weights).astype(np.int64)
    element_indices = parent_indices(level_counts)
    levels = concat_ranges(0, level_counts)
    set_indices = parent_indices(np.diff(sets.bounds))[element_indices]
    residual_weights = sets.weights[element_indices] - levels
    strip_hashes = splitmix64(
        sets.elements[element_indices] + levels.view(np.uint64) * _LEVEL
    )

    period_counts = np.ceil(rank_limits).astype(np.int64)[set_indices]
    strip_indices = parent_indices(period_counts)
    periods = concat_ranges(0, period_counts)
    cell_hashes = splitmix64(
        strip_hashes[strip_indices] + periods.view(np.uint64) * _PERIOD
    )

    dart_counts = _DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
    cell_indices = parent_indices(dart_counts)
    dart_hashes = splitmix64(
        cell_hashes[cell_indices]
        + concat_ranges(1, dart_counts).view(np.uint64) * _DART
    )

    # Dart hash layout, from the high bits: 32 for the rank, 16 for the weight offset and 16 for the coordinate.
    strip_indices = strip_indices[cell_indices]
    set_indices = set_indices[strip_indices]
    ranks = periods[cell_indices] + (dart_hashes >> 32).view(np.int64) / 2**32
    hits = np.flatnonzero(
        (ranks < rank_limits[set_indices])
        & (
            (dart_hashes >> 16).astype(np.uint16)
            < residual_weights[strip_indices] * 2**16
        )
    )
    dart_hashes = dart_hashes[hits]
    ranks = ranks[hits]
    slots = set_indices[hits] * size + (
        (dart_hashes.view(np.int64) & 0xFFFF) * size >> 16
    )

    min_ranks = np.full(len(rank_limits) * size, np.inf)
    np.minimum.at(min_ranks, slots, ranks)
    min_rank_hits = np.flatnonzero(ranks == min_ranks[slots])
    signatures = np.zeros(len(min_ranks), np.uint64)
    signatures[slots[min_rank_hits]] = dart_hashes[min_rank_hits]
    return signatures.reshape(-1, size)
