"""An inverted index that uses block-max WAND to find all entries scoring at or above a threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with the blocks of
all posting lists aligned to the same entry ranges. Queries are evaluated in batches:

1. Sum the block maxima of each query's terms, and skip blocks whose upper bound is below the threshold.
2. Traverse the postings of each remaining block with one cursor per term. With the cursors sorted, the pivot is
   the first entry at which their cumulative maxima reach the threshold. No earlier entry can qualify,
   so lagging cursors skip to the pivot, the pivot is scored, and the matching cursors advance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecard.llm.arrays import (
    iter_bounded_slices,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Maximum number of cursors opened per batch of queries.
_MAX_CURSORS = 1 << 17

# Tolerance for floating-point differences caused by summation order.
_SCORE_TOLERANCE = 1e-9


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """An inverted index built from (term hash, entry id, impact score) postings."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 2,
    ):
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        order = np.lexsort((entries, list_ids))
        list_ids = list_ids[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._vocabulary = pa.array(vocabulary)
        self._size = int(entries.max()) + 1
        self._sort_keys = list_ids * self._size + self._entries

        # A run is the part of one posting list that falls within one block.
        self._blocks = -(-self._size // block_size)
        self._run_bounds = find_run_offsets(list_ids, self._entries // block_size)
        self._run_blocks = self._entries[self._run_bounds[:-1]] // block_size
        self._run_maxima = np.maximum.reduceat(self._impacts, self._run_bounds[:-1])
        self._list_bounds = find_run_offsets(list_ids[self._run_bounds[:-1]])

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        return pc.index_in(terms, self._vocabulary).fill_null(-1).to_numpy()

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Return all hits scoring at least `threshold`. Queries are given as (query id, posting list id) pairs."""
        results = [Hits(query_ids[:0], self._entries[:0], self._impacts[:0])]
        pairs = np.sort(query_ids * len(self._vocabulary) + list_ids)
        query_ids, list_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], len(self._vocabulary)
        )
        first_runs = self._list_bounds[list_ids]
        run_counts = np.diff(self._list_bounds)[list_ids]
        offsets = find_run_offsets(query_ids)
        for batch in iter_bounded_slices(
            np.add.reduceat(run_counts, offsets[:-1]) + self._blocks, _MAX_CURSORS
        ):
            pair_slice = slice(offsets[batch.start], offsets[batch.stop])
            runs = concat_ranges(first_runs[pair_slice], run_counts[pair_slice])
            query_indices = parent_indices(
                np.diff(offsets[batch.start : batch.stop + 1])
            )
            query_blocks = (
                np.repeat(query_indices * self._blocks, run_counts[pair_slice])
                + self._run_blocks[runs]
            )
            is_candidate = (
                np.bincount(query_blocks, self._run_maxima[runs])
                >= threshold - _SCORE_TOLERANCE
            )[query_blocks]
            for hits in self._walk(
                query_blocks[is_candidate],
                runs[is_candidate],
                threshold - _SCORE_TOLERANCE,
            ):
                results.append(
                    hits._replace(
                        queries=query_ids[
                            offsets[batch.start + hits.queries // self._blocks]
                        ]
                    )
                )
        return Hits(*map(np.concatenate, zip(*results)))

    def _walk(
        self, query_blocks: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance the cursors of all (query, block) pairs in lockstep, yielding the hits from each step."""
        cursors = self._run_bounds[runs]
        while len(cursors):
            order = np.argsort(query_blocks * self._size + self._entries[cursors])
            query_blocks = query_blocks[order]
            runs = runs[order]
            cursors = cursors[order]
            offsets = find_run_offsets(query_blocks)
            starts, sizes = offsets[:-1], np.diff(offsets)

            maxima = self._run_maxima[runs]
            current_entries = self._entries[cursors]
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat((upper_bounds - maxima)[starts], sizes)
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, current_entries, self._size), starts
            )
            pivot = np.repeat(pivots, sizes)
            has_pivot = pivot < self._size
            run_ends = self._run_bounds[runs + 1]

            lagging = np.flatnonzero(has_pivot & (current_entries < pivot))
            cursors[lagging] = np.searchsorted(
                self._sort_keys,
                self._sort_keys[cursors[lagging]] + (pivot - current_entries)[lagging],
            )
            clamped_cursors = np.minimum(cursors, run_ends - 1)
            matched = self._entries[clamped_cursors] == pivot
            scores = np.add.reduceat(self._impacts[clamped_cursors] * matched, starts)
            is_hit = scores >= threshold
            yield Hits(query_blocks[starts[is_hit]], pivots[is_hit], scores[is_hit])

            cursors += matched
            is_active = has_pivot & (cursors < run_ends)
            query_blocks = query_blocks[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
