"""Represent texts as weighted sets of word shingles for sketching and exact similarity scoring."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from duecard.llm.arrays import (
    sizes_to_offsets,
    list_array,
    parent_indices,
    find_run_offsets,
    splitmix64,
    struct_array,
)
from duecard.llm.darts import WeightedSets, compute_dart_signatures
from duecard.llm.words import tokenize, build_shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is a set of `shingle_words`-word shingles, each weighted 1 + ln(occurrences). Similarity is
    weighted Jaccard: the sum of the minimum weights over the sum of the maximum. With the default bands,
    the chance that two texts share no bucket is 1 in 17,000 at the threshold and 1 in 4 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def sets_of(self, texts: pa.Array) -> WeightedSets:
        """Return each text's weighted shingles, sorted by ascending hash."""
        hashes, offsets, _ = build_shingles(tokenize(texts), self.shingle_words)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        runs = find_run_offsets(hashes, parent_indices(np.diff(offsets)))
        return WeightedSets(
            hashes[runs[:-1]], 1 + np.log(np.diff(runs)), np.searchsorted(runs, offsets)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's set `digest` and LSH `buckets`. Texts with no words get a byte digest and no buckets."""
        sets = self.sets_of(texts)
        digests = [
            (
                xxh3_128_digest(
                    sets.elements[start:stop].tobytes()
                    + sets.weights[start:stop].tobytes()
                )
                if start < stop
                else xxh3_128_digest(texts[i].as_py().encode(), seed=1)
            )
            for i, (start, stop) in enumerate(pairwise(sets.bounds.tolist()))
        ]
        has_words = np.diff(sets.bounds) > 0
        signatures = compute_dart_signatures(sets, self.bands * self.band_size)[
            has_words
        ]
        buckets = (
            splitmix64(signatures)
            .reshape(-1, self.band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        return struct_array(
            digest=pa.array(digests),
            buckets=list_array(buckets, sizes_to_offsets(has_words * self.bands)),
        )

    def contents(self, texts: pa.Array) -> pa.Array:
        """Return a list of (shingle, weight, total weight of the text) for each text."""
        sets = self.sets_of(texts)
        totals = np.repeat(sets.totals(), np.diff(sets.bounds)).astype(float)
        rows = struct_array(
            shingle=sets.elements.view(np.int64), weight=sets.weights, total=totals
        )
        return list_array(rows, sets.bounds)

    def similarity(self, pairs: pa.Array) -> pa.Array:
        """Return the weighted Jaccard similarity of the two texts in each struct, or 0 if neither has words."""
        left, right = map(self.sets_of, pairs.flatten())
        overlap = np.zeros(len(pairs))
        for i, (left_span, right_span) in enumerate(
            zip(pairwise(left.bounds), pairwise(right.bounds))
        ):
            elements = (
                left.elements[slice(*left_span)],
                right.elements[slice(*right_span)],
            )
            _, left_idx, right_idx = np.intersect1d(
                *elements, assume_unique=True, return_indices=True
            )
            overlap[i] = np.minimum(
                left.weights[left_span[0] + left_idx],
                right.weights[right_span[0] + right_idx],
            ).sum()
        return pa.array(
            overlap / np.maximum(left.totals() + right.totals() - overlap, 1)
        )
