"""Vectorized NumPy and Arrow kernels that run on executors, each over a bounded number of rows."""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of entries resolved per block. Each link in a chain of conflicts costs one pass over the block.
BLOCK_ENTRIES = 512

# Number of edges to buffer before contracting them.
MAX_EDGES = 2_000_000

_NO_LIMIT = 2**62


class _EncodedEntries(NamedTuple):
    """The columns described in `contests`, with bidders and resources dictionary-encoded and nulls filled."""

    bidder: np.ndarray
    resource: np.ndarray
    places: np.ndarray
    needs: np.ndarray
    amount: np.ndarray
    clears: np.ndarray


def find_rejected_bidders(table: pa.Table) -> pa.Table:
    """Return (turn, slice) for each bidder that fails a check within one slice of entries.

    A failed check with a null turn still blocks its bidder, but is not reported.
    """
    table = table.sort_by("position", null_placement="at_start")
    key_cols = (
        table[name].cast(pa.large_string()).fill_null("").combine_chunks()
        for name in ("bidder", "resource")
    )
    defaults = {"places": _NO_LIMIT, "needs": -_NO_LIMIT, "amount": 0, "clears": 0}
    entries = _EncodedEntries(
        *(key_col.dictionary_encode().indices.to_numpy() for key_col in key_cols),
        *(
            table[name].cast(pa.int64()).fill_null(default).to_numpy()
            for name, default in defaults.items()
        ),
    )
    levels = np.zeros(len(table), np.int64)
    admitted = np.ones(len(table), bool)
    failed = np.zeros(len(table), bool)
    # A bidder's checks are contiguous and must not be split across blocks.
    bidder_bounds = np.flatnonzero(np.diff(entries.bidder, prepend=-1, append=-1))
    block_bounds = bidder_bounds[
        bidder_bounds.searchsorted([*range(0, len(table), BLOCK_ENTRIES), len(table)])
    ]
    for start, stop in pairwise(np.unique(block_bounds)):
        block = start + entries.resource[start:stop].argsort(kind="stable")
        failed[block] = _resolve_block(
            _EncodedEntries(*(column[block] for column in entries)), levels, admitted
        )
    rejected = np.flatnonzero(failed & table["turn"].is_valid().to_numpy())
    return table.select(["turn", "slice"]).take(
        rejected[np.unique(entries.bidder[rejected], return_index=True)[1]]
    )


def link_to_lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to its minimum reachable node within each chunk of about `MAX_EDGES` (node, parent) edges."""
    buffer, size = [], 0
    for batch in batches:
        buffer, size = [*buffer, batch], size + len(batch)
        if size >= MAX_EDGES:
            yield _contract_edge_batch(pa.Table.from_batches(buffer))
            buffer, size = [], 0
    if size:
        yield _contract_edge_batch(pa.Table.from_batches(buffer))


def join_consecutive(
    batches: Iterator[pa.RecordBatch], size: int, separator: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate `text` over groups of up to `size` rows with consecutive 1-based `place` values.

    Yields (run, place, text), where `place` is the group's first position and `run` is the first since the last gap.
    """
    run_start, last_position = 0, -1
    for batch in filter(len, batches):
        positions = batch["place"].to_numpy()
        is_new_run = np.diff(positions, prepend=last_position) != 1
        run_starts = np.append(run_start, positions[is_new_run])[is_new_run.cumsum()]
        offsets = np.union1d(
            [0], np.flatnonzero(is_new_run | ((positions - 1) % size == 0))
        )
        groups = pa.ListArray.from_arrays(
            np.append(offsets, len(positions)).astype(np.int32), batch["text"]
        )
        texts = pc.binary_join(groups, pa.scalar(separator, batch["text"].type))
        yield pa.record_batch(
            {"run": run_starts[offsets], "place": positions[offsets], "text": texts}
        )
        run_start = run_starts[-1]
        last_position = positions[-1]


def _resolve_block(
    block: _EncodedEntries, levels: np.ndarray, admitted: np.ndarray
) -> np.ndarray:
    """Return a mask of the failed entries in a block sorted by resource and then time.

    Each pass recomputes resource levels as running sums over the currently admitted bidders and checks every
    entry against them, until the mask converges. Updates `levels` and `admitted` in place.
    """
    is_first = np.diff(block.resource, prepend=-1) != 0
    indices = np.arange(len(block.resource))
    initial_levels = np.where(is_first, levels[block.resource], 0)
    failed = np.zeros(len(indices), bool)
    was_admitted = admitted[block.bidder]
    resets = is_first.copy()
    while True:
        is_admitted = admitted[block.bidder]
        deltas = block.amount * is_admitted
        cleared = is_admitted & (block.clears != 0)
        resets[1:] = is_first[1:] | cleared[:-1]
        prefix_sums = deltas.cumsum() - deltas
        level = (
            prefix_sums
            + (initial_levels - prefix_sums)[np.maximum.accumulate(indices * resets)]
        )
        prev_failed = failed
        failed = (level >= block.places) | (level < block.needs)
        if np.array_equal(failed, prev_failed):
            break
        admitted[block.bidder] = was_admitted
        admitted[block.bidder[failed]] = False
    is_last = np.append(is_first[1:], True)
    levels[block.resource[is_last]] = np.where(cleared, 0, level + deltas)[is_last]
    return failed


def _contract_edge_batch(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(indices, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
