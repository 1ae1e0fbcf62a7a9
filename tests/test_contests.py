"""Test that resource contention resolves as in serial processing, regardless of slice and block boundaries."""

from collections import Counter
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from duecard.operators import kernels
from tests.support.tables import collect_tuples

ENTRIES_SCHEMA = (
    "at bigint, turn bigint, resource string, places int, amount int, clears boolean"
)


def generate_entries(seed, num_bidders):
    """Generate entries in which each bidder acquires a seat and a room, and usually releases both.

    Each resource type is skewed toward one hot key. Releasing a room resets its usage to zero.
    """
    rng, entries = Random(seed), []
    for turn in range(0, 2 * num_bidders, 2):
        seat, room = (
            f"{kind} {rng.choice([0, rng.randrange(num_bidders // 6)])}"
            for kind in ("seat", "room")
        )
        entries += [
            (turn, turn, seat, rng.randint(1, 3), 1, False),
            (turn, turn, room, 2, 1, False),
        ]
        if rng.random() < 0.99:
            release_at = turn + 1 + 2 * rng.randrange(rng.choice([3, 12, 40]))
            entries += [
                (release_at, turn, seat, None, -1, False),
                (release_at, turn, room, None, -1, True),
            ]
    return sorted(entries)


def find_rejections_serially(entries):
    usage, rejected = Counter(), set()
    for (_, turn), group in groupby(entries, lambda entry: entry[:2]):
        group = [entry[2:] for entry in group]
        if any(
            capacity is not None and usage[resource] >= capacity
            for resource, capacity, _, _ in group
        ):
            rejected.add(turn)
        for resource, _, amount, resets_usage in group if turn not in rejected else ():
            usage[resource] = 0 if resets_usage else usage[resource] + amount
    return sorted(rejected)


@pytest.mark.parametrize("block_entries", [1, 7, 512, 10**6])
def test_rejections_match_serial_reference_for_any_block_size(
    monkeypatch, block_entries
):
    monkeypatch.setattr(kernels, "BLOCK_ENTRIES", block_entries)
    entries = generate_entries(block_entries, 900)
    columns = [field.split()[0] for field in ENTRIES_SCHEMA.split(", ")]
    rows = [
        dict(zip(columns, entry))
        | {"bidder": str(entry[1]), "needs": None, "slice": 0, "position": position}
        for position, entry in enumerate(entries)
    ]
    rejected = kernels.find_rejected_bidders(pa.Table.from_pylist(rows[::-1]))
    assert sorted(rejected["turn"].to_pylist()) == find_rejections_serially(entries)
