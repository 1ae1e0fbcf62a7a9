"""Simple-8b integer encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word packs as many ids as fit. Its top four bits are the selector, which gives the count and
bit width of the ids in the 60-bit payload, least significant bits first. An id wider than 60 bits takes
two words: an escape word with its top four bits, followed by a word with the rest. Every word is
self-describing, so decoding can be vectorized.

Ids are packed in blocks of `BLOCK_IDS`. Each block starts on a word boundary and its last word is
zero-padded, so a block can be decoded from its offset alone.
"""

import numpy as np

from duecard.llm.arrays import sizes_to_offsets

BLOCK_IDS = 512

# Ids per word and bits per id, indexed by selector. Selector 0 is the escape and 1 is a run of zeros.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE, _SINGLE = 0, 15
_PAYLOAD_BITS = 60

# Working buffers reserve space after each block for the zero padding of its last word.
_PADDED_BLOCK_SIZE = BLOCK_IDS + int(COUNTS.max())


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative `ids`, returning the packed words and the block offsets into them."""
    num_blocks = -(-len(ids) // BLOCK_IDS)
    if not num_blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    padded_blocks = np.zeros((num_blocks, _PADDED_BLOCK_SIZE), np.uint64)
    padded_blocks[:, :BLOCK_IDS] = np.pad(ids, (0, -len(ids) % BLOCK_IDS)).reshape(
        num_blocks, BLOCK_IDS
    )
    values = padded_blocks.ravel()

    densest_selectors = _find_densest_selectors(values)
    starts = _find_word_starts(densest_selectors, len(ids))
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts, mask = _layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            (values[starts[word_indices] + slots] & mask) << shifts
        )

    top_bits = values[starts] >> _PAYLOAD_BITS
    escaped = np.flatnonzero(top_bits)
    offsets = np.searchsorted(starts, np.arange(num_blocks + 1) * _PADDED_BLOCK_SIZE)
    return np.insert(words, escaped, top_bits[escaped]), offsets + np.searchsorted(
        escaped, offsets
    )


def unpack(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks of `words` delimited by `offsets`. A partial last block is returned zero-padded."""
    num_blocks = len(offsets) - 1
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    id_offsets = sizes_to_offsets(COUNTS[selectors])
    starts = id_offsets[:-1] + np.repeat(
        np.arange(num_blocks) * _PADDED_BLOCK_SIZE - id_offsets[offsets[:-1]],
        np.diff(offsets),
    )

    values = np.zeros(num_blocks * _PADDED_BLOCK_SIZE, np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts, mask = _layout(selector)
        values[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    is_escape = selectors == _ESCAPE
    values[starts[is_escape]] |= words[is_escape] << _PAYLOAD_BITS
    return values.reshape(num_blocks, _PADDED_BLOCK_SIZE)[:, :BLOCK_IDS].ravel()


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray, int]:
    slots = np.arange(COUNTS[selector])[:, None]
    return (
        slots,
        (slots * WIDTHS[selector]).astype(np.uint64),
        (1 << WIDTHS[selector]) - 1,
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids from each position. If a selector fits, all higher ones do."""
    selectors = np.full(len(values), _SINGLE, np.uint8)
    window_max = np.minimum(values, 1 << WIDTHS[_SINGLE - 1]).astype(np.uint32)
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        extra_count = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-extra_count], window_max[extra_count:])
        selectors[: len(window_max)] -= window_max < 1 << WIDTHS[selector]
    return selectors


def _find_word_starts(selectors: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the positions where greedy packing starts a new word. The scan is vectorized across blocks."""
    block_starts = np.arange(0, num_ids, BLOCK_IDS)
    positions = block_starts // BLOCK_IDS * _PADDED_BLOCK_SIZE
    ends = positions + np.minimum(num_ids - block_starts, BLOCK_IDS)
    is_start = np.zeros(len(selectors), bool)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
