"""Byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: `join(encode(a), encode(b)) == encode(a + b)`, with the empty encoding as the
identity. The input is recursively halved into short leaves, whose encodings are joined bottom-up.

`join` relies on this property: a token sequence is the encoding of its bytes if and only if each adjacent
pair is the encoding of that pair's bytes, because the first merge across a boundary between two tokens
would also occur for that pair in isolation. If re-encoding a window around the join boundary preserves its
outermost tokens, every adjacent pair lies within the left part, the window or the right part. All three are
valid encodings, so the full sequence is too, and no token outside the window can change.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa

from duecard.llm.arrays import strings_to_buffers

Tokens = tuple[int, ...]

LEAF_BYTES = 4
LEAF_IDS = 2048

# Short subtrees and windows recur in many words, so their encodings are cached within these limits.
_CACHE_MAX_ENTRIES = 170_000
_CACHE_MAX_KEY_BYTES = 10


class MergeTree:
    """BPE encoder and decoder. `ranks` maps each token's bytes to its id, and lower ids are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        bytes_by_rank = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._spellings = [
            bytes_by_rank.get(rank) for rank in range(max(bytes_by_rank) + 1)
        ]
        self._spelling_array = pa.array(self._spellings, pa.large_binary())
        self._memo: dict[bytes, Tokens] = {}

    def encode_match(self, match: bytes) -> Tokens:
        """Encode one match of the split pattern. A match that is already in the vocabulary maps directly to its id."""
        return (self._ranks[match],) if match in self._ranks else self.encode(match)

    def encode(self, data: bytes) -> Tokens:
        """Recursively encode both halves of `data` and join the results."""
        if len(data) <= LEAF_BYTES:
            return self._encode_window(data)
        middle = len(data) // 2
        return self._memo.get(data) or self._remember(
            data, self.join(self.encode(data[:middle]), self.encode(data[middle:]))
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubling it on each side whose outermost token changed."""
        if not left or not right:
            return left + right
        left_size = right_size = 1
        while True:
            window = left[-left_size:] + right[:right_size]
            reencoded = self._encode_window(
                b"".join([self._spellings[token] for token in window])
            )
            left_stable = left_size >= len(left) or reencoded[0] == window[0]
            right_stable = right_size >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_size] + reencoded + right[right_size:]
            left_size = left_size if left_stable else 2 * left_size
            right_size = right_size if right_stable else 2 * right_size

    def decode(self, ids: pa.Array) -> bytes:
        """Decode leaves of up to `LEAF_IDS` ids and concatenate them bottom-up. Raises IndexError for an unknown id."""
        if len(ids) > LEAF_IDS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        token_bytes = self._spelling_array.take(ids)
        if token_bytes.null_count:
            raise IndexError("an id is not in the vocabulary")
        return strings_to_buffers(token_bytes)[0].tobytes()

    def _encode_window(self, data: bytes) -> Tokens:
        return self._memo.get(data) or self._remember(data, self._merge(data))

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        if len(data) <= _CACHE_MAX_KEY_BYTES:
            if len(self._memo) >= _CACHE_MAX_ENTRIES:
                self._memo.clear()
            self._memo[data] = tokens
        return tokens

    def _merge(self, data: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        get_rank, size = self._ranks.get, len(data)
        # Indexed by token start offset: the token's end offset (0 once merged away) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pair_heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapify(pair_heap)
        while pair_heap:
            _, start, end = heappop(pair_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heappush(pair_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(pair_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )
