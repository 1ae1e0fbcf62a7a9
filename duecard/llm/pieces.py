"""Cache token ids so that each distinct piece of text is tokenized only once.

Texts are pre-tokenized at boundaries where tokenizers would split them anyway:
- before the last space or line feed of a whitespace run, and after that line feed;
- between an ASCII letter and a punctuation mark.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecard.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    concat_ranges,
    splitmix64,
)

# Maps a list of pieces to their concatenated token ids and per-piece offsets.
EncodeFn = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Cache capacity. The byte limit applies separately to text and token ids. Total memory use is 64 MB.
_MAX_ENTRIES = 1 << 20
_MAX_BYTES = 16 << 20
_SLOT_BITS = 22

# Byte classes. `_SPACE` covers any byte that can start a whitespace character in UTF-8.
_OTHER, _LETTER, _MARK, _SPACE = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'.,;:!?")')] = _MARK
_BYTE_CLASSES[
    [char.encode()[0] for char in map(chr, range(0x3001)) if char.isspace()]
] = _SPACE


class PieceCache:
    """A direct-mapped cache from text pieces to token ids.

    Each piece hashes to a slot that points to the last piece stored there. Any other piece is re-encoded.
    """

    def __init__(self):
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._pieces = _ByteStringStore()
        self._encodings = _ByteStringStore()

    def __reduce__(self) -> tuple:
        """Pickle without entries, so executors receive an empty cache."""
        return PieceCache, ()

    def encode(
        self, texts: pa.Array, encode_fn: EncodeFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets of each text."""
        data, text_offsets = strings_to_buffers(texts)
        piece_offsets = _find_piece_boundaries(data, text_offsets)
        pieces = buffers_to_strings(data, piece_offsets).dictionary_encode()
        ids, id_offsets = strings_to_buffers(
            self._look_up(pieces.dictionary, encode_fn).take(pieces.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _look_up(self, pieces: pa.Array, encode_fn: EncodeFn) -> pa.Array:
        """Return the token ids of each of the distinct `pieces` as bytes, encoding any cache misses."""
        slots = _hash_pieces(pieces) >> (64 - _SLOT_BITS)
        cached = self._encodings.take(self._slots[slots])
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(self._slots[slots]), pieces)
        )
        if not len(misses):
            return cached
        uncached = pieces.take(misses)
        ids, offsets = encode_fn(
            uncached.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = buffers_to_strings(ids.astype(np.int32), 4 * offsets)
        self._remember(slots[misses], uncached, encodings)
        indices = np.arange(len(pieces))
        indices[misses] = len(pieces) + np.arange(len(uncached))
        return pa.concat_arrays([cached, encodings]).take(indices)

    def _remember(
        self, slots: np.ndarray, pieces: pa.Array, encodings: pa.Array
    ) -> None:
        if self._pieces.has_room_for(pieces) and self._encodings.has_room_for(
            encodings
        ):
            self._slots[slots] = self._pieces.size + np.arange(len(pieces))
            self._pieces.extend(pieces)
            self._encodings.extend(encodings)
        else:
            # Evict the newest entries: frequent pieces appear early, so the oldest are the most useful.
            self._pieces.size = self._encodings.size = max(
                self._pieces.size * 3 // 4, 1
            )
            self._slots[self._slots >= self._pieces.size] = 0


class _ByteStringStore:
    """A list of byte strings backed by fixed-size buffers. Entry 0 is the empty string."""

    def __init__(self):
        self.size = 1
        self._data = np.zeros(_MAX_BYTES, np.uint8)
        self._bounds = np.zeros(_MAX_ENTRIES + 1, np.int64)

    def take(self, indices: np.ndarray) -> pa.Array:
        return buffers_to_strings(self._data, self._bounds[: self.size + 1]).take(
            indices
        )

    def has_room_for(self, strings: pa.Array) -> bool:
        free_bytes = _MAX_BYTES - self._bounds[self.size]
        return (
            len(strings) <= _MAX_ENTRIES - self.size
            and len(strings_to_buffers(strings)[0]) <= free_bytes
        )

    def extend(self, strings: pa.Array) -> None:
        (data, offsets), start = strings_to_buffers(strings), self._bounds[self.size]
        self._data[start : start + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = start + offsets
        self.size += len(strings)


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = strings_to_buffers(pieces)
    return np.add.reduceat(
        splitmix64((concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)),
        offsets[:-1],
    )


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    next_is_non_space = byte_classes[1:] != _SPACE
    ends_line = next_is_non_space & (data[:-1] == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ends_line | next_is_non_space & (data[:-1] == ord(" "))
    is_boundary[1:-1] |= ends_line | (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _MARK
    )
    # Clear the flag on each text's last byte, since its lookahead read the first byte of the next text.
    is_boundary[np.maximum(text_offsets - 1, 0)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
