"""Shard file format for packed token ids. A shard holds little-endian 64-bit values, in this order:

words      the concatenated token ids of all documents, in Simple-8b blocks
offsets    block offsets into the words
doc ids    one per document
bounds     document offsets into the token ids
footer     counts of words, blocks, documents and leading documents with a null id, then `MAGIC`
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from duecard.llm.arrays import sizes_to_offsets
from duecard.llm.simple8b import BLOCK_IDS, pack, unpack

MAGIC = int.from_bytes(b"S8BIDS01", "little")
_FOOTER_VALUES = 5


class ShardWriter:
    """Streaming shard writer that buffers only the index and one partial block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unpacked = np.zeros(0, np.uint64)
        self._block_sizes: list[np.ndarray] = []
        self._doc_sizes: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        """Append documents. Documents with a null id must come before all others."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_sizes.append(np.diff(doc_offsets))
        pending_ids = np.concatenate([self._unpacked, token_ids.astype(np.uint64)])
        full_blocks, self._unpacked = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int | None]:
        """Flush the last block, write the index and footer, and return the shard's statistics."""
        self._write_blocks(self._unpacked)
        block_offsets = sizes_to_offsets(np.concatenate(self._block_sizes))
        doc_offsets = sizes_to_offsets(np.concatenate(self._doc_sizes))
        doc_ids = pa.concat_arrays(self._doc_ids)
        footer = [
            block_offsets[-1],
            len(block_offsets) - 1,
            len(doc_ids),
            doc_ids.null_count,
            MAGIC,
        ]
        for section in (block_offsets, doc_ids.fill_null(0), doc_offsets, footer):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        return {
            "first_doc_id": doc_ids[0].as_py(),
            "last_doc_id": doc_ids[-1].as_py(),
            "n_documents": len(doc_ids),
            "n_tokens": int(doc_offsets[-1]),
        }

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, offsets = pack(token_ids)
        self._stream.write(words.astype("<u8", copy=False).tobytes())
        self._block_sizes.append(np.diff(offsets))


class ShardReader:
    """Random-access shard reader that loads only the blocks covering the requested token range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        num_values = file.size() // 8
        footer = self._values(
            max(num_values - _FOOTER_VALUES, 0), min(num_values, _FOOTER_VALUES)
        ).tolist()
        if len(footer) < _FOOTER_VALUES or footer[-1] != MAGIC:
            raise ValueError("not a complete file of packed token ids")
        num_words, num_blocks, num_docs, num_null_ids, _ = footer
        index = self._values(num_words, num_values - _FOOTER_VALUES - num_words)
        self._offsets, doc_ids, self.bounds = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`)."""
        first_block = start // BLOCK_IDS
        offsets = self._offsets[first_block : -(-stop // BLOCK_IDS) + 1]
        words = self._values(offsets[0], offsets[-1] - offsets[0]).view("<u8")
        return unpack(words, offsets - offsets[0])[
            start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS
        ]

    def _values(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * start), "<i8")
