"""Byte-level BPE encoding and decoding of a corpus, using the tree reduction in `merge_tree`. Requires no shuffle."""

import base64
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.llm.arrays import list_array, struct_array
from duecard.llm.frames import apply_arrow_udf, share, sanitize_text, with_struct_fields
from duecard.llm.merge_tree import MergeTree
from duecard.llm.pieces import PieceCache

# Pre-tokenization pattern for the rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


class BytePairCodec:
    """A BPE tokenizer that operates on Arrow arrays of texts or token id lists."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tree = MergeTree(ranks)
        self._memo = PieceCache()

    @classmethod
    def from_file(cls, rank_file: str) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        entries = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids by concatenating the encodings of its `SPLIT_PATTERN` matches."""
        return list_array(*self._memo.encode(texts, self._encode_pieces))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, returning null if the list is null or contains an out-of-vocabulary id."""
        return pa.array([self._try_decode(ids) for ids in id_lists], pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of the token ids and decoded bytes."""
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("i"), [0]
        for piece in pieces:
            for match in _SPLIT_REGEX.findall(piece):
                ids.extend(self._tree.encode_match(match.encode()))
            offsets.append(len(ids))
        return np.asarray(ids), np.array(offsets)

    def _try_decode(self, ids: pa.ListScalar) -> bytes | None:
        try:
            return self._tree.decode(ids.values) if ids.is_valid else None
        except IndexError:
            return None


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, without special tokens.

    Null or empty text yields no ids. Each input row produces exactly one output row, including duplicates, and empty
    input produces empty output. An existing `ids` column is replaced, and all other columns are preserved.
    """
    shared_codec = share(docs.sparkSession, codec)
    ids = apply_arrow_udf(
        sanitize_text(text_col),
        "array<int>",
        lambda texts: shared_codec.value.encode(texts),
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded` with each row's decoded bytes. A null list, null id or unknown id yields null."""
    shared_codec = share(df.sparkSession, codec)
    return df.withColumn(
        "decoded",
        apply_arrow_udf(
            F.col(ids_col), "binary", lambda ids: shared_codec.value.decode(ids)
        ),
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_ids` in a single Python UDF."""
    shared_codec = share(docs.sparkSession, codec)
    ddl = "ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            sanitize_text(text_col),
            ddl,
            lambda texts: shared_codec.value.round_trip(texts),
        ),
    )
