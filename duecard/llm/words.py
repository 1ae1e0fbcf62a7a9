"""Tokenizes a batch of texts into 64-bit word hashes without allocating a Python object per word.

A word is a sequence of letters, marks and digits, NFC-normalized and lowercased. Chinese and Japanese
are written without spaces, so each of their characters is treated as a word.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duecard.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64

_HASH_BASE = 0x9E3779B97F4A7C15
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TokenizedTexts(NamedTuple):
    """The tokens of text `i` are `hashes[bounds[i]:bounds[i + 1]]`. Each array in `stems` is aligned with `hashes`."""

    hashes: np.ndarray
    bounds: np.ndarray
    stems: Sequence[np.ndarray] = ()


def tokenize(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> TokenizedTexts:
    """Hash each word in `texts`, plus its prefix for each of `stem_lengths` (0 if the word is too short)."""
    strings = [unicodedata.normalize("NFC", text) for text in texts.to_pylist()]
    code_points = _normalize_code_points(
        np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
    )

    in_word = code_points != 0
    in_non_cjk_word = in_word & (
        (code_points < _CJK_CODE_POINTS.start) | (code_points >= _CJK_CODE_POINTS.stop)
    )
    is_boundary = ~(in_non_cjk_word[:-1] & in_non_cjk_word[1:])
    before_starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    # The polynomial hash of a span is the difference of two prefix sums, shifted back to position 0.
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(powers * code_points)
    start_sums = prefix_sums[before_starts]
    shift = powers[::-1][before_starts] * pow(_HASH_BASE, -len(code_points), 1 << 64)
    hashes = splitmix64((prefix_sums[ends] - start_sums) * shift)
    stems = [
        ~splitmix64(
            (prefix_sums.take(before_starts + length, mode="clip") - start_sums) * shift
        )
        * (before_starts + length <= ends)
        for length in stem_lengths
    ]
    return TokenizedTexts(
        hashes,
        np.searchsorted(
            before_starts, sizes_to_offsets([len(text) + 1 for text in strings])
        ),
        stems,
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of `size` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, size):
        ngrams = ngrams * _HASH_BASE + hashes[shift : shift + count]
    return splitmix64(ngrams)


def build_shingles(tokens: TokenizedTexts, size: int) -> TokenizedTexts:
    """Return each text's shingles of `size` words. A shorter text yields one shingle, or none if it has no words."""
    lengths = np.diff(tokens.bounds)
    starts = tokens.bounds[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(tokens.hashes) + size * len(lengths), np.uint64)
    padded[concat_ranges(starts, lengths)] = tokens.hashes
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return TokenizedTexts(
        hash_ngrams(padded, size)[concat_ranges(starts, counts)],
        sizes_to_offsets(counts),
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points of word characters and map all others to 0."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup_table[distinct_points] = [
        ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LMN")
        for char in map(chr, distinct_points)
    ]
    return lookup_table.take(code_points)
