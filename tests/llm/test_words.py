"""Tests that vectorized word hashing finds the same words as tokenizing each text separately."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from duecard.llm.arrays import iter_bounded_slices
from duecard.llm.words import tokenize, build_shingles


def get_word_hashes_by_row(words):
    return [words.hashes[start:stop].tolist() for start, stop in pairwise(words.bounds)]


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbé́ß1 _-.\n鹿がЖж🦌", max_size=12), min_size=1, max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    pattern = r"[鹿が]|(?:(?![鹿が])[\p{L}\p{M}\p{N}])+"
    expected = [
        regex.findall(pattern, unicodedata.normalize("NFC", text).lower())
        for text in texts
    ]

    hashes_by_row = get_word_hashes_by_row(tokenize(pa.array(texts)))

    pairs = {
        pair
        for words, hashes in zip(expected, hashes_by_row)
        for pair in zip(words, hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_words_with_common_prefix_share_a_stem():
    words = tokenize(pa.array(["walking Walked wall walk"]), stem_lengths=[4, 5])
    stems_len4, stems_len5 = words.stems
    assert (stems_len4 == stems_len4[0]).tolist() == [True, True, False, True]
    assert stems_len5[0] != stems_len5[1] and (stems_len5 == 0).tolist() == [
        False,
        False,
        True,
        True,
    ]
    assert not np.isin(stems_len4, words.hashes).any()


def test_shingles_do_not_span_rows_and_short_text_yields_one_shingle():
    long, short, empty, short_variant = get_word_hashes_by_row(
        build_shingles(tokenize(pa.array(["a b c a b c", "a b", "!", "A, b"])), 3)
    )
    assert len(long) == 4 and long[0] == long[3] != long[1]
    assert short == short_variant and len(short) == 1 and empty == []


def test_slices_respect_size_limit_and_isolate_oversized_rows():
    slices = iter_bounded_slices(np.array([4, 5, 30, 0, 10, 1]), 10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
