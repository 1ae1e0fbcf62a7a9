"""Tests that tree-reduction BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from duecard.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from duecard.llm.merge_tree import MergeTree
from duecard.llm.queries import BYTE_PAIR_RANKS, byte_pair_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, numbered, generate_text
from tests.support.tables import records, collect_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_file(tokenizer_dir / BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    entries = map(
        bytes.split, (tokenizer_dir / BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_encode(data, ranks):
    tokens = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tuple(ranks[token] for token in tokens)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab"),
    st.text("ab"),
)
def test_join_matches_encoding_of_concatenated_text_for_any_vocabulary(
    tokens, left, right
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    tree = MergeTree(ranks)
    joined = tree.join(tree.encode(left.encode()), tree.encode(right.encode()))
    assert joined == reference_bpe_encode((left + right).encode(), ranks)


def test_merge_at_join_boundary_can_change_every_token():
    ranks = SINGLE_BYTE_RANKS | {
        bytes([byte, byte + 1]): 256 + byte for byte in range(200)
    }
    tree, data = MergeTree(ranks), bytes(range(201))
    joined = tree.join(tree.encode(data[:1]), tree.encode(data[1:]))
    assert joined == reference_bpe_encode(data, ranks) and not set(joined) & set(
        tree.encode(data[1:])
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        MergeTree({b"a": 0})


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text("as'l. ,!)\n\r\t1é́  \x1c\x85鹿…"), min_size=1, max_size=4))
def test_batch_encoding_matches_tiktoken(codec, library_ids, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_cache_overflow_and_collisions_do_not_change_token_ids(
    monkeypatch, tokenizer_dir, library_ids
):
    for name, value in {
        "_MAX_ENTRIES": 300,
        "_MAX_BYTES": 3_000,
        "_SLOT_BITS": 7,
    }.items():
        monkeypatch.setattr(f"duecard.llm.pieces.{name}", value)
    codec = BytePairCodec.from_file(tokenizer_dir / BYTE_PAIR_RANKS)
    for text in (
        generate_text(seed % 9, 900 if seed == 20 else 60) for seed in range(60)
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_edge_case_and_long_texts_round_trip(spark, codec, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 3_000).replace(" ", ""),
        " " + "a" * 20_001,
        "\n" * 5_001,
    ]

    rows = records(
        decode_ids(encode_texts(numbered(spark, texts), codec), codec).orderBy("doc_id")
    )

    assert [row["ids"] for row in rows] == [library_ids(text or "") for text in texts]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


def test_invalid_token_ids_decode_to_null(spark, codec):
    df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64, 65],)],
        "ids array<int>",
    )
    assert [row["decoded"] for row in records(decode_ids(df, codec))] == [
        None,
        None,
        None,
        None,
        b"",
        b"ab",
    ]


def test_sample_document_digests_match_tiktoken(
    spark, sample_folder, sample_documents, library_ids
):
    def compute_digests(text):
        ids = library_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in sample_documents
    ]
    assert (
        sorted(collect_tuples(byte_pair_round_trip(spark, sample_folder))) == expected
    )
