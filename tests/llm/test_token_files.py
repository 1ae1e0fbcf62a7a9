"""Packed token files contain exactly the ids produced by the tokenizer, in document order."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from duecard.llm.queries import WORD_TOKENIZER, packed_token_ids
from duecard.llm.simple8b import BLOCK_IDS, COUNTS, WIDTHS, pack, unpack
from duecard.llm.token_files import TextEncoder, read_token_files, write_token_files
from duecard.llm.token_shards import ShardReader, ShardWriter
from tests.llm.support import EDGE_CASE_TEXTS, DOCS_SCHEMA, numbered, generate_text
from tests.support.tables import collect_tuples


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder(tokenizer_dir / WORD_TOKENIZER, by_word=True)


def reference_pack_block(block):
    words = []
    while block:
        valid_selectors = (
            s for s in range(1, 16) if max(block[: COUNTS[s]]) < 1 << WIDTHS[s]
        )
        selector = next(valid_selectors, None)
        if selector is None:
            words.append(block[0] >> 60)
            selector, block = 15, [block[0] % (1 << 60), *block[1:]]
        values, block = block[: COUNTS[selector]], block[COUNTS[selector] :]
        words.append(
            selector << 60
            | sum(value << i * WIDTHS[selector] for i, value in enumerate(values))
        )
    return words


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=8),
    st.randoms(use_true_random=True),
)
def test_pack_matches_greedy_reference_and_round_trips(runs, rng):
    ids = [rng.getrandbits(bits) for bits, length in runs for _ in range(length)]
    expected_blocks = [
        reference_pack_block(ids[start : start + BLOCK_IDS])
        for start in range(0, len(ids), BLOCK_IDS)
    ]

    words, offsets = pack(np.array(ids, np.uint64))

    assert words.tolist() == [word for block in expected_blocks for word in block]
    assert offsets.tolist() == list(accumulate(map(len, expected_blocks), initial=0))
    assert unpack(words, offsets)[: len(ids)].tolist() == ids


def test_shard_reader_supports_range_reads_and_rejects_truncated_shards():
    ids = np.random.default_rng(0).zipf(1.3, 3_000).astype(np.uint64)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.add(pa.array([None, -5], pa.int64()), ids[:700], np.array([0, 1, 700]))
    writer.add(pa.array([2**62]), ids[700:], np.array([0, 2_300]))
    writer.finish()
    shard_buffer = sink.getvalue()

    reader = ShardReader(pa.BufferReader(shard_buffer))

    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [None, -5, 2**62],
        [0, 1, 700, 3_000],
    )
    for start, stop in [
        (0, 3_000),
        (511, 513),
        (512, 1_024),
        (2_999, 3_000),
        (1_024, 1_024),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard_buffer[:-8]))


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text("aS'. ,!)\n\t1é́ \x1c"), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize(
    "file, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, many_partitions, tokenizer_dir, file, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed, 40) for seed in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-9, "twice"),
        (-9, "twice"),
        *((i << 33, text) for i, text in enumerate(texts)),
    ]
    output_dir = str(tmp_path / "packed ids")
    encoder = TextEncoder(tokenizer_dir / file, by_word)

    manifest_df = write_token_files(
        spark.createDataFrame(rows[::-1], DOCS_SCHEMA),
        output_dir,
        encoder,
        end_id=2**63,
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2**63]
        for _, text in rows
    ]
    actual_rows = read_token_files(spark, output_dir, "<u8").orderBy("start").collect()
    assert manifest_df.count() > 1
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u8").tolist() for row in actual_rows] == expected
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(PythonException, match="does not fit"):
        read_token_files(spark, output_dir).collect()


def test_ignores_shards_from_failed_task_attempts(
    spark, tmp_path, encoder, library_ids
):
    class FailOnceEncoder:
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            return encoder.encode(texts)

    manifest_df = write_token_files(
        numbered(spark, ["one", "two words"]),
        str(tmp_path),
        FailOnceEncoder(),
        end_id=2,
    )

    assert len(list(tmp_path.glob("*.s8b"))) == 2 * manifest_df.count()
    assert sorted(
        collect_tuples(read_token_files(spark, str(tmp_path)).drop("ids"))
    ) == [(0, 0, 2), (1, 2, 3)]


def test_empty_corpus_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, encoder
):
    assert write_token_files(
        numbered(spark, []), str(tmp_path), encoder, end_id=2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(numbered(spark, ["again"]), str(tmp_path), encoder, end_id=2)


def test_sample_document_checksums_match_reference_tokenizer(
    spark, sample_folder, sample_documents, library_ids
):
    expected, start = [], 0
    for doc in sample_documents:
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(packed_token_ids(spark, sample_folder))) == expected
