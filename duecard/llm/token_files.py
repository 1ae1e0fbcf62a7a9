"""Write a corpus as binary token id files for training, and read them back.

The output is a folder of shards (see `token_shards`), one per doc id range, and a Parquet `manifest`
table that lists them. Each task attempt writes to a unique file name, and Spark commits the manifest
row of only one attempt, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from duecard.llm.arrays import iter_bounded_slices, sizes_to_offsets, buffers_to_strings
from duecard.llm.frames import iter_slices, share, sanitize_text
from duecard.llm.pieces import PieceCache
from duecard.llm.token_shards import ShardReader, ShardWriter
from duecard.sources.files import Folder

MANIFEST = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["shard", "first_doc_id", "last_doc_id", "n_documents", "n_tokens"], pa.int64()
    )
)

_WRITE_BYTES = 2 << 20
_READ_IDS = 1 << 18
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes texts with a Hugging Face `tokenizers` file, without adding special tokens.

    Set `by_word` only if the tokenizer encodes words and punctuation separately (see `pieces`). A text's
    ids are then the concatenated ids of its words, so each distinct word only has to be tokenized once.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = PieceCache() if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        if self._memo:
            return self._memo.encode(texts, self._encode_words)
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.int32
        ), sizes_to_offsets([len(ids) for ids in ids_per_text])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.array(ids, np.int32), sizes_to_offsets(np.concatenate(sizes))


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, in ascending `doc_id` order and return the manifest.

    A null or empty text produces only `end_id`. Null doc ids sort first, ties are broken by a hash of
    the text, and duplicate rows are all written. Other columns are ignored. Empty input produces an
    empty manifest. If the folder already has a manifest, the write fails without deleting anything.

    The texts are shuffled once. There is at most one shard per shuffle partition.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    target.create()
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    write_partition = partial(
        _write_shard, target.address(), share(spark, encoder), end_id
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{target.path}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its global token offset in `start`."""
    shards = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST}"
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def read_token_files(spark: SparkSession, folder: str, dtype: str = "<u4") -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document, where `start` is its global token offset.

    `ids` holds the raw bytes of a NumPy array of `dtype`. A token id that overflows `dtype` raises an error.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        read_manifest(spark, folder).select("file", "start").repartition(num_partitions)
    )
    read_partition = partial(
        _read_shards, Folder(spark, folder).address(), np.dtype(dtype)
    )
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{folder}/{file_name}".replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_shard(
    folder: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in iter_slices(batch.to_struct_array(), _WRITE_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid4().hex}.s8b"
    fs, path = _resolve_path(folder, file_name)
    with fs.open_output_stream(path) as stream:
        writer = ShardWriter(stream)
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk.field("text"))
            terminated_ids = np.insert(ids.astype(np.uint64), offsets[1:], end_id)
            writer.add(
                chunk.field("doc_id"), terminated_ids, offsets + np.arange(len(offsets))
            )
        shard_stats = writer.finish()
    yield pa.RecordBatch.from_pylist(
        [{"file": file_name, "shard": shard_id, **shard_stats}], _MANIFEST_SCHEMA
    )


def _read_shards(
    folder: str, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_path(folder, shard["file"])
        with fs.open_input_file(path) as file:
            reader = ShardReader(file)
            for doc_slice in iter_bounded_slices(np.diff(reader.bounds), _READ_IDS):
                offsets = reader.bounds[doc_slice.start : doc_slice.stop + 1]
                ids = reader.ids(offsets[0], offsets[-1])
                if ids.max() > np.iinfo(dtype).max:
                    raise ValueError(
                        f"id {ids.max()} in {shard['file']} does not fit {dtype}"
                    )
                id_bytes = buffers_to_strings(
                    ids.astype(dtype), (offsets - offsets[0]) * dtype.itemsize
                ).cast(pa.binary())
                columns = [
                    reader.doc_ids[doc_slice],
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    id_bytes,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
