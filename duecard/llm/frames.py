"""Shared Spark helpers for the corpus operators: text sanitization, Arrow UDFs and joining results to their source rows."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duecard.llm.arrays import iter_bounded_slices

# Target input size per batch function call; a single text may exceed it. Memory use is a multiple of the input size.
SLICE_BYTES = 1 << 19

# Fixed per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 512

# Maximum number of rows to broadcast, assuming a few dozen bytes per row.
MAX_BROADCAST_ROWS = 1_000_000

# Composite join key that identifies a corpus row even when ids are null or duplicated.
ROW_KEY = ("doc_id", "row_hash")


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of strings, lists or structs of them into slices of bounded size."""
    return (
        values[row_slice]
        for row_slice in iter_bounded_slices(_row_sizes(values) + _ROW_BYTES, max_bytes)
    )


def apply_arrow_udf(
    input_col: Column,
    ddl: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` to slices of `input_col` as an Arrow UDF with return type `ddl`. No other column leaves the JVM."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield batch_fn(batch_slice).cast(arrow_type)

    return F.arrow_udf(process_batches, result_type)(input_col)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers reuse the object and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and sanitized text as (doc_id, row_hash, text)."""
    return docs.select(
        "doc_id", _row_hash(docs).alias("row_hash"), sanitize_text().alias("text")
    )


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results` to `docs` on `ROW_KEY` as a struct column. Return the joined DataFrame and that column's name."""
    struct_name = unique_column_name(docs, "found")
    result_struct = F.col(struct_name)
    join_condition = docs["doc_id"].eqNullSafe(result_struct["doc_id"]) & _row_hash(
        docs
    ).eqNullSafe(result_struct["row_hash"])
    return (
        docs.join(
            results.select(F.struct("*").alias(struct_name)), join_condition, how
        ),
        struct_name,
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if `df`, with at most `max_rows` narrow rows, is small enough, else a sort-merge join."""
    return df.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "merge")


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even if the object's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _row_hash(docs: DataFrame) -> Column:
    columns = (docs["`" + name.replace("`", "``") + "`"] for name in docs.columns)
    # xxhash64 skips nulls and rejects maps, so hash each column as a null flag plus its string value.
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def _row_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(_row_sizes(field) for field in values.flatten())
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)
