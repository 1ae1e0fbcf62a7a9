"""Read SQL scripts of any size in parallel and tokenize them into *clauses* terminated by ')' or ';'.

Each task tokenizes its own file split. Only the fragments at the two boundaries of a split are shuffled,
to be merged with those of the adjacent splits.

String literals can contain newlines and comments can contain quotes, so tokenizing a split requires knowing
whether it starts inside a literal. The first pass assumes it does not, and records the final quote state for both
cases. That determines each split's actual initial state, and the few that start inside a literal are retokenized.
"""

import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.operators.ordered import (
    POSITION,
    SLICE,
    slice_by_order,
    latest,
    with_running_aggregates,
    total,
)
from duecard.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE_OR_COMMENT_PATTERN = r"('[^']*+'?)|--[^\n]*+"
_CLAUSE_PATTERN = r"(?!\Z)(?:[^');]++|'[^']*+'?)*+[);]?"

# A split's id is the id of its first line. Columns from `file` onward are set only on its trailing fragment.
_FRAGMENT_SCHEMA = "split bigint, piece bigint, text string, file string, block bigint, if_plain boolean, if_quoted boolean"


def read_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file, text, `SLICE`, `POSITION`) for each clause in the files under `folder`, numbered in path order.

    Comments are stripped and string literals are preserved. The last clause holds any text after the last terminator.
    Positions are contiguous from 0, and filtering on `SLICE` prunes the other slices.
    A task buffers only one batch of lines and one clause, so a multiline statement can be arbitrarily long.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    lines_with_metadata = lines.selectExpr(
        "binary(value) AS value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )

    def tokenize(quoted_splits: list[int]) -> DataFrame:
        fragments = lines_with_metadata.mapInArrow(
            partial(_pieces, quoted_splits=set(quoted_splits)), _FRAGMENT_SCHEMA
        )
        return materialize(fragments, by="split", compact=True)

    with _pin_file_splits(spark):
        fragments = tokenize([])
        splits = materialize(
            _with_initial_quote_state(
                slice_by_order(
                    fragments.dropna(subset="file").drop("text"), "file", "block"
                )
            )
        )
        if quoted_split_ids := [
            row["split"]
            for row in splits.filter("starts_quoted").select("split").collect()
        ]:
            fragments = fragments.filter(
                ~F.col("split").isin(quoted_split_ids)
            ).unionByName(tokenize(quoted_split_ids))
            splits = splits.drop("piece").join(
                fragments.dropna(subset="file").select("split", "piece"), "split"
            )

    offsets = with_running_aggregates(splits, [], ended=total(F.col("piece"))).select(
        "split", "file", "ended", POSITION
    )
    offsets = materialize(offsets.withColumnRenamed(POSITION, SLICE))
    indexed = fragments.selectExpr(
        "split", "piece", "text", "piece = 0 OR block IS NOT NULL AS is_edge"
    )
    indexed = indexed.join(F.broadcast(offsets), "split").withColumn(
        POSITION, F.expr("ended + piece")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(SLICE, "text")))["text"], ""
    ).alias("text")
    boundaries = indexed.filter("is_edge").groupBy(POSITION)
    boundaries = materialize(
        boundaries.agg(
            merged_text,
            F.max_by("file", SLICE).alias("file"),
            F.max(SLICE).alias(SLICE),
        )
    )
    return (
        indexed.filter("NOT is_edge")
        .select("file", "text", SLICE, POSITION)
        .unionByName(boundaries)
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable within the block, even if executors are added or removed."""
    setting = "spark.sql.files.minPartitionNum"
    if was_unset := spark.conf.get(setting, None) is None:
        spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)


def _with_initial_quote_state(splits: DataFrame) -> DataFrame:
    """Add `starts_quoted`, which indicates whether each split starts inside a string literal.

    It is derived from the last split whose final quote state is independent of its initial state,
    and the number of splits that have toggled the state since.
    """
    with_flips = with_running_aggregates(
        splits, [], flips=total(F.expr("int(if_plain AND NOT if_quoted)"))
    )
    with_anchor = with_running_aggregates(
        with_flips,
        [],
        anchor=latest(F.expr("if(if_plain = if_quoted, int(if_plain) + flips, NULL)")),
    )
    return with_anchor.withColumn(
        "starts_quoted", F.expr("(flips + zeroifnull(anchor)) % 2 = 1")
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], quoted_splits: set[int]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each split into clause fragments, assuming it starts outside a string literal.

    If `quoted_splits` is not empty, tokenize only those splits, each starting inside a literal.
    """

    def build_batch(
        split_id: int, start_index: int, texts: list[str], metadata: tuple = (None,) * 4
    ) -> pa.RecordBatch:
        dtypes = {
            "file": pa.string(),
            "block": pa.int64(),
            "if_plain": pa.bool_(),
            "if_quoted": pa.bool_(),
        }
        size = len(texts)
        metadata_columns = {
            name: pa.repeat(pa.scalar(value, dtypes[name]), size)
            for name, value in zip(dtypes, metadata)
        }
        columns = {
            "split": pa.repeat(split_id, size),
            "piece": range(start_index, start_index + size),
            "text": texts,
        }
        return pa.record_batch(columns | metadata_columns)

    for location, chunks in groupby(_iter_split_chunks(batches), itemgetter(0)):
        _, split_id, first_chunk = next(chunks)
        if quoted_splits and split_id not in quoted_splits:
            continue
        quote_states, fragment_index, buffer = (False, True), 0, []
        for text in chain([first_chunk], map(itemgetter(2), chunks)):
            sql_by_state = {
                in_quote: _strip_comments("'" * in_quote + text)
                for in_quote in set(quote_states)
            }
            in_quote = quote_states[split_id in quoted_splits]
            first, *rest = re.findall(_CLAUSE_PATTERN, sql_by_state[in_quote])
            buffer.append(first[in_quote:])
            if rest:
                yield build_batch(
                    split_id, fragment_index, ["".join(buffer), *rest[:-1]]
                )
                fragment_index = fragment_index + len(rest)
                buffer = rest[-1:]
            quote_states = tuple(
                sql_by_state[in_quote].count("'") % 2 == 1 for in_quote in quote_states
            )
        yield build_batch(
            split_id, fragment_index, ["".join(buffer)], (*location, *quote_states)
        )


def _iter_split_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], int, str]]:
    """Group each batch's lines by file split, and yield ((file, block), first line id, text) for each group."""
    for batch in filter(len, batches):
        run_ends = {
            end
            for name in ("file", "block")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            file, block, line_id = (
                batch[name][start].as_py() for name in ("file", "block", "line")
            )
            chunk_bytes = b"\n".join([*batch["value"][start:stop].to_pylist(), b""])
            yield (file, block), line_id, chunk_bytes.decode(errors="replace")


def _strip_comments(text: str) -> str:
    return re.sub(_QUOTE_OR_COMMENT_PATTERN, r"\1", text) if "--" in text else text
