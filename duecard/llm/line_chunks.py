"""Deduplicates spans of lines across the corpus, keeping the first occurrence of each.

1. Split each text into chunks of lines. A rolling hash is computed over the line hashes, and a boundary
   is placed at each local minimum (Bjorner, Blass and Gurevich, "Content-dependent chunking for
   differential compression", 2010). Boundaries depend only on nearby lines, so a passage is chunked the
   same way wherever it appears. Chunks average three lines.
   A passage of a few lines may not contain a complete chunk, so the shortest spans of over `PASSAGE_WORDS`
   words starting and ending at each line also count as chunks. Together they cover every longer span.
2. Group the chunks by digest across the corpus to count occurrences and find the first one.
3. Compare each later occurrence with the first byte for byte, and remove it if they match.
   The ends of a passage share their chunks with other text, so the match is extended line by line into the
   adjacent chunks. Spans starting within `PASSAGE_WORDS` words of each other all overlap, so only the two
   outermost duplicates among them are compared, and no line is copied more than a few times.

A short line is never removed on its own. A line of over `PASSAGE_WORDS` words is a passage and forms its own chunk.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duecard.llm.frames import (
    ROW_KEY,
    apply_arrow_udf,
    join_on_row_key,
    select_keyed_texts,
)
from duecard.operators.keyed import skew_join
from duecard.sources.scratch import materialize

PASSAGE_WORDS = 50

# Rolling hash window size in lines, half on each side of the candidate boundary.
_WINDOW = 2
_BASE, _MODULUS = 0x9E3779B97F4A7C15, 1 << 64

# A chunk spans lines [`start`, `stop`), or [`low`, `high`) including its neighbours.
# Within a text, all chunks with the same `cell` share at least one line.
_BOUND_COLUMNS = ["start", "stop", "low", "high"]
_CHUNKS_DDL = "array<struct<digest: bigint, low: int, start: int, stop: int, high: int, cell: int>>"
_CHUNK_ARROW_TYPE = pa.struct(
    {"digest": pa.int64()}
    | dict.fromkeys(["low", "start", "stop", "high", "cell"], pa.int32())
)


def remove_duplicate_chunks(
    docs: DataFrame, report_column: str = "removed_lines"
) -> DataFrame:
    """Remove duplicate chunks from `text` and record the zero-based numbers of the removed lines in `report_column`.

    Lines are split on line feeds. The first occurrence is the earliest one in the document with the lowest
    id; null ids sort first, and the row hash breaks ties. Duplicates within a text are also removed, even
    if they overlap, so a repeating sequence of lines collapses to its first repetition.
    Rows that are identical in all columns count as one document and get the same result. Null and empty
    texts are unchanged, and a text with all lines removed becomes empty. Returns one row per input row.
    An existing `report_column` is replaced; other columns pass through.

    Both joins to `docs` use the same keys and strategy so that Spark shuffles the texts at most once.
    """
    duplicates = materialize(_find_duplicates_by_document(docs)).hint("shuffle_hash")
    joined, struct_name = join_on_row_key(
        docs,
        _find_lines_to_remove(_get_chunk_occurrences(docs, duplicates)).hint(
            "shuffle_hash"
        ),
    )
    removed_lines = F.col(struct_name)["lines"]
    # Wrap the lines in an array to bind them to a lambda variable, so the text is split only once.
    remaining_lines = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_lines),
            lambda i: lines[i],
        ),
    )
    text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        F.array_join(remaining_lines[0], "\n")
    )
    return joined.withColumns(
        {"text": text, report_column: F.coalesce(removed_lines, F.array())}
    ).drop(struct_name)


def find_chunk_boundaries(lines: list[bytes]) -> list[int]:
    """Return the starting line index of each chunk, followed by the total line count."""
    window_hashes = []
    rolling_hash = 0
    outgoing_weight = pow(_BASE, _WINDOW, _MODULUS)
    line_hashes = list(map(xxh3_64_intdigest, lines))
    for incoming, outgoing in zip(line_hashes, [0] * _WINDOW + line_hashes):
        rolling_hash = (
            rolling_hash * _BASE + incoming - outgoing * outgoing_weight
        ) % _MODULUS
        window_hashes.append(rolling_hash)
    minima = (
        end
        for end in range(_WINDOW, len(lines) - 1)
        if window_hashes[end - 1] > window_hashes[end] < window_hashes[end + 1]
    )
    boundaries = {end + 1 - _WINDOW // 2 for end in minima}
    passage_indices = [i for i, line in enumerate(lines) if _is_passage(line)]
    return sorted(
        {
            0,
            len(lines),
            *boundaries,
            *passage_indices,
            *(i + 1 for i in passage_indices),
        }
    )


def _is_passage(line: bytes) -> bool:
    return (
        len(line) > 2 * PASSAGE_WORDS
        and len(line.split(None, PASSAGE_WORDS)) > PASSAGE_WORDS
    )


def _find_passage_spans(lines: list[bytes]) -> list[tuple[int, int, int]]:
    """Return (start, stop, cell) for the shortest passage starting at, and the shortest ending at, each non-blank line."""
    word_counts = [len(line.split(None, PASSAGE_WORDS)) for line in lines]
    word_offsets = [0, *accumulate(word_counts)]
    spans = set()
    for i, count in enumerate(word_counts):
        if count:
            spans.add((i, bisect_right(word_offsets, word_offsets[i] + PASSAGE_WORDS)))
            spans.add(
                (
                    bisect_left(word_offsets, word_offsets[i + 1] - PASSAGE_WORDS) - 1,
                    i + 1,
                )
            )
    valid_spans = (
        (start, stop)
        for start, stop in sorted(spans)
        if start >= 0 and stop <= len(lines)
    )
    return [
        (start, stop, word_offsets[start] // PASSAGE_WORDS)
        for start, stop in valid_spans
    ]


def _chunk_digest(lines: list[bytes]) -> int:
    return xxh3_64_intdigest(b"\n".join(lines)) - (1 << 63)


def _iter_candidate_chunks(text: bytes) -> Iterator[tuple[int, ...]]:
    """Yield the chunks eligible for removal: passages, and chunks with more than one non-blank line."""
    lines = text.split(b"\n")
    spans = list(pairwise(find_chunk_boundaries(lines)))
    # A neighbouring passage is matched as a whole, so matches do not need to extend into it.
    sizes = [
        0,
        0,
        *(0 if _is_passage(lines[start]) else stop - start for start, stop in spans),
        0,
        0,
    ]

    def count_context_lines(neighbour_index: int, outer_index: int) -> int:
        """Count lines to just past the neighbour, since boundaries near a passage's end depend on the surrounding text."""
        return sizes[neighbour_index] and sizes[neighbour_index] + min(
            sizes[outer_index], _WINDOW // 2
        )

    for i, (start, stop) in enumerate(spans, 2):
        if not sizes[i] or sum(1 for line in lines[start:stop] if line.strip()) > 1:
            low = start - count_context_lines(i - 1, i - 2)
            high = stop + count_context_lines(i + 1, i + 2)
            yield _chunk_digest(lines[start:stop]), low, start, stop, high, ~start

    # These spans need no context lines. Invert their digests so none becomes the first occurrence of a chunk that does.
    for start, stop, cell in _find_passage_spans(lines):
        if stop - start > 1:
            yield ~_chunk_digest(lines[start:stop]), start, start, stop, stop, cell


def _chunk_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            list(_iter_candidate_chunks(text))
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.list_(_CHUNK_ARROW_TYPE),
    )


def _find_duplicates_by_document(docs: DataFrame) -> DataFrame:
    """Return (doc_id, row_hash, chunks) with the candidate duplicates and first occurrences to compare, per document."""
    chunks = materialize(
        select_keyed_texts(docs).select(
            *ROW_KEY,
            F.inline(apply_arrow_udf(F.col("text"), _CHUNKS_DDL, _chunk_batch)),
        )
    )
    location = F.struct(*ROW_KEY, *_BOUND_COLUMNS)
    first_occurrences = chunks.groupBy("digest").agg(
        F.min(location).alias("first"), F.count("*").alias("occurrences")
    )
    duplicates = skew_join(
        chunks, first_occurrences.filter("occurrences > 1"), "digest", "inner"
    ).filter(location != F.col("first"))
    pair = F.struct("digest", F.array("first", location).alias("sides"))
    outermost_pairs = F.array(
        F.min_by(pair, F.struct("start", "stop")),
        F.max_by(pair, F.struct("stop", "start")),
    )
    candidate_pairs = (
        duplicates.groupBy(*ROW_KEY, "cell")
        .agg(F.array_distinct(outermost_pairs).alias("outer"))
        .select(F.inline("outer"))
    )
    occurrences = candidate_pairs.select("digest", F.posexplode("sides")).selectExpr(
        "digest", "col.*", "pos = 0 AS is_first"
    )
    return occurrences.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("digest", *_BOUND_COLUMNS, "is_first")).alias("chunks")
    )


def _get_chunk_occurrences(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per chunk in `duplicates`, with its `lines` and the context `before` and `after` it, nearest first."""
    joined, struct_name = join_on_row_key(docs, duplicates, "inner")
    exploded = joined.select(
        f"{struct_name}.*", F.split("text", "\n").alias("lines")
    ).selectExpr("*", "inline(chunks)")
    return exploded.selectExpr(
        *ROW_KEY,
        *("digest", "is_first", "start", "stop"),
        "slice(lines, start + 1, stop - start) AS lines",
        "reverse(slice(lines, low + 1, start - low)) AS before",
        "slice(lines, stop + 1, high - stop) AS after",
    )


def _find_lines_to_remove(occurrences: DataFrame) -> DataFrame:
    """Return (doc_id, row_hash, lines) with the numbers of the lines that match a first occurrence and its context."""
    first_occurrences = (
        occurrences.filter("is_first")
        .selectExpr("digest", "struct(lines, before, after) AS first")
        .distinct()
    )
    exact_matches = skew_join(
        occurrences.filter("NOT is_first"), first_occurrences, "digest", "inner"
    ).filter("lines = first.lines")
    matched_before_sql, matched_after_sql = (
        f"int(array_position(array_append(zip_with({side}, first.{side}, (a, b) -> a <=> b), false), false)) - 1"
        for side in ("before", "after")
    )
    line_numbers = exact_matches.selectExpr(
        *ROW_KEY,
        f"explode(sequence(start - ({matched_before_sql}), stop - 1 + {matched_after_sql})) AS line",
    )
    return line_numbers.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )
