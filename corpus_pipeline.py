"""Convert raw documents to token ids: remove toxic content, repeated lines, near duplicates and benchmark leaks, then encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input columns.

All stages process text without truncation, return no rows for empty input, and accept nulls in any column.
Extra input columns never collide with a stage's internal columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.llm.contamination import drop_contaminated
from duecard.llm.excerpts import find_excerpt_originals
from duecard.llm.frames import unique_column_name
from duecard.llm.line_chunks import remove_duplicate_chunks
from duecard.llm.near_copies import drop_near_duplicates
from duecard.llm.queries import (
    read_benchmark_items,
    read_corpus_table,
    compute_round_trip_digests,
    build_severity_model,
)
from duecard.llm.toxicity import drop_toxic
from duecard.session import apply_tuning_defaults
from duecard.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than clean, scoring each full text independently.

    Null or empty text is treated as containing no abuse, and ties are kept. Duplicate rows get the same result.
    Extra columns pass through, and empty input returns no rows.
    """
    return drop_toxic(docs, build_severity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, update `n_chars`, and drop documents that become blank.

    Documents with no lines removed are unchanged, including those that were already null or blank. Long texts
    are processed in full. Identical rows count as one document and get the same result, and ties on id are
    broken by a row hash. Extra columns pass through, and empty input returns no rows.
    """
    apply_tuning_defaults(spark)
    removed_lines_col = unique_column_name(docs, "removed_lines")
    has_removed_lines = F.size(removed_lines_col) > 0
    deduplicated = remove_duplicate_chunks(docs, removed_lines_col).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
    return deduplicated.drop(removed_lines_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, leaving its text unchanged.

    The previous stage removes the shared lines that identify a near duplicate, so a text that is an excerpt of
    its original in `documents` is compared using both the current and the original version.

    Null and empty texts form one cluster. Exactly one row per cluster is kept, even with duplicate ids or rows,
    and null ids sort last. Extra columns pass through, and empty input returns no rows.
    """
    return drop_near_duplicates(
        docs,
        former_texts=find_excerpt_originals(docs, read_corpus_table(spark, sf_dir)),
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts never match. Ids may be null or duplicated, and duplicate rows get the same result.
    Extra columns pass through, and empty input returns no rows.
    """
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, with digests of the ids and of the decoded text.

    Null text is encoded as empty, and long texts are not truncated. Each input row produces one output row, including
    duplicates and rows with a null id. Only `doc_id` passes through, and empty input returns no rows.
    """
    apply_tuning_defaults(spark)
    return compute_round_trip_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
