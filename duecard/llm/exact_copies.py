"""Exact deduplication that keeps heavy hitters (very frequent texts) out of the shuffle, using only built-in functions.

1. A Misra-Gries sketch identifies candidate heavy-hitter digests. Spark's `approx_top_k` aggregate is
   the mergeable form of this sketch (Anderson et al., "A High-Performance Algorithm for Identifying
   Frequent Items in Data Streams", 2017): each task keeps a fixed number of counters and decrements all
   of them when none is free. Only the counters are shuffled.
2. An exact count verifies the candidates and selects the canonical row for each.
3. The canonical rows are broadcast, so heavy hitters are deduplicated map-side.
4. The remaining rows are shuffled by digest. None of their groups is large.

Texts are considered equal if their SHA-256 digests match. The choice of heavy hitters never affects the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecard.llm.frames import unique_column_name
from duecard.sources.scratch import materialize

# A text is a heavy hitter if it has duplicates and accounts for at least this fraction of the rows.
HEAVY_HITTER_FRACTION = 1e-4

# With k counters, the sketches undercount a digest by less than 7 / k of the rows and at most double its count. At
# this ratio, every heavy hitter is estimated at over half the threshold, and at most 4 / fraction digests are.
_COUNTERS_PER_SHARE = 14

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def mark_copies(
    docs: DataFrame, frequent_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row, keeping the largest id among duplicates.

    Null text is treated as empty, and null ids rank last. Duplicate rows all count towards `group_size`,
    and exactly one row per group is `kept`. Other columns are ignored, and empty input returns
    no rows. Texts are read once without truncation, and only their digests are shuffled.
    """
    # The generated number is only a tiebreaker. It is materialized so that retried tasks see the same values.
    sort_key = F.struct("doc_id", F.monotonically_increasing_id().alias("number"))
    digests_df = materialize(
        docs.select(_text_digest().alias("digest"), sort_key.alias("claim"))
    )
    heavy_hitters_df = F.broadcast(find_heavy_hitters(digests_df, frequent_share))

    digest_window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.max("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    annotated_df = digests_df.join(heavy_hitters_df, "digest").unionByName(
        infrequent_df
    )
    return annotated_df.selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim.number = winner.number AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_copies(
    docs: DataFrame, frequent_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the rows that `mark_copies` keeps, with all columns. Heavy-hitter duplicates are dropped before the shuffle."""
    canonical_col = unique_column_name(docs, "winner")
    rank_col = unique_column_name(docs, "place")
    digests_df = materialize(
        docs.select(_text_digest().alias("digest"), F.col("doc_id").alias("claim"))
    )
    heavy_hitters_df = find_heavy_hitters(digests_df, frequent_share).select(
        F.struct("digest", "winner").alias(canonical_col)
    )
    candidates_df = docs.join(
        F.broadcast(heavy_hitters_df),
        _text_digest() == F.col(canonical_col)["digest"],
        "left",
    ).filter(
        F.col(canonical_col).isNull()
        | F.col("doc_id").eqNullSafe(F.col(canonical_col)["winner"])
    )
    ranked_df = candidates_df.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(_text_digest()).orderBy(F.desc("doc_id"))
        ),
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(canonical_col, rank_col)


def find_heavy_hitters(df: DataFrame, min_fraction: float) -> DataFrame:
    """Return (digest, winner, group_size) for the heavy hitters in `df` (digest, claim): at most 1 / `min_fraction` rows."""
    num_counters = math.ceil(_COUNTERS_PER_SHARE / min_fraction)
    min_count = max(min_fraction * df.count(), 2)
    sketches_df = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(
            f"approx_top_k(xxhash64(digest), {num_counters}, {num_counters}) AS counters"
        )
    )
    estimates_df = (
        sketches_df.select(F.inline("counters"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
    )
    candidates_df = estimates_df.filter(F.col("estimate") > min_count / 2)
    return materialize(
        df.join(
            F.broadcast(candidates_df),
            F.xxhash64("digest") == F.col("item"),
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.max("claim").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= min_count)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
