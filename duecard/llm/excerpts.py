"""Find the full original texts of excerpted documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.llm.frames import broadcast_if_small, sanitize_text
from duecard.sources.scratch import materialize_with_count


def find_excerpt_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return (doc_id, text) for each original whose row in `docs`, matched by id, contains only some of its lines.

    Ids that are null or duplicated in either table never match. Neither do texts that are null, blank, or contain
    a line missing from the original. Only line hashes are shuffled, regardless of text length. Other columns are
    ignored, and empty input returns no rows.
    """

    def fingerprint_texts(df: DataFrame, is_original: bool) -> DataFrame:
        line_hashes = F.array_distinct(
            F.transform(F.split(sanitize_text(), "\n"), lambda line: F.xxhash64(line))
        )
        valid_df = df.filter(F.col("doc_id").isNotNull() & sanitize_text().rlike(r"\S"))
        fingerprints_df = valid_df.select(
            "doc_id", F.lit(is_original), F.octet_length(sanitize_text()), line_hashes
        )
        return fingerprints_df.toDF("doc_id", "is_original", "size", "lines")

    fingerprints_by_id = (
        fingerprint_texts(docs, False)
        .union(fingerprint_texts(originals, True))
        .groupBy("doc_id")
    )
    is_excerpt = F.expr("""
        count(*) = 2 AND min(size) < max(size) AND max_by(is_original, size) AND NOT min_by(is_original, size)
        AND size(array_except(min_by(lines, size), max_by(lines, size))) = 0""")
    excerpt_ids, excerpt_count = materialize_with_count(
        fingerprints_by_id.agg(is_excerpt.alias("is_cut"))
        .filter("is_cut")
        .select("doc_id")
    )
    non_blank_originals = originals.filter(sanitize_text().rlike(r"\S")).select(
        "doc_id", "text"
    )
    return non_blank_originals.join(
        broadcast_if_small(excerpt_ids, excerpt_count), "doc_id", "left_semi"
    )
