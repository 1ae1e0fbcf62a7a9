"""Exact similarity self-joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.operators.keyed import skew_join
from duecard.operators.ordered import (
    find_hot_keys,
    with_running_aggregates_by_key,
    total,
)
from duecard.sources.scratch import materialize

# Number of 64-bit words in each set's bitmap, enough to distinguish sets of up to about 170 items.
_BITMAP_WORDS = 4

# Sets that share an item are joined in blocks of about this size to spread the work across tasks.
_BLOCK_SIZE = 2_000


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into a count and an order-independent 128-bit hash, without collecting a list."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), *columns)).alias(half)
        for half in ("high", "low")
    )
    return F.struct(F.count("*").alias("size"), *hashes)


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs of distinct `texts` (id, text) with a Levenshtein distance of one code point.

    Two such texts become equal when the same position is deleted from both, or one position from the
    longer. This needs one hashed join key per code point, and the alphabet size bounds the matches per key.
    Returns (id_a, id_b, text_a, text_b), with the lower id first.
    """
    deletions = texts.selectExpr(
        "id", "text", "explode(sequence(0, length(text))) AS cut"
    )
    hashed = deletions.selectExpr(
        "id", "cut", "xxhash64(if(cut = 0, text, overlay(text, '', cut, 1))) AS rest"
    )
    join_condition = F.expr(
        "a.rest = b.rest AND a.id < b.id AND (a.cut = b.cut OR a.cut = 0 OR b.cut = 0)"
    )
    # Force a sort-merge join: the planner ignores the rows added by `explode` and might otherwise broadcast them.
    pairs = hashed.alias("a").join(hashed.alias("b").hint("merge"), join_condition)
    return (
        pairs.selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
        .join(texts.selectExpr("id AS id_a", "text AS text_a"), "id_a")
        .join(texts.selectExpr("id AS id_b", "text AS text_b"), "id_b")
        .filter("levenshtein(text_a, text_b) = 1")
        .select("id_a", "id_b", "text_a", "text_b")
    )


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` items each and a Jaccard similarity of at least `threshold`.

    `memberships` has the columns (id, item) and may contain duplicates. Sets are never collected into arrays, so
    none has to fit in one task. Returns (id_a, id_b, shared, similarity), with the lower id first.
    """
    set_items = materialize(memberships.select("id", "item").distinct())
    candidates = _candidate_pairs(
        materialize(_build_prefixes(set_items, threshold, min_size)), threshold
    )
    return (
        candidates.join(set_items.withColumnRenamed("id", "id_a"), "id_a")
        .join(set_items.withColumnRenamed("id", "id_b"), ["id_b", "item"])
        .groupBy("id_a", "id_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(f"shared >= {_min_overlap_sql('sizes', threshold)}")
        .selectExpr("id_a", "id_b", "shared", "shared / (sizes - shared) AS similarity")
    )


def _min_overlap_sql(combined_size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap that two sets need to reach `threshold`, given the sum of their sizes."""
    return _ceil_fraction_sql(combined_size, threshold / (1 + threshold))


def _ceil_fraction_sql(count: str, fraction: Fraction) -> str:
    """Return SQL for `ceil(count * fraction)`, using integer arithmetic to avoid floating-point error."""
    return f"((({count}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _build_prefixes(
    set_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Build each set's prefix: enough of its rarest items to overlap the prefix of any similar set.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (WWW 2008). Items are ordered by frequency and then by id, and `commoner` counts the items that follow
    each one in its set. An item that occurs in most sets sorts last in all of them, so it generates no candidates.
    """
    frequencies = set_items.groupBy("item").agg(F.count("*").alias("frequency"))
    shared = skew_join(set_items, frequencies.filter("frequency > 1"), "item", "inner")
    frequency_desc = [F.desc("frequency"), F.desc("item")]
    ranked = with_running_aggregates_by_key(
        shared,
        "id",
        frequency_desc,
        find_hot_keys(set_items, "id"),
        commoner=total(F.lit(1)),
    )

    bit = f"pmod(hash(item), {64 * _BITMAP_WORDS})"
    bitmap = (
        f"bit_xor(if({bit} div 64 = {n}, shiftleft(1L, {bit}), 0)) AS bits{n}"
        for n in range(_BITMAP_WORDS)
    )
    sets = (
        set_items.groupBy("id")
        .agg(F.count("*").alias("size"), *map(F.expr, bitmap))
        .filter(f"size >= {min_size}")
    )
    min_overlap = f"greatest({_ceil_fraction_sql('size', threshold)}, {_min_overlap_sql(f'size + {min_size}', threshold)})"
    sets = sets.selectExpr(
        "*",
        f"{_suffix_length_sql(min_overlap)} AS long_prefix_lacks",
        f"{_suffix_length_sql(_min_overlap_sql('2 * size', threshold))} AS short_prefix_lacks",
    )
    return skew_join(ranked, sets, "id", "inner").filter(
        "commoner >= long_prefix_lacks"
    )


def _suffix_length_sql(min_overlap: str) -> str:
    """Return SQL for the number of most frequent items excluded from a set's prefix.

    Prefixes are extended by a tenth of the set size so that the match count can prune most false positives.
    """
    return f"greatest({min_overlap} - 1 - size div 10, 0)"


def _candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs from `_prefix_matches` that remain after pruning with cheap upper bounds on their overlap.

    The bitmap bound is from Sandes, Teodoro and Melo, "Bitmap Filter" (2017): two sets differ in at
    least as many items as their bitmaps do in bits. It is evaluated inside the join, before the pairs are shuffled.
    """
    min_overlap = _min_overlap_sql("a.size + b.size", threshold)
    hamming_dist = " + ".join(
        f"bit_count(a.bits{word} ^ b.bits{word})" for word in range(_BITMAP_WORDS)
    )
    filtered = _prefix_matches(prefixes).filter(
        f"a.size >= {min_overlap} AND {hamming_dist} <= a.size + b.size - 2 * {min_overlap}"
    )
    # Every shared item is matched until either prefix ends. That set's suffix length bounds the remaining overlap.
    matches = filtered.selectExpr(
        "least(a.id, b.id) AS id_a",
        "greatest(a.id, b.id) AS id_b",
        "a.size + b.size AS sizes",
        "greatest(a.short_prefix_lacks, b.long_prefix_lacks) AS unseen",
    )
    counts = matches.groupBy("id_a", "id_b", "sizes", "unseen").count()
    return counts.filter(
        f"count + unseen >= {_min_overlap_sql('sizes', threshold)}"
    ).select("id_a", "id_b", "sizes")


def _prefix_matches(prefixes: DataFrame) -> DataFrame:
    """Return one row per item shared by the short prefix of a set `a` and the long prefix of a larger set `b`."""
    num_blocks = f"(frequency div {_BLOCK_SIZE} + 1)"
    short = prefixes.filter("commoner >= short_prefix_lacks").selectExpr(
        "*", f"pmod(xxhash64(id), {num_blocks}) AS block"
    )
    long = prefixes.selectExpr("*", f"explode(sequence(0, {num_blocks} - 1)) AS block")
    join_condition = F.expr(
        "a.item = b.item AND a.block = b.block AND (a.size, a.id) < (b.size, b.id)"
    )
    return short.alias("a").join(long.alias("b").hint("merge"), join_condition)
