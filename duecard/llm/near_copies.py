"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

1. Sketch each text once. All texts with the same shingles collapse into a single node.
2. Compare each node in a bucket only with the bucket's most central node, so n nodes cost n comparisons.
   Pairs whose exact similarity meets the threshold are merged into clusters.
3. A bucket that still spans several clusters may contain more edges. Run its nodes through an exact
   prefix filter, which only pairs nodes from different clusters that overlap enough to be similar.
   Boilerplate shared by many texts therefore generates no pairs, and bucket sizes need no cap.
4. Verify a few candidate pairs per node at a time, pruning pairs as soon as their nodes share a cluster.

Any two similar texts that share a bucket end up in the same cluster, with no false-positive edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    apply_arrow_udf,
    join_on_row_key,
    select_keyed_texts,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from duecard.llm.shingle_sets import SimilarityConfig
from duecard.operators.components import contract_to_stars
from duecard.operators.keyed import (
    skew_join,
    top_n_per_group,
    union_all,
    with_group_aggregates,
)
from duecard.sources.scratch import materialize, materialize_with_count

# Floating-point tolerance for comparing weight sums, so pairs exactly at the threshold are not lost.
_EPSILON = 1e-9

# Candidates verified per node in the first pass, and the growth factor for each later pass.
_INITIAL_CANDIDATES = 4

_SHINGLES_DDL = "array<struct<shingle: bigint, weight: double, total: double>>"


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, class_size, kept) per row. Clusters are connected components of similar pairs.

    `class_id` is the lowest id in the cluster. Exactly one row with that id is `kept`, even if ids or
    entire rows are duplicated. Null ids sort last. Case and punctuation are ignored. A text shorter than
    a shingle only matches texts with the same words, and a text with no words only matches its exact
    duplicates; null text is treated as empty. Texts are sketched and compared without truncation. Other
    columns are ignored, and empty input returns no rows.
    """
    return _classify([docs.select("doc_id", "text")], likeness).drop(
        "row_hash", "version"
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    former_texts: DataFrame | None = None,
) -> DataFrame:
    """Return the `kept` row of each cluster from `cluster_near_duplicates`, with its columns unchanged.

    Removing shared lines can mask a near duplicate, so `former_texts` (doc_id, text) can supply earlier
    versions of some documents. These are clustered too, and a document is dropped if either version is in a
    cluster with a lower id.
    """
    versions = (
        [docs]
        if former_texts is None
        else [docs, former_texts.select("doc_id", "text")]
    )
    keep_flags = (
        _classify(versions, likeness)
        .filter("class_size > 1")
        .groupBy(*ROW_KEY, "version", "class_id")
    )
    keep_flags = keep_flags.agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all")
    )
    duplicates, count = materialize_with_count(keep_flags.filter("NOT all"))
    if former_texts is not None:
        drop_ids = duplicates.filter("version > 0 AND class_id < doc_id").select(
            "doc_id"
        )
        docs = docs.join(
            broadcast_if_small(drop_ids, count),
            docs["doc_id"] == drop_ids["doc_id"],
            "left_anti",
        )
    duplicates = duplicates.filter("version = 0").select(*ROW_KEY, "one_stays")
    unique_docs, _ = join_on_row_key(
        docs, broadcast_if_small(duplicates, count), "left_anti"
    )

    # If the kept row is duplicated in every column, only a row number can distinguish it from its copies.
    copies, match_col = join_on_row_key(
        docs, broadcast_if_small(duplicates.filter("one_stays"), count), "inner"
    )
    rank_col = unique_column_name(copies, "place")
    ranked = copies.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(match_col).orderBy("doc_id"))
    )
    return unique_docs.union(
        ranked.filter(F.col(rank_col) == 1).drop(match_col, rank_col)
    )


def _classify(versions: Sequence[DataFrame], likeness: SimilarityConfig) -> DataFrame:
    """Cluster the rows of several DataFrames together. Ties on id favour the earliest DataFrame."""
    texts = union_all(
        select_keyed_texts(docs).withColumn("version", F.lit(i))
        for i, docs in enumerate(versions)
    )
    sketch = apply_arrow_udf(
        F.col("text"), "digest binary, buckets array<bigint>", likeness.sketch
    )
    # Materialize the generated row id as part of the sort key so that retried tasks see the same value.
    row_id = F.monotonically_increasing_id().alias("number")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "version", "row_hash", row_id
    )
    rows = materialize(
        with_struct_fields(texts, sketch).select(
            sort_key.alias("claim"), "digest", "buckets"
        )
    )
    deduplicated = rows.groupBy("digest").agg(
        F.min("claim").alias("claim"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(deduplicated.withColumn("node", F.col("claim.number")))

    clustered = _with_cluster(
        nodes, _find_connected_components(versions, nodes, likeness)
    )
    clusters = clustered.groupBy("class").agg(
        F.min("claim").alias("first"), F.sum("copies").alias("class_size")
    )
    by_digest = skew_join(
        clustered.select("digest", "class"), clusters, "class", "inner"
    )
    return skew_join(rows, by_digest, "digest", "inner").selectExpr(
        *(
            "claim.doc_id",
            "claim.row_hash",
            "claim.version",
            "first.doc_id AS class_id",
            "class_size",
        ),
        "claim.number = first.number AS kept",
    )


def _find_connected_components(
    versions: Sequence[DataFrame], nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (node, parent), mapping each non-root node to the lowest node in its cluster."""
    members = materialize(_get_bucket_members(nodes))
    node_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "claim.doc_id", "claim.row_hash"
    )
    node_keys = broadcast_if_small(*materialize_with_count(node_keys))
    joined = (join_on_row_key(docs, node_keys, "inner") for docs in versions)
    texts = union_all(
        df.select(f"{match_col}.node", sanitize_text().alias("text"))
        for df, match_col in joined
    )
    texts = materialize(texts.distinct())

    stars = contract_to_stars(
        _similar(members.filter("node != parent"), texts, likeness)
    )
    unresolved = materialize(
        texts.join(_find_mixed_bucket_nodes(members, stars), "node")
    )
    if unresolved.isEmpty():
        return stars
    pairs, count = materialize_with_count(
        _prefix_filter_pairs(unresolved, likeness).select("node", "parent").distinct()
    )
    candidates_per_node = _INITIAL_CANDIDATES
    while count:
        batch = top_n_per_group(
            pairs,
            ["node"],
            [F.xxhash64("node", "parent"), "parent"],
            candidates_per_node,
        )
        if not (edges := _similar(batch, unresolved, likeness)).isEmpty():
            stars = contract_to_stars(stars.union(edges))
        pairs, count = materialize_with_count(
            _filter_cross_cluster_pairs(
                pairs.join(batch, pairs.columns, "left_anti"), stars
            )
        )
        candidates_per_node *= _INITIAL_CANDIDATES
    return stars


def _filter_cross_cluster_pairs(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the (node, parent) pairs whose nodes are in different clusters."""
    swapped = _with_cluster(pairs, stars).selectExpr(
        "node AS first", "parent AS node", "class AS first_class"
    )
    return (
        _with_cluster(swapped, stars)
        .filter("class != first_class")
        .select("first", "node")
        .toDF("node", "parent")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (node, bucket, size, parent) for multi-node buckets. `parent` is the bucket's most central node.

    Centrality is the total size of a node's buckets. Among variants of one text, the most central node is
    closest to the original, so it matches nearly every variant that matches any other.
    """
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = skew_join(banded, sizes.hint("shuffle_hash"), "bucket", "inner")
    scored = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    return with_group_aggregates(
        scored, "bucket", "node", parent=F.max_by("node", F.struct("company", "node"))
    )


def _with_cluster(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    return nodes.join(stars.toDF("node", "class"), "node", "left").withColumn(
        "class", F.coalesce("class", "node")
    )


def _similar(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct `pairs` (node, parent) whose texts meet the similarity threshold."""
    text_pairs = (
        pairs.select("node", "parent")
        .distinct()
        .join(texts.selectExpr("node", "text AS ours"), "node")
        .join(texts.selectExpr("node AS parent", "text AS theirs"), "parent")
    )
    similarity = apply_arrow_udf(
        F.struct("ours", "theirs"), "double", likeness.similarity
    )
    scored = materialize(
        text_pairs.select("node", "parent", similarity.alias("similarity"))
    )
    return scored.filter(F.col("similarity") >= likeness.threshold - _EPSILON).drop(
        "similarity"
    )


def _find_mixed_bucket_nodes(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Return (node, class) for nodes not yet compared with a same-bucket node from another cluster."""
    leaves = _with_cluster(
        members.filter("node != parent AND size > 2").select("node", "bucket"), stars
    )
    mixed_buckets = (
        leaves.groupBy("bucket")
        .agg(F.expr("min(class) < max(class) AS mixed"))
        .filter("mixed")
    )
    return (
        skew_join(leaves, mixed_buckets, "bucket", "left_semi")
        .select("node", "class")
        .distinct()
    )


def _prefix_filter_pairs(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate pairs (node, parent) covering every similar pair of `nodes` from different clusters.

    Implements the filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    The overlap of two nodes is bounded by each one's suffix weight (`rest`) from their rarest shared item onward.
    """
    threshold = likeness.threshold - _EPSILON
    # Upper bound on the other node's total weight, assuming this is the rarest item the two share.
    max_total = F.expr(f"rest * {1 + 1 / threshold}D - total").alias("bears")
    prefixes = materialize(
        _group_shared_shingles(nodes, likeness)
        .filter(f"rest >= {threshold}D * total")
        .select("*", max_total)
    )
    smaller = prefixes.filter("bears >= total")
    within_bounds = "total <= rival_bears AND rival_total <= bears"

    # Join at cluster level first, using each cluster's loosest bounds. This avoids pairing nodes within a
    # cluster, and a near miss against a large cluster costs only one comparison.
    bounds = F.min("total").alias("total"), F.max("bears").alias("bears")
    left, right = (
        side.groupBy("item", "class").agg(*bounds) for side in (smaller, prefixes)
    )
    cluster_pairs = left.join(
        right.toDF("item", "rival", "rival_total", "rival_bears"), "item"
    )
    cluster_pairs = cluster_pairs.filter(f"class != rival AND {within_bounds}").drop(
        "total", "bears"
    )
    candidates = (
        smaller.join(cluster_pairs, ["item", "class"])
        .filter(within_bounds)
        .drop("rival_total", "rival_bears")
    )
    larger = prefixes.selectExpr(
        "item",
        "class AS rival",
        "node AS parent",
        "total AS rival_total",
        "bears AS rival_bears",
    )
    is_smaller = "total < rival_total OR total = rival_total AND node < parent"
    return (
        candidates.join(larger, ["item", "rival"])
        .filter(within_bounds)
        .filter(is_smaller)
    )


def _group_shared_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return (node, class, total, item, rest), where an item groups all shingles found in the same clusters.

    `rest` is the node's weight in this item and all more frequent ones. Shingles unique to one cluster are excluded.
    """
    exploded = F.inline(
        apply_arrow_udf(F.col("text"), _SHINGLES_DDL, likeness.contents)
    )
    shingles = materialize(nodes.select("node", "class", exploded))
    items = (
        shingles.select("shingle", "class")
        .distinct()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("class")).alias("item")
        )
        .filter("holders > 1")
    )
    grouped = skew_join(shingles, items, "shingle", "inner").groupBy(
        "node", "class", "total", "holders", "item"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "item")
    return grouped.agg(
        F.sum(F.sum("weight")).over(frequency_window).alias("rest")
    ).drop("holders")
