"""Match URLs against an allowlist and blocklist of any size, using only built-in Spark functions.

A rule is a canonical URL: a host and a path. It matches that host and its subdomains, and any path with that
prefix. A URL's candidate rules are therefore the combinations of its host suffixes and path prefixes. Candidates
are probed map-side against a blocked Bloom filter of the rules, so rows with no possible match are never shuffled.
The distinct candidate sets are then hash joined to the rules to remove false positives. Deduplicating first avoids
skew: a host that accounts for a third of the pages is a single row in that join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.llm.blocked_bloom import BlockedBloom
from duecard.llm.frames import unique_column_name, with_struct_fields
from duecard.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    column: str = "url",
    default: str = ALLOW,
    bits_per_key: float = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add each URL's `host` and `path`, its longest matching `rule`, and that rule's `verdict` or the `default`.

    `rules` has the columns `url`, such as 'example.com/en/' with or without a scheme, and `verdict`, which is
    `ALLOW` or `BLOCK`. Rules with no host or any other verdict are ignored. Ties in length are broken in favor
    of a block rule, then the longer host. The Bloom filter's size never affects the result.

    The host follows the first '://' and is ASCII-lowercased. The path runs from there to any query or fragment.
    Both are empty for a URL that is null or has no '://', which matches no rule. Long URLs are not truncated,
    and the probe count is bounded by the distinct rule lengths. Duplicate rows are kept, and either input may be
    empty. Existing columns with the four output names are replaced, and all others pass through.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    num_rules, max_host_depth, path_lengths = normalized_rules.agg(
        F.count("*"),
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(F.collect_set(F.length("path"))),
    ).first()
    bloom = BlockedBloom.sized(2 * num_rules, bits_per_key, max_filter_bytes)
    # Add bare hosts to the filter too, so paths are probed only for hosts that may have a rule.
    bloom_words = bloom.words(
        normalized_rules.select(F.explode(F.array("rule", "host")).alias("key")),
        F.col("key"),
    )

    hits_col, match_col = (
        unique_column_name(pages, name) for name in ("possible_hits", "winner")
    )
    probed_df = _with_bloom_candidates(
        _with_host_and_path(pages, F.col(column)),
        hits_col,
        bloom,
        bloom_words,
        max_host_depth,
        path_lengths,
    )
    unmatched_df = probed_df.filter(F.size(hits_col) == 0).drop(hits_col)
    candidates_df = probed_df.filter(F.size(hits_col) > 0)
    # Materialize the best matches so Spark knows their size and can decide whether to broadcast them.
    best_matches = materialize(
        _select_best_rules(
            candidates_df.select(hits_col).toDF("hits"), normalized_rules
        ).toDF(hits_col, match_col)
    )
    null_match = F.lit(None).cast(best_matches.schema[match_col].dataType)
    result_df = unmatched_df.withColumn(match_col, null_match).unionByName(
        candidates_df.join(best_matches, hits_col, "left").drop(hits_col)
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return result_df.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def drop_blocked(
    pages: DataFrame, rules: DataFrame, column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Return the rows that `apply_url_rules` allows, with their columns unchanged."""
    nested_df = pages.select(F.struct("*").alias("page"), F.col(column).alias("url"))
    return (
        apply_url_rules(nested_df, rules, default=default)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _with_host_and_path(df: DataFrame, url: Column) -> DataFrame:
    """Add `host` and `path` columns parsed from `url`.

    `explode` acts as an optimizer barrier, so the parsing is neither repeated nor inlined into the probes.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    url_parts = F.struct(
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    )
    parsed_col = unique_column_name(df, "parsed")
    return with_struct_fields(
        df.withColumn(parsed_col, F.explode(F.array(url_parts))), F.col(parsed_col)
    ).drop(parsed_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules as (host, path, verdict, rule), deduplicated by canonical URL."""
    url = F.concat(F.lit("://"), F.regexp_replace("url", _SCHEME_PATTERN, ""))
    valid_rules = _with_host_and_path(rules, url).filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return (
        valid_rules.groupBy("host", "path")
        .agg(verdict.alias("verdict"))
        .withColumn("rule", F.concat("host", "path"))
    )


def _with_bloom_candidates(
    pages: DataFrame,
    hits_col: str,
    bloom: BlockedBloom,
    bloom_words: Column,
    max_host_depth: int | None,
    path_lengths: list[int],
) -> DataFrame:
    """Add `hits_col`, the canonical URLs that match the row's host and path and pass the Bloom filter."""
    bloom_col = unique_column_name(pages, "filter_words")
    depths = F.sequence(
        F.lit(1), F.least(F.lit(max_host_depth or 1), F.size(F.split("host", r"\.")))
    )
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefix_lengths = F.expr(
        f"filter(CAST(array({', '.join(map(str, path_lengths))}) AS array<int>), n -> n <= length(path))"
    )

    def append_path_prefixes(host: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left("path", length))
        )

    for keys in (host_suffixes, F.flatten(F.transform(hits_col, append_path_prefixes))):
        pages = (
            pages.withColumn(bloom_col, bloom_words)
            .withColumn(hits_col, bloom.passing(F.col(bloom_col), keys))
            .drop(bloom_col)
        )
    return pages


def _select_best_rules(candidates_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence (rule, verdict) struct for each distinct `hits` array that contains a rule."""
    exploded_df = candidates_df.distinct().withColumn("rule", F.explode("hits"))
    precedence = F.struct(F.length("rule"), F.col("verdict") == BLOCK, F.length("host"))
    matched_df = exploded_df.join(rules.hint("shuffle_hash"), "rule")
    return matched_df.groupBy("hits").agg(
        F.max_by(F.struct("rule", "verdict"), precedence)
    )
