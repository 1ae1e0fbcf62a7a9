"""Pushdown predicates that skip the parts of a large table that a batch cannot match.

Parquet stores min/max statistics for every page and skips the pages that a filter rules out.
Ids increase over time, so a batch of recent events references only a few pages of a long history.

Range filters do not help if the keys are scattered or the table is not sorted by them. Small batches therefore
also get an IN list, which Parquet checks against each row group's Bloom filter to skip groups with no match.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F

from duecard.operators.keyed import filter_by_keys

# Log-scale histogram bins per factor of e. This covers all 64-bit integers in fewer than 23,000 bins.
_NUM_BINS = 256

# Maximum number and minimum width of the gaps a filter excludes. A narrower gap cannot span a page.
_MAX_GAPS = 31
_MIN_GAP = 1_000

# Maximum number of keys in an IN list. A longer list would match nearly every row group.
MAX_LISTED_KEYS = 1_000

# A row group is read if any listed key passes its Bloom filter, so the per-key false positive rate must be very low.
_BLOOM_FPP = 0.1 / MAX_LISTED_KEYS
_BLOOM_BYTES_PER_KEY = 4
ROWS_PER_GROUP = 1 << 18


def build_range_filters(rows: DataFrame, *keys: str) -> dict[str, Column]:
    """Build a predicate for each integer key column that covers all its values in `rows` with a few ranges."""
    return {
        key: _build_range_predicate(key, bins)
        for key, bins in _collect_key_histograms(rows, keys).items()
    }


def build_key_filters(rows: DataFrame, *keys: str) -> dict[str, Column]:
    """Like `build_range_filters`, but add an exact IN list for columns with at most `MAX_LISTED_KEYS` values."""
    histograms = _collect_key_histograms(rows, keys)
    filters = {key: _build_range_predicate(key, histograms[key]) for key in keys}
    if in_list_cols := [
        key
        for key in keys
        if 0 < sum(bin_.size for bin_ in histograms[key]) <= MAX_LISTED_KEYS
    ]:
        for key, values in zip(
            in_list_cols, rows.agg(*map(F.collect_set, in_list_cols)).first()
        ):
            filters[key] &= F.expr(
                f"{key} IN ({', '.join(f'{value}L' for value in sorted(values))})"
            )
    return filters


def prune_to_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose key occurs in `batch`, without scanning or shuffling most other rows."""
    return filter_by_keys(table.filter(build_key_filters(batch, key)[key]), batch, key)


def with_bloom_filters(
    writer: DataFrameWriter, *keys: str, rows_per_group: int = ROWS_PER_GROUP
) -> DataFrameWriter:
    """Configure `writer` to limit the Parquet row group size and write a Bloom filter for each key column."""
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        # Parquet sizes each filter adaptively for its row group, but only above a few hundred values.
        "parquet.bloom.filter.max.bytes": max(rows_per_group, 1_024)
        * _BLOOM_BYTES_PER_KEY,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for key in keys:
        options[f"parquet.bloom.filter.enabled#{key}"] = True
        options[f"parquet.bloom.filter.fpp#{key}"] = _BLOOM_FPP
    return writer.options(**options)


def _collect_key_histograms(
    rows: DataFrame, keys: tuple[str, ...]
) -> dict[str, list[Row]]:
    """Collect each key column's non-empty bins in ascending order, with their `low`, `high` and `size`."""
    if not keys:
        return {}
    values = rows.unpivot([], list(keys), "key", "value").dropna()
    bin_ = F.expr(f"floor(signum(value) * log1p(abs(double(value))) * {_NUM_BINS})")
    bin_stats = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    bins = sorted(
        values.groupBy("key", bin_).agg(*bin_stats).collect(), key=lambda bin_: bin_.low
    )
    return {key: [bin_ for bin_ in bins if bin_.key == key] for key in keys}


def _build_range_predicate(key: str, bins: list[Row]) -> Column:
    ranges = [(bin_.low, bin_.high) for bin_ in bins]
    if not ranges:
        return F.lit(False)
    gaps = (
        (gap_start, gap_end)
        for (_, gap_start), (gap_end, _) in pairwise(ranges)
        if gap_end - gap_start >= _MIN_GAP
    )
    bounds, covered_width = [ranges[0][0], ranges[-1][1]], ranges[-1][1] - ranges[0][0]
    for gap_start, gap_end in nlargest(
        _MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    ):
        # Each extra range slows the scan, so a gap must exclude a significant fraction of the remaining width.
        if (gap_end - gap_start) * _MAX_GAPS < covered_width:
            break
        bounds, covered_width = sorted([*bounds, gap_start, gap_end]), covered_width - (
            gap_end - gap_start
        )
    return F.expr(
        " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )
