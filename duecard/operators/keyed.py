"""Key-based joins, lookups, updates and top-N selection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# If a batch is known to have at most this many rows, its keys are broadcast without deduplication.
MAX_BROADCAST_KEYS = 100_000

# Target row count per deduplication task, since each task holds all its distinct rows in a hash table.
DISTINCT_ROWS_PER_TASK = 1 << 18


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as (table_name, total), with 0 for empty tables."""
    tagged = union_all(
        rows.selectExpr(f"{index} AS source")
        for index, rows in enumerate(tables.values())
    )
    totals = tagged.selectExpr(
        *(f"count_if(source = {index}) AS {name}" for index, name in enumerate(tables))
    )
    return totals.unpivot([], None, "table_name", "total")


def deduplicate(rows: DataFrame, size: int) -> DataFrame:
    """Drop duplicates from a DataFrame of about `size` mostly unique rows.

    A plain `distinct` runs a map-side partial aggregation, which adds to the memory used by any upstream join and
    barely reduces the shuffle. Large inputs are therefore repartitioned first, in proportion to their row count.
    """
    num_partitions = ceil(size / DISTINCT_ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions, *rows.columns) if num_partitions > 1 else rows
    ).distinct()


def skew_join(
    rows: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a DataFrame that was just grouped or joined on the join key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle.
    `right` is already partitioned by the key, so Spark would skip that shuffle and process the hot
    key in one task. Wrapping the key in `greatest(key, key)` hides the partitioning from the planner. This
    costs an extra shuffle of the smaller side, unless that side is broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        right.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys}),
        keys,
        how,
    )


def skew_join_nullable(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a left `skew_join` on a key that may be null in many rows.

    A shuffle sends all null keys to one task, so rows with a null bigint key are partitioned by a row hash instead.
    """
    dtypes = dict(rows.dtypes)
    if dtypes[key] != "bigint":
        return skew_join(rows, right, key)
    join_key = F.coalesce(
        key,
        F.xxhash64(*(name for name, dtype in dtypes.items() if "map<" not in dtype)),
    )
    keyed_right = right.withColumn("_key", F.expr(f"greatest({key}, {key})")).drop(key)
    joined = rows.join(
        keyed_right, (join_key == F.col("_key")) & F.isnotnull(key), "left"
    )
    return joined.selectExpr(key, f"* EXCEPT ({key}, _key)")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggs: Column
) -> DataFrame:
    """Add per-`key` aggregates to each row, keeping only the groups that satisfy `having`.

    To avoid the skew of a window, each group is salted into up to 64 buckets by the `salt_by` column. The
    aggregation records which salts a group uses, so its results are replicated only to those buckets.
    """
    salted = rows.withColumn("_salt", F.expr(f"int(pmod(xxhash64({salt_by}), 64))"))
    groups = salted.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    used_salts = F.expr(
        "explode(filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1))"
    )
    return salted.join(
        groups.filter(having).withColumn("_salt", used_salts), [key, "_salt"]
    ).drop("_salt", "_salts")


def lookup(
    rows: DataFrame,
    key_source: DataFrame | None = None,
    max_rows: int | None = None,
    /,
    **tables: DataFrame,
) -> DataFrame:
    """Left join each lookup table on the column named by its keyword. Null or unmatched keys produce nulls.

    A plain left join can only broadcast its right side, so it would shuffle a large table even for a
    handful of rows. Each table is therefore first filtered to the keys in `rows`, or in `key_source` if
    given, which should have the same keys and be cheaper to read. See `filter_by_keys` for `max_rows`.
    """
    key_source = rows if key_source is None else key_source
    for key, table in tables.items():
        rows = skew_join_nullable(
            rows, filter_by_keys(table, key_source, key, max_rows), key
        )
    return rows


def filter_by_keys(
    table: DataFrame, key_source: DataFrame, key: str, max_rows: int | None = None
) -> DataFrame:
    """Return the rows of `table` whose key occurs in `key_source`, using a left semi join.

    `max_rows` is an optional upper bound on the row count of `key_source`. It lets a small batch avoid a shuffle.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_KEYS:
        return table.join(F.broadcast(key_source.select(key)), key, "left_semi")
    return skew_join(table, key_source.select(key).distinct(), key, "left_semi")


def update_where(
    table: DataFrame, keys: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to the rows that match `keys` on all of its columns. Other rows are unchanged."""
    update_keys = keys.distinct().withColumn("_chosen", F.lit(True))
    updates = {
        name: F.when(F.col("_chosen"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return (
        skew_join(table, update_keys, keys.columns)
        .withColumns(updates)
        .select(table.columns)
    )


def first_by_key(rows: DataFrame, key: str, limit: int = 1) -> DataFrame:
    """Return the `limit` rows with the lowest keys. Each task retains at most `limit` rows."""
    return rows.orderBy(key).limit(limit)


def latest_by_key(rows: DataFrame, key: str, limit: int = 1) -> DataFrame:
    """Return the `limit` rows with the highest keys, which are the most recently inserted."""
    return rows.orderBy(F.desc(key)).limit(limit)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {limit}")
