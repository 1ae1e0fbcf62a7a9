"""Skew-tolerant row numbering and running aggregates.

A window function sends all rows of a key to one task. These operators first range-partition the rows into
slices of roughly equal size. Each slice is processed independently, then adjusted using one summary row from
each preceding slice.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duecard.sources.scratch import materialize, materialize_with_metric

SLICE = "_slice"
POSITION = "_position"


def slice_by_order(
    rows: DataFrame,
    *order: Column | str,
    num_slices: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Add `SLICE` and `POSITION` columns that increase with `order`. Positions are consecutive within a slice.

    Creates at most `num_slices` slices, defaulting to the shuffle partition count. Spark samples the range
    boundaries, so unless `num_slices` is 1 the result is materialized: downstream readers and retried tasks must
    all see the same slices. See `materialize` for `compact`.
    """
    ordered = rows.repartitionByRange(
        *([num_slices] if num_slices else []), *order
    ).sortWithinPartitions(*order)
    sliced = ordered.withColumns(
        {SLICE: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
    )
    return sliced if num_slices == 1 else materialize(sliced, compact=compact)


def slice_boundaries(rows: DataFrame, order_col: str) -> Column:
    """Return a quantile aggregate for `slice_by_boundaries`, targeting one slice per shuffle partition."""
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    percentiles = [index / num_slices for index in range(1, num_slices)] or [0.0]
    return F.percentile_approx(
        F.col(order_col).cast("double"), percentiles, 10 * num_slices
    )


def slice_by_boundaries(
    rows: DataFrame, order_col: str, boundaries: Sequence[float] | None = None
) -> DataFrame:
    """Bucket a numeric column by quantile into `SLICE`, and copy it to `POSITION`, preserving any gaps.

    The boundaries are constants in the plan, so no shuffle or materialization is needed. A caller that
    already aggregates the rows can compute `slice_boundaries` in the same pass and supply the result.
    """
    boundaries = set(
        boundaries or rows.agg(slice_boundaries(rows, order_col)).first()[0] or [0]
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(boundaries), math.inf],
        inputCol=order_col,
        outputCol=SLICE,
    )
    return bucketizer.transform(rows).selectExpr(
        *rows.columns, f"int({SLICE}) AS {SLICE}", f"{order_col} AS {POSITION}"
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    series: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, regardless of input partitioning. `order` must have no ties.

    Numbering restarts for each value of `series`. That column must have low cardinality, such as
    table names, because one offset per series and slice is broadcast.
    """
    keys = [series] if series else []
    sliced = slice_by_order(rows, *keys, *order, compact=True)
    sizes = sliced.groupBy(*keys, SLICE).agg(
        F.count("*").alias("size"), F.max(POSITION).alias("last_position")
    )
    last_number = F.sum("size").over(Window.partitionBy(*keys).orderBy(SLICE))
    offsets = sizes.select(
        *keys, SLICE, (last_number - F.col("last_position")).alias("_offset")
    )
    numbered = sliced.join(F.broadcast(offsets), [*keys, SLICE])
    return numbered.select(
        *rows.columns, F.expr(f"{POSITION} + _offset").alias(output_col)
    )


def number_rows_where(
    sliced: DataFrame, **series: tuple[Column, int]
) -> tuple[DataFrame, dict[str, int]]:
    """For each (condition, last_number), add a column that numbers the matching rows from `last_number + 1`.

    `sliced` is the output of `slice_by_order` or `slice_by_boundaries`, optionally filtered or joined, and is read
    once. Returns the numbered rows, with nulls where the condition is not met, and each column's last number.
    """
    slice_window = Window.partitionBy(SLICE).orderBy(POSITION)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = {f"_{name}": F.count_if(name).over(running_window) for name in series}
    flagged = sliced.withColumns(
        {name: condition for name, (condition, _) in series.items()}
    )
    counted = flagged.withColumns(
        {**counts, "_next": F.lead(POSITION).over(slice_window)}
    )
    # The running counts on the last row of each slice are that slice's totals.
    summary = F.when(
        F.isnull("_next"),
        F.struct(SLICE, *(F.col(f"_{name}").alias(name) for name in series)),
    )
    local_numbers = {name: F.expr(f"if({name}, _{name}, NULL)") for name in series}
    with_summary = counted.withColumns({**local_numbers, "_report": summary}).drop(
        *counts, "_next"
    )
    materialized, summaries_json = materialize_with_metric(
        with_summary, F.to_json(F.collect_list("_report"))
    )
    sizes = {summary[SLICE]: summary for summary in json.loads(summaries_json)}

    global_numbers, last_numbers = {}, {}
    for name, (_, last_number) in series.items():
        slice_counts = (
            sizes[index][name] if index in sizes else 0
            for index in range(max(sizes, default=0) + 1)
        )
        *offsets, last_numbers[name] = accumulate(slice_counts, initial=last_number)
        global_numbers[name] = F.expr(
            f"{name} + array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"
        )
    return materialized.drop("_report").withColumns(global_numbers), last_numbers


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed per slice and then merged."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, carried: Column) -> Column:
        """Evaluate the aggregate over `window` and merge it with `carried`, the result of the preceding slices."""
        return self.combine(carried, self.over_window(self.value).over(window))


def total(value: Column) -> MergeableAggregate:
    """Return an aggregate for the sum of the preceding values, or 0 if there are none."""
    return MergeableAggregate(
        value,
        F.sum,
        F.sum,
        lambda carried, local: F.zeroifnull(carried) + F.zeroifnull(local),
    )


def lowest(value: Column) -> MergeableAggregate:
    """Return an aggregate for the minimum of the preceding values."""
    return MergeableAggregate(value, F.min, F.min, F.least)


def latest(value: Column) -> MergeableAggregate:
    """Return an aggregate for the last non-null preceding value."""
    return MergeableAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda column: F.max_by(column, F.when(column.isNotNull(), F.col(POSITION))),
        lambda carried, local: F.coalesce(local, carried),
    )


def with_running_aggregates(
    sliced: DataFrame, keys: Sequence[str], **aggs: MergeableAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows with the same keys.

    `sliced` is the output of `slice_by_order` or `slice_by_boundaries`, optionally filtered or joined.
    Keys must not be null.
    """
    slice_keys = [*keys, SLICE]
    prior_slices = _preceding_rows_window(keys, [SLICE])
    prior_rows = _preceding_rows_window(slice_keys, [POSITION])
    summaries = sliced.groupBy(slice_keys).agg(
        *(agg.over_slice(agg.value).alias(name) for name, agg in aggs.items())
    )
    carry_cols = {
        f"_carried_{name}": agg.over_window(F.col(name)).over(prior_slices)
        for name, agg in aggs.items()
    }
    carried = (
        summaries.withColumns(carry_cols)
        .drop(*aggs)
        .dropna("all", subset=list(carry_cols))
    )
    running_cols = {
        name: agg.over(prior_rows, F.col(f"_carried_{name}"))
        for name, agg in aggs.items()
    }
    return (
        sliced.join(carried, slice_keys, "left")
        .withColumns(running_cols)
        .drop(*carry_cols)
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys with more rows than the average shuffle partition. There are fewer such keys than partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_size = rows.agg(F.count("*") / num_partitions).scalar()
    return [
        row[key]
        for row in rows.groupBy(key)
        .count()
        .filter(F.col("count") > avg_partition_size)
        .collect()
    ]


def with_running_aggregates_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    hot: list,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Like `with_running_aggregates`, but for unsliced rows. `order` must have no ties within a key.

    Only rows with `hot` keys are sliced. The rest use a single shuffle and a regular window.
    The choice of hot keys, usually from `find_hot_keys`, does not affect the result.
    """
    window_cols = {
        name: agg.over(_preceding_rows_window([key], order), carried=F.lit(None))
        for name, agg in aggs.items()
    }
    if not hot:
        return rows.withColumns(window_cols)
    is_hot = F.col(key).isin(hot)
    hot_rows = with_running_aggregates(
        slice_by_order(rows.filter(is_hot), key, *order), [key], **aggs
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_cols)
        .unionByName(hot_rows.drop(SLICE, POSITION))
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
