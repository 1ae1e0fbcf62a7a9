"""Count the rows removed by each filter in a chain, for every possible filter order.

Rows that fail the same filters have the same outcome in every order, so the corpus is first aggregated to one
weighted row per part and failure set. Let `masks[m, f]` be 0 where set m fails filter f and
infinite elsewhere, and `positions[o, f]` the step at which order o applies f. Their min-plus product,
the minimum of `masks[m, f] + positions[o, f]` over all f, is the step that removes m under o. All counts are
weighted scatter-adds indexed by that step.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.llm.arrays import iter_bounded_slices

# A single task processes all of a part's failure sets, of which there can be 2 ** MAX_FILTERS.
MAX_FILTERS = 20

# Number of min-plus product cells computed per block.
_BLOCK_CELLS = 1 << 22

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` (an array of names) and 1-based `step`, with that step's `filter`.

    `failure_conditions` maps each filter name to a predicate that is true for failing rows. `orders` defaults
    to all permutations of those names. The output has the following row counts, including zeros:

    * `kept`: remaining after this step. `removed`: removed by this step.
    * `redundant`: failing this filter but removed earlier. `unique_fails`: failing only this filter.
    * one per entry of `losses`: removed by this step and matching that condition.
    * `shapley`: the filter's `removed` summed over the orders. With all permutations, this is the
      filter's Shapley value times the number of orders.

    Null conditions are treated as false, and null parts form one group. Duplicate rows each count, and empty
    input returns no rows. No columns of `df` are passed through, so names cannot collide.
    """
    filter_names, losses = list(failure_conditions), losses or {}
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    orders = [list(order) for order in orders or permutations(filter_names)]
    if any(sorted(order) != sorted(filter_names) for order in orders):
        raise ValueError(f"each order must name each of {filter_names} once")
    filter_indices = np.array(
        [[filter_names.index(name) for name in order] for order in orders]
    )
    count_columns = [*_COUNT_COLUMNS, *losses, "shapley"]

    def audit_part(failure_sets: pa.Table) -> pa.Table:
        weights = np.array([column.to_numpy() for column in failure_sets.columns[2:]])
        counts = compute_removal_counts(
            failure_sets["failed"].to_numpy(), weights, filter_indices
        )
        order_indices, steps = np.indices(filter_indices.shape).reshape(2, -1)
        key_columns = {
            "part": pa.repeat(failure_sets["part"][0], filter_indices.size),
            "filter_order": pa.array(orders).take(order_indices),
            "step": pa.array(steps + 1, pa.int32()),
            "filter": pa.array(filter_names).take(filter_indices.ravel()),
        }
        return pa.table(
            key_columns
            | {name: values.ravel() for name, values in zip(count_columns, counts)}
        )

    failure_bitmask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failure_conditions.values())
    )
    flags = {
        f"flag_{index}": flag
        for index, flag in enumerate([F.lit(True), *losses.values()])
    }
    flags_df = df.select(part.cast("string"), failure_bitmask, *flags.values()).toDF(
        "part", "failed", *flags
    )
    weighted_df = flags_df.groupBy("part", "failed").agg(
        *(F.count_if(name).alias(name) for name in flags)
    )
    schema = "part string, filter_order array<string>, step int, filter string"
    return weighted_df.groupBy("part").applyInArrow(
        audit_part, schema + "".join(f", {name} bigint" for name in count_columns)
    )


def compute_removal_counts(
    failure_bitmasks: np.ndarray, weights: np.ndarray, filter_indices: np.ndarray
) -> np.ndarray:
    """Compute the `audit_filters` counts for one part, indexed by count column, order and step.

    `failure_bitmasks[m]` has one bit per filter that set m fails. `weights[0, m]` is its row count, and the remaining
    rows of `weights` hold the count for each loss condition. `filter_indices[o, s]` is the filter at step s of order o.
    """
    num_filters = filter_indices.shape[1]
    failure_matrix = (failure_bitmasks[:, None] >> np.arange(num_filters) & 1).astype(
        bool
    )
    # A permutation's argsort is its inverse.
    positions = filter_indices.argsort(axis=1)
    # The extra column collects the rows that pass every filter.
    removed = np.zeros((len(weights), len(filter_indices), num_filters + 1), np.int64)
    redundant = np.zeros(filter_indices.shape, np.int64)
    for block in iter_bounded_slices(
        np.full(len(filter_indices), failure_matrix.size), _BLOCK_CELLS
    ):
        ranks = compute_removal_ranks(failure_matrix, positions[block])
        np.add.at(
            removed[:, block],
            (slice(None), np.arange(len(ranks))[:, None], ranks),
            weights[:, None],
        )
        redundant[block] = weights[0] @ (
            failure_matrix & (ranks[:, :, None] < positions[block, None])
        )

    removed_counts, *loss_counts = removed[:, :, :num_filters]
    unique_fails = weights[0] @ (
        failure_matrix & (failure_matrix.sum(axis=1) == 1)[:, None]
    )
    shapley = np.take_along_axis(removed_counts, positions, axis=1).sum(axis=0)
    kept = weights[0].sum() - removed_counts.cumsum(axis=1)
    redundant = np.take_along_axis(redundant, filter_indices, axis=1)
    return np.array(
        [
            kept,
            removed_counts,
            redundant,
            unique_fails[filter_indices],
            *loss_counts,
            shapley[filter_indices],
        ]
    )


def compute_removal_ranks(
    failure_matrix: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the 0-based removal step for each order and failure set, or the number of filters if never removed."""
    never_removed = failure_matrix.shape[1]
    return (np.where(failure_matrix, 0, never_removed) + positions[:, None]).min(axis=2)
