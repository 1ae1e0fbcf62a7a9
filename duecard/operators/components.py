"""Connected components of records linked by shared values.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Between iterations, each task also contracts the edges in its own partition. No step
increases the edge count or requires all edges of a node to be in one task.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.operators.kernels import link_to_lowest
from duecard.operators.keyed import with_group_aggregates
from duecard.sources.scratch import IterationCheckpointer

_log = logging.getLogger(__name__)


def find_connected_components(
    rows: DataFrame, id_col: str, value_col: str
) -> DataFrame:
    """Return (`id_col`, `group_id`) for records linked, directly or transitively, by a shared `value_col`.

    `group_id` is the minimum record id in the component. Records are linked to the minimum id for each value
    rather than pairwise, so a value shared by n records needs only O(n) edges.
    """
    nodes = rows.select(F.col(id_col).alias("node"), value_col)
    edges = with_group_aggregates(
        nodes,
        value_col,
        "node",
        "parent < last",
        parent=F.min("node"),
        last=F.max("node"),
    )
    stars = contract_to_stars(edges.filter("node > parent"))
    roots = stars.select("parent").distinct().selectExpr("parent AS node", "parent")
    return stars.unionByName(roots).toDF(id_col, "group_id")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract integer (node, parent) edges until each non-root node links only to its component's minimum node."""
    checkpointer = IterationCheckpointer(edges.sparkSession)
    for iteration in count():
        rebalanced = edges.select("node", "parent").hint("rebalance", "node", "parent")
        edges = checkpointer.advance(
            rebalanced.mapInArrow(link_to_lowest, "node bigint, parent bigint")
        )
        if not (num_unconverged := _count_unconverged_nodes(edges)):
            return edges
        _log.info(
            "after %d passes, %d nodes are not yet the tip of a star",
            iteration,
            num_unconverged,
        )
        edges = _small_star(checkpointer.advance(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.selectExpr(
        "stack(2, parent, node, node, parent) AS (centre, neighbour)"
    )
    with_min = with_group_aggregates(
        bidirectional,
        "centre",
        "neighbour",
        lowest=F.min(F.least("centre", "neighbour")),
    )
    return (
        with_min.filter("neighbour > centre")
        .selectExpr("neighbour AS node", "lowest AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregates(edges, "node", "parent", lowest=F.min("parent"))
    return with_min.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count the nodes that have a parent and appear in more than one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(has_parent) AND count(*) > 1 AS loose"))
        .filter("loose")
        .count()
    )
