"""Test the generic operators against brute-force implementations, with hot keys and many partitions."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duecard.operators import similarity
from duecard.operators.components import find_connected_components
from duecard.operators.kernels import link_to_lowest
from duecard.operators.keyed import (
    first_by_key,
    latest_by_key,
    lookup,
    update_where,
    with_group_aggregates,
)
from duecard.operators.ordered import (
    SLICE,
    find_hot_keys,
    slice_by_order,
    latest,
    lowest,
    number_rows,
    number_rows_where,
    with_running_aggregates_by_key,
    slice_by_boundaries,
    total,
)
from duecard.operators.ranges import build_range_filters
from duecard.operators.similarity import find_one_edit_pairs, find_similar_sets
from duecard.operators.timeline import as_of_join, count_daily_active_spans
from tests.support.tables import collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

CLAIMS_SCHEMA = "turn bigint, resource string, places int"


def day(offset):
    return None if offset is None else date(2026, 1, 1) + timedelta(offset)


def find_rejections_serially(claims):
    claims_by_turn = defaultdict(dict)
    usage = Counter()
    rejected = []
    for turn, resource, capacity in sorted(claims):
        claims_by_turn[turn][resource] = capacity
    for turn, resources in claims_by_turn.items():
        if all(
            usage[key] if capacity is None else usage[key] < capacity
            for key, capacity in resources.items()
        ):
            usage.update(key for key, capacity in resources.items() if capacity)
        else:
            rejected.append((turn,))
    return rejected


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_slices_are_balanced_despite_key_skew(spark):
    df = spark.range(8000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    sizes = [
        row["count"]
        for row in slice_by_order(df, "key", "id").groupBy(SLICE).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1500


def test_boundary_slices_are_balanced_and_ordered_despite_gaps(spark):
    df = spark.range(8000).selectExpr("if(id < 7000, id, id * 1000000000000000) AS seq")
    slices = [
        row[SLICE] for row in slice_by_boundaries(df, "seq").orderBy("seq").collect()
    ]
    assert slices == sorted(slices) and max(Counter(slices).values()) < 1500


def test_key_is_hot_when_it_exceeds_partition_size(spark):
    df = spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == [-1]
    assert find_hot_keys(df.limit(0), "key") == []


@pytest.mark.parametrize("hot", [[], [0], list(range(9))])
def test_running_aggregates_are_independent_of_hot_key_selection(spark, hot):
    rng = Random(1)
    rows = [
        (rng.choice([0, 0, 0, n % 9]), n, rng.choice([None] * 30 + [rng.randrange(99)]))
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "key int, n int, value int")
    value = F.col("value")

    result_df = with_running_aggregates_by_key(
        df, "key", ["n"], hot, sum=total(value), min=lowest(value), last=latest(value)
    )

    expected = []
    for key, n, _ in rows:
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        expected.append(
            (
                n,
                sum(preceding),
                min(preceding, default=None),
                preceding[-1] if preceding else None,
            )
        )
    assert (
        sorted(collect_tuples(result_df.select("n", "sum", "min", "last"))) == expected
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    keys = sorted(
        {-(2**63), 2**63 - 1, *range(0, 900, 3), *(2**power for power in range(62))}
    )
    df = spark.createDataFrame(
        [(key, key % 2) for key in keys], "key bigint, odd int"
    ).repartition(partitions)

    assert sorted(collect_tuples(number_rows(df, ["key"], "n").drop("odd"))) == [
        (key, n) for n, key in enumerate(keys, 1)
    ]
    by_series = [
        (key, odd, n)
        for odd in (0, 1)
        for n, key in enumerate((k for k in keys if k % 2 == odd), 1)
    ]
    assert sorted(
        collect_tuples(number_rows(df, ["key"], "n", series="odd"))
    ) == sorted(by_series)


def test_conditional_row_numbers_continue_across_empty_slices(spark):
    keys = [*range(200), *range(600, 800)]
    sliced_df = slice_by_order(spark.range(800), "id").filter("id < 200 OR id >= 600")

    numbered_df, last_numbers = number_rows_where(
        sliced_df, third=(F.expr("id % 3 = 0"), 2**40), never=(F.lit(False), -5)
    )

    expected = {
        key: number
        for number, key in enumerate((key for key in keys if key % 3 == 0), 2**40 + 1)
    }
    assert sorted(collect_tuples(numbered_df.select("id", "third", "never"))) == [
        (key, expected.get(key), None) for key in keys
    ]
    assert last_numbers == {"third": max(expected.values()), "never": -5}


def test_group_aggregates_match_window_semantics_without_partition_skew(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS key")

    totals_df = with_group_aggregates(
        df, "key", "id", "size > 1", size=F.count("*")
    ).withColumn("task", F.spark_partition_id())

    sizes = Counter(key for _, key in collect_tuples(df))
    result = totals_df.collect()
    assert sorted((row.id, row.size) for row in result) == [
        (n, sizes[k]) for n, k in collect_tuples(df) if sizes[k] > 1
    ]
    assert max(Counter(row.task for row in result).values()) < 2 * len(result) / 8


def test_range_filters_match_every_key_with_few_false_positives(spark):
    outliers = [-(2**63), -(2**50), 2**63 - 1]
    keys = [*outliers, 5, 7, *range(500_000, 500_100), None]
    filters = build_range_filters(
        spark.createDataFrame([(key, None) for key in keys], "id bigint, other bigint"),
        "id",
        "other",
    )
    df = spark.range(10**6).union(
        spark.createDataFrame([(key,) for key in (*outliers, -(2**55))], "id bigint")
    )
    assert sorted(row.id for row in df.filter(filters["id"]).collect()) == sorted(
        [6, *keys[:-1]]
    )
    assert df.filter(filters["other"]).isEmpty()


def test_connected_components_handle_long_chains_and_hot_values(spark, caplog):
    caplog.set_level("INFO", "duecard.operators.components")
    rng = Random(3)
    chain = rng.sample(range(1000, 9000), 700)
    edges = [
        *pairwise(chain),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(150)),
    ]
    node_values = [(node, f"edge {n}") for n, edge in enumerate(edges) for node in edge]
    node_values += [(node, "hot") for node in range(-900, -1)] + [(2**40, "alone")]
    labels = reference_connected_components(
        edges + [(-900, node) for node in range(-900, -1)]
    )
    sizes = Counter(labels.values())

    components_df = find_connected_components(
        spark.createDataFrame(node_values, "id bigint, value string"), "id", "value"
    )

    assert sorted(collect_tuples(components_df)) == sorted(
        item for item in labels.items() if sizes[item[1]] > 1
    )
    assert 0 < len(caplog.records) <= math.log2(len(chain))


@settings(
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_partition_contraction_links_each_node_to_its_component_minimum(edges):
    nodes, parents = zip(*edges)
    (star_edges,) = link_to_lowest(
        iter([pa.record_batch({"node": nodes, "parent": parents})])
    )
    expected = {
        node: label
        for node, label in reference_connected_components(edges).items()
        if node != label
    }
    assert dict(zip(*star_edges.to_pydict().values())) == expected


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(1, 2), 5), (Fraction(1, 5), 1), (Fraction(1), 2)]
)
def test_similar_sets_match_brute_force_jaccard(
    spark, monkeypatch, threshold, min_size
):
    monkeypatch.setattr("duecard.operators.similarity._BLOCK_SIZE", 10)
    rng = Random(4)
    item_pools = [rng.sample(range(600), size) for size in (2, 4, 6, 6, 9, 20, 60, 300)]
    sets = {
        n: {-1, *(item for item in rng.choice(item_pools) if rng.random() < 0.7)}
        for n in range(150)
    }
    rows = [(n, item) for n, items in sets.items() for item in items]

    pairs_df = find_similar_sets(
        spark.createDataFrame(rows + rows[:99], "id bigint, item bigint"),
        threshold,
        min_size,
    )

    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) >= threshold * len(x | y)
    ]
    assert expected and sorted(collect_tuples(pairs_df)) == expected


def test_prefix_filter_prunes_sets_sharing_only_frequent_items(spark):
    df = spark.range(7 * 3000).selectExpr(
        "id div 7 AS id", "if(id % 7 < 4, -1 - id % 7, id) AS item"
    )
    assert similarity._prefix_matches(
        similarity._build_prefixes(df, Fraction(1, 2), 5)
    ).isEmpty()


def test_one_edit_pairs_count_code_points_and_exclude_transpositions(spark):
    def is_one_edit_apart(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    rng = Random(5)
    texts = list(
        enumerate(
            sorted(
                {"".join(rng.choices("aA 𠀋́", k=rng.randrange(5))) for _ in range(200)}
            )
        )
    )

    pairs_df = find_one_edit_pairs(
        spark.createDataFrame(texts, "id bigint, text string")
    )

    assert sorted(collect_tuples(pairs_df)) == [
        (i, j, a, b)
        for (i, a), (j, b) in combinations(texts, 2)
        if is_one_edit_apart(a, b)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_event(spark, forward):
    rng = Random(6)
    rows = [(rng.randrange(4), day(rng.randrange(30)), n) for n in range(100)]
    events = [(rng.randrange(3), day(rng.randrange(5, 25, 3)), n) for n in range(60)]

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key int, asked date, n int"),
        spark.createDataFrame(events, "key int, happened date, id int"),
        ["key"],
        day="asked",
        event_day="happened",
        event_id="id",
        forward=forward,
    )

    def find_nearest(key, as_of):
        candidates = [
            (dt, n)
            for k, dt, n in events
            if k == key and (dt >= as_of if forward else dt <= as_of)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    assert sorted(collect_tuples(joined_df.select("n", "happened", "id"))) == [
        (n, *find_nearest(key, as_of)) for key, as_of, n in rows
    ]


def test_daily_active_counts_handle_days_without_events_and_out_of_range_spans(spark):
    spans = [
        ("a", -9, 2),
        ("a", 1, None),
        ("a", 3, 3),
        ("a", 4, 1),
        ("b", 2, 99),
        ("c", 50, 60),
        ("d", -9, -8),
    ]
    spans_df = spark.createDataFrame(
        [(key, day(a), day(b)) for key, a, b in spans],
        "key string, start date, end date",
    )

    counts_df = count_daily_active_spans(
        spans_df, ["key"], (day(0), day(3)), out=(F.col("start"), F.col("end"))
    )

    expected = {"a": [1, 2, 1, 1], "b": [0, 0, 1, 1], "c": [0] * 4, "d": [0] * 4}
    assert sorted(collect_tuples(counts_df)) == [
        (key, day(n), count)
        for key in expected
        for n, count in enumerate(expected[key])
    ]


def test_lookup_update_and_selection_by_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "key int, value string")
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (404,)], "key int")

    assert Counter(collect_tuples(lookup(keys_df, key=df))) == {
        (1, "a"): 2,
        (None, None): 1,
        (404, None): 1,
    }
    assert sorted(
        collect_tuples(update_where(df, keys_df, {"value": F.upper("value")}))
    ) == [(1, "A"), (2, "b"), (3, None)]
    assert collect_tuples(first_by_key(df, "key", 2)) == [(1, "a"), (2, "b")]
    assert collect_tuples(latest_by_key(df, "key")) == [(3, None)]
