"""Tests that key bitmaps match the same rows as joins, including null, duplicate and boundary keys."""

import pytest
from pyspark.sql import functions as F

from duecard.operators.bitmaps import KeySet, KeyMapping
from tests.support.tables import collect_tuples

PRESENT_VALUES = [-(2**63), -65, -64, -1, 0, 1, 1, 3, 63, 64, 2**63 - 1, None]
ABSENT_VALUES = [-63, 2, 65, 2**40]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_keys_are_matched_exactly(spark, monkeypatch, many_partitions, broadcast_limit):
    monkeypatch.setattr("duecard.operators.bitmaps.MAX_BROADCAST_ROWS", broadcast_limit)
    build_df = spark.createDataFrame(
        enumerate(PRESENT_VALUES), "number bigint, key bigint"
    )
    probe_df = spark.createDataFrame(
        [(key,) for key in {*PRESENT_VALUES, *ABSENT_VALUES}], "key bigint"
    )
    key_set = KeySet.of(build_df, "key")
    expected_keys = set(PRESENT_VALUES) - {None}

    assert {row.key for row in key_set.inside(probe_df).collect()} == expected_keys
    assert {row.key for row in key_set.outside(probe_df).collect()} == {
        *ABSENT_VALUES,
        None,
    }
    assert dict(collect_tuples(key_set.flag(probe_df, "found"))) == {
        key: key in expected_keys for key in PRESENT_VALUES + ABSENT_VALUES
    }
    filtered_key_set = KeySet.where_every(
        build_df, "key", F.expr("nullif(number, 0) != 5")
    )
    assert {
        row.key for row in filtered_key_set.inside(probe_df).collect()
    } == expected_keys - {PRESENT_VALUES[0], PRESENT_VALUES[5]}
    assert sorted(
        row.key
        for row in KeyMapping(build_df, "key", "number").rewrite(probe_df).collect()
    ) == list(range(11))
