"""Tests that an as-of join prunes events with no matching join key."""

from duecard.operators.timeline import as_of_join
from tests.support.effort import rows_handled
from tests.support.tables import get_query_plan

NUM_EVENTS = 20_000


def test_prunes_events_with_unmatched_keys_before_sorting(
    spark, many_partitions, tmp_path
):
    events_df = spark.range(NUM_EVENTS).selectExpr(
        "id div 2 AS key", "DATE'2026-01-05' AS happened_on", "id AS event_id"
    )
    left_df = spark.range(3).selectExpr("id AS key", "DATE'2026-02-01' AS asked_on")
    joined_df = as_of_join(
        left_df,
        events_df,
        ["key"],
        day="asked_on",
        event_day="happened_on",
        event_id="event_id",
    )

    with rows_handled(spark, tmp_path / "events") as row_counts:
        event_id_by_key = {row.key: row.event_id for row in joined_df.collect()}

    assert event_id_by_key == {0: 1, 1: 3, 2: 5}
    assert row_counts[
        "shuffled"
    ] < 1.1 * NUM_EVENTS and "ShuffledHashJoin LeftSemi" in get_query_plan(joined_df)
