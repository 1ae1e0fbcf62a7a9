"""Test that null join keys do not skew lookups, since most requests have no loan_id or fine_id."""

from duecard import open_library
from duecard.plans.lookups import request_context
from duecard.sources.layout import write_bucketed_library
from tests.support.effort import rows_handled
from tests.support.history import generate_loan_history

NUM_REQUESTS = 40_000


def assert_no_skew(spark, library, event_log_path):
    id_exprs = (
        f"if(id <= 10, id, NULL) AS {key}" for key in ("copy_id", "loan_id", "fine_id")
    )
    with rows_handled(spark, event_log_path) as metrics:
        result = request_context(
            library, spark.range(1, NUM_REQUESTS + 1).selectExpr("id AS seq", *id_exprs)
        ).toArrow()

    assert [len(column) - column.null_count for column in result.columns] == [
        NUM_REQUESTS,
        10,
        10,
        10,
        10,
    ]
    assert metrics["busiest"] < NUM_REQUESTS / 4


def test_null_join_keys_do_not_cause_skew(
    spark, make_folder, many_partitions, tmp_path
):
    assert_no_skew(
        spark,
        open_library(spark, make_folder(**generate_loan_history())),
        tmp_path / "events",
    )


def test_null_join_keys_do_not_cause_skew_on_bucketed_library(
    spark, make_folder, many_partitions, tmp_path
):
    bucketed = write_bucketed_library(
        open_library(spark, make_folder(**generate_loan_history())),
        str(tmp_path / "arranged"),
    )
    assert_no_skew(spark, bucketed, tmp_path / "events")
