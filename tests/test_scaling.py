"""Test behavior needed on a cluster: pushdown and pruning, no forced broadcasts, skew handling and safe retries."""

import re
from datetime import date

import pytest
from pyspark import TaskContext

from duecard import open_library
from duecard.operators.keyed import skew_join
from duecard.operators.ordered import number_rows
from duecard.plans import queries, reports
from duecard.sources.warehouse import Append
from tests.support.tables import get_query_plan, collect_tuples


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "query, condition",
    [
        (queries.available_copies, "EqualTo(status,Disponible)"),
        (queries.most_borrowed_titles, "GreaterThanOrEqual(loan_date,2026-02-28)"),
        (queries.unpaid_fines, "Not(EqualTo(paid,true))"),
        (queries.book_catalog, "EqualTo(kind,category)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_folder, query, condition):
    assert condition in "".join(
        re.findall("PushedFilters: .*", get_query_plan(query(spark, sample_folder)))
    )


def test_scans_prune_unused_columns(spark, sample_folder):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        get_query_plan(queries.most_borrowed_titles(spark, sample_folder)),
    )
    columns = sorted(re.findall(r"(\w+):", schema) for schema in schemas)
    assert columns == [
        ["book_id", "title"],
        ["copy_id", "book_id"],
        ["loan_date", "copy_id"],
    ]


def test_reports_do_not_force_broadcast_joins(spark, sample_folder, many_partitions):
    for name, report_df in reports.all_reports(
        open_library(spark, sample_folder), date(2026, 5, 31)
    ).items():
        assert "Broadcast" not in get_query_plan(report_df), name


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS value"
    )

    joined_df = skew_join(df, df.groupBy("key").count(), "key")

    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_task_retries_do_not_change_ids_or_duplicate_rows(
    spark, warehouse, many_partitions
):
    df = fail_first_task_attempts(spark.range(0, 3000, 3, 4))

    numbered_df = fail_first_task_attempts(number_rows(df, ["id"], "number"))
    published = warehouse.latest().commit({"numbered": Append(numbered_df)})

    assert sorted(collect_tuples(published.table("numbered"))) == [
        (3 * n, n + 1) for n in range(1000)
    ]
