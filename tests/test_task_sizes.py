"""Test that buckets and lookup result partitions stay small even when the session has few shuffle partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from duecard import Library, open_library
from duecard.plans.lookups import request_context
from duecard.sources.layout import write_bucketed_library
from tests.support.effort import rows_handled
from tests.support.history import generate_loan_history
from tests.support.tables import collect_tuples

NUM_LOANS = 1_100_000
NUM_CALLS = 300_000


def make_single_month_library(spark, num_loans):
    date_exprs = ("DATE'2026-01-05' AS loan_date", "DATE'2026-01-19' AS due_date")
    fk_exprs = (f"1L AS {key}" for key in ("member_id", "copy_id", "employee_id"))
    return Library.from_frames(
        spark,
        loans=spark.range(num_loans).selectExpr(
            "id AS loan_id", *date_exprs, *fk_exprs
        ),
    )


def test_bucket_count_scales_with_loan_count(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})

    with rows_handled(spark, tmp_path / "events") as row_counts:
        bucketed = write_bucketed_library(
            make_single_month_library(spark, NUM_LOANS), str(tmp_path / "arranged")
        )

    assert collect_tuples(bucketed.loans.agg(F.count("*"), F.sum("loan_id"))) == [
        (NUM_LOANS, sum(range(NUM_LOANS)))
    ]
    assert 0 < row_counts["busiest"] < 0.6 * NUM_LOANS


@pytest.mark.parametrize(("buckets", "files"), [(None, 3), (2, 2)])
def test_small_table_bucket_count_defaults_to_shuffle_partitions(
    spark, configure, tmp_path, buckets, files
):
    configure({"spark.sql.shuffle.partitions": "3"})
    bucketed = write_bucketed_library(
        make_single_month_library(spark, 100), str(tmp_path / "arranged"), buckets
    )
    assert len(bucketed.loans.inputFiles()) == files


def test_large_journal_is_deduplicated_across_multiple_tasks(
    spark, make_folder, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    id_exprs = (
        f"if(id <= 2, id, NULL) AS {key}" for key in ("copy_id", "loan_id", "fine_id")
    )
    calls_df = spark.range(1, NUM_CALLS + 1).selectExpr("id AS seq", *id_exprs)

    context_df = request_context(
        open_library(spark, make_folder(**generate_loan_history())),
        calls_df.union(calls_df),
    )

    partition_sizes = [
        count
        for _, count in collect_tuples(
            context_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == NUM_CALLS
    assert max(partition_sizes) < NUM_CALLS / 2
    assert sorted(collect_tuples(context_df.filter("seq <= 3"))) == [
        (1, "Disponible", 1, date(2026, 1, 19), False),
        (2, "Disponible", 1, date(2026, 1, 19), True),
        (3, None, None, None, None),
    ]
