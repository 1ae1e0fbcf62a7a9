"""Test that a bucketed library returns the same rows while shuffling less and scanning fewer partitions and row groups."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from duecard import Library, open_library
from duecard.plans import lookups, reports
from duecard.schema import SCHEMAS, STORED_SCHEMAS
from duecard.sources.layout import write_bucketed_library
from duecard.sources.library import empty_table
from duecard.sources.warehouse import Append
from tests.support.effort import rows_handled
from tests.support.tables import (
    assert_same_rows,
    get_query_plan,
    records,
    collect_tuples,
)

AS_OF = date(2026, 5, 31)


def drop_external_tables(spark):
    """Drop the duecard tables to simulate a new session. They are external, so their files are preserved."""
    for table in spark.sql("SHOW TABLES LIKE 'duecard_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


@pytest.fixture(scope="module")
def arranged_folder(spark, sample_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layout") / "it's arranged")
    write_bucketed_library(open_library(spark, sample_folder), folder, buckets=3)
    drop_external_tables(spark)
    return folder


def iter_plan_nodes(node):
    yield node
    children = node.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


@pytest.mark.parametrize(
    "report", [reports.return_history, reports.fine_ledger, reports.unpaid_fines]
)
def test_bucketed_loans_join_returns_without_shuffle(
    spark, sample_folder, arranged_folder, many_partitions, report
):
    def loan_join_has_shuffle(df):
        nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan().initialPlan())
        (join,) = (
            node
            for node in nodes
            if "Join" in node.nodeName() and "loan_id" in str(node.leftKeys())
        )
        return "Exchange" in join.treeString()

    unbucketed_df, bucketed_df = (
        report(open_library(spark, folder))
        for folder in (sample_folder, arranged_folder)
    )

    assert loan_join_has_shuffle(unbucketed_df) and not loan_join_has_shuffle(
        bucketed_df
    )
    assert_same_rows(records(bucketed_df), records(unbucketed_df))


def test_most_borrowed_titles_prunes_older_partitions(
    spark, sample_folder, arranged_folder, tmp_path
):
    folder = shutil.copytree(arranged_folder, tmp_path / "damaged")
    old_files = [
        file
        for file in Path(folder).glob("loans.parquet/*/part-*")
        if file.parent.name < "loan_month=2026-02"
    ]
    for file in old_files:
        file.write_text("made unreadable by the test")
    drop_external_tables(spark)

    ranked = collect_tuples(
        reports.most_borrowed_titles(open_library(spark, str(folder)), AS_OF)
    )

    drop_external_tables(spark)
    assert len(old_files) == 25 * 3
    assert ranked == collect_tuples(
        reports.most_borrowed_titles(open_library(spark, sample_folder), AS_OF)
    )


def test_employee_ranking_scans_only_latest_partition(
    spark, sample_folder, arranged_folder, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    unbucketed = open_library(spark, sample_folder)
    ranking_df = reports.employee_loans_latest_month(
        open_library(spark, arranged_folder)
    )

    assert collect_tuples(ranking_df) == collect_tuples(
        reports.employee_loans_latest_month(unbucketed)
    )

    (scan,) = (
        node
        for node in iter_plan_nodes(ranking_df._jdf.queryExecution().executedPlan())
        if "loans" in node.nodeName()
    )
    assert scan.metrics().apply("numPartitions").value() == 1
    assert (
        scan.metrics().apply("numOutputRows").value()
        == unbucketed.loans_of_latest_month().count()
    )
    assert "ReadSchema: struct<>" in get_query_plan(ranking_df)


def test_sparse_lookup_reads_about_one_row_group_per_key(spark, tmp_path):
    num_rows = 300_000
    keys = range(7, 300_000, 3_001)
    row_group_size = 200
    columns = {
        "copies": ["id", "1", "'Disponible'", "'A'", "id"],
        "fines": ["id", "1", "true", "id"],
    }
    columns["loans"] = ["id", "DATE'2026-06-01'", "DATE'2026-06-02'", "id", "-id", "0"]
    schemas = {name: empty_table(spark, SCHEMAS[name]).schema for name in columns}
    tables = {
        name: spark.range(num_rows)
        .selectExpr(*columns[name])
        .toDF(*schema.names)
        .to(schema)
        for name, schema in schemas.items()
    }
    library = write_bucketed_library(
        Library.from_frames(spark, **tables),
        str(tmp_path / "large"),
        4,
        rows_per_group=row_group_size,
    )
    requests = [
        (key, datetime(2026, 6, 1), "any", None, None, None, key, None, key, key)
        for key in keys
    ]
    requests_df = spark.createDataFrame(requests, SCHEMAS["desk_requests"])

    with rows_handled(spark, tmp_path / "events") as metrics:
        actual = sorted(collect_tuples(lookups.request_context(library, requests_df)))

    assert actual == [(key, "Disponible", -key, date(2026, 6, 2), True) for key in keys]
    assert 0 < metrics["read"] < 1.3 * len(tables) * len(keys) * row_group_size


def test_warehouse_can_adopt_and_append_to_bucketed_library(
    spark, sample_folder, arranged_folder, warehouse
):
    loans_df = open_library(spark, sample_folder).loans
    snapshot = (
        warehouse.adopt(arranged_folder).latest().commit({"loans": Append(loans_df)})
    )
    assert_same_rows(records(snapshot.library.loans), records(loans_df) * 2)


def test_bucketed_write_preserves_rows_and_rejects_overwrite(
    spark, sample_folder, arranged_folder
):
    unbucketed, bucketed = (
        open_library(spark, folder) for folder in (sample_folder, arranged_folder)
    )
    for name in STORED_SCHEMAS:
        assert_same_rows(records(bucketed.table(name)), records(unbucketed.table(name)))
    with pytest.raises(FileExistsError):
        write_bucketed_library(unbucketed, arranged_folder)
