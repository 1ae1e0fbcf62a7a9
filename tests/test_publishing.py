"""Test published reports, extracts and summaries."""

import json
from datetime import date
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from duecard import open_library
from duecard.definitions import load_sql_definition
from duecard.publishing import extracts, queries, seed, summaries
from duecard.schema import CATALOG_KINDS, TABLES
from tests.support.tables import (
    assert_equals_sql,
    read_tables,
    records,
    run_sql,
    collect_tuples,
)

EXACT_READERS_SQL = """
    SELECT category_id, period_key, count(*) AS loan_count, count(DISTINCT member_id) AS readers
    FROM (
        SELECT *, unnest([strftime(loan_date, '%Y-%m'), strftime(loan_date, '%Y'), 'all']) AS period_key
        FROM loans JOIN copies USING (copy_id) JOIN books USING (book_id)
    )
    GROUP BY ALL
    ORDER BY ALL
"""


def assert_close_to_exact_readers(estimates_df, folder):
    exact_rows = run_sql(folder, EXACT_READERS_SQL).to_pylist()
    assert records(estimates_df.orderBy("category_id", "period_key")) == [
        row | {"readers": pytest.approx(row["readers"], rel=0.03, abs=1)}
        for row in exact_rows
    ]


def test_republishing_one_month_of_facts_rewrites_only_that_partition(
    spark, odd_folder, warehouse
):
    library = open_library(spark, odd_folder)
    original_folders = extracts.publish_facts(library, warehouse).folders(
        extracts.FACTS
    )
    republished = extracts.publish_facts(library, warehouse, [date(2026, 2, 14)])

    rewritten_folders = set(republished.folders(extracts.FACTS)) - set(original_folders)
    assert [Path(folder).name for folder in rewritten_folders] == [
        "loan_month=2026-02-01"
    ]
    assert_equals_sql(
        republished.table(extracts.FACTS),
        odd_folder,
        load_sql_definition(queries.circulation_facts),
    )


def test_catalog_is_exported_as_plain_json_lines(spark, odd_folder, tmp_path):
    extracts.export_catalog(open_library(spark, odd_folder), str(tmp_path / "catalog"))

    lines = [
        line
        for file in (tmp_path / "catalog").glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    exported = sorted(
        (json.loads(line.decode("utf-8")) for line in lines),
        key=lambda book: book["book_id"],
    )
    assert (
        exported
        == run_sql(
            odd_folder,
            f"{load_sql_definition(queries.catalog_export)} ORDER BY book_id",
        ).to_pylist()
    )


def test_repeated_and_interrupted_refreshes_count_each_loan_once(
    spark, odd_folder, warehouse, stop_at_commit
):
    library = open_library(spark, odd_folder)
    for max_loan_id in (100, 100, 50, 900):
        summaries.refresh_monthly_book_loans(library, warehouse, max_loan_id)
    for after_publishing in (False, True):
        stop_at_commit(after_publishing)
        with pytest.raises(InterruptedError):
            summaries.refresh_monthly_book_loans(library, warehouse, 2**40)

    summary_df = summaries.MONTHLY_LOANS.read(
        summaries.refresh_monthly_book_loans(library, warehouse)
    )

    assert_equals_sql(
        summary_df, odd_folder, load_sql_definition(queries.refresh_monthly_book_loans)
    )


def test_reader_estimates_are_close_to_the_exact_counts(spark, any_folder):
    assert_close_to_exact_readers(
        queries.approx_active_readers(spark, any_folder), any_folder
    )


def test_reader_sketches_can_be_refreshed_incrementally(spark, odd_folder, warehouse):
    library = open_library(spark, odd_folder)
    summaries.publish_reader_sketches(library, warehouse)
    refreshed = summaries.publish_reader_sketches(
        library, warehouse, since=date(2026, 2, 20)
    )
    assert_close_to_exact_readers(
        summaries.estimate_active_readers(refreshed), odd_folder
    )


def index_rows_by_position(tables):
    """Return each table's expected export rows in key order.

    Single-column primary keys are dropped, and foreign keys are replaced with the parent row's 1-based position.
    """
    exported, positions = {}, {}
    for name, table in TABLES.items():
        catalog_rows = (
            (row["name_id"], row["name"])
            for row in tables["catalog_names"]
            if row["kind"] == CATALOG_KINDS[name]
        )
        rows = (
            [dict(zip(table.columns, row)) for row in catalog_rows]
            if name in CATALOG_KINDS
            else tables[name]
        )
        rows = [
            row
            for row in rows
            if all(row[fk.name] in positions[fk.parent] for fk in table.links)
        ]
        rows.sort(key=itemgetter(*table.key))
        positions[name] = {
            row[table.key[0]]: position for position, row in enumerate(rows, 1)
        }
        fields = table.fields[table.key_width == 1 :]
        exported[name] = [
            tuple(
                positions[f.parent][row[f.name]] if f.parent else row[f.name]
                for f in fields
            )
            for row in rows
        ]
    return exported


def literal(value):
    if isinstance(value, str | date):
        return "'" + str(value).replace("'", "''") + "'"
    return "NULL" if value is None else str(value).upper()


def test_seed_script_populates_database_with_auto_increment_ids(
    spark, any_folder, warehouse
):
    expected = index_rows_by_position(read_tables(any_folder))

    exported = seed.export_seed(
        open_library(spark, any_folder), warehouse, rows_per_statement=70
    )

    expected_seed_rows = [
        (name, n, f"({', '.join(map(literal, row))})")
        for name in TABLES
        for n, row in enumerate(expected[name], 1)
    ]
    assert sorted(collect_tuples(exported.table(seed.SEED_ROWS))) == sorted(
        expected_seed_rows
    )
    counts = {
        name: counts
        for name, *counts in collect_tuples(exported.table(seed.SEED_COUNTS))
    }
    assert counts["fines"] == [
        len(expected["fines"]),
        len(read_tables(any_folder)["fines"]) - len(expected["fines"]),
    ]
    with duckdb.connect() as conn:
        for name, table in TABLES.items():
            columns = ", ".join(
                f"{field.name} {field.type}"
                for field in table.fields[table.key_width == 1 :]
            )
            conn.sql(f"CREATE SEQUENCE {name}_ids")
            conn.sql(
                f"CREATE TABLE {name} (id int DEFAULT nextval('{name}_ids'), {columns})"
            )
        for file in sorted(Path(seed.script_folder(exported)).glob("*/part-*")):
            conn.execute(file.read_bytes().decode())
        for name, rows in expected.items():
            assert conn.sql(f"FROM {name} ORDER BY id").fetchall() == [
                (n, *row) for n, row in enumerate(rows, 1)
            ]
