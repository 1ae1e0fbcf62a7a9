"""End-to-end tests that run jobs through the CLI against input and output folders."""

import pytest

from duecard import Warehouse, open_library
from duecard.cli import main
from duecard.desk.closing import LEDGER
from duecard.registry import named_queries
from tests.support.calls import (
    make_checkout_request,
    add_sequence_numbers,
    make_request,
)
from tests.support.serial_loading import load_by_statement
from tests.support.tables import read_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_load_and_query_report_expected_row_counts(
    spark, odd_folder, warehouse, tmp_path, capsys
):
    _, tables = load_by_statement(read_tables(odd_folder)["import_rows"])

    main(["load", odd_folder, warehouse.root])
    main(
        [
            "query",
            "table_row_counts",
            warehouse.root,
            "--output",
            str(tmp_path / "counts"),
        ]
    )

    expected_counts = {name: len(rows) for name, rows in tables.items()}
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(f"|{name}|{count}|" in stdout for name, count in expected_counts.items())
    assert (
        dict(spark.read.parquet(str(tmp_path / "counts")).collect()) == expected_counts
    )


def test_daily_pipeline_runs_end_to_end(spark, odd_folder, warehouse, tmp_path):
    published = Warehouse(spark, str(tmp_path / "published"))
    for command in (
        ["adopt", odd_folder, warehouse.root],
        ["upsert-members", odd_folder, warehouse.root],
        ["close-days", odd_folder, warehouse.root, "--through", "2026-06-01"],
        ["serve", odd_folder, warehouse.root, "--kind", "payment"],
        ["rebuild-status", warehouse.root],
        ["consolidate", warehouse.root],
        ["archive", warehouse.root, "--before", "2000-01-01"],
        ["update-history", warehouse.root, warehouse.root],
        ["compact", warehouse.root, "fines"],
        ["publish-reports", warehouse.root, published.root, "--as-of", "2026-06-01"],
        ["publish-facts", warehouse.root, published.root],
        ["refresh-summaries", warehouse.root, published.root],
        ["show", published.root],
        [
            "show",
            published.root,
            "circulation_facts",
            "--output",
            str(tmp_path / "facts"),
        ],
        ["export-catalog", warehouse.root, str(tmp_path / "catalog")],
    ):
        main(command)

    num_loans = open_library(spark, warehouse.root).loans.count()
    assert (
        num_loans
        == len(read_tables(odd_folder)["loans"])
        + LEDGER.read(warehouse.latest()).first().loans_opened
    )
    assert published.latest().table("circulation_facts").count() == num_loans
    assert spark.read.parquet(str(tmp_path / "facts")).count() == num_loans
    with pytest.raises(SystemExit, match="no table circulation_facts"):
        main(["show", published.root, "circulation_facts", "--version", "1"])


def test_seed_script_pipeline_runs_end_to_end(
    spark, make_folder, warehouse, tmp_path, capsys
):
    # All personal data is synthetic.
    (tmp_path / "seed").mkdir()
    (tmp_path / "seed" / "all.sql").write_text(
        """INSERT INTO employees (name, job_title) VALUES ('Eva', 'Mostrador');
        INSERT INTO members (name, phone, email) VALUES ('Bo', '', 'bo@example.org'), ('Cy', '', 'cy@example.org');
        INSERT INTO copies (copy_number, status, shelf, book_id) VALUES (1, 'Disponible', 'A', 404);"""
    )
    requests = [
        make_checkout_request(1, 1),
        make_request("reservation", member_id=2, copy_id=1),
        make_request("return", origin_seq=1),
    ]
    input_dir = make_folder(desk_journal=add_sequence_numbers(requests))
    bucketed_dir = str(tmp_path / "arranged")
    for command in (
        ["import-seed", str(tmp_path / "seed"), warehouse.root],
        ["close-months", input_dir, warehouse.root, "--through", "2026-06-01"],
        ["serve-journal", input_dir, warehouse.root],
        ["arrange", warehouse.root, bucketed_dir, "--buckets", "2"],
        ["fill-reservations", bucketed_dir, warehouse.root],
        ["list-violations", bucketed_dir, warehouse.root],
    ):
        main(command)

    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        line in stdout
        for line in (
            "|members|2|",
            "month:2026-06-01",
            "|assigned|1|",
            "|unknown_key|1|",
        )
    )
    assert open_library(spark, bucketed_dir).loan_returns.count() == 1


def test_insert_assigns_ids_by_order_column(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "rows")
    spark.createDataFrame(
        [(2, "Sur"), (1, "Norte"), (3, None)], "n int, name string"
    ).write.parquet(input_dir)

    main(["insert", "publishers", input_dir, warehouse.root, "--order", "n"])

    assert dict(warehouse.latest().library.publishers.collect()) == {
        1: "Norte",
        2: "Sur",
    }
