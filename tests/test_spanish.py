"""Test importing a database with Spanish table and column names, and running its SQL unmodified."""

import csv

import pytest

from duecard import open_library
from duecard.cli import main
from duecard.sources.spanish import SPANISH_NAMES, read_csv_export
from tests.support.tables import assert_same_rows, records, run_sql, collect_tuples


def export(path, columns, rows):
    """Write rows as a database-style CSV export: booleans as t/f, strings quoted and nulls as empty fields."""
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerow(columns)
        for row in rows:
            print(*map(as_exported, row), sep=",", file=file)


def as_exported(value):
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if value is None else "ft"[value] if isinstance(value, bool) else value


def test_csv_import_replaces_existing_library_without_data_loss(
    spark, odd_folder, warehouse, tmp_path
):
    original = open_library(spark, odd_folder)
    for name, (spanish_name, columns) in SPANISH_NAMES.items():
        export(
            tmp_path / f"{spanish_name}.csv",
            columns,
            collect_tuples(original.table(name)),
        )

    main(["import-csv", str(tmp_path), warehouse.adopt(odd_folder).root])

    imported = open_library(spark, warehouse.root)
    for name in SPANISH_NAMES:
        assert_same_rows(records(imported.table(name)), records(original.table(name)))


def test_csv_reader_preserves_special_characters_and_rejects_mismatched_header(
    spark, tmp_path
):
    authors = [
        (str(author_id), name)
        for author_id, name in enumerate(["", " a ", 'b,"c"', "d\ne", "f\\"])
    ]
    export(tmp_path / "autor.csv", ["id_autor", "nombre"], authors)
    export(tmp_path / "editorial.csv", ["nombre", "id_editorial"], [("Sur", 1)])

    assert collect_tuples(read_csv_export(spark, str(tmp_path), "autor")) == authors
    with pytest.raises(Exception, match="editorial.csv"):
        read_csv_export(spark, str(tmp_path), "editorial").collect()


def test_cli_runs_sql_with_spanish_names(spark, odd_folder, tmp_path):
    spanish_sql = """
        SELECT ubicacion AS shelf, max(fecha_reserva) AS latest
        FROM reserva JOIN ejemplar USING (id_ejemplar) GROUP BY ubicacion"""

    main(["sql", odd_folder, spanish_sql, "--output", str(tmp_path / "result")])

    english_sql = "SELECT shelf, max(reservation_date) AS latest FROM reservations JOIN copies USING (copy_id) GROUP BY shelf"
    assert_same_rows(
        records(spark.read.parquet(str(tmp_path / "result"))),
        run_sql(odd_folder, english_sql).to_pylist(),
    )
