"""Test that loading a seed script matches running it in a database, regardless of file split boundaries."""

import re
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from duecard import Warehouse, open_library
from duecard.loading.script import ScriptParseError, load_script
from duecard.loading.statements import ROW_COUNTS
from duecard.operators.ordered import POSITION
from duecard.publishing.seed import SEED_ROWS, export_seed, script_folder
from duecard.sources.sql_text import read_clauses
from tests.support.tables import assert_same_rows, records, collect_tuples


@pytest.fixture
def script(tmp_path):
    def write_script(*texts):
        (tmp_path / "script").mkdir()
        for index, text in enumerate(texts):
            (tmp_path / "script" / f"{index:03}.sql").write_bytes(text.encode())
        return str(tmp_path / "script")

    return write_script


def test_read_clauses_matches_sequential_parsing(
    spark, script, configure, many_partitions
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    fragments = ["'", "'", "--", "-", "\n", "\n", "\r", ")", ";", "é", "\\", " "]
    texts = [
        "".join(Random(seed).choices(fragments, k=3_000)) + "\n" for seed in range(3)
    ]
    expected = [""]
    for token in re.findall(r"'[^']*'?|--[^\n]*|.", "".join(texts), re.DOTALL):
        expected[-1] += "" if token.startswith("--") else token
        expected += [""] * (token in ");")

    assert [
        row.text
        for row in read_clauses(spark, script(*texts)).orderBy(POSITION).collect()
    ] == expected


def test_script_with_spanish_names_gets_sequential_ids_across_statements_and_files(
    script, warehouse
):
    special_chars = "it's -- no (comment);\r\n\n\\'"
    folder = script(
        f"""﻿BEGIN; -- the authors' list
        UPDATE ejemplar SET estado = 'Perdido (?)' WHERE id_ejemplar IN (1, 2, 404);
        INSERT INTO autor (nombre) VALUES ('{special_chars.replace("'", "''")}'), ('NULL'),(NULL);;
        insert into Ejemplar (id_libro, ESTADO, numero_ejemplar) values (7, 'a', 1), (7, 'b', -2), -- it's two
            (
              8, 'c', 3
            );""",
        """INSERT INTO authors (name) VALUES ('');
        INSERT INTO multa (monto, id_devolucion) VALUES (1.5, 9); INSERT INTO fines (paid) VALUES (TRUE), (null);
        INSERT INTO devolucion (fecha_devolucion, id_prestamo) VALUES ('2024-02-29', 3);
        UPDATE copies SET status = 'Prestado' WHERE copy_id IN (2);
        SELECT 'autor' AS tabla, COUNT(*) AS total, MAX(LENGTH(nombre)) FROM autor; COMMIT;""",
    )

    loaded = load_script(warehouse, folder)

    rows = {
        name: sorted(collect_tuples(loaded.table(name)))
        for name, total in collect_tuples(loaded.table(ROW_COUNTS))
        if total
    }
    assert rows == {
        "authors": [(1, special_chars), (2, "NULL"), (3, None), (4, "")],
        "copies": [
            (1, 1, "Perdido (?)", None, 7),
            (2, -2, "Prestado", None, 7),
            (3, 3, "c", None, 8),
        ],
        "loan_returns": [(1, date(2024, 2, 29), 3)],
        "fines": [
            (1, Decimal("1.50"), False, 9),
            (2, None, True, None),
            (3, None, None, None),
        ],
    }


# These statements are intentionally malformed or unsupported.
@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO authors (name) VALUES ('a')",
        "INSERT INTO authors (name) VALUES ('a);",
        "INSERT INTO authors (name) VALUES ('a') ('b');",
        "INSERT INTO authors (name) VALUES ('a', 'b');",
        "INSERT INTO authors (author_id, name) VALUES (1, 'a');",
        "INSERT INTO poets (name) VALUES ('a');",
        "INSERT INTO loan_returns (return_date) VALUES ('2025-02-29');",
        "UPDATE copies SET status = 'a' WHERE copy_id IN (one);",
        "SELECT 'open; INSERT INTO fines (amount) VALUES (1);",
        "SELECT COUNT(*) FROM authors; DELETE FROM authors;",
    ],
)
def test_invalid_statement_raises_and_publishes_nothing(script, warehouse, statement):
    with pytest.raises(ScriptParseError, match="001.sql"):
        load_script(
            warehouse, script("INSERT INTO authors (name) VALUES ('sound');", statement)
        )
    assert warehouse.latest().version == 0


def test_seed_script_round_trip_preserves_rows(spark, odd_folder, warehouse):
    exported = export_seed(
        open_library(spark, odd_folder), Warehouse.scratch(spark), rows_per_statement=7
    )
    loaded = load_script(warehouse, script_folder(exported))
    reexported = export_seed(loaded.library, Warehouse.scratch(spark))
    assert_same_rows(
        records(reexported.table(SEED_ROWS)), records(exported.table(SEED_ROWS))
    )
