"""Test that staged lines are parsed strictly and that loads match the per-statement and per-line serial references."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from duecard import Library, Policy, open_library
from duecard.loading import queries
from duecard.loading.branches import MERGE_LOG, merge_branch
from duecard.loading.inserts import (
    MEMBER_CHANGES,
    REFUSED_INSERTS,
    insert_rows,
    upsert_members,
)
from duecard.loading.integrity import constraint_violations
from duecard.loading.lines import parse_lines, extract_table_rows
from duecard.loading.quarantine import QUARANTINE, load_with_quarantine
from duecard.loading.statements import ROW_COUNTS, load_statements
from duecard.schema import STORED_SCHEMAS, TABLES
from duecard.sources.library import read_table
from duecard.sources.scratch import materialize
from tests.support.serial_loading import (
    load_by_line,
    load_by_statement,
    parse_staged_line,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    read_tables,
    records,
    collect_tuples,
)


def staged(*statements):
    """Build staged lines from (table name, *rows) tuples. Each row lists its values in schema order."""
    lines = [
        (statement_id, name, json.dumps(dict(zip(TABLES[name].columns, map(str, row)))))
        for statement_id, (name, *rows) in enumerate(statements, 1)
        for row in rows
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def count_constraint_violations(library):
    return {
        (table, name): count
        for table, name, count in collect_tuples(constraint_violations(library))
        if count
    }


def test_parsing_and_validation_match_python_reference(spark, any_folder):
    expected = [
        (line, *parse_staged_line(line))
        for line in read_tables(any_folder)["import_rows"]
    ]

    parsed_df = materialize(parse_lines(read_table(spark, any_folder, "import_rows")))

    expected_errors = [
        {"line_id": line["line_id"], "fault": error} for line, error, _ in expected
    ]
    assert_same_rows(records(parsed_df.select("line_id", "fault")), expected_errors)
    for name, table in TABLES.items():
        valid_rows = [
            {"line_id": line["line_id"], **row}
            for line, _, row in expected
            if row and line["table_name"] == name
        ]
        assert_same_rows(
            records(
                extract_table_rows(parsed_df.filter("fault IS NULL"), table, "line_id")
            ),
            valid_rows,
        )


def test_payload_must_be_single_complete_json_object(spark, make_folder):
    # Synthetic payloads, including deliberately malformed ones.
    valid = '{"author_id": "1", "name": "a}\\"]"}'
    readable = [valid, f"\n {valid}\t", '{"n\\u0061me":"","author_id":"-0"}']
    unreadable = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        f"{valid}}}",
        f"{valid},",
        f"{valid} x",
        valid * 2,
    ]
    unreadable += [
        f"{valid},{valid}",
        f'{valid},{{"end":"0"}}]',
        "{'author_id': '1'}",
        '{"name": "a",}',
        '{"name": "\t"}',
    ]
    lines = [
        (n, 1, "authors", payload) for n, payload in enumerate(readable + unreadable)
    ]

    parsed_df = parse_lines(
        read_table(spark, make_folder(import_rows=lines), "import_rows")
    ).orderBy("line_id")

    assert [row.fault for row in parsed_df.collect()] == [None] * len(readable) + [
        "unreadable"
    ] * len(unreadable)


def test_undeclared_fields_have_no_length_limit(spark, make_folder):
    declared = {"author_id": "1", "name": 'a": "b'}
    extra_fields = [
        {"note": "x" * 25_000_000},
        {'n"\\é' * 30_000: "x", 'n"\\é' * 30_001: None},
        {"note": '": ' * 30_000},
    ]
    payloads = [json.dumps(extra | declared) for extra in extra_fields]
    # The last two are deliberately corrupted.
    payloads += [payloads[2][:-30], payloads[1].replace('": "x"', '\t": "x"')]
    folder = make_folder(
        import_rows=[(n, 1, "authors", payload) for n, payload in enumerate(payloads)]
    )

    rows = sorted(collect_tuples(queries.table_scan(spark, folder, "authors")))

    assert rows == [
        *((n, 1, 'a": "b', False) for n in range(3)),
        (3, None, None, True),
        (4, None, None, True),
    ]


def test_bulk_load_matches_serial_reference(spark, any_folder):
    expected, _ = load_by_statement(read_tables(any_folder)["import_rows"])
    assert_same_rows(records(queries.bulk_load(spark, any_folder)), expected)


def test_load_with_quarantine_matches_serial_reference(spark, any_folder):
    expected, _ = load_by_line(read_tables(any_folder)["import_rows"])
    assert_same_rows(records(queries.load_with_quarantine(spark, any_folder)), expected)


@pytest.mark.parametrize(
    "load, serial",
    [(load_statements, load_by_statement), (load_with_quarantine, load_by_line)],
)
def test_load_writes_expected_tables_and_is_idempotent(
    spark, odd_folder, warehouse, stop_at_commit, load, serial
):
    lines = read_tables(odd_folder)["import_rows"]
    report, expected = serial(lines)
    stop_at_commit(after_publishing=True)
    with pytest.raises(InterruptedError):
        load(warehouse, read_table(spark, odd_folder, "import_rows"))

    snapshot = load(warehouse, read_table(spark, odd_folder, "import_rows"))

    library = open_library(spark, warehouse.root)
    for name, rows in expected.items():
        assert rows
        assert_same_rows(records(library.table(name)), rows)
    assert count_constraint_violations(library) == {}
    if load is load_statements:
        assert dict(collect_tuples(snapshot.table(ROW_COUNTS))) == {
            name: len(rows) for name, rows in expected.items()
        }
    else:
        payloads = {line["line_id"]: line["payload"] for line in lines}
        rejected = [
            row | {"payload": payloads[row["line_id"]]}
            for row in report
            if row["outcome"] != "loaded"
        ]
        assert_same_rows(records(snapshot.table(QUARANTINE)), rejected)


def test_keys_from_failed_statement_can_be_reused(spark, make_folder):
    lines = staged(
        ("authors", (1, "a"), (2, "b")),
        ("authors", (2, "b"), (3, "c")),
        ("authors", (3, "c"), (4, "d")),
        ("authors", (5, "e"), ("05", "e")),
        ("authors", (5, "e")),
    )
    report_df = queries.bulk_load(spark, make_folder(import_rows=lines)).orderBy(
        "statement_id"
    )
    assert [row.loaded for row in report_df.collect()] == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_counts_every_injected_constraint_violation(spark, make_folder):
    # The personal data and its constraint violations are synthetic.
    folder = make_folder(
        catalog_names=[(1, "category", "c" * 51), (2, "publisher", None)],
        members=[
            (1, "Ana", "1" * 16, "a@example.org"),
            (1, "Bo", "", "A@example.org"),
            (2, "Cy", "", "a@example.org"),
        ],
        books=[(1, "Mar", 999, 1, 1)],
        fines=[(1, Decimal("-0.01"), None, None)],
    )
    assert count_constraint_violations(Library.from_folder(spark, folder)) == {
        ("catalog_names", "length:name"): 1,
        ("catalog_names", "not_null:name"): 1,
        ("members", "length:phone"): 1,
        ("members", "primary_key:member_id"): 2,
        ("members", "unique:email"): 2,
        ("books", "check:publication_year"): 1,
        ("books", "foreign_key:publisher_id"): 1,
        ("fines", "check:fine_amount"): 1,
        ("fines", "not_null:return_id"): 1,
    }


def test_insert_applies_defaults_and_enforces_unique_constraints(
    spark, make_folder, warehouse
):
    day = date(2026, 1, 1)
    warehouse.adopt(
        make_folder(
            loan_returns=[(n, day, n) for n in (1, 2, 3)],
            fines=[(7, Decimal("1.00"), True, 1)],
        )
    )
    rows = [
        (1, 1, "2"),
        (2, 2, "-1"),
        (2, 3, "0.005"),
        (2, 4, "4"),
        (404, 5, "5"),
        (3, 6, "100000000"),
    ]

    insert_rows(
        warehouse,
        "fines",
        spark.createDataFrame(rows, "return_id long, n int, amount string"),
        "n",
    )
    explicit_null_df = spark.createDataFrame(
        [(3, 1, 6, None)], "return_id long, n int, amount int, paid boolean"
    )
    fines_df = insert_rows(warehouse, "fines", explicit_null_df, "n").library.fines

    assert sorted(collect_tuples(fines_df)) == [
        (7, 1, True, 1),
        (8, Decimal("0.01"), False, 2),
        (9, 6, None, 3),
    ]


def test_rejected_inserts_report_violated_constraint(spark, make_folder, warehouse):
    day = date(2026, 1, 1)
    warehouse.adopt(
        make_folder(
            loan_returns=[(1, day, 1), (2, day, 2)],
            fines=[(7, Decimal("1.00"), True, 1)],
        )
    )
    cases = [
        (2, "x", "type:amount"),
        (None, "1", "not_null:return_id"),
        (2, "-1", "check:fine_amount"),
        (404, "1", "foreign_key:return_id"),
        (1, "1", "unique:return_id"),
        (2, "1", None),
        (2, "1", "unique:return_id"),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    input_df = spark.createDataFrame(rows, "n int, return_id long, amount string")

    snapshot = insert_rows(warehouse, "fines", input_df, "n")

    rejected = {
        json.loads(row.offered)["n"]: row.constraint_name
        for row in snapshot.table(REFUSED_INSERTS).collect()
    }
    assert rejected == {
        n: constraint for n, (*_, constraint) in enumerate(cases) if constraint
    }
    assert snapshot.library.fines.count() == 2


def test_insert_with_effects_updates_copy_status_and_fines_late_return(
    spark, make_folder, warehouse
):
    # All personal data is synthetic.
    people = {
        "employees": [(1, "Eva", "Mostrador")],
        "members": [(1, "Bo", "", "bo@example.org")],
    }
    warehouse.adopt(make_folder(copies=[(1, 1, "Disponible", "A", 1)], **people))
    row = {
        "n": 1,
        "loan_date": "2026-01-01",
        "due_date": "2026-01-08",
        "return_date": "2026-01-11",
    }
    input_df = spark.createDataFrame(
        [row | dict.fromkeys(["member_id", "copy_id", "employee_id", "loan_id"], 1)]
    )

    after_loan = insert_rows(
        warehouse, "loans", input_df, "n", effects=Policy()
    ).library
    after_return = insert_rows(
        warehouse, "loan_returns", input_df, "n", effects=Policy()
    ).library

    assert (after_loan.copies.first().status, after_return.copies.first().status) == (
        "Prestado",
        "Disponible",
    )
    assert collect_tuples(after_return.fines) == [(1, 3, False, 1)]


def test_insert_supports_catalog_names_and_composite_keys(
    spark, make_folder, warehouse
):
    warehouse.adopt(
        make_folder(
            catalog_names=[(5, "category", "Novela")], books=[(1, "Mar", 2000, 5, 5)]
        )
    )
    insert_rows(
        warehouse,
        "authors",
        spark.createDataFrame([(1, "x" * 101), (2, "Ana")], "n int, name string"),
        "n",
    )
    book_authors_df = spark.createDataFrame(
        [(1, 1, 6), (2, 1, 6), (3, 1, 5)], "n int, book_id long, author_id long"
    )

    library = insert_rows(warehouse, "book_authors", book_authors_df, "n").library

    assert collect_tuples(library.authors) == [(6, "Ana")]
    assert collect_tuples(library.book_authors) == [(1, 6)]


def test_upsert_members_is_idempotent(spark, odd_folder, warehouse):
    lines_df = read_table(spark, odd_folder, "import_rows")
    first = upsert_members(warehouse.adopt(odd_folder), lines_df)
    second = upsert_members(warehouse, lines_df)

    assert {row.action for row in first.table(MEMBER_CHANGES).collect()} == {
        "inserted",
        "updated",
    }
    assert second.table(MEMBER_CHANGES).isEmpty()
    assert_same_rows(records(second.library.members), records(first.library.members))
    assert_same_rows(
        records(spark.read.parquet(*first.folders("members"))),
        records(first.library.members),
    )


def test_merge_reuses_existing_rows_and_remaps_foreign_keys(
    spark, make_folder, warehouse
):
    # All personal data is synthetic.
    folder = make_folder(
        catalog_names=[
            (10, "category", "Novela"),
            (11, "publisher", "Sur"),
            (12, "author", "Ana Páez"),
        ],
        members=[(20, "Bo", "1", "bo@example.org")],
        books=[(30, "El mar", 1990, 10, 11)],
        book_authors=[(30, 12)],
        copies=[(40, 2, "Disponible", "A", 30)],
        import_rows=staged(
            ("categories", (1, "NOVELA")),
            ("publishers", (1, " sur")),
            ("authors", (1, "ana  pa\u0301ez"), (2, "Cy"), (3, "cy")),
            ("employees", (1, "Di", "Mostrador")),
            (
                "members",
                (1, "Bob", "2", "Bo@example.org "),
                (2, "Ed", "3", "ed@example.org"),
            ),
            ("books", (1, "el mar", 1990, 1, 1), (2, "El mar", 2020, 1, 1)),
            ("book_authors", (1, 1), (2, 2), (2, 3)),
            (
                "copies",
                (1, 1, "Disponible", "B", 1),
                (2, 1, "Disponible", "B", 2),
                (3, 1, "Disponible", "B", 404),
            ),
            (
                "loans",
                (1, "2026-01-01", "2026-01-02", 1, 1, 1),
                (2, "2026-01-01", "2026-01-02", 2, 2, 1),
            ),
            ("loan_returns", (9, "2026-01-03", 2)),
            ("fines", (9, "1", "false", 9)),
        ),
    )
    merged = merge_branch(
        warehouse.adopt(folder), read_table(spark, folder, "import_rows"), "north"
    )

    library = merged.library
    assert sorted(collect_tuples(library.authors)) == [(12, "Ana Páez"), (13, "Cy")]
    assert sorted(collect_tuples(library.books)) == [
        (30, "El mar", 1990, 10, 11),
        (31, "El mar", 2020, 10, 11),
    ]
    assert sorted(collect_tuples(library.book_authors)) == [(30, 12), (31, 13)]
    assert sorted(collect_tuples(library.copies))[1:] == [
        (41, 3, "Prestado", "B", 30),
        (42, 1, "Disponible", "B", 31),
    ]
    assert sorted(
        collect_tuples(library.loans.select("loan_id", "member_id", "copy_id"))
    ) == [(1, 20, 41), (2, 21, 42)]
    assert collect_tuples(library.fines) == [(1, 1, False, 1)]
    action_counts = Counter(row.action for row in merged.table(MERGE_LOG).collect())
    assert action_counts == {"inserted": 11, "reused": 8, "unknown_key": 1}


def test_merge_does_not_deduplicate_on_employee_name_blank_email_or_title_alone(
    spark, make_folder, warehouse
):
    # All personal data is synthetic.
    folder = make_folder(
        catalog_names=[
            (10, "category", "Poesía"),
            (11, "publisher", "Sur"),
            (12, "author", "Ana"),
        ],
        employees=[(1, "Di", "Mostrador")],
        members=[(20, "Bo", "1", "")],
        books=[(30, "Poems", 9999, 10, 11)],
        book_authors=[(30, 12)],
        import_rows=staged(
            ("categories", (1, "Poesía")),
            ("publishers", (1, "Sur")),
            ("authors", (1, "Zed"), (2, "Ana")),
            ("employees", (1, "Di", "Mostrador"), (2, "Di", "Mostrador")),
            ("members", (1, "Cy", "2", ""), (2, "Ed", "3", " ")),
            ("books", *((book_id, "Poems", 9999, 1, 1) for book_id in (1, 2, 3))),
            ("book_authors", (1, 1), (2, 1), (2, 2), (3, 2)),
        ),
    )
    lines_df = read_table(spark, folder, "import_rows")

    library = merge_branch(warehouse.adopt(folder), lines_df, "north").library

    assert library.employees.count() == 3
    assert sorted(collect_tuples(library.members.select("name", "email"))) == [
        ("Bo", ""),
        ("Cy", "member-21@email.invalid"),
        ("Ed", " "),
    ]
    assert sorted(collect_tuples(library.book_authors)) == [
        (30, 12),
        (31, 13),
        (32, 12),
        (32, 13),
    ]
    with pytest.raises(ValueError, match="another dump"):
        merge_branch(warehouse, lines_df.filter("line_id > 1"), "north")


def test_merge_logs_every_line_preserves_constraints_and_is_idempotent(
    spark, sample_folder, warehouse
):
    before = read_tables(sample_folder)
    lines_df = read_table(spark, sample_folder, "import_rows")
    merged = merge_branch(warehouse.adopt(sample_folder), lines_df, "all")

    log = records(merged.table(MERGE_LOG))
    outcomes = [
        (
            row["line_id"],
            "loaded" if row["action"] in ("inserted", "reused") else row["action"],
        )
        for row in log
    ]
    assert sorted(outcomes) == [
        (row["line_id"], row["outcome"])
        for row in load_by_line(before["import_rows"])[0]
    ]
    after = {name: records(merged.library.table(name)) for name in STORED_SCHEMAS}
    assert all(
        to_multiset(before[name]) <= to_multiset(rows) for name, rows in after.items()
    )
    num_added = sum(len(rows) - len(before[name]) for name, rows in after.items())
    assert num_added == sum(row["action"] == "inserted" for row in log)
    assert count_constraint_violations(merged.library) == {}
    assert merge_branch(warehouse, lines_df, "all").version == merged.version


def test_merge_of_empty_inputs_returns_no_rows(spark, empty_folder):
    assert queries.merge_branch_library(spark, empty_folder).isEmpty()
