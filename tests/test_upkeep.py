"""Tests for recovery, consolidation, archiving and status history against row-by-row reference implementations."""

from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from duecard import open_library
from duecard.definitions import load_sql_definition
from duecard.plans.queries import duplicate_books, duplicate_member_groups
from duecard.schema import (
    CATALOG_KINDS,
    STORED_KEYS,
    STORED_SCHEMAS,
    TABLES,
    Field,
    Table,
)
from duecard.sources.library import read_table
from duecard.upkeep import queries, recovery
from duecard.upkeep.consolidation import CHANGE_LOG, consolidate
from duecard.upkeep.history import STATUS_HISTORY, update_status_history
from tests.support.serial_loading import CHECK_CONSTRAINTS
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    records,
    run_sql,
    collect_tuples,
)

CATALOG_TABLE = Table(
    "catalog_names",
    (Field("name_id", "bigint"), Field("kind", "string"), Field("name", "string", 100)),
)


def restore_serially(tables):
    """Insert valid recovered rows into `tables` in place, one at a time, and return the outcome report."""
    recovered_rows = [
        row
        for _, row in sorted(
            {row["row_id"]: row for row in tables["recovered_rows"]}.items()
        )
    ]
    outcomes = {row["row_id"]: ("unknown_table", None) for row in recovered_rows}
    existing_keys = set()
    for table in (TABLES.get(name, CATALOG_TABLE) for name in STORED_SCHEMAS):
        existing_rows = {tuple(row.values()) for row in tables[table.name]}
        existing_keys.update(
            key
            for row in tables[table.name]
            for key in get_unique_keys(table, row).values()
        )
        for recovered_row in (
            row for row in recovered_rows if row["table_name"] == table.name
        ):
            row = {name: recovered_row[name] for name in table.columns}
            limits = {
                f.name: 50 if row.get("kind") == "category" else f.limit
                for f in table.fields
                if f.limit
            }
            row |= {
                name: row[name][:n] + row[name][n:].rstrip(" ")
                for name, n in limits.items()
                if row[name]
            }
            errors = [("already_stored", None)] * (tuple(row.values()) in existing_rows)
            errors += [
                ("too_long", name)
                for name, limit in limits.items()
                if len(row[name] or "") > limit
            ]
            errors += [
                ("null_value", f.name)
                for f in table.fields
                if f.required and row[f.name] is None
            ]
            errors = errors or [("check_failed", None)] * (
                not CHECK_CONSTRAINTS.get(table.name, bool)(row)
            )
            errors += [
                (name, None)
                for name, key in get_unique_keys(table, row).items()
                if key in existing_keys
            ]
            parents = {
                fk.name: (CATALOG_KINDS.get(fk.parent, fk.parent), row[fk.name])
                for fk in table.links
            }
            errors += [
                ("unknown_key", name)
                for name, parent in parents.items()
                if parent not in existing_keys
            ]
            outcomes[recovered_row["row_id"]] = [*errors, ("inserted", None)][0]
            if not errors:
                existing_keys.update(get_unique_keys(table, row).values())
                tables[table.name].append(row)
    return [
        (row["row_id"], row["table_name"], *outcomes[row["row_id"]])
        for row in recovered_rows
    ]


def get_unique_keys(table, row):
    unique_keys = {"duplicate_key": (table.name, *(row[name] for name in table.key))}
    if table.unique:
        unique_keys["duplicate_value"] = (table.name, "unique", row[table.unique])
    if table is CATALOG_TABLE:
        unique_keys["duplicate_name"] = (row["kind"], row["name_id"])
    return unique_keys


def generate_damaged_backup_rows(tables, rng):
    """Yield synthetic backup rows by sampling stored rows and injecting nulls, edge-case values and new keys."""
    for row_id in range(1500):
        name = rng.choice(list(STORED_SCHEMAS))
        row = dict(rng.choice(tables[name]))
        for column, value in row.items():
            if column.endswith("_id") and rng.random() < (
                0.8 if column == STORED_KEYS.get(name) else 0.3
            ):
                row[column] = 5000 + rng.randrange(40)
            elif rng.random() < 0.06:
                edge_cases = {
                    str: [f"{value}{' ' * 200}", "x" * 51],
                    int: [999],
                    Decimal: [Decimal(-1)],
                    date: [date.min],
                }
                row[column] = rng.choice([None, *edge_cases.get(type(value), [])])
            elif column == "email" and rng.random() < 0.8:
                row[column] = f"found{rng.randrange(40)}@example.org"
        yield {
            "row_id": row_id,
            "table_name": name if row_id % 99 else name.title(),
            **row,
        }


def test_damaged_backup_restore_matches_serial_reference(
    spark, odd_folder, make_folder, warehouse
):
    stored_tables = read_tables(odd_folder)
    backup_rows = list(generate_damaged_backup_rows(stored_tables, Random(1)))
    folder = make_folder(
        **stored_tables | {"recovered_rows": backup_rows[::-1] + backup_rows[:50]}
    )
    expected_tables = read_tables(folder)
    recovered_df = read_table(spark, folder, "recovered_rows")
    expected_report = restore_serially(expected_tables)

    first_run = recovery.restore_rows(warehouse.adopt(folder), recovered_df)
    second_run = recovery.restore_rows(warehouse, recovered_df)

    assert len({outcome for _, _, outcome, _ in expected_report}) == 9
    assert sorted(collect_tuples(first_run.table(recovery.OUTCOMES))) == expected_report
    rejected_ids = [
        (key,)
        for key, _, outcome, _ in expected_report
        if outcome not in ("inserted", "already_stored")
    ]
    assert (
        sorted(collect_tuples(first_run.table(recovery.QUARANTINE).select("row_id")))
        == rejected_ids
    )
    for name in STORED_SCHEMAS:
        assert_same_rows(records(second_run.library.table(name)), expected_tables[name])


def test_sample_backup_restore_matches_serial_reference(spark, sample_folder):
    report_df = queries.restore_recovered_rows(spark, sample_folder)
    assert sorted(collect_tuples(report_df)) == restore_serially(
        read_tables(sample_folder)
    )


def test_consolidate_remaps_foreign_keys_and_is_idempotent(
    spark, any_folder, warehouse
):
    def get_id_mapping(query):
        groups = (
            list(row.values())
            for row in run_sql(any_folder, load_sql_definition(query)).to_pylist()
        )
        return {old_id: new_id for old_id, new_id, *_ in groups if old_id != new_id}

    tables = read_tables(any_folder)
    expected_log = []
    max_copy_numbers = Counter()
    id_mappings = {
        "member_id": get_id_mapping(duplicate_member_groups),
        "book_id": get_id_mapping(duplicate_books),
    }
    for copy in tables["copies"]:
        max_copy_numbers[copy["book_id"]] = max(
            max_copy_numbers[copy["book_id"]], copy["copy_number"]
        )
    id_columns = dict.fromkeys(["members", "loans", "reservations"], "member_id")
    id_columns |= dict.fromkeys(["books", "copies"], "book_id")
    for name, id_column in id_columns.items():
        for row in sorted(tables[name], key=lambda row: row[STORED_KEYS[name]]):
            if (new_id := id_mappings[id_column].get(row[id_column])) is not None:
                if name == "copies":
                    row["copy_number"] = max_copy_numbers[new_id] = (
                        max_copy_numbers[new_id] + 1
                    )
                expected_log.append(
                    (
                        name,
                        row[STORED_KEYS[name]],
                        row[id_column],
                        new_id,
                        row.get("copy_number"),
                    )
                )
                row[id_column] = (
                    row[id_column] if id_column == STORED_KEYS[name] else new_id
                )

    consolidate(warehouse.adopt(any_folder))
    second_run = consolidate(warehouse)

    assert sorted(collect_tuples(CHANGE_LOG.read(second_run))) == sorted(expected_log)
    for name, id_column in (id_columns | {"book_authors": "book_id"}).items():
        expected_rows = [
            row for row in tables[name] if row[id_column] not in id_mappings[id_column]
        ]
        assert_same_rows(records(second_run.library.table(name)), expected_rows)


def test_late_arriving_records_correct_status_history(spark, make_folder, warehouse):
    def update_history(loan_days, returns):
        folder = make_folder(
            copies=[(1, 1, "En reparación", "A", 1)],
            loans=[
                (key, date(2026, 1, day), date(2026, 2, 1), 1, 1, 1)
                for key, day in enumerate(loan_days, 1)
            ],
            loan_returns=[
                (key, date(2026, 1, day), loan_id)
                for key, (loan_id, day) in enumerate(returns)
            ],
        )
        df = STATUS_HISTORY.read(
            update_status_history(open_library(spark, folder), warehouse)
        ).orderBy("version")
        return [
            (row.status[0], row.valid_from and row.valid_from.day, row.loan_count)
            for row in df.collect()
        ]

    returns = [(1, 5), (3, 10)]
    assert update_history([], returns) == [("D", None, 0)]
    assert update_history([2, 10], returns) == [
        ("D", None, 0),
        ("P", 2, 1),
        ("D", 5, 0),
        ("P", 10, 1),
    ]
    assert (
        update_history([2, 10, 5], returns)
        == update_history([2, 10, 5], returns)
        == [("D", None, 0), ("P", 2, 3)]
    )
    assert update_history([2, 10, 5], [*returns, (2, 10)]) == [
        ("D", None, 0),
        ("P", 2, 2),
        ("D", 10, 0),
    ]
