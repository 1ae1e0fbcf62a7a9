"""Test that copies are assigned to reservations in FIFO order, skipping rejected reservations."""

from datetime import date

from duecard import open_library
from duecard.desk.holds import HOLDS, PICK_LIST, fill_reservations
from tests.support.calls import make_branch_tables
from tests.support.tables import collect_tuples


def test_reservations_are_filled_in_order_and_listed_by_shelf(
    spark, make_folder, warehouse
):
    book_by_copy = {1: 10, 2: 20, 3: 20, 4: 30, 5: 40, 6: 50, 7: 60, 8: 60, 9: 70}
    tables = make_branch_tables()
    tables["copies"] = [
        (key, 1, status, "ZYXWVUTSR"[key - 1], book_by_copy[key])
        for key, _, status, *_ in tables["copies"]
    ]
    requests = [
        (3, 3),
        (1, 3),
        (1, 2),
        (1, 4),
        (2, 4),
        (2, 3),
        (3, 4),
        (1, 8),
        (2, 9),
        (404, 5),
        (2, 404),
    ]
    tables["reservations"] = [
        (-n, date(2026, 5, 10 + n), *request) for n, request in enumerate(requests)
    ]
    tables["reservations"].append((99, date(2026, 5, 1), 3, 1))

    snapshot = fill_reservations(open_library(spark, make_folder(**tables)), warehouse)

    assert sorted(collect_tuples(HOLDS.read(snapshot).drop("shelf")), reverse=True) == [
        (0, 3, 20, "unpaid_fines", None),
        (-1, 1, 20, "assigned", 2),
        (-3, 1, 30, "loan_limit", None),
        (-4, 2, 30, "assigned", 4),
        (-5, 2, 20, "assigned", 3),
        (-6, 3, 30, "no_copy", None),
        (-8, 2, 70, "no_copy", None),
    ]
    assert [row[:3] for row in collect_tuples(PICK_LIST.read(snapshot))] == [
        ("W", 4, 2),
        ("X", 3, 2),
        ("Y", 2, 1),
    ]
    assert set(snapshot.tables) == {HOLDS.name, PICK_LIST.name}
