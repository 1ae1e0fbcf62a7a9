"""Builders for handwritten desk requests and a small library branch dataset to run them against."""

from datetime import date, datetime, timedelta
from decimal import Decimal

TODAY = date(2026, 6, 1)


def make_request(kind, **fields):
    return {
        "requested_at": datetime(2026, 6, 1, 9),
        "kind": kind,
        "request_date": TODAY,
        **fields,
    }


def make_checkout_request(member, copy, **overrides):
    return (
        make_request(
            "loan",
            member_id=member,
            copy_id=copy,
            employee_id=1,
            due_date=TODAY + timedelta(7),
        )
        | overrides
    )


def add_sequence_numbers(requests, first=1):
    return [{"seq": seq, **row} for seq, row in enumerate(requests, first)]


def make_branch_tables():
    """Build the tables for a small library branch.

    Member 1 has two open loans, member 2 has none, and member 3 has an unpaid fine of 0.00. Copy 9 is under repair.
    """
    loan_date = date(2026, 5, 1)
    due_date = date(2026, 6, 1)
    statuses = {
        **dict.fromkeys(range(1, 7), "Disponible"),
        7: "Prestado",
        8: "Prestado",
        9: "En reparación",
    }
    # All personal details are synthetic test data.
    return {
        "employees": [(1, "Eva", "Mostrador")],
        "members": [(n, f"Member {n}", "", f"m{n}@example.org") for n in (1, 2, 3)],
        "copies": [
            (copy_id, copy_id, status, "A1", 1) for copy_id, status in statuses.items()
        ],
        "loans": [
            (1, loan_date, due_date, 1, 7, 1),
            (2, loan_date, due_date, 1, 8, 1),
            (3, loan_date, loan_date, 3, 1, 1),
        ],
        "loan_returns": [(1, date(2026, 5, 2), 3)],
        "fines": [(1, Decimal("0.00"), False, 1)],
    }
