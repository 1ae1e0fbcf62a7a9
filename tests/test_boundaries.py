"""Hand-computed test cases on either side of each boundary in the audit and analysis queries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from duecard.plans import queries
from duecard.policy import DEFAULT_AS_OF
from tests.support.tables import collect_tuples


def day(offset):
    """Return the as-of date (2026-05-31) plus `offset` days. The trailing year starts at offset -364."""
    return DEFAULT_AS_OF + timedelta(offset)


def loan(
    loan_id, loan_offset, return_offset=None, *, member=1, copy=1, fine=None, paid=False
):
    """Build the rows for a 14-day loan. The optional return and fine rows reuse the loan ID."""
    return {
        "loans": (loan_id, day(loan_offset), day(loan_offset + 14), member, copy, 1),
        "loan_returns": (
            None if return_offset is None else (loan_id, day(return_offset), loan_id)
        ),
        "fines": None if fine is None else (loan_id, Decimal(fine), paid, loan_id),
    }


def copies(*book_ids):
    return [
        (copy_id, copy_id, "Disponible", "A", book_id)
        for copy_id, book_id in enumerate(book_ids, 1)
    ]


@pytest.fixture
def run(spark, make_folder):
    def run_query(query, *loans, **tables):
        loan_tables = {
            name: [rows[name] for rows in loans if rows[name]]
            for name in ("loans", "loan_returns", "fines")
        }
        return sorted(
            collect_tuples(query(spark, make_folder(**loan_tables, **tables)))
        )

    return run_query


def test_fine_reconciliation(run):
    matching_loans = [loan(1, 0, 14), loan(2, 0, 16, fine="2", paid=None), loan(3, -99)]
    mismatched_loans = [
        loan(4, 0, 15),
        loan(5, 0, 14, fine="0"),
        loan(6, 0, 17, fine="1.50", paid=True),
    ]
    assert run(queries.fine_reconciliation, *matching_loans, *mismatched_loans) == [
        (4, 4, "missing_fine", 1, None),
        (5, 5, "not_late", 0, 0),
        (6, 6, "amount_differs", 3, Decimal("1.50")),
    ]


def test_copy_returned_on_next_loan_date_is_not_an_overlap(run):
    loans = [
        loan(9, 0, 5),
        loan(8, 5, 7),
        loan(2, 6),
        loan(3, 6, 1),
        loan(4, 7),
        loan(5, 7, copy=2),
    ]
    assert run(queries.overlapping_loans, *loans) == [
        (2, 1, day(6), 1, 8),
        (3, 1, day(6), 2, 8),
        (4, 1, day(7), 1, 2),
    ]


def test_fourth_concurrent_loan_exceeds_limit(run):
    loans = [
        loan(1, 0),
        loan(2, 0, 5),
        loan(3, 1, -1),
        loan(4, 1),
        loan(5, 4, 5),
        loan(6, 5),
        loan(7, 5),
    ]
    assert run(queries.loan_limit_audit, *loans, loan(8, 9, member=2)) == [
        (5, 1, day(4), 3),
        (7, 1, day(5), 3),
    ]


def test_unpaid_fine_counts_from_day_after_return(run):
    fined_loans = [
        loan(1, 0, 20, fine="0"),
        loan(2, 0, 21, fine="7"),
        loan(3, 0, 15, fine="1", paid=None),
    ]
    later_loans = [loan(4, 20), loan(5, 21), loan(6, 22), loan(7, 22, member=2)]
    assert run(queries.unpaid_fine_audit, *fined_loans, *later_loans) == [
        (5, 1, day(21), 1, 0),
        (6, 1, day(22), 2, 7),
    ]


def test_reservation_audit_uses_latest_loan_as_of_reservation_date(run):
    reservations = [
        (i, day(offset), member_id, 1)
        for i, (offset, member_id) in enumerate(
            [(-1, 2), (0, 1), (5, 2), (6, 2), (9, 1)]
        )
    ]
    loans = [loan(1, 0, 5), loan(2, 9), loan(3, 9, member=3)]
    findings = run(queries.reservation_audit, *loans, reservations=reservations)
    assert findings == [
        (0, None, "no_loan"),
        (1, 1, "own_loan"),
        (2, 1, "ok"),
        (3, 1, "already_back"),
        (4, 3, "ok"),
    ]


def test_reservation_queue_starts_on_latest_open_loan_date(run):
    reservation_specs = [
        (1, 4, 7, 1),
        (2, 6, 7, 1),
        (3, 6, 1, 1),
        (4, 5, 8, 1),
        (5, 7, 8, 1),
        (6, 7, 8, 2),
    ]
    reservations = [
        (reservation_id, day(offset), member_id, copy_id)
        for reservation_id, offset, member_id, copy_id in reservation_specs
    ]
    queue = run(
        queries.reservation_queues,
        loan(1, 0),
        loan(2, 5),
        loan(3, 0, 9, copy=2),
        reservations=reservations,
    )
    assert queue == [(1, 1, 3, day(6), 3), (1, 7, 2, day(6), 2), (1, 8, 4, day(5), 1)]


def test_copy_utilization_counts_distinct_loan_days_within_trailing_year(run):
    first_copy_loans = [
        loan(1, -400, -362),
        loan(2, -20, -10),
        loan(3, -15, -5),
        loan(4, 0),
    ]
    other_loans = [
        loan(5, -400, -364, copy=2),
        loan(6, -9, -9, copy=2),
        loan(7, 1, copy=2),
        loan(8, -999, copy=3),
    ]
    utilization = run(
        queries.copy_utilization,
        *first_copy_loans,
        *other_loans,
        copies=copies(7, 7, 7)
    )
    assert utilization == [(1, 7, 18, 18 / 365), (2, 7, 0, 0), (3, 7, 365, 1)]


def test_idle_books_have_no_activity_since_start_of_trailing_year(run):
    loans = [loan(1, -365, 0), loan(2, -364, -360, copy=3), loan(3, -900, copy=4)]
    tables = {
        "books": [(book_id, "Mar", 2000, 1, 1) for book_id in range(1, 7)],
        "copies": copies(1, 1, 2, 3, 4, 5),
        "reservations": [(1, day(-365), 1, 2), (2, day(-364), 1, 5)],
    }
    assert run(queries.idle_books, *loans, **tables) == [
        (1, "Mar", 2, day(-365)),
        (5, "Mar", 1, None),
    ]


def test_duplicate_books_require_same_title_and_author_set(run):
    book_specs = [
        ("El mar", [1, 2]),
        (" el  MAR", [2, 1]),
        ("El mar", [1]),
        ("Él mar", [1, 2]),
        ("Sol", []),
        ("Sol", []),
    ]
    books = [
        (book_id, title, 1990 + book_id, 1, book_id)
        for book_id, (title, _) in enumerate(book_specs)
    ]
    book_authors = [
        (book_id, author_id)
        for book_id, (_, author_ids) in enumerate(book_specs)
        for author_id in author_ids
    ]
    assert run(queries.duplicate_books, books=books, book_authors=book_authors) == [
        (0, 0, 2),
        (1, 0, 2),
    ]
