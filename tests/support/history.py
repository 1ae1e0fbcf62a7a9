"""Synthetic loan history with far more loans than members, copies or fines."""

from datetime import date
from decimal import Decimal

NUM_LOANS = 20_000
NUM_PEOPLE = 50


def generate_loan_history():
    """Generate tables in which all but the last five loans are returned.

    The first ten returns have fines, and the even-numbered fines are paid.
    """
    dimension_ids = range(1, NUM_PEOPLE + 1)
    loan_date = date(2026, 1, 5)
    due_date = date(2026, 1, 19)
    return {
        "catalog_names": [(1, "category", "Novela"), (2, "publisher", "Faro")],
        "employees": [(1, "Eva", "Mostrador")],
        "members": [(n, f"Member {n}", "", f"m{n}@example.org") for n in dimension_ids],
        "books": [(n, f"Tomo {n}", 2000, 1, 2) for n in dimension_ids],
        "copies": [(n, 1, "Disponible", "A", n) for n in dimension_ids],
        "loans": [
            (
                n,
                loan_date,
                due_date,
                n % NUM_PEOPLE + 1,
                n // NUM_PEOPLE % NUM_PEOPLE + 1,
                1,
            )
            for n in range(1, NUM_LOANS + 1)
        ],
        "loan_returns": [(n, due_date, n) for n in range(1, NUM_LOANS - 4)],
        "fines": [(n, Decimal(2), n % 2 == 0, n) for n in range(1, 11)],
    }
