"""Test report behavior that the SQL comparisons do not cover: ordering, parameters and edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from duecard import open_library
from duecard.functions.sql import register_sql
from duecard.plans import queries, reports
from tests.support.tables import collect_tuples


@pytest.fixture
def library(spark, make_folder):
    days = [
        date(2025, 6, 30),
        date(2026, 2, 27),
        date(2026, 2, 28),
        date(2026, 6, 1),
        date(2026, 6, 30),
    ]
    # All personal details are synthetic test data.
    folder = make_folder(
        employees=[(0, "Eva", "Mostrador"), (1, "Eva", "Sala")],
        members=[
            (1, "Groß ﬁ", "", " ΟΔΟΣ@Example.org"),
            (2, "Bo", "", "bo@example.org"),
        ],
        books=[(0, "El mar", 1990, 1, 1), (1, "El mar", 2020, 1, 1)],
        copies=[(0, 1, "Disponible", "A", 0), (1, 1, "Disponible", "A", 1)],
        loans=[(n, day, day, 1, n % 2, n % 2) for n, day in enumerate(days)],
        loan_returns=[(n, days[n], n) for n in range(3)],
        fines=[
            (0, Decimal("1.50"), False, 0),
            (1, Decimal("1.50"), False, 1),
            (2, Decimal("99999999.99"), None, 2),
        ],
    )
    return open_library(spark, folder)


@pytest.mark.parametrize(
    "ranking",
    [
        queries.most_borrowed_titles,
        queries.author_title_counts,
        queries.employee_loans_latest_month,
    ],
)
def test_rankings_are_sorted_by_count_then_code_point(
    spark, sample_folder, many_partitions, ranking
):
    rows = collect_tuples(ranking(spark, sample_folder))
    assert len(rows) > 10 and rows == sorted(rows, key=lambda row: (-row[1], row[0]))


def test_three_month_lookback_from_end_of_may_starts_at_end_of_february(library):
    assert collect_tuples(reports.most_borrowed_titles(library, date(2026, 5, 31))) == [
        ("El mar", 3)
    ]
    assert collect_tuples(
        reports.most_borrowed_titles(library, date(2026, 5, 31), months=11)
    ) == [("El mar", 5)]


def test_latest_month_excludes_same_month_of_other_years(library):
    assert collect_tuples(reports.employee_loans_latest_month(library)) == [("Eva", 2)]


def test_unpaid_fines_keep_duplicates_and_use_full_unicode_case_mapping(library):
    assert (
        collect_tuples(reports.unpaid_fines(library))
        == [("GROSS FI", " οδος@example.org", Decimal("1.50"))] * 2
    )


def test_sql_functions_accept_literals_nulls_and_columns(spark, library):
    register_sql(spark, library)

    literal_calls = "member_loan_count(1), member_loan_count(NULL), has_unpaid_fines(1), has_unpaid_fines(NULL)"
    assert collect_tuples(spark.sql(f"SELECT {literal_calls}, total_fines()")) == [
        (5, 0, True, False, Decimal("100000002.99"))
    ]
    column_query = "SELECT member_id, member_loan_count(member_id) FROM members WHERE NOT has_unpaid_fines(member_id)"
    assert collect_tuples(spark.sql(column_query)) == [(2, 0)]
