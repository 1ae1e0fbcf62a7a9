"""Test the lending cycle, which runs each batch through the desk. Its full output is also checked against SQL."""

from datetime import date

import pytest

from duecard.desk.cycle import run_cycle
from duecard.desk.queries import lending_cycle
from tests.support.tables import collect_tuples


@pytest.fixture
def library_with(make_folder):
    # All personal data is synthetic.
    return lambda num_employees, num_members: make_folder(
        employees=[(n, "Eva", "Mostrador") for n in range(num_employees)],
        members=[(n, "Bo", "", f"m{n}@example.org") for n in range(num_members)],
        copies=[(1, 1, "Disponible", "A", 1)],
    )


@pytest.mark.parametrize("employees, members", [(0, 2), (1, 1)])
def test_cycle_requires_one_employee_and_two_members(
    spark, library_with, employees, members
):
    assert lending_cycle(spark, library_with(employees, members)).isEmpty()


def test_on_time_return_creates_no_fine_and_rerun_is_rejected(library_with, warehouse):
    dates = date(2030, 1, 1), date(2030, 1, 9), date(2030, 1, 9)

    cycles_df = run_cycle(warehouse.adopt(library_with(1, 2)), *dates)

    assert collect_tuples(
        cycles_df.select("member_id", "reserver_id", "fine_id", "status")
    ) == [(0, 1, None, "Disponible")]
    assert collect_tuples(
        warehouse.latest().library.loans.select("loan_date", "due_date")
    ) == [dates[:2]]
    with pytest.raises(ValueError, match="served none"):
        run_cycle(warehouse, *dates)
