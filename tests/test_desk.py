"""Test that batch processing of desk requests produces the same outcomes and tables as serial processing."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from duecard import Policy
from duecard.desk import queries
from duecard.desk.closing import LEDGER, close_days, get_late_requests
from duecard.desk.direct import DIRECT_JOURNAL, insert_requests
from duecard.sources.library import read_table
from tests.support.calls import (
    TODAY,
    make_branch_tables,
    make_checkout_request,
    add_sequence_numbers,
    make_request,
)
from tests.support.serial_desk import MUTABLE_TABLES, SerialDesk
from tests.support.tables import assert_same_rows, read_tables, records, collect_tuples


@pytest.fixture
def branch():
    return make_branch_tables()


def assert_same_tables(snapshot, serial_desk):
    for name in MUTABLE_TABLES:
        assert_same_rows(records(snapshot.library.table(name)), serial_desk.table(name))


def test_direct_return_sees_earlier_insert_and_rerun_is_idempotent(
    spark, make_folder, warehouse, branch
):
    late_return = make_request("return", loan_id=4, request_date=TODAY + timedelta(9))
    folder = make_folder(
        desk_requests=add_sequence_numbers(
            [
                late_return,
                make_checkout_request(3, 9),
                late_return,
                late_return,
                make_checkout_request(3, 2),
            ]
        ),
        **branch
    )
    requests_df = read_table(spark, folder, "desk_requests")

    insert_requests(warehouse.adopt(folder), requests_df)
    snapshot = insert_requests(warehouse, requests_df)

    outcomes = [
        row.outcome for row in DIRECT_JOURNAL.read(snapshot).orderBy("seq").collect()
    ]
    assert outcomes == [
        "unknown_loan",
        "inserted",
        "inserted",
        "already_returned",
        "inserted",
    ]
    assert sorted(collect_tuples(snapshot.library.fines)) == [
        *branch["fines"],
        (2, 2, False, 2),
    ]
    statuses = dict(collect_tuples(snapshot.library.copies.select("copy_id", "status")))
    assert (statuses[9], statuses[2], snapshot.library.loans.count()) == (
        "Disponible",
        "Prestado",
        5,
    )


def test_daily_close_matches_serial_reference(spark, any_folder):
    expected = SerialDesk(read_tables(any_folder)).close_days()
    assert_same_rows(records(queries.daily_close(spark, any_folder)), expected)


def test_incremental_close_produces_same_ledger_and_tables(
    spark, odd_folder, warehouse
):
    requests_df = read_table(spark, odd_folder, "desk_requests")
    serial_desk = SerialDesk(read_tables(odd_folder))
    expected = serial_desk.close_days()

    partial_snapshot = close_days(
        warehouse.adopt(odd_folder), requests_df, through=date(2026, 6, 2)
    )
    assert_same_rows(records(LEDGER.read(partial_snapshot)), expected[:2])
    assert (
        close_days(warehouse, requests_df, through=date(2026, 6, 2)).version
        == partial_snapshot.version
    )

    final_snapshot = close_days(warehouse, requests_df)
    assert_same_rows(records(LEDGER.read(final_snapshot)), expected)
    assert_same_tables(final_snapshot, serial_desk)


def test_rolling_close_sees_loans_and_fines_from_previous_days(
    spark, make_folder, warehouse, branch
):
    late_return = make_request("return", loan_id=4, request_date=TODAY + timedelta(9))
    requests = [
        make_checkout_request(2, 2),
        late_return,
        make_request("payment", fine_id=2),
    ]
    log = add_sequence_numbers(
        request | {"requested_at": datetime(2026, 6, day)}
        for day, request in enumerate(requests, 1)
    )
    folder = make_folder(desk_requests=log, **branch)

    snapshot = close_days(
        warehouse.adopt(folder),
        read_table(spark, folder, "desk_requests"),
        fixed_horizon=False,
    )

    balances_df = (
        LEDGER.read(snapshot)
        .orderBy("business_day")
        .select("open_loans", "copies_on_loan", "unpaid_amount")
    )
    assert collect_tuples(balances_df) == [(3, 3, 0), (2, 2, 2), (2, 2, 0)]
    new_requests = add_sequence_numbers(
        (
            make_checkout_request(2, 2, requested_at=datetime(2026, 6, day))
            for day in (3, 4)
        ),
        first=8,
    )
    all_requests_df = read_table(
        spark, make_folder(desk_requests=log + new_requests), "desk_requests"
    )
    assert collect_tuples(
        get_late_requests(snapshot, all_requests_df).select("seq")
    ) == [(8,)]


@pytest.mark.parametrize(
    "arguments", [{"max_open_loans": 0}, {"daily_fine": Decimal("-1")}]
)
def test_policy_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Policy(**arguments)
