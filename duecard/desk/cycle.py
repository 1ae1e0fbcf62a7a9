"""Run the full loan lifecycle: checkout, reservation, return and payment, each committed as one batch.

Run this on a copy of a library to test a lending policy end to end at full scale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.desk.decisions import CHECKOUT, JOURNAL, RESERVATION, RETURN
from duecard.desk.jobs import apply_requests, pay_fines
from duecard.operators.keyed import first_by_key, union_all
from duecard.operators.ordered import number_rows
from duecard.parallel import run_concurrently
from duecard.plans.accounts import eligible_members, member_loan_counts
from duecard.plans.reports import available_copies
from duecard.policy import DEFAULT_POLICY, Policy
from duecard.schema import INPUT_SCHEMAS
from duecard.sources.library import Library, empty_table
from duecard.sources.scratch import materialize
from duecard.sources.warehouse import Warehouse

_STEPS = (CHECKOUT, RESERVATION, RETURN)


def run_cycle(
    warehouse: Warehouse,
    loan_date: date,
    due_date: date,
    return_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check out a copy to every eligible member, then reserve it, return it and pay any fine.

    The warehouse must not have a journal yet. Returns one row per loan from the final tables, with null
    fine columns for on-time returns.
    """
    if JOURNAL.name in warehouse.latest().tables:
        raise ValueError(
            "the cycle numbers its own requests, so it needs a warehouse that has served none"
        )

    def process_batch(df: DataFrame, kind: str, request_date: date) -> DataFrame:
        return JOURNAL.read(
            apply_requests(
                warehouse, _build_requests(df, kind, F.lit(request_date)), policy
            )
        )

    pairs = _pair_members_with_copies(warehouse.spark, warehouse.latest().library)
    checkouts = process_batch(
        pairs.drop("reserver_id").withColumn("due_date", F.lit(due_date)),
        CHECKOUT,
        loan_date,
    )
    process_batch(
        pairs.selectExpr("pair", "reserver_id AS member_id", "copy_id"),
        RESERVATION,
        loan_date,
    )
    returns = checkouts.selectExpr(
        f"seq div {len(_STEPS)} AS pair", "new_loan_id AS loan_id"
    )
    journal = process_batch(returns, RETURN, return_date)
    final_library = pay_fines(
        warehouse, journal.selectExpr("new_fine_id AS fine_id")
    ).library

    new_reservations = final_library.reservations.join(
        journal.selectExpr("new_reservation_id AS reservation_id"), "reservation_id"
    )
    lifecycles = (
        final_library.loans.join(returns, "loan_id")
        .join(
            new_reservations.selectExpr(
                "copy_id", "member_id AS reserver_id", "reservation_id"
            ),
            "copy_id",
        )
        .join(final_library.loan_returns, "loan_id")
        .join(final_library.fines, "return_id", "left")
        .join(final_library.copies, "copy_id")
    )
    id_columns = (
        "member_id",
        "copy_id",
        "reserver_id",
        "loan_id",
        "reservation_id",
        "return_id",
        "fine_id",
    )
    return member_loan_counts(
        final_library, lifecycles.select(*id_columns, "amount", "paid", "status")
    )


def _pair_members_with_copies(spark: SparkSession, library: Library) -> DataFrame:
    """Pair the k-th eligible member with the k-th available copy.

    Each pair gets the lowest employee id and, as its reserver, the other member with the lowest id.
    """
    members, copies = run_concurrently(
        spark,
        lambda: number_rows(eligible_members(library), ["member_id"], "pair"),
        lambda: number_rows(
            available_copies(library).select("copy_id"), ["copy_id"], "pair"
        ),
    )
    first_two_member_ids = (
        first_by_key(library.members, "member_id", 2)
        .agg(F.sort_array(F.collect_list("member_id")))
        .scalar()
    )
    extra_columns = {
        "employee_id": library.employees.agg(F.min("employee_id")).scalar(),
        "reserver_id": F.get(
            F.array_remove(first_two_member_ids, F.col("member_id")), 0
        ),
    }
    return materialize(members.join(copies, "pair").withColumns(extra_columns)).dropna()


def _build_requests(df: DataFrame, kind: str, request_date: Column) -> DataFrame:
    request_columns = {
        "seq": F.col("pair") * len(_STEPS) + _STEPS.index(kind),
        "requested_at": request_date.cast("timestamp_ntz"),
        "kind": F.lit(kind),
        "request_date": request_date,
    }
    empty_requests = empty_table(df.sparkSession, INPUT_SCHEMAS["desk_requests"])
    return union_all([empty_requests, df.withColumns(request_columns).drop("pair")])
