"""Allocate available copies to pending reservations in FIFO order, subject to the lending policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.desk.balances import balance_counts, balances_of
from duecard.operators.admission import refused_holders
from duecard.operators.keyed import filter_by_keys, skew_join
from duecard.operators.ordered import (
    POSITION,
    SLICE,
    slice_by_order,
    with_running_aggregates,
    total,
)
from duecard.parallel import run_concurrently
from duecard.plans.common import with_book_id
from duecard.policy import AVAILABLE, DEFAULT_POLICY, Policy
from duecard.sources.library import Library
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import JobTable, Replace, Snapshot, Warehouse

ASSIGNED = "assigned"

# Output tables: the outcome of each pending reservation, and the assigned copies sorted by shelf.
HOLDS = JobTable(
    "holds",
    "reservation_id bigint, member_id bigint, book_id bigint, outcome string, copy_id bigint, shelf string",
)
PICK_LIST = JobTable(
    "pick_list",
    "shelf string, copy_id bigint, member_id bigint, name string, reservation_id bigint",
)

_OUTCOME_SQL = f"""
    CASE WHEN free_copies <= 0 THEN 'no_copy'
         WHEN free_places <= 0 THEN 'loan_limit'
         WHEN in_debt THEN 'unpaid_fines'
         ELSE '{ASSIGNED}' END"""


def fill_reservations(
    library: Library, target: Warehouse, policy: Policy = DEFAULT_POLICY
) -> Snapshot:
    """Compute and overwrite `HOLDS` and `PICK_LIST`. The library's tables are not modified."""
    with scratch_scope(target.spark):
        staged = target.latest().stage(
            {HOLDS.name: Replace(assign_copies(library, policy))}
        )
        picks = (
            HOLDS.read(staged)
            .filter(F.col("outcome") == ASSIGNED)
            .join(library.members, "member_id")
        )
        return staged.commit(
            {
                PICK_LIST.name: Replace(
                    picks.select(PICK_LIST.columns).orderBy("shelf", "copy_id")
                )
            }
        )


def get_pending_reservations(library: Library) -> DataFrame:
    """Return the earliest pending reservation per known member and book.

    A reservation is pending unless the member has the book on loan or borrowed it on or after the reservation date.
    """
    join_keys = ["member_id", "book_id"]
    reservations = with_book_id(
        library.reservations.join(library.members, "member_id", "left_semi"), library
    )
    loans = skew_join(
        with_book_id(library.loans, library),
        reservations.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    grouped_loans = loans.join(library.loan_returns, "loan_id", "left").groupBy(
        join_keys
    )
    loan_summary = grouped_loans.agg(
        F.bool_or(F.isnull("return_id")).alias("is_held"),
        F.max("loan_date").alias("last_lent"),
    )
    pending = skew_join(reservations, loan_summary, join_keys).filter(
        "(is_held OR last_lent >= reservation_date) IS NOT TRUE"
    )
    earliest = pending.groupBy(join_keys).agg(
        F.min(F.struct("reservation_date", "reservation_id")).alias("first")
    )
    return earliest.select("first.*", *join_keys)


def assign_copies(library: Library, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the `HOLDS` rows, equivalent to processing pending reservations sequentially by date, then id.

    An assigned reservation consumes the book's available copy with the lowest id and one of the member's loan slots.
    A rejected reservation consumes neither, so the copy remains available for the next one.
    """
    queue = slice_by_order(
        get_pending_reservations(library), "reservation_date", "reservation_id"
    )
    available_copies = filter_by_keys(
        library.copies.filter(F.col("status") == AVAILABLE), queue, "book_id"
    )
    stock, balances = run_concurrently(
        queue.sparkSession,
        lambda: slice_by_order(available_copies, "book_id", "copy_id"),
        lambda: balances_of(library, queue),
    )
    availability = materialize(
        _with_initial_availability(queue, stock, balances, policy)
    )

    unpivot_sql = "stack(2, 'book ' || book_id, free_copies, 'member ' || member_id, free_places) AS (resource, places)"
    requests = availability.filter("is_hopeful").selectExpr(
        SLICE, POSITION, "turn", unpivot_sql, "1 AS amount", "false AS clears"
    )
    decisions = availability.join(
        refused_holders(requests).withColumn("is_refused", F.lit(True)), "turn", "left"
    )
    for key, capacity_col in (("book_id", "free_copies"), ("member_id", "free_places")):
        usage = with_running_aggregates(
            decisions,
            [key],
            taken=total(F.expr("int(is_hopeful AND is_refused IS NULL)")),
        )
        decisions = materialize(
            usage.withColumn(capacity_col, F.col(capacity_col) - F.col("taken")).drop(
                "taken"
            )
        )

    copies = with_running_aggregates(stock, ["book_id"], rank=total(F.lit(1))).select(
        "book_id", "rank", "copy_id", "shelf"
    )
    outcomes = decisions.withColumn("outcome", F.expr(_OUTCOME_SQL))
    ranked = outcomes.withColumn(
        "rank",
        F.expr(f"if(outcome = '{ASSIGNED}', shelved_copies - free_copies, NULL)"),
    )
    return ranked.join(copies, ["book_id", "rank"], "left").select(HOLDS.columns)


def _with_initial_availability(
    queue: DataFrame, stock: DataFrame, balances: DataFrame, policy: Policy
) -> DataFrame:
    """Add each reservation's available copies, loan slots and eligibility, ignoring competing reservations."""
    with_stock = skew_join(queue, stock.groupBy("book_id").count(), "book_id")
    with_balances = skew_join(with_stock, balance_counts(balances), "member_id")
    return with_balances.selectExpr(
        *queue.columns,
        f"{POSITION} AS turn",
        "zeroifnull(count) AS shelved_copies",
        "zeroifnull(count) AS free_copies",
        f"{policy.max_open_loans} - zeroifnull(stored_loans) AS free_places",
        "stored_debts > 0 AS in_debt",
    ).withColumn("is_hopeful", F.expr(f"{_OUTCOME_SQL} = '{ASSIGNED}'"))
