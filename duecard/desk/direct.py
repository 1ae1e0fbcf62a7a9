"""Record past loans, reservations and returns, enforcing table constraints but not lending rules.

Without lending rules, only returns depend on other requests: a return may close a loan inserted by an earlier request.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.desk.decisions import CHECKOUT, RESERVATION, RETURN
from duecard.functions.lending import late_fine
from duecard.operators.keyed import skew_join, lookup
from duecard.operators.ordered import number_rows_where, slice_by_boundaries
from duecard.policy import AVAILABLE, DEFAULT_POLICY, ON_LOAN, Policy
from duecard.schema import INPUT_SCHEMAS, MONEY, TABLES
from duecard.sources.library import Library
from duecard.sources.scratch import scratch_scope
from duecard.sources.warehouse import (
    Append,
    Change,
    JobTable,
    Replace,
    Snapshot,
    Warehouse,
)

INSERTED = "inserted"

# One row per request, with its arguments, outcome, generated id and fine amount.
DIRECT_JOURNAL = JobTable(
    "direct_journal",
    f"{INPUT_SCHEMAS['desk_requests']}, outcome string, new_id bigint, fine_amount {MONEY}",
)

# Maps each request kind to its target table and the source columns for that table's non-key columns, in order.
_INSERT_TARGETS = {
    CHECKOUT: (
        "loans",
        ["request_date", "due_date", "member_id", "copy_id", "employee_id"],
    ),
    RESERVATION: ("reservations", ["request_date", "member_id", "copy_id"]),
    RETURN: ("loan_returns", ["request_date", "loan_id"]),
}

_LENDING_OUTCOME_SQL = f"""
    CASE WHEN request_date IS NULL OR member_id IS NULL OR copy_id IS NULL THEN 'null_value'
         WHEN kind = '{CHECKOUT}' AND (due_date IS NULL OR employee_id IS NULL) THEN 'null_value'
         WHEN kind = '{CHECKOUT}' AND due_date < request_date THEN 'invalid_dates'
         WHEN member_known IS NULL THEN 'unknown_member'
         WHEN copy_known IS NULL THEN 'unknown_copy'
         WHEN kind = '{CHECKOUT}' AND employee_known IS NULL THEN 'unknown_employee'
         ELSE '{INSERTED}' END"""

_RETURN_OUTCOME_SQL = f"""
    CASE WHEN request_date IS NULL OR loan_id IS NULL THEN 'null_value'
         WHEN loan IS NULL OR loan.inserted_at > seq THEN 'unknown_loan'
         WHEN was_returned OR closed_at < seq THEN 'already_returned'
         ELSE '{INSERTED}' END"""


def insert_requests(
    warehouse: Warehouse, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Snapshot:
    """Insert requests and update copies and fines in one commit, as if processed sequentially in `seq` order.

    Skips requests already in `DIRECT_JOURNAL`, duplicate rows and unsupported request kinds.
    """
    snapshot = warehouse.latest()
    library = snapshot.library
    pending = DIRECT_JOURNAL.lacking(
        snapshot, requests.filter(F.col("kind").isin(*_INSERT_TARGETS)), "seq"
    )
    batch = slice_by_boundaries(pending, "seq").distinct()
    last_ids = library.last_ids("loans", "reservations", "loan_returns", "fines")
    with scratch_scope(warehouse.spark):
        lending_results = _validate_lending_requests(
            library, batch.filter(F.col("kind") != RETURN), last_ids
        )
        return_results = _validate_return_requests(
            library.lifetime,
            batch.filter(F.col("kind") == RETURN),
            lending_results,
            last_ids,
            policy,
        )
        return snapshot.commit(
            _build_table_changes(
                library,
                lending_results.unionByName(return_results, allowMissingColumns=True),
            )
        )


def _is_inserted(kind: str) -> str:
    return f"kind = '{kind}' AND outcome = '{INSERTED}'"


def _validate_lending_requests(
    library: Library, requests: DataFrame, last_ids: Mapping[str, int]
) -> DataFrame:
    results = lookup(
        requests,
        member_id=library.members.selectExpr("member_id", "true AS member_known"),
        copy_id=library.copies.selectExpr("copy_id", "true AS copy_known"),
        employee_id=library.employees.selectExpr(
            "employee_id", "true AS employee_known"
        ),
    ).selectExpr(*requests.columns, f"{_LENDING_OUTCOME_SQL} AS outcome")
    id_sequences = {
        kind: (F.expr(_is_inserted(kind)), last_ids[_INSERT_TARGETS[kind][0]])
        for kind in (CHECKOUT, RESERVATION)
    }
    with_ids, _ = number_rows_where(results, **id_sequences)
    moved_copy_expr = f"if({_is_inserted(CHECKOUT)}, copy_id, NULL) AS moved_copy_id"
    return with_ids.selectExpr(
        *results.columns,
        f"coalesce({', '.join(id_sequences)}) AS new_id",
        moved_copy_expr,
    )


def _validate_return_requests(
    library: Library,
    requests: DataFrame,
    lending_results: DataFrame,
    last_ids: Mapping[str, int],
    policy: Policy,
) -> DataFrame:
    existing_loans = library.loans.selectExpr(
        "loan_id", "struct(copy_id, due_date, bigint(NULL) AS inserted_at) AS loan"
    )
    new_loans = lending_results.filter(_is_inserted(CHECKOUT)).selectExpr(
        "new_id", "struct(copy_id, due_date, seq AS inserted_at)"
    )
    returned_loans = library.loan_returns.selectExpr(
        "loan_id", "true AS was_returned"
    ).distinct()
    enriched = lookup(
        lookup(requests, loan_id=existing_loans.union(new_loans)),
        requests,
        loan_id=returned_loans,
    )

    valid_returns = enriched.filter(
        "request_date IS NOT NULL AND (loan.inserted_at > seq) IS NOT TRUE"
    )
    first_returns = valid_returns.groupBy("loan_id").agg(
        F.min("seq").alias("closed_at")
    )
    is_inserted = F.expr(_is_inserted(RETURN))
    results = skew_join(enriched, first_returns, "loan_id").withColumn(
        "outcome", F.expr(_RETURN_OUTCOME_SQL)
    )
    results = results.select(
        *requests.columns,
        "outcome",
        F.when(is_inserted, F.col("loan.copy_id")).alias("moved_copy_id"),
        F.when(
            is_inserted, late_fine("request_date", policy, due_on="loan.due_date")
        ).alias("fine_amount"),
    )
    with_ids, _ = number_rows_where(
        results,
        new_id=(is_inserted, last_ids["loan_returns"]),
        new_fine_id=(F.isnotnull("fine_amount"), last_ids["fines"]),
    )
    return with_ids


def _build_table_changes(library: Library, results: DataFrame) -> dict[str, Change]:
    status = F.when(F.col("kind") == CHECKOUT, ON_LOAN).otherwise(AVAILABLE)
    status_updates = results.groupBy(F.col("moved_copy_id").alias("copy_id")).agg(
        F.max_by(status, "seq").alias("moved_to")
    )
    copies = library.copies.join(status_updates, "copy_id", "left").withColumn(
        "status", F.coalesce("moved_to", "status")
    )
    fines = (
        results.selectExpr("new_fine_id", "fine_amount", "false", "new_id")
        .dropna()
        .toDF(*TABLES["fines"].columns)
    )
    return {
        DIRECT_JOURNAL.name: Append(results.select(DIRECT_JOURNAL.columns)),
        "copies": Replace(copies.drop("moved_to")),
        "fines": Append(fines),
    } | {
        table: Append(
            results.filter(_is_inserted(kind))
            .select("new_id", *source_columns)
            .toDF(*TABLES[table].columns)
        )
        for kind, (table, source_columns) in _INSERT_TARGETS.items()
    }
