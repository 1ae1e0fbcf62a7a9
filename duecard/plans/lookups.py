"""Point lookups, and row counts for verifying a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.functions.sql import register_sql
from duecard.operators.keyed import (
    first_by_key,
    skew_join,
    latest_by_key,
    lookup,
    row_counts,
    union_all,
    deduplicate,
)
from duecard.operators.ranges import build_key_filters
from duecard.plans.reports import available_copies
from duecard.schema import TABLES
from duecard.sources.library import Library


def table_row_counts(library: Library) -> DataFrame:
    """Count the rows in each of the twelve declared tables."""
    return row_counts({name: library.table(name) for name in TABLES})


def lowest_ids(library: Library) -> DataFrame:
    """Return the lowest available copy id, employee id and member id. The id is null if there are no rows."""
    subjects = {
        "available_copy": (available_copies(library), "copy_id"),
        "employee": (library.employees, "employee_id"),
        "member": (library.members, "member_id"),
    }
    return union_all(
        df.select(F.lit(subject).alias("subject"), F.min(key).alias("picked_id"))
        for subject, (df, key) in subjects.items()
    )


def latest_loan_and_fine(library: Library) -> DataFrame:
    """Return the most recently inserted loan and fine as one row. Columns from an empty table are null."""
    loan = latest_by_key(library.loans, "loan_id").select(
        "loan_id", "member_id", "copy_id", "due_date"
    )
    fine = latest_by_key(library.fines, "fine_id").select("fine_id", "paid")
    combined = union_all([loan, fine])
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def members_except_latest_borrower(library: Library, limit: int = 1) -> DataFrame:
    """Return the lowest member ids, excluding the latest loan's borrower. Empty if there are no loans."""
    borrower = latest_by_key(library.loans, "loan_id").select("member_id").scalar()
    return first_by_key(
        library.members.select("member_id").filter(F.col("member_id") != borrower),
        "member_id",
        limit,
    )


def request_context(library: Library, requests: DataFrame) -> DataFrame:
    """Look up the copy, loan and fine referenced by each desk request.

    The request ids are pushed down to the scans, so a small batch reads only a few row groups per table.
    """
    tables = {
        "copy_id": library.copies.selectExpr("copy_id", "status AS copy_status"),
        "loan_id": library.loans.selectExpr(
            "loan_id", "copy_id AS loan_copy_id", "due_date AS loan_due_date"
        ),
        "fine_id": library.fines.selectExpr("fine_id", "paid AS fine_paid"),
    }
    key_filters = build_key_filters(requests, *tables)
    joined = lookup(
        requests.select("seq", *tables),
        **{key: df.filter(key_filters[key]) for key, df in tables.items()}
    )
    context = joined.select(
        "seq", "copy_status", "loan_copy_id", "loan_due_date", "fine_paid"
    )
    return deduplicate(context, requests.count())


def checkout_accounts(
    spark: SparkSession, library: Library, requests: DataFrame
) -> DataFrame:
    """Evaluate the three SQL functions for the member of each checkout request.

    They are evaluated once per member and joined back, to avoid skew from members with many requests.
    """
    register_sql(spark, library)
    checkouts = requests.filter("kind = 'loan'").select("seq", "member_id")
    accounts = checkouts.select("member_id").distinct()
    accounts = accounts.selectExpr(
        "member_id",
        "member_loan_count(member_id) AS loan_count",
        "has_unpaid_fines(member_id) AS has_unpaid_fines",
    )
    defaults = {"loan_count": 0, "has_unpaid_fines": False}
    joined = skew_join(checkouts.distinct(), accounts, "member_id").fillna(defaults)
    return joined.selectExpr(
        "seq",
        "member_id",
        "loan_count",
        "has_unpaid_fines",
        "total_fines() AS total_fines",
    )
