"""Summary tables that are refreshed incrementally and queried without a full scan of the loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.functions.dates import month_start
from duecard.plans.common import with_book, with_book_id
from duecard.sources.library import Library
from duecard.sources.rewrites import merge_rows
from duecard.sources.scratch import scratch_scope
from duecard.sources.warehouse import JobTable, Replace, Snapshot, Warehouse

MONTHLY_LOANS = JobTable(
    "monthly_book_loans",
    "loan_month date, book_id bigint, loan_count bigint, last_loan_id bigint",
)
_SKETCHES = "reader_sketches"

# HyperLogLog sketches with 2^14 registers take at most 16 KB and have a standard error of about 0.8%.
_SKETCH_LG_K = 14


def refresh_monthly_book_loans(
    library: Library, warehouse: Warehouse, up_to: int | None = None
) -> Snapshot:
    """Add the loans inserted since the last run, through loan id `up_to` if given, to the `MONTHLY_LOANS` counts.

    The high-water mark is a loan id, not a date, so backdated loans are counted in the correct month. It is
    committed atomically with the counts, so a repeated or interrupted run never double-counts.
    """
    snapshot = warehouse.latest()
    loans = library.loans
    if "last_counted_loan" in snapshot.progress:
        loans = loans.filter(F.col("loan_id") > snapshot.progress["last_counted_loan"])
    if up_to is not None:
        loans = loans.filter(F.col("loan_id") <= up_to)
    max_id = loans.agg(F.max("loan_id")).first()[0]
    if max_id is None:
        return snapshot

    key = ["loan_month", "book_id"]
    new_counts = (
        with_book_id(loans, library)
        .groupBy(month_start("loan_date").alias("loan_month"), "book_id")
        .agg(F.count("*").alias("new_loans"), F.max("loan_id").alias("last_loan_id"))
    )
    existing = MONTHLY_LOANS.read(snapshot)
    merged = new_counts.join(existing.drop("last_loan_id"), key, "left")
    merged = merged.selectExpr(
        *key, "zeroifnull(loan_count) + new_loans AS loan_count", "last_loan_id"
    )
    with scratch_scope(warehouse.spark):
        return snapshot.commit(
            {MONTHLY_LOANS.name: merge_rows(existing, merged, *key)},
            {"last_counted_loan": max_id},
        )


def publish_reader_sketches(
    library: Library, warehouse: Warehouse, since: date | None = None
) -> Snapshot:
    """Write a loan count and an HLL sketch of borrowers per category and month.

    If `since` is given, only its month and later months are recomputed.
    """
    loans = (
        library.loans.filter(F.col("loan_date") >= since.replace(day=1))
        if since
        else library.loans
    )
    sketches = (
        with_book(loans, library)
        .groupBy("category_id", month_start("loan_date").alias("loan_month"))
        .agg(
            F.count("*").alias("loan_count"),
            F.hll_sketch_agg("member_id", _SKETCH_LG_K).alias("sketch"),
        )
    )
    snapshot = warehouse.latest()
    if since and _SKETCHES in snapshot.tables:
        sketches = sketches.unionByName(
            snapshot.table(_SKETCHES).filter(F.col("loan_month") < since.replace(day=1))
        )
    return snapshot.commit({_SKETCHES: Replace(sketches)})


def estimate_active_readers(snapshot: Snapshot) -> DataFrame:
    """Estimate distinct borrowers per category for each month, each year and 'all', using only the stored sketches."""
    periods_sql = "explode(array(date_format(loan_month, 'yyyy-MM'), date_format(loan_month, 'yyyy'), 'all'))"
    return (
        snapshot.table(_SKETCHES)
        .withColumn("period_key", F.expr(periods_sql))
        .groupBy("category_id", "period_key")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers"),
        )
    )
