"""Circulation desk jobs exposed as named queries. Writes go to a scratch warehouse, so `folder` is never modified."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.desk import closing, cycle, direct, effects, holds
from duecard.plans.common import open_loans
from duecard.policy import DEFAULT_AS_OF
from duecard.registry import named_query
from duecard.sources.library import read_table
from duecard.sources.warehouse import Replace, Warehouse, open_library


@named_query
def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily close for every day in the request log and return the ledger."""
    warehouse = Warehouse.scratch(spark).adopt(folder)
    return closing.LEDGER.read(
        closing.close_days(warehouse, read_table(spark, folder, "desk_requests"))
    )


@named_query
def lending_cycle(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    term_days: int = 7,
    days_late: int = 3,
) -> DataFrame:
    """Simulate a next-day loan, a reservation, a late return and a fine payment for every eligible member."""
    cycle_dates = (
        as_of + timedelta(offset)
        for offset in (1, 1 + term_days, 1 + term_days + days_late)
    )
    return cycle.run_cycle(Warehouse.scratch(spark).adopt(folder), *cycle_dates)


@named_query
def fill_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate available copies to pending reservations, oldest first, and return each reservation's outcome."""
    return holds.HOLDS.read(
        holds.fill_reservations(open_library(spark, folder), Warehouse.scratch(spark))
    )


@named_query
def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the copies table, marking copies with an open loan as on loan and leaving other rows unchanged."""
    library = open_library(spark, folder)
    return _write_and_reload_copies(
        effects.mark_copies_loaned(library.copies, open_loans(library))
    )


@named_query
def rebuild_copy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each copy's status from the open loans and compare it with the stored status."""
    library = open_library(spark, folder)
    rebuilt = _write_and_reload_copies(effects.rebuild_copy_status(library))
    joined = library.copies.selectExpr("copy_id", "status AS old_status").join(
        rebuilt, "copy_id"
    )
    return joined.selectExpr(
        "copy_id", "old_status", "status", "status != old_status AS changed"
    )


@named_query
def generate_late_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate fines for all historical late returns at the current rate."""
    library = open_library(spark, folder)
    return effects.late_fines(library.loans, library.loan_returns)


def _read_requests(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return read_table(spark, folder, "desk_requests").filter(F.col("kind") == kind)


def _write_and_reload_copies(copies: DataFrame) -> DataFrame:
    return (
        Warehouse.scratch(copies.sparkSession)
        .latest()
        .commit({"copies": Replace(copies)})
        .library.copies
    )
