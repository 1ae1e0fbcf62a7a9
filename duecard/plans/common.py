"""Joins shared by most analyses. Spark's column pruning skips any columns the caller does not use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.operators.keyed import filter_by_keys
from duecard.sources.library import Library


def filter_history_by_members(library: Library, members: DataFrame | None) -> Library:
    """Filter the library's loans and returns to the `member_id`s in `members`. None applies no filter."""
    if members is None:
        return library
    loans = filter_by_keys(library.loans, members, "member_id")
    return library.replacing(
        loans=loans,
        loan_returns=library.loan_returns.join(loans, "loan_id", "left_semi"),
    )


def open_loans(library: Library) -> DataFrame:
    """Find loans with no return record, regardless of due date or the copy's stored status."""
    return library.loans.join(library.loan_returns, "loan_id", "left_anti")


def unlent_copies(library: Library) -> DataFrame:
    """Find copies that have never been loaned."""
    return library.copies.join(
        library.loans.select("copy_id").distinct(), "copy_id", "left_anti"
    )


def loans_with_returns(library: Library) -> DataFrame:
    """Left join loans to their returns. Return columns are null for open loans."""
    return library.loans.join(library.loan_returns, "loan_id", "left")


def loans_with_fines(library: Library) -> DataFrame:
    """Left join loans to their returns and fines."""
    return library.loans.join(
        library.loan_returns.join(library.fines, "return_id", "left"), "loan_id", "left"
    )


def fines_with_loans(library: Library) -> DataFrame:
    """Inner join fines to their returns and loans, which links each fine to a member.

    Joining fines first keeps both joins small. For bucketed tables, returns and loans are joined first
    instead, to avoid shuffling returns that are already co-partitioned with their loans.
    """
    if library.is_bucketed:
        return library.fines.join(
            library.loan_returns.join(library.loans, "loan_id"), "return_id"
        )
    return library.fines.join(library.loan_returns, "return_id").join(
        library.loans, "loan_id"
    )


def with_book_id(df: DataFrame, library: Library) -> DataFrame:
    """Add the `book_id` of each row's copy. Rows with no matching copy are dropped."""
    return df.join(library.copies.select("copy_id", "book_id"), "copy_id")


def with_book(df: DataFrame, library: Library, how: str = "inner") -> DataFrame:
    """Add book columns by `copy_id`. Copies are joined to books first, so `df` is shuffled at most once."""
    return df.join(
        library.copies.select("copy_id", "book_id").join(library.books, "book_id", how),
        "copy_id",
        how,
    )


def loans_per_book(loans: DataFrame, library: Library) -> DataFrame:
    """Return borrowed books with their `loan_count`. Aggregating before each join avoids skew from popular books."""
    per_copy = loans.groupBy("copy_id").count()
    per_book = (
        with_book_id(per_copy, library)
        .groupBy("book_id")
        .agg(F.sum("count").alias("loan_count"))
    )
    return per_book.join(library.books, "book_id")


def loans_per_title(loans: DataFrame, library: Library) -> DataFrame:
    """Return (title, loan_count). Books with identical titles are grouped together."""
    return (
        loans_per_book(loans, library)
        .groupBy("title")
        .agg(F.sum("loan_count").alias("loan_count"))
    )
