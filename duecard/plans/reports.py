"""The ten circulation reports. Lookups use inner joins, so rows with unmatched foreign keys are dropped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.functions.dates import add_months
from duecard.functions.lending import is_unpaid
from duecard.plans.common import (
    fines_with_loans,
    loans_per_title,
    unlent_copies,
    with_book,
)
from duecard.policy import AVAILABLE
from duecard.sources.library import Library


def book_catalog(library: Library) -> DataFrame:
    """List books with their uppercased title, category name and publisher name."""
    return (
        library.books.join(
            library.categories.withColumnRenamed("name", "category"), "category_id"
        )
        .join(library.publishers.withColumnRenamed("name", "publisher"), "publisher_id")
        .select("book_id", F.upper("title").alias("title"), "category", "publisher")
    )


def books_with_authors(library: Library) -> DataFrame:
    """Return one row per book and author, with the title uppercased."""
    return (
        library.book_authors.join(library.authors, "author_id")
        .join(library.books, "book_id")
        .select(F.upper("title").alias("title"), F.col("name").alias("author"))
    )


def available_copies(library: Library) -> DataFrame:
    """List copies whose stored status is `AVAILABLE`, with their shelf location."""
    return library.copies.filter(F.col("status") == AVAILABLE).select(
        "copy_id", "copy_number", "status", "shelf"
    )


def return_history(library: Library) -> DataFrame:
    """List every return with the book title and uppercased member name."""
    members = library.members.select("member_id", F.upper("name").alias("member"))
    returns = library.loan_returns.join(library.loans, "loan_id").join(
        members, "member_id"
    )
    return with_book(returns, library).select(
        "return_id", "member", "title", "return_date"
    )


def fine_ledger(library: Library) -> DataFrame:
    """List every stored fine, paid or unpaid, with the member who incurred it."""
    fines = fines_with_loans(library).join(library.members, "member_id")
    return fines.select("fine_id", "amount", "paid", F.col("name").alias("member"))


def most_borrowed_titles(library: Library, as_of: date, months: int = 3) -> DataFrame:
    """Rank titles by loan count since `months` calendar months before `as_of`, including loans after `as_of`."""
    recent_loans = library.loans_since(add_months(as_of, -months))
    return loans_per_title(recent_loans, library).orderBy(F.desc("loan_count"), "title")


def unpaid_fines(library: Library) -> DataFrame:
    """Return one row per unpaid fine, with the member's uppercased name and lowercased email."""
    fines = (
        fines_with_loans(library).filter(is_unpaid()).join(library.members, "member_id")
    )
    return fines.select(
        F.upper("name").alias("member"), F.lower("email").alias("email"), "amount"
    )


def author_title_counts(library: Library) -> DataFrame:
    """Rank authors by book count. Authors with the same name are grouped together."""
    return _rank_by_name(library.book_authors, library.authors, "author_id").toDF(
        "author", "title_count"
    )


def never_loaned_copies(library: Library) -> DataFrame:
    """List copies that have never been loaned, with their title."""
    return (
        unlent_copies(library).join(library.books, "book_id").select("copy_id", "title")
    )


def employee_loans_latest_month(library: Library) -> DataFrame:
    """Rank employees by loans issued in the latest loan's month. Employees with the same name are grouped together."""
    loans = library.loans_of_latest_month()
    return _rank_by_name(loans, library.employees, "employee_id").toDF(
        "employee", "loan_count"
    )


def all_reports(library: Library, as_of: date) -> dict[str, DataFrame]:
    """Return all ten reports keyed by name, built from the same library snapshot."""
    return {
        "book_catalog": book_catalog(library),
        "books_with_authors": books_with_authors(library),
        "available_copies": available_copies(library),
        "return_history": return_history(library),
        "fine_ledger": fine_ledger(library),
        "most_borrowed_titles": most_borrowed_titles(library, as_of),
        "unpaid_fines": unpaid_fines(library),
        "author_title_counts": author_title_counts(library),
        "never_loaned_copies": never_loaned_copies(library),
        "employee_loans_latest_month": employee_loans_latest_month(library),
    }


def _rank_by_name(df: DataFrame, people: DataFrame, key: str) -> DataFrame:
    per_name = (
        df.groupBy(key)
        .count()
        .join(people, key)
        .groupBy("name")
        .agg(F.sum("count").alias("count"))
    )
    return per_name.orderBy(F.desc("count"), "name")
