"""Named queries that run the read-only analyses on a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.operators.keyed import union_all
from duecard.plans import audits, lookups, matching, reports, reservations, stock
from duecard.policy import DEFAULT_AS_OF, HISTORY_START
from duecard.registry import named_query
from duecard.sources.layout import BucketedLibrary, write_bucketed_library
from duecard.sources.library import read_table
from duecard.sources.scratch import scratch_path
from duecard.sources.warehouse import open_library


@named_query
def book_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the books with their category and publisher."""
    return reports.book_catalog(open_library(spark, folder))


@named_query
def books_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """List every book with each of its authors."""
    return reports.books_with_authors(open_library(spark, folder))


@named_query
def available_copies(spark: SparkSession, folder: str) -> DataFrame:
    """List available copies with their shelf location."""
    return reports.available_copies(open_library(spark, folder))


@named_query
def return_history(spark: SparkSession, folder: str) -> DataFrame:
    """List returns with their member, title and return date."""
    return reports.return_history(open_library(spark, folder))


@named_query
def fine_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List every fine with the member who incurred it."""
    return reports.fine_ledger(open_library(spark, folder))


@named_query
def most_borrowed_titles(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank titles by loan count over the last three months."""
    return reports.most_borrowed_titles(open_library(spark, folder), as_of)


@named_query
def unpaid_fines(spark: SparkSession, folder: str) -> DataFrame:
    """List unpaid fines with member contact details."""
    return reports.unpaid_fines(open_library(spark, folder))


@named_query
def author_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank author names by their number of books in the catalog."""
    return reports.author_title_counts(open_library(spark, folder))


@named_query
def never_loaned_copies(spark: SparkSession, folder: str) -> DataFrame:
    """List copies that have never been loaned."""
    return reports.never_loaned_copies(open_library(spark, folder))


@named_query
def employee_loans_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employees by loans issued in the latest month."""
    return reports.employee_loans_latest_month(open_library(spark, folder))


@named_query
def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of all twelve tables."""
    return lookups.table_row_counts(open_library(spark, folder))


@named_query
def first_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first available copy, employee and member by id."""
    return lookups.lowest_ids(open_library(spark, folder))


@named_query
def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Show the most recently inserted loan and fine."""
    return lookups.latest_loan_and_fine(open_library(spark, folder))


@named_query
def members_except_latest_borrower(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first member by id, excluding the latest loan's borrower."""
    return lookups.members_except_latest_borrower(open_library(spark, folder))


@named_query
def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the copy, loan and fine referenced by each desk request."""
    return lookups.request_context(
        open_library(spark, folder), read_table(spark, folder, "desk_requests")
    )


@named_query
def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views and SQL functions, and evaluate the functions for each checkout request."""
    return lookups.checkout_accounts(
        spark, open_library(spark, folder), read_table(spark, folder, "desk_requests")
    )


@named_query
def fine_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """List returns whose fine does not match the late-fee rule."""
    return audits.fine_reconciliation(open_library(spark, folder))


@named_query
def loan_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the past loans that exceeded the member's limit."""
    return audits.loan_limit_audit(open_library(spark, folder))


@named_query
def unpaid_fine_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the past loans to members who owed a fine at the time."""
    return audits.unpaid_fine_audit(open_library(spark, folder))


@named_query
def overlapping_loans(spark: SparkSession, folder: str) -> DataFrame:
    """List loans issued while their copy was already on loan."""
    return audits.overlapping_loans(open_library(spark, folder))


@named_query
def reservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each reservation against the copy's latest loan as of the reservation date."""
    return audits.reservation_audit(open_library(spark, folder))


@named_query
def reservation_queues(spark: SparkSession, folder: str) -> DataFrame:
    """List the reservation queue for each copy on loan."""
    return reservations.reservation_queues(open_library(spark, folder))


@named_query
def reservation_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from each reservation to the loan that fulfilled it."""
    return reservations.reservation_waits(open_library(spark, folder))


@named_query
def book_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Count each book's copies by status, with the next due date."""
    return stock.book_availability(open_library(spark, folder))


@named_query
def book_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each book's peak concurrent loans with its number of copies."""
    return stock.book_peak_demand(open_library(spark, folder))


@named_query
def copy_utilization(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the fraction of the last year that each copy was on loan."""
    return stock.copy_utilization(open_library(spark, folder), as_of)


@named_query
def idle_books(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List books with no demand in the last year, as candidates for withdrawal."""
    return stock.idle_books(open_library(spark, folder), as_of)


@named_query
def duplicate_member_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the accounts that share an email or phone."""
    return matching.duplicate_member_groups(open_library(spark, folder))


@named_query
def coauthor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group authors connected by co-authorship."""
    return matching.coauthor_groups(open_library(spark, folder))


@named_query
def duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate books in the catalog."""
    return matching.duplicate_books(open_library(spark, folder))


@named_query
def similar_author_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of author names at edit distance 1."""
    return matching.similar_author_names(open_library(spark, folder))


@named_query
def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of books whose reader sets have a Jaccard similarity of at least 0.5."""
    return matching.similar_books(open_library(spark, folder))


@named_query
def recent_loan_rankings(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank titles and employees by recent loan count, scanning only the relevant months."""
    library = _get_bucketed_library(spark, folder)
    return _union_reports(
        most_borrowed_titles=reports.most_borrowed_titles(library, as_of).toDF(
            "name", "loan_count"
        ),
        employee_loans_latest_month=reports.employee_loans_latest_month(library).toDF(
            "name", "loan_count"
        ),
    )


@named_query
def journal_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the copy, loan and fine referenced by each journal entry, using tables with Bloom filters."""
    return lookups.request_context(
        _get_bucketed_library(spark, folder), read_table(spark, folder, "desk_journal")
    )


def _get_bucketed_library(spark: SparkSession, folder: str) -> BucketedLibrary:
    """Return the library in `folder` if it is bucketed, otherwise a bucketed copy written to scratch space."""
    library = open_library(spark, folder)
    return (
        library
        if library.is_bucketed
        else write_bucketed_library(library, scratch_path(spark, "arranged"))
    )


def _union_reports(**results: DataFrame) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("report"), "*") for name, df in results.items()
    )
