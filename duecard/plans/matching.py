"""Entity resolution and similarity matching for members, authors and books."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.functions.text import normalize_email, normalize_text, normalize_phone
from duecard.operators.components import find_connected_components
from duecard.operators.keyed import skew_join, with_group_aggregates
from duecard.operators.similarity import (
    find_one_edit_pairs,
    set_fingerprint,
    find_similar_sets,
)
from duecard.plans.common import open_loans, with_book_id
from duecard.sources.library import Library


def duplicate_member_groups(library: Library) -> DataFrame:
    """Group members linked by a shared email or phone, and count each group's open loans.

    A group over the loan limit may be one person with several accounts.
    """
    open_loan_counts = open_loans(library).groupBy("member_id").count()
    members = linked_members(library).join(open_loan_counts, "member_id", "left")
    totals = {
        "group_size": F.count("*"),
        "group_open_loans": F.zeroifnull(F.sum("count")),
    }
    return with_group_aggregates(members, "group_id", "member_id", **totals).select(
        "member_id", "group_id", *totals
    )


def linked_members(library: Library) -> DataFrame:
    """Return (member_id, group_id) for members linked by a shared email or phone, directly or transitively."""
    contact = F.array(
        F.concat(F.lit("mailto:"), normalize_email("email")),
        F.concat(F.lit("tel:"), normalize_phone("phone")),
    )
    contacts = library.members.select(
        "member_id", F.explode(contact).alias("contact")
    ).dropna()
    return find_connected_components(contacts, "member_id", "contact")


def coauthor_groups(library: Library) -> DataFrame:
    """Group credited authors into connected components by co-authorship. Solo authors form singleton groups."""
    credits = library.book_authors
    groups = find_connected_components(credits, "author_id", "book_id")
    # All authors of a book are in the same group, so attribute the book to one of them to avoid double counting.
    books = (
        credits.groupBy("book_id")
        .agg(F.min("author_id").alias("author_id"))
        .groupBy("author_id")
        .count()
    )
    authors = (
        credits.select("author_id")
        .distinct()
        .join(groups, "author_id", "left")
        .join(books, "author_id", "left")
    )
    authors = authors.withColumn("group_id", F.coalesce("group_id", "author_id"))
    totals = {"group_size": F.count("*"), "book_count": F.sum("count")}
    return with_group_aggregates(authors, "group_id", "author_id", **totals).select(
        "author_id", "group_id", *totals
    )


def duplicate_books(library: Library) -> DataFrame:
    """Find duplicate books with the same normalized title and set of authors.

    `keep_book_id` is the oldest record in each group of duplicates.
    """
    fingerprints = library.book_authors.groupBy("book_id").agg(
        set_fingerprint("author_id").alias("authors")
    )
    books = library.books.select(
        "book_id", normalize_text("title").alias("title")
    ).join(fingerprints, "book_id")
    match_keys = ["title", "authors"]
    groups = books.groupBy(match_keys).agg(
        F.min("book_id").alias("keep_book_id"), F.count("*").alias("group_size")
    )
    duplicates = skew_join(books, groups.filter("group_size > 1"), match_keys, "inner")
    return duplicates.select("book_id", "keep_book_id", "group_size")


def similar_author_names(library: Library) -> DataFrame:
    """Find pairs of author names at edit distance 1, identifying each name by its lowest author id."""
    names = library.authors.groupBy(F.col("name").alias("text")).agg(
        F.min("author_id").alias("id")
    )
    return find_one_edit_pairs(names).toDF("author_a", "author_b", "name_a", "name_b")


def similar_books(
    library: Library, threshold: Fraction = Fraction(1, 2), min_readers: int = 5
) -> DataFrame:
    """Find all pairs of books whose reader sets have a Jaccard similarity of at least `threshold`."""
    readers = with_book_id(library.loans, library).selectExpr(
        "book_id AS id", "member_id AS item"
    )
    return find_similar_sets(readers, threshold, min_readers).toDF(
        "book_a", "book_b", "shared_readers", "similarity"
    )
