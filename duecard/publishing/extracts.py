"""Publish the reports, the circulation fact table and the public catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecard.functions.dates import add_months, month_start
from duecard.plans.common import loans_with_fines
from duecard.plans.reports import all_reports
from duecard.policy import AVAILABLE
from duecard.sources.library import Library
from duecard.sources.warehouse import Replace, ReplacePartitions, Snapshot, Warehouse

FACTS = "circulation_facts"
CATALOG_SCHEMA = "book_id bigint, title string, publication_year int, authors array<string>, shelves array<string>"


def publish_reports(library: Library, target: Warehouse, as_of: date) -> Snapshot:
    """Write each of the ten reports to its own folder, atomically replacing the previous set.

    Rankings preserve their sort order when read by file name and then by row.
    """
    reports = all_reports(library, as_of)
    changes = {name: Replace(df) for name, df in reports.items()}
    return target.latest().commit(changes, {"reports_as_of": as_of.isoformat()})


def circulation_facts(library: Library) -> DataFrame:
    """Build one denormalized row per loan with its book, return and fine. Unmatched joins produce nulls."""
    categories = library.categories.withColumnRenamed("name", "category")
    books = library.books.join(categories, "category_id", "left")
    copies = library.copies.join(books, "book_id", "left")
    return (
        loans_with_fines(library)
        .join(copies, "copy_id", "left")
        .select(
            "loan_id",
            month_start("loan_date").alias("loan_month"),
            "loan_date",
            "member_id",
            "book_id",
            "title",
            "category",
            "return_date",
            F.datediff("return_date", F.least("due_date", "return_date")).alias(
                "days_late"
            ),
            F.col("amount").alias("fine_amount"),
            F.col("paid").alias("fine_paid"),
        )
    )


def publish_facts(
    library: Library, target: Warehouse, months: Sequence[date] = ()
) -> Snapshot:
    """Write the `FACTS` table partitioned by loan month. If `months` is given, overwrite only those partitions."""
    facts = circulation_facts(library)
    if starts := sorted(month.replace(day=1) for month in months):
        # A plain range predicate on `loan_date` can be pushed down, so the loans scan skips other months' files.
        facts = facts.filter(
            (F.col("loan_date") >= starts[0])
            & (F.col("loan_date") < add_months(starts[-1], 1))
        )
    return target.latest().commit(
        {FACTS: ReplacePartitions(facts, "loan_month", starts or None)}
    )


def catalog_records(library: Library) -> DataFrame:
    """Build one nested record per book, with author names sorted by id and the shelves holding an available copy."""
    authors = (
        library.book_authors.join(library.authors, "author_id")
        .groupBy("book_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("author_id", "name")))["name"].alias(
                "authors"
            )
        )
    )
    shelves = (
        library.copies.filter(F.col("status") == AVAILABLE)
        .groupBy("book_id")
        .agg(F.sort_array(F.collect_set("shelf")).alias("shelves"))
    )
    books = library.books.join(authors, "book_id", "left").join(
        shelves, "book_id", "left"
    )
    array_exprs = (
        f"coalesce({name}, array()) AS {name}" for name in ("authors", "shelves")
    )
    return books.selectExpr("book_id", "title", "publication_year", *array_exprs)


def export_catalog(library: Library, folder: str) -> None:
    """Write the catalog as UTF-8 JSON Lines to `folder`, which must not already exist."""
    catalog_records(library).write.json(folder)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported catalog, failing on malformed records instead of returning nulls."""
    return spark.read.schema(CATALOG_SCHEMA).json(folder, mode="FAILFAST")
