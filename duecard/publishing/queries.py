"""Named queries for the publishing jobs. Each writes to scratch space and reads back its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecard.operators.keyed import row_counts
from duecard.policy import DEFAULT_AS_OF
from duecard.publishing import extracts, seed, summaries
from duecard.registry import named_query
from duecard.sources.scratch import scratch_path
from duecard.sources.warehouse import Warehouse, open_library


@named_query
def publish_reports(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the ten reports and count the rows written for each."""
    snapshot = extracts.publish_reports(
        open_library(spark, folder), Warehouse.scratch(spark), as_of
    )
    return row_counts({name: snapshot.table(name) for name in snapshot.tables}).toDF(
        "report", "row_count"
    )


@named_query
def circulation_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the circulation fact table, partitioned by loan month."""
    return extracts.publish_facts(
        open_library(spark, folder), Warehouse.scratch(spark)
    ).table(extracts.FACTS)


@named_query
def catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the books with their authors and shelves as JSON Lines."""
    output_path = scratch_path(spark, "catalog")
    extracts.export_catalog(open_library(spark, folder), output_path)
    return extracts.read_catalog(spark, output_path)


@named_query
def export_seed_script(spark: SparkSession, folder: str) -> DataFrame:
    """Export the library as SQL INSERT statements to seed an empty database, and return the exported rows."""
    return seed.export_seed(
        open_library(spark, folder), Warehouse.scratch(spark)
    ).table(seed.SEED_ROWS)


@named_query
def refresh_monthly_book_loans(
    spark: SparkSession, folder: str, runs: int = 3
) -> DataFrame:
    """Backfill monthly loan counts per book in several incremental runs of roughly equal size."""
    library = open_library(spark, folder)
    target = Warehouse.scratch(spark)
    for cutoff_id in library.loans.approxQuantile(
        "loan_id", [run / runs for run in range(1, runs)], 0.01
    ):
        summaries.refresh_monthly_book_loans(library, target, up_to=int(cutoff_id))
    return summaries.MONTHLY_LOANS.read(
        summaries.refresh_monthly_book_loans(library, target)
    )


@named_query
def approx_active_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly borrower sketches per category, and estimate distinct readers by month, by year and overall."""
    snapshot = summaries.publish_reader_sketches(
        open_library(spark, folder), Warehouse.scratch(spark)
    )
    return summaries.estimate_active_readers(snapshot)
