"""Named queries for the maintenance jobs. Each runs on a scratch warehouse, so `folder` is never modified."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecard.registry import named_query
from duecard.sources.library import read_table
from duecard.sources.warehouse import Warehouse, open_library
from duecard.upkeep import consolidation, history, recovery


@named_query
def restore_recovered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Restore rows recovered from a backup and return the outcome for each."""
    warehouse = Warehouse.scratch(spark).adopt(folder)
    recovered_df = read_table(spark, folder, "recovered_rows")
    return recovery.restore_rows(warehouse, recovered_df).table(recovery.OUTCOMES)


@named_query
def consolidate_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate members and books, and return the log of deleted and remapped rows."""
    return consolidation.CHANGE_LOG.read(
        consolidation.consolidate(Warehouse.scratch(spark).adopt(folder))
    )
