"""Named queries for the streaming jobs. Each replays stored tables in micro-batches and returns the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from duecard.registry import named_query
from duecard.sources.library import read_table
from duecard.sources.warehouse import Warehouse, open_library


def _read_library_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    library = open_library(spark, folder)
    return {name: library.table(name) for name in names}


def _read_raw_table(
    spark: SparkSession, folder: str, name: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name)}
