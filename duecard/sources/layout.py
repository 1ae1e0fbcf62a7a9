"""A read-optimized copy of a library that uses bucketing, partitioning and Parquet Bloom filters.

* Loans and returns are bucketed on `loan_id`, so the library's largest join needs no shuffle.
* Loans are partitioned by month, so reports on recent months skip older partitions.
* Every table is sorted by its key and has a Bloom filter on each lookup column.

Like any library, the copy has one `NAME.parquet` per table, and every report returns the same rows on it.
"""

import json
from datetime import date
from functools import partial
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from duecard.functions.dates import month_start
from duecard.operators.ranges import ROWS_PER_GROUP, with_bloom_filters
from duecard.parallel import run_concurrently
from duecard.schema import STORED_SCHEMAS
from duecard.sources.files import Folder
from duecard.sources.library import Library, read_table, table_path

MONTH_COLUMN = "loan_month"

# A single task sorts an entire bucket on write and again on join, and AQE cannot split a bucket.
ROWS_PER_BUCKET = 1 << 20

# Stores the bucketing metadata, which Parquet files lack. It is written last, so it also marks a complete copy.
_LAYOUT_FILE = "_layout.json"

# Partition columns for each table that is bucketed on `loan_id`.
_BUCKETED_TABLE_PARTITIONS = {"loans": [MONTH_COLUMN], "loan_returns": []}

# Lookup columns for each table, in addition to its first column.
_SECONDARY_KEYS = {
    "loans": ["member_id"],
    "loan_returns": ["loan_id"],
    "fines": ["return_id"],
}

_catalog_lock = Lock()


def is_arranged(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a complete copy written by `write_bucketed_library`."""
    return Folder(spark, folder).has(_LAYOUT_FILE)


class BucketedLibrary(Library):
    """A library written by `write_bucketed_library`. Registers its bucketed tables in the session catalog if needed."""

    is_bucketed = True

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._layout = json.loads(self._folder.read_text(_LAYOUT_FILE))
        super().__init__(self._stored_table, lists_apart=self._layout["lists_apart"])

    def loans_since(self, start_date: date) -> DataFrame:
        """Return loans made on or after `start_date`, pruning earlier partitions at planning time."""
        return self._loans_in(F.col(MONTH_COLUMN) >= start_date.replace(day=1)).filter(
            F.col("loan_date") >= start_date
        )

    def loans_of_latest_month(self) -> DataFrame:
        """Return the latest month's loans, pruning partitions at runtime with a subquery that reads no data columns."""
        return self._loans_in(
            F.col(MONTH_COLUMN)
            == self._catalog_table("loans").agg(F.max(MONTH_COLUMN)).scalar()
        )

    def _loans_in(self, partition_filter: Column) -> DataFrame:
        return self._catalog_table("loans").filter(partition_filter).drop(MONTH_COLUMN)

    def _stored_table(self, name: str) -> DataFrame:
        if name in _BUCKETED_TABLE_PARTITIONS:
            return self._catalog_table(name).drop(MONTH_COLUMN)
        return read_table(self._spark, self._folder.path, name)

    def _catalog_table(self, name: str) -> DataFrame:
        table = self._layout["tables"][name]
        partition_columns = _BUCKETED_TABLE_PARTITIONS[name]
        location = (
            table_path(self._folder.address(), name)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _catalog_lock:
            if not self._spark.catalog.tableExists(table):
                self._spark.sql(
                    f"""CREATE TABLE {table} ({STORED_SCHEMAS[name]}) USING parquet
                    {f"PARTITIONED BY ({MONTH_COLUMN} date)" if partition_columns else ""}
                    CLUSTERED BY (loan_id) SORTED BY (loan_id) INTO {self._layout["buckets"]} BUCKETS
                    LOCATION '{location}'"""
                )
                if partition_columns:
                    self._spark.catalog.recoverPartitions(table)
        return self._spark.table(table)


def write_bucketed_library(
    library: Library,
    folder: str,
    buckets: int | None = None,
    rows_per_group: int = ROWS_PER_GROUP,
) -> BucketedLibrary:
    """Write a read-optimized copy of the library to a new directory and return it.

    `buckets` defaults to the shuffle partition count, or more if needed to cap buckets at about `ROWS_PER_BUCKET` rows.
    Loan ids are unique, so the buckets are not skewed. A lookup reads at most `rows_per_group` rows per key.
    """
    spark = library.loans.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    buckets = buckets or _estimate_bucket_count(spark, library)
    tables = {
        name: f"duecard_{name}_{uuid4().hex}" for name in _BUCKETED_TABLE_PARTITIONS
    }

    def build_writer(name: str, df: DataFrame) -> DataFrameWriter:
        lookup_columns = [df.columns[0], *_SECONDARY_KEYS.get(name, [])]
        return with_bloom_filters(
            df.write.format("parquet"), *lookup_columns, rows_per_group=rows_per_group
        )

    def write_table(name: str) -> None:
        df = library.table(name)
        path = table_path(target.address(), name)
        if name not in _BUCKETED_TABLE_PARTITIONS:
            build_writer(name, df.orderBy(df.columns[:2])).save(path)
            return
        df = (
            df.withColumn(MONTH_COLUMN, month_start("loan_date"))
            if _BUCKETED_TABLE_PARTITIONS[name]
            else df
        )
        # Repartitioning uses the same hash as bucketing, so each task holds one bucket and writes one file per month.
        writer = (
            build_writer(name, df.repartition(buckets, "loan_id"))
            .bucketBy(buckets, "loan_id")
            .sortBy("loan_id")
        )
        writer.saveAsTable(
            tables[name], partitionBy=_BUCKETED_TABLE_PARTITIONS[name], path=path
        )

    run_concurrently(spark, *(partial(write_table, name) for name in STORED_SCHEMAS))
    layout = {"buckets": buckets, "tables": tables, "lists_apart": library.lists_apart}
    target.publish_text(_LAYOUT_FILE, json.dumps(layout))
    return BucketedLibrary(spark, folder)


def _estimate_bucket_count(spark: SparkSession, library: Library) -> int:
    max_row_count = max(
        library.table(name).count() for name in _BUCKETED_TABLE_PARTITIONS
    )
    bucket_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(max_row_count / ROWS_PER_BUCKET),
    )
    return min(
        bucket_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
