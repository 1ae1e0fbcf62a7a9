"""Read a library's tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecard.functions.dates import month_start
from duecard.schema import CATALOG_KINDS, SCHEMAS, STORED_KEYS, STORED_SCHEMAS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `folder/name.parquet` with its declared schema instead of inferring one."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(ddl)
    ]
    return spark.range(1).selectExpr(*nulls).filter("false")


def _table_property(name: str) -> property:
    return property(lambda library: library.table(name), doc=f"The `{name}` table.")


class Library:
    """An immutable snapshot of a library's tables. Each table is opened lazily on first use.

    `read` returns a table's live rows, and `read_archived` returns its archived rows or None.
    `lists_apart` means that categories, publishers and authors have separate id sequences, as in a loaded library.
    """

    # Whether `loans` and `loan_returns` are bucketed identically and can be joined without a shuffle.
    is_bucketed = False

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        read_archived: Callable[[str], DataFrame | None] | None = None,
        lists_apart: bool = False,
    ):
        self._read = cache(read)
        self._read_archived = read_archived
        self.lists_apart = lists_apart

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Library:
        """Open a library stored as one `NAME.parquet` per table."""
        return cls(partial(read_table, spark, folder))

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Library:
        """Create a library backed by DataFrames from any source. Omitted tables are empty."""
        if unknown := tables.keys() - STORED_SCHEMAS.keys():
            raise ValueError(f"not stored tables: {sorted(unknown)}")
        return cls(
            lambda name: (
                tables[name]
                if name in tables
                else empty_table(spark, STORED_SCHEMAS[name])
            )
        )

    def table(self, name: str) -> DataFrame:
        """Return a stored table, or one of the three lookup tables in `catalog_names`."""
        if name not in CATALOG_KINDS:
            return self._read(name)
        lookup_df = self._read("catalog_names").filter(
            F.col("kind") == CATALOG_KINDS[name]
        )
        return lookup_df.select("name_id", "name").toDF(*TABLES[name].columns)

    def replacing(self, **tables: DataFrame) -> Library:
        """Return a copy of this library with the given stored tables replaced."""

        def read(name: str) -> DataFrame:
            return tables[name] if name in tables else self._read(name)

        return Library(read, self._read_archived, self.lists_apart)

    @property
    def lifetime(self) -> Library:
        """A view of this library that includes both live and archived rows."""

        def read(name: str) -> DataFrame:
            archived = self._read_archived(name)
            return (
                self._read(name)
                if archived is None
                else self._read(name).unionByName(archived)
            )

        return (
            Library(read, lists_apart=self.lists_apart) if self._read_archived else self
        )

    def loans_since(self, start_date: date) -> DataFrame:
        """Return loans made on or after `start_date`."""
        return self.loans.filter(F.col("loan_date") >= start_date)

    def loans_of_latest_month(self) -> DataFrame:
        """Return loans made in the same calendar month as the most recent loan."""
        return self.loans.filter(
            F.col("loan_date")
            >= self.loans.agg(month_start(F.max("loan_date"))).scalar()
        )

    def last_ids(self, *names: str) -> dict[str, int]:
        """Return each given stored table's maximum id, live or archived, or 0 if empty. New ids continue from it."""
        if not names:
            return {}
        history = self.lifetime
        id_dfs = (
            history.table(name).selectExpr(
                f"'{name}' AS name", f"{STORED_KEYS[name]} AS id"
            )
            for name in names
        )
        max_ids = reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect()
        return dict.fromkeys(names, 0) | dict(max_ids)

    catalog_names = _table_property("catalog_names")
    categories = _table_property("categories")
    publishers = _table_property("publishers")
    authors = _table_property("authors")
    employees = _table_property("employees")
    members = _table_property("members")
    books = _table_property("books")
    book_authors = _table_property("book_authors")
    copies = _table_property("copies")
    loans = _table_property("loans")
    loan_returns = _table_property("loan_returns")
    fines = _table_property("fines")
    reservations = _table_property("reservations")
