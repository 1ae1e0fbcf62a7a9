"""Named queries for validation checks and load jobs. Jobs run on a scratch warehouse and never modify `folder`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from duecard.loading import branches, checks, inserts, integrity, quarantine, statements
from duecard.loading.lines import parse_lines, extract_table_rows
from duecard.registry import named_query
from duecard.schema import TABLES
from duecard.sources.library import read_table
from duecard.sources.warehouse import Warehouse, open_library


@named_query
def table_scan(
    spark: SparkSession, folder: str, table_name: str = "loans"
) -> DataFrame:
    """Read one table's staged lines as typed rows, flagging those that are malformed or contain invalid values."""
    table = TABLES[table_name]
    corrupt_sql = "(fault IN ('unreadable', 'bad_value')) IS TRUE AS corrupt"
    rows = extract_table_rows(
        parse_lines(_read_staged_rows(spark, folder), [table]),
        table,
        "line_id",
        corrupt_sql,
    )
    return rows.select("line_id", *table.columns, "corrupt").distinct()


@named_query
def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged fines, defaulting an omitted `paid` to false and preserving explicit nulls."""
    lines = parse_lines(_read_staged_rows(spark, folder), [TABLES["fines"]]).filter(
        "fields IS NOT NULL"
    )
    fines = extract_table_rows(
        lines,
        TABLES["fines"],
        "line_id",
        "NOT map_contains_key(fields, 'paid') AS defaulted",
    )
    return fines.select("line_id", "amount", "paid", "defaulted").distinct()


@named_query
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List the required values that are missing from staged lines."""
    return checks.find_missing_values(_read_staged_rows(spark, folder))


@named_query
def check_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged values that violate their column's type or length limit."""
    return checks.find_invalid_values(_read_staged_rows(spark, folder))


@named_query
def check_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged lines that violate a check constraint on year, loan period or amount."""
    return checks.find_check_violations(_read_staged_rows(spark, folder))


@named_query
def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate primary keys in the staged lines."""
    return checks.find_duplicate_keys(_read_staged_rows(spark, folder))


@named_query
def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """List staged unique constraint violations: duplicate emails, returns per loan and fines per return."""
    return checks.find_unique_violations(_read_staged_rows(spark, folder))


@named_query
def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged foreign keys that have no matching parent row."""
    return checks.find_foreign_key_violations(_read_staged_rows(spark, folder))


@named_query
def check_stored_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return integrity.constraint_violations(open_library(spark, folder))


@named_query
def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each staged line the next available primary key in its target table."""
    lines = _read_staged_rows(spark, folder).select("line_id", "table_name").distinct()
    return inserts.assign_ids(open_library(spark, folder), lines)


@named_query
def upsert_members(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged members by email and return all members with the action applied to each."""
    snapshot = inserts.upsert_members(
        Warehouse.scratch(spark).adopt(folder), _read_staged_rows(spark, folder)
    )
    members = snapshot.library.members.join(
        snapshot.table(inserts.MEMBER_CHANGES), "member_id", "left"
    )
    return members.fillna({"action": "unchanged"})


@named_query
def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged statements into an empty library and return each statement's status."""
    return statements.load_statements(
        Warehouse.scratch(spark), _read_staged_rows(spark, folder)
    ).table(statements.STATEMENTS)


@named_query
def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid staged lines into an empty library and return every line's outcome."""
    return quarantine.load_with_quarantine(
        Warehouse.scratch(spark), _read_staged_rows(spark, folder)
    ).table(quarantine.OUTCOMES)


@named_query
def merge_branch_library(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged dumps into the stored library and return each line's merge action and library id."""
    snapshot = branches.merge_branch(
        Warehouse.scratch(spark).adopt(folder),
        _read_staged_rows(spark, folder),
        "staged",
    )
    return snapshot.table(branches.MERGE_LOG).select(
        "line_id", "table_name", "action", "branch_id", "library_id"
    )


def _read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "import_rows")
