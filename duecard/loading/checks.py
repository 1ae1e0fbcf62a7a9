"""Finds staged lines that violate the declared constraints, with one check per constraint type.

Unparseable lines are skipped. A line delivered more than once is reported once; deduplication
happens after parsing, so payloads are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.loading.keys import find_orphaned_references, parent_keys, with_keys
from duecard.loading.lines import SLOTS, parse_lines
from duecard.schema import TABLES
from duecard.sources.scratch import materialize


def find_missing_values(staged: DataFrame) -> DataFrame:
    """Return one row per line and required column whose value is omitted or null."""
    return _explode_flagged_columns(staged, "missing")


def find_invalid_values(staged: DataFrame) -> DataFrame:
    """Return one row per line and invalid column, labeled 'too_long' for text or 'bad_value' for other types."""
    text_columns = sorted(
        {
            field.name
            for table in TABLES.values()
            for field in table.fields
            if field.limit
        }
    )
    problem = F.when(F.col("column_name").isin(text_columns), "too_long").otherwise(
        "bad_value"
    )
    return _explode_flagged_columns(staged, "misfits").withColumn("problem", problem)


def find_check_violations(staged: DataFrame) -> DataFrame:
    """Return one row per line that fails its table's check constraint. A check that evaluates to null passes."""
    lines = parse_lines(staged, (table for table in TABLES.values() if table.check))
    return (
        lines.selectExpr("line_id", "table_name", "failed_check AS constraint_name")
        .dropna()
        .distinct()
    )


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Return one row per primary key that appears on multiple lines."""
    return _find_duplicates(parse_lines(staged), "row_key")


def find_unique_violations(staged: DataFrame) -> DataFrame:
    """Return one row per value of a unique column that appears on multiple lines."""
    lines = parse_lines(staged, (table for table in TABLES.values() if table.unique))
    return _find_duplicates(lines, "unique_value").withColumnRenamed(
        "unique_value", "shared_value"
    )


def find_foreign_key_violations(staged: DataFrame) -> DataFrame:
    """Return one row per line and orphaned foreign key. Any parseable line counts as a parent, even if invalid."""
    lines = materialize(
        parse_lines(staged).select("line_id", "table_name", "table_no", *SLOTS)
    )
    orphans = find_orphaned_references(lines, parent_keys(lines).distinct())
    return orphans.selectExpr(
        "line_id", "column_name", "table_name", "parent_id AS missing_id"
    ).distinct()


def _explode_flagged_columns(staged: DataFrame, array_column: str) -> DataFrame:
    # A plain `explode` would make the optimizer evaluate the array a second time to filter on its size.
    exploded = parse_lines(staged).select(
        "line_id", F.explode_outer(array_column).alias("column_name"), "table_name"
    )
    return exploded.dropna().distinct()


def _find_duplicates(lines: DataFrame, key_column: str) -> DataFrame:
    keys = (
        with_keys(lines).select("table_name", key_column, "line_id").dropna().distinct()
    )
    key_counts = keys.groupBy("table_name", key_column).agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    return key_counts.filter("line_count > 1").withColumn(
        key_column, F.expr(f"concat_ws(',', {key_column}.*)")
    )
