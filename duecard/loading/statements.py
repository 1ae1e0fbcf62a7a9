"""Loads a library from staged insert statements, applying each statement atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.desk.effects import mark_copies_loaned
from duecard.loading.fates import validate_statements
from duecard.loading.generations import stage_lines
from duecard.loading.lines import extract_table_rows
from duecard.schema import DEPENDENCY_DEPTHS, TABLES
from duecard.sources.scratch import materialize_with_metric, scratch_scope
from duecard.sources.warehouse import Snapshot, Warehouse

# Load report tables: the status of each statement and the row count of each table.
STATEMENTS = "load_statements"
ROW_COUNTS = "load_row_counts"

# Up to this many failed statements are excluded with a NOT IN filter. Beyond that, an anti join is used.
MAX_LISTED_FAILURES = 10_000


def load_statements(warehouse: Warehouse, staged: DataFrame) -> Snapshot:
    """Publish the twelve tables built from the staged statements, along with `STATEMENTS` and `ROW_COUNTS`.

    Tables load in dependency order, and each table's statements by ascending id. A statement fails if any
    line is invalid, references a parent that was not loaded, or duplicates a key or unique value from the
    same statement or a loaded one. Failed statements reserve no keys or values, so a corrected retry loads.
    This is a historical backfill: lending rules are not enforced and no fines are generated, but copies
    with an open loan are marked as loaned.
    """
    with scratch_scope(warehouse.spark):
        lines = stage_lines(staged)
        statements, failure_count = materialize_with_metric(
            validate_statements(lines), F.expr("count_if(NOT loaded)")
        )
        tables = _exclude_failed_statements(
            lines,
            statements.filter("NOT loaded").select("table_name", "statement_id"),
            failure_count,
        )
        open_loans = tables["loans"].join(
            tables["loan_returns"], "loan_id", "left_anti"
        )
        tables["copies"] = mark_copies_loaned(tables["copies"], open_loans)
        count_exprs = (
            f"zeroifnull(sum(line_count) FILTER (WHERE table_name = '{name}')) AS {name}"
            for name in TABLES
        )
        row_counts = (
            statements.filter("loaded")
            .selectExpr(*count_exprs)
            .unpivot([], None, "table_name", "total")
        )
        return warehouse.replace_library(
            {**tables, STATEMENTS: statements, ROW_COUNTS: row_counts}
        )


def _exclude_failed_statements(
    lines: DataFrame, failed_statements: DataFrame, failure_count: int
) -> dict[str, DataFrame]:
    """Return each table's rows, excluding those from `failed_statements`, whose row count is `failure_count`."""
    collected_failures = (
        failed_statements.collect() if failure_count <= MAX_LISTED_FAILURES else None
    )

    def get_loaded_lines(table_name: str) -> DataFrame:
        lines_at_depth = lines.filter(
            F.col("generation") == DEPENDENCY_DEPTHS[table_name]
        )
        if collected_failures is None:
            return lines_at_depth.join(
                failed_statements, failed_statements.columns, "left_anti"
            )
        failed_ids = ", ".join(
            f"{row.statement_id}L"
            for row in collected_failures
            if row.table_name == table_name
        )
        return (
            lines_at_depth.filter(f"statement_id NOT IN ({failed_ids})")
            if failed_ids
            else lines_at_depth
        )

    return {
        name: extract_table_rows(get_loaded_lines(name), table)
        for name, table in TABLES.items()
    }
