"""Staging shared by both load modes: parsed lines, partitioned by their table's foreign key dependency depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.loading.lines import SLOTS, case_by_table, parse_lines
from duecard.schema import DEPENDENCY_DEPTHS, TABLES, Table
from duecard.sources.scratch import materialize


def get_tables_at_depth(depth: int) -> list[Table]:
    return [table for name, table in TABLES.items() if DEPENDENCY_DEPTHS[name] == depth]


def stage_lines(staged: DataFrame) -> DataFrame:
    """Parse the lines into a scratch table partitioned by `generation` (dependency depth).

    Deduplication happens after parsing, so only typed values are shuffled, never raw payloads.
    """
    lines = (
        parse_lines(staged)
        .select("line_id", "statement_id", "table_name", "table_no", "fault", *SLOTS)
        .distinct()
    )
    return materialize(
        lines.withColumn("generation", F.zeroifnull(case_by_table(DEPENDENCY_DEPTHS))),
        by="generation",
    )
