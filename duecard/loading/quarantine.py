"""Loads a library with per-line validation, quarantining each invalid line with its rejection reason."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.loading.generations import stage_lines, get_tables_at_depth
from duecard.loading.keys import find_orphaned_references, parent_keys, with_keys
from duecard.loading.lines import extract_table_rows
from duecard.operators.keyed import top_n_per_group, union_all
from duecard.schema import DEPENDENCY_DEPTHS, TABLES
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import Snapshot, Warehouse

_log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
OUTCOMES = "load_outcomes"


@dataclass(frozen=True)
class ValidatedLines:
    """Lines with their final `fault`, which is null for valid lines. Holds one DataFrame per dependency depth."""

    generations: Sequence[DataFrame]

    def all(self) -> DataFrame:
        return union_all(self.generations)

    def loaded(self, *table_names: str) -> DataFrame:
        """Return the valid lines of the given tables, scanning only their dependency depths."""
        lines = union_all(
            self.generations[depth]
            for depth in sorted({DEPENDENCY_DEPTHS[name] for name in table_names})
        )
        return lines.filter(F.isnull("fault") & F.col("table_name").isin(*table_names))

    def rows(self, table_name: str, *extra_exprs: str) -> DataFrame:
        """Return a table's valid lines as typed rows, with any `extra_exprs` as leading columns."""
        return extract_table_rows(
            self.loaded(table_name), TABLES[table_name], *extra_exprs
        )


def load_with_quarantine(warehouse: Warehouse, staged: DataFrame) -> Snapshot:
    """Overwrite the twelve tables, along with `QUARANTINE` (rejected lines) and `OUTCOMES` (every line's result)."""
    with scratch_scope(warehouse.spark):
        validated = validate_lines(staged)
        tables = {
            QUARANTINE: rejected_lines(staged, validated),
            OUTCOMES: validated.all().selectExpr(
                "line_id", "table_name", "coalesce(fault, 'loaded') AS outcome"
            ),
            **{name: validated.rows(name) for name in TABLES},
        }
        return warehouse.replace_library(tables)


def validate_lines(staged: DataFrame) -> ValidatedLines:
    """Validate each distinct line individually, as if loading into an empty library.

    Row-level errors take precedence, followed by 'unknown_key' (a parent was not loaded), 'duplicate_key'
    and 'duplicate_value'. Deduplication keeps the lowest `line_id` that passed the earlier checks. Parents
    are validated first so that rejections cascade, with one query plan per dependency depth.
    """
    lines, validated = stage_lines(staged), []
    for depth in sorted(set(DEPENDENCY_DEPTHS.values())):
        _log.info(
            "judging %s", ", ".join(table.name for table in get_tables_at_depth(depth))
        )
        candidates = lines.filter(F.col("generation") == depth).drop(
            "generation", "statement_id"
        )
        orphans = candidates.limit(0)
        if parents := sorted(
            {
                foreign_key.parent
                for table in get_tables_at_depth(depth)
                for foreign_key in table.links
            }
        ):
            loaded_keys = parent_keys(ValidatedLines(validated).loaded(*parents))
            orphans = find_orphaned_references(
                candidates.filter("fault IS NULL"), loaded_keys
            )
        validated.append(
            materialize(_validate_lines_at_depth(depth, candidates, orphans))
        )
    return ValidatedLines(validated)


def rejected_lines(staged: DataFrame, validated: ValidatedLines) -> DataFrame:
    """Return (line_id, table_name, outcome, payload) for the lines that failed validation."""
    rejected = (
        validated.all()
        .filter("fault IS NOT NULL")
        .selectExpr("line_id", "fault AS outcome")
    )
    return (
        staged.join(rejected, "line_id")
        .select("line_id", "table_name", "outcome", "payload")
        .distinct()
    )


def _validate_lines_at_depth(
    depth: int, lines: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Flag foreign key, primary key and unique constraint violations at one dependency depth.

    Lines are deduplicated separately and joined back on `line_id`, so a heavily duplicated key does not cause skew.
    """
    orphan_faults = orphans.selectExpr(
        "line_id", "'unknown_key' AS link_fault"
    ).distinct()
    candidates = (
        with_keys(lines)
        .filter("fault IS NULL")
        .join(orphan_faults, "line_id", "left_anti")
    )
    validated = lines.join(orphan_faults, "line_id", "left").withColumn(
        "fault", F.coalesce("fault", "link_fault")
    )

    dedup_keys = {"duplicate_key": F.col("row_key")}
    if any(table.unique for table in get_tables_at_depth(depth)):
        dedup_keys["duplicate_value"] = F.coalesce("unique_value", "row_key")
    for fault, dedup_key in dedup_keys.items():
        candidates = top_n_per_group(
            candidates.withColumn("claim", dedup_key),
            ["table_name", "claim"],
            ["line_id"],
            1,
        )
        validated = validated.join(
            candidates.select("line_id", "place"), "line_id", "left"
        )
        validated = validated.withColumn(
            "fault", F.coalesce("fault", F.when(F.isnull("place"), fault))
        ).drop("place")
    return validated.select(lines.columns)
