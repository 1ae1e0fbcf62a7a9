"""Restores rows recovered from a backup into the library, preserving their original keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.functions.parsing import enforce_max_length
from duecard.loading.inserts import first_matching_name, with_foreign_key_violation
from duecard.operators.admission import refused_turns
from duecard.operators.keyed import filter_by_keys, skew_join, union_all
from duecard.parallel import run_concurrently
from duecard.schema import DEPENDENCY_DEPTHS, STORED_TABLES, Table, max_length_sql
from duecard.sources.library import Library
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import Append, Replace, Snapshot, Warehouse

# Report tables, replaced on each run: the outcome of every row, and the rejected rows with their values.
OUTCOMES = "restore_outcomes"
QUARANTINE = "restore_quarantine"


def restore_rows(warehouse: Warehouse, recovered: DataFrame) -> Snapshot:
    """Insert rows missing from the library in one commit, parent tables first and then in `row_id` order.

    A row's outcome is the first of 'unknown_table', 'already_stored', 'too_long', 'null_value',
    'check_failed', 'duplicate_key', 'duplicate_value' and 'unknown_key' that applies, or 'inserted'.
    Rejected rows do not reserve their key or unique value. Existing rows are never modified, so a
    rerun inserts nothing.
    """
    snapshot = warehouse.latest()
    library, outcome_dfs, changes = snapshot.library, [], {}
    with scratch_scope(warehouse.spark):
        df = materialize(recovered.distinct().sortWithinPartitions("table_name"))
        for depth in sorted(set(DEPENDENCY_DEPTHS.values())):
            tables = [
                table
                for name, table in STORED_TABLES.items()
                if DEPENDENCY_DEPTHS.get(name, 0) == depth
            ]
            classified_dfs = run_concurrently(
                warehouse.spark,
                *(
                    partial(_classify_recovered_rows, library, table, df)
                    for table in tables
                ),
            )
            for table, classified_df in zip(tables, classified_dfs):
                inserts_df = classified_df.filter("outcome = 'inserted'").select(
                    table.columns
                )
                library = library.replacing(
                    **{table.name: library.table(table.name).unionByName(inserts_df)}
                )
                changes[table.name] = Append(inserts_df)
                outcome_dfs.append(
                    classified_df.select("row_id", "outcome", "column_name")
                )
        report_df = df.join(union_all(outcome_dfs), "row_id", "left").fillna(
            {"outcome": "unknown_table"}
        )
        changes[OUTCOMES] = Replace(
            report_df.select("row_id", "table_name", "outcome", "column_name")
        )
        changes[QUARANTINE] = Replace(
            report_df.filter("outcome NOT IN ('inserted', 'already_stored')")
        )
        return snapshot.commit(changes)


def _classify_recovered_rows(
    library: Library, table: Table, recovered: DataFrame
) -> DataFrame:
    """Return one table's recovered rows with their `outcome` and the offending `column_name`, if any."""
    existing_df = library.lifetime.table(table.name)
    df = _with_row_validation(
        recovered.filter(F.col("table_name") == table.name), table
    )
    row_struct = F.struct(*table.columns).alias("whole")
    matches_df = filter_by_keys(existing_df, df, table.key[0]).select(
        row_struct, F.lit(True).alias("is_stored")
    )
    df = materialize(
        with_foreign_key_violation(
            library, table, df.select("*", row_struct).join(matches_df, "whole", "left")
        )
    )

    unique_keys = {"duplicate_key": table.key} | (
        {"duplicate_value": [table.unique]} if table.unique else {}
    )
    inserts_df = materialize(
        _select_insertable_rows(df, existing_df, list(unique_keys.values()))
    )
    for outcome, columns in unique_keys.items():
        used_keys_df = union_all(
            [
                existing_df.join(df, columns, "left_semi").withColumn(
                    "held", F.lit(True)
                ),
                inserts_df,
            ]
        )
        first_use_df = used_keys_df.groupBy(columns).agg(
            F.max("held").alias("held"), F.min("row_id").alias("held_from")
        )
        df = skew_join(df, first_use_df, columns).selectExpr(
            *df.columns, f"held OR held_from < row_id AS {outcome}"
        )

    violations = {name: F.col(name) for name in unique_keys} | {
        "unknown_key": F.isnotnull("unknown_link")
    }
    outcome = F.coalesce(
        F.when(F.col("is_stored"), "already_stored"),
        "fault",
        first_matching_name(violations),
    )
    column_expr = "CASE outcome WHEN 'unknown_key' THEN unknown_link WHEN fault THEN faulty_column END AS column_name"
    classified_df = df.withColumn("outcome", F.coalesce(outcome, F.lit("inserted")))
    return materialize(
        classified_df.selectExpr("row_id", *table.columns, "outcome", column_expr)
    )


def _with_row_validation(df: DataFrame, table: Table) -> DataFrame:
    """Trim excess spaces and report each row's first row-level violation in `fault` and `faulty_column`."""
    max_lengths = {
        field.name: F.expr(max_length_sql(table, field))
        for field in table.fields
        if field.limit
    }
    trimmed = {
        name: enforce_max_length(F.col(name), max_length)
        for name, max_length in max_lengths.items()
    }
    too_long_column = first_matching_name(
        {name: F.isnotnull(name) & text.isNull() for name, text in trimmed.items()}
    )
    null_column = first_matching_name(
        {field.name: F.isnull(field.name) for field in table.fields if field.required}
    )
    violations = {
        "too_long": too_long_column.isNotNull(),
        "null_value": null_column.isNotNull(),
    }
    if table.check:
        violations["check_failed"] = ~F.expr(table.check.sql())
    return df.select(
        "row_id",
        *(
            F.coalesce(trimmed[name], name).alias(name) if name in trimmed else name
            for name in table.columns
        ),
        first_matching_name(violations).alias("fault"),
        F.coalesce(too_long_column, null_column).alias("faulty_column"),
    )


def _select_insertable_rows(
    df: DataFrame, existing_df: DataFrame, unique_keys: list[list[str]]
) -> DataFrame:
    """Select the valid rows that satisfy the primary key and any unique constraint when inserted in `row_id` order."""
    candidates_df = df.filter("fault IS NULL AND unknown_link IS NULL")
    for columns in unique_keys:
        candidates_df = candidates_df.join(existing_df, columns, "left_anti")
    if len(unique_keys) == 1:
        return candidates_df.groupBy(unique_keys[0]).agg(
            F.min("row_id").alias("row_id")
        )
    serialized_keys = F.array(
        *(F.to_json(F.struct(*columns)) for columns in unique_keys)
    )
    claims_df = candidates_df.select(
        "row_id", F.explode(serialized_keys), F.lit(1)
    ).toDF("turn", "resource", "places")
    return candidates_df.join(
        refused_turns(claims_df).toDF("row_id"), "row_id", "left_anti"
    )
