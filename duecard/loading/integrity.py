"""Audits stored tables against the declared constraints, which Parquet itself does not enforce.

Parent keys and duplicate values are computed first, from key columns alone. The keys are bitmaps and duplicates
are rare in most libraries, so both are broadcast, and full rows are scanned once without a shuffle. If either
is too large to broadcast, only the affected table is shuffled, and only once.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.functions.parsing import enforce_max_length
from duecard.operators.bitmaps import KeySet, broadcast_if_small
from duecard.operators.keyed import union_all
from duecard.parallel import run_concurrently
from duecard.schema import ID, STORED_TABLES, Table, max_length_sql
from duecard.sources.library import Library
from duecard.sources.scratch import materialize_with_count, scratch_scope
from duecard.sources.warehouse import JobTable, Replace, Snapshot, Warehouse

# One row per violating row, rule and column. `row_values` is the full row as a JSON object.
VIOLATIONS = JobTable(
    "constraint_violations",
    "table_name string, row_ref string, rule string, column_name string, row_key string, row_values string",
)

_CONSTRAINT_COLUMNS = ["table_name", "rule", "column_name"]


def publish_violations(library: Library, target: Warehouse) -> Snapshot:
    """Overwrite `VIOLATIONS` with the result of `find_violations`. The audited tables are not modified."""
    with scratch_scope(target.spark):
        return target.latest().commit(
            {VIOLATIONS.name: Replace(find_violations(library))}
        )


def find_violations(library: Library) -> DataFrame:
    """Return the `VIOLATIONS` rows for the ten stored tables.

    The rules are 'null_value', 'too_long', 'check_failed', 'duplicate_key', 'duplicate_value' and 'unknown_key'.
    Length checks ignore trailing spaces. Every row with a duplicate value is reported. A null violates only
    'null_value', and an invalid row still counts as a parent. `row_key` is null if any key column is null.
    `row_ref` is 'stored:' followed by the key, unless the table has its own `row_ref` column giving the row's
    source. If the library's name lists have separate id sequences, `name_id` need only be unique within its kind.
    """
    spark = library.loans.sparkSession
    tables = STORED_TABLES.values()
    key_columns = {fk.parent: fk.name for table in tables for fk in table.links}
    key_sets = run_concurrently(
        spark,
        *(
            partial(KeySet.of, library.table(name), key)
            for name, key in key_columns.items()
        ),
    )
    parents = dict(zip(key_columns, key_sets))
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(_find_table_violations, library, table, parents)
                for table in tables
            ),
        )
    )


def constraint_violations(library: Library) -> DataFrame:
    """Count violating rows per declared constraint as (table_name, constraint_name, violations), including zeros.

    Constraints are named 'not_null:', 'length:', 'check:', 'primary_key:', 'unique:' or 'foreign_key:',
    followed by the columns or the check's name. See `find_violations` for what counts as a violation.
    """
    counts = find_violations(library).groupBy(_CONSTRAINT_COLUMNS).count()
    constraint_rows = (
        (table.name, rule, column, _constraint_name(table, rule, column))
        for table in STORED_TABLES.values()
        for rule, column in _row_violation_conditions(table)
        | _cross_row_check_columns(library, table)
    )
    constraints = counts.sparkSession.sql(
        f"VALUES {', '.join(map(repr, constraint_rows))}"
    ).toDF(*_CONSTRAINT_COLUMNS, "constraint_name")
    constraint_counts = constraints.join(counts, _CONSTRAINT_COLUMNS, "left")
    return constraint_counts.select(
        "table_name", "constraint_name", F.zeroifnull("count").alias("violations")
    )


def _constraint_name(table: Table, rule: str, column: str) -> str:
    if rule == "check_failed":
        return f"check:{table.check.name}"
    if rule == "duplicate_key":
        return f"primary_key:{','.join(table.key)}"
    prefixes = {
        "null_value": "not_null",
        "too_long": "length",
        "duplicate_value": "unique",
        "unknown_key": "foreign_key",
    }
    return f"{prefixes[rule]}:{column}"


def _row_violation_conditions(table: Table) -> dict[tuple[str, str], Column]:
    """Map each row-level (rule, column) to a condition that is true when a row violates it."""
    conditions = {
        ("null_value", field.name): F.isnull(field.name)
        for field in table.fields
        if field.required
    }
    for field in (field for field in table.fields if field.limit):
        checked_value = enforce_max_length(
            F.col(field.name), F.expr(max_length_sql(table, field))
        )
        conditions["too_long", field.name] = (
            F.isnotnull(field.name) & checked_value.isNull()
        )
    if table.check:
        conditions["check_failed", table.check.column] = ~F.expr(table.check.sql())
    return conditions


def _cross_row_check_columns(
    library: Library, table: Table
) -> dict[tuple[str, str], list[str]]:
    """Map each cross-row (rule, column) to the columns used to compare rows."""
    scope_columns = (
        ["kind"] if table.name == "catalog_names" and library.lists_apart else []
    )
    check_columns = {("duplicate_key", table.key[0]): table.key + scope_columns}
    if table.unique:
        check_columns["duplicate_value", table.unique] = [table.unique]
    return check_columns | {("unknown_key", fk.name): [fk.name] for fk in table.links}


def _constraint_label_columns(*labels: str) -> list[Column]:
    return [
        F.lit(label).alias(name)
        for name, label in zip(_CONSTRAINT_COLUMNS, labels, strict=True)
    ]


def _find_duplicate_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each duplicated value of `columns` once. Ids are counted only in bitmap words containing a duplicate."""
    values = df.select(columns).dropna()
    if values.dtypes[0][1] == ID:
        values = KeySet.around_repeats(values, columns[0]).inside(values)
    return broadcast_if_small(
        *materialize_with_count(
            values.groupBy(columns).count().filter("count > 1").drop("count")
        )
    )


def _find_table_violations(
    library: Library, table: Table, parents: dict[str, KeySet]
) -> DataFrame:
    df = flagged = library.table(table.name)
    conditions = _row_violation_conditions(table)
    for (rule, column), columns in _cross_row_check_columns(library, table).items():
        flag_column = f"_found_{len(conditions)}"
        if rule == "unknown_key":
            flagged = parents[table.fields[table.columns.index(column)].parent].flag(
                flagged, flag_column
            )
            conditions[rule, column] = F.isnotnull(column) & ~F.col(flag_column)
        else:
            flagged = flagged.join(
                _find_duplicate_values(df, columns).withColumn(
                    flag_column, F.lit(True)
                ),
                columns,
                "left",
            )
            conditions[rule, column] = F.col(flag_column)
    violation_structs = (
        F.when(condition, F.struct(*_constraint_label_columns(table.name, *constraint)))
        for constraint, condition in conditions.items()
    )
    invalid_rows = flagged.filter(F.greatest(*conditions.values()))
    violations = (
        invalid_rows.withColumn("broken", F.explode(F.array(*violation_structs)))
        .filter("broken IS NOT NULL")
        .select("*", "broken.*")
    )
    source_ref = "row_ref" if "row_ref" in df.columns else "NULL"
    detail_columns = {
        "row_ref": F.expr(
            f"coalesce({source_ref}, 'stored:' || concat_ws(',', {', '.join(table.key)}))"
        ),
        "row_key": F.expr(
            " || ',' || ".join(f"string({column})" for column in table.key)
        ),
        "row_values": F.to_json(
            F.struct(*table.columns), {"ignoreNullFields": "false"}
        ),
    }
    return violations.withColumns(detail_columns).select(VIOLATIONS.columns)
