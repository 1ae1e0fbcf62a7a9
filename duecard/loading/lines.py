"""Parses staged lines (line_id, statement_id, table_name, payload) against the declared schemas.

Lines for all tables are parsed in a single pass into one flat DataFrame. Its typed columns, the `SLOTS`,
are shared across tables: `bigint_0` holds a line's first id, `date_1` its second date, and so on.
`extract_table_rows` maps the slots back to one table's column names.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.functions.parsing import (
    enforce_max_length,
    try_cast_strict,
    parse_json_object,
)
from duecard.schema import TABLES, Field, Table


def get_slot(table: Table, column: str) -> str:
    """Return the name of the slot that stores `column` for lines of `table`."""
    *preceding_types, column_type = (
        field.type for field in table.fields[: table.columns.index(column) + 1]
    )
    return f"{column_type.partition('(')[0]}_{preceding_types.count(column_type)}"


def _slots() -> dict[str, dict[str, Field]]:
    slots: dict[str, dict[str, Field]] = {}
    for table in TABLES.values():
        for field in table.fields:
            slots.setdefault(get_slot(table, field.name), {})[table.name] = field
    return slots


# Slot name -> table name -> the field that the table stores in that slot.
SLOTS = _slots()


def parse_lines(staged: DataFrame, tables: Iterable[Table] = ()) -> DataFrame:
    """Parse staged lines and apply row-level validation. If `tables` is given, keep only their lines.

    Adds the following columns:

    * `fields`: the payload as a map, or null if the line cannot be parsed.
    * `table_no`: the index of the line's table in `TABLES`, or -1 if unknown.
    * the `SLOTS`: the typed values, null where invalid. An omitted value takes the column's default.
    * `misfits` and `missing`: the names of columns with invalid values and missing required values, respectively.
    * `failed_check`: the name of the check constraint that the line violates, if any.
    * `fault`: the first of 'unreadable', 'bad_value', 'null_value' and 'check_failed' that applies, if any.
    """
    if table_names := [table.name for table in tables]:
        staged = staged.filter(F.col("table_name").isin(table_names))
    fields = F.when(
        F.col("table_name").isin(*TABLES), parse_json_object(F.col("payload"))
    )
    invalid = {slot: f"text_{slot} IS NOT NULL AND {slot} IS NULL" for slot in SLOTS}
    missing = {
        slot: f"text_{slot} IS NULL AND fields IS NOT NULL AND {_is_required_sql(slot)}"
        for slot in SLOTS
    }
    fault_sql = f"""
        CASE WHEN fields IS NULL THEN 'unreadable'
             WHEN {" OR ".join(invalid.values())} THEN 'bad_value'
             WHEN {" OR ".join(missing.values())} THEN 'null_value'
             WHEN failed_check IS NOT NULL THEN 'check_failed' END"""
    return (
        staged.withColumn("fields", _optimizer_barrier(fields))
        .withColumn(
            "table_no",
            F.expr(
                f"coalesce(int(array_position(array{tuple(TABLES)}, table_name)), 0) - 1"
            ),
        )
        .withColumns({f"text_{slot}": _raw_slot_value(slot) for slot in SLOTS})
        .withColumns({slot: _typed_slot_value(slot) for slot in SLOTS})
        .withColumn("failed_check", _failed_check())
        .withColumns(
            {
                "misfits": _matching_names(invalid),
                "missing": _matching_names(missing),
                "fault": F.expr(fault_sql),
            }
        )
        .drop(*(f"text_{slot}" for slot in SLOTS))
    )


def extract_table_rows(lines: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Return one table's lines as typed rows, selecting `extra_exprs` followed by its declared columns."""
    columns = (f"{get_slot(table, name)} AS {name}" for name in table.columns)
    return lines.filter(F.col("table_name") == table.name).selectExpr(
        *extra_exprs, *columns
    )


def case_by_table(exprs_by_table: Mapping[str, object]) -> Column:
    """Build a CASE expression on `table_name` that evaluates to null for tables not in the mapping."""
    cases = " ".join(
        f"WHEN '{name}' THEN {sql}" for name, sql in exprs_by_table.items()
    )
    return F.expr(f"CASE table_name {cases} END")


def _field_attribute_sql(slot: str, attribute: str) -> str:
    """Build SQL that looks up an attribute of the field in `slot`, or null if the line's table does not use it."""
    values = (getattr(SLOTS[slot].get(name), attribute, None) for name in TABLES)
    return f"get(array({', '.join('NULL' if value is None else repr(value) for value in values)}), table_no)"


def _is_required_sql(slot: str) -> str:
    """Build a SQL predicate for whether the line's table requires a value in `slot`.

    A bitmask keeps the generated code small enough for the JVM to compile.
    """
    mask = sum(
        field.required << list(TABLES).index(name)
        for name, field in SLOTS[slot].items()
    )
    return f"(shiftright({mask}, table_no) & 1) = 1"


def _raw_slot_value(slot: str) -> Column:
    name_sql = _field_attribute_sql(slot, "name")
    if all(field.default is None for field in SLOTS[slot].values()):
        return F.expr(f"fields[{name_sql}]")
    return F.expr(
        f"if(NOT map_contains_key(fields, {name_sql}), {_field_attribute_sql(slot, 'default')}, fields[{name_sql}])"
    )


def _typed_slot_value(slot: str) -> Column:
    text, (spark_type,) = F.col(f"text_{slot}"), {
        field.type for field in SLOTS[slot].values()
    }
    return (
        enforce_max_length(text, F.expr(_field_attribute_sql(slot, "limit")))
        if spark_type == "string"
        else try_cast_strict(text, spark_type)
    )


def _matching_names(conditions: Mapping[str, str]) -> Column:
    name_exprs = (
        f"if({condition}, {_field_attribute_sql(slot, 'name')}, NULL)"
        for slot, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def _failed_check() -> Column:
    def build_violation_sql(table: Table) -> str:
        slots = {name: get_slot(table, name) for name in table.columns}
        return f"if(NOT ({table.check.sql(slots)}), '{table.check.name}', NULL)"

    return case_by_table(
        {
            name: build_violation_sql(table)
            for name, table in TABLES.items()
            if table.check
        }
    )


def _optimizer_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression in `explode` so that the optimizer cannot inline it into each downstream filter."""
    return F.explode(F.array(expensive_expr))
