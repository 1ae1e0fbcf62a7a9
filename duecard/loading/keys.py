"""Extracts primary keys, unique values and foreign keys from `parse_lines` output in a table-independent form."""

from pyspark.sql import DataFrame

from duecard.loading.lines import case_by_table, get_slot
from duecard.operators.keyed import skew_join
from duecard.schema import ID, TABLES, Table


def with_keys(lines: DataFrame) -> DataFrame:
    """Add the columns needed to check cross-row constraints.

    * `row_key` and `unique_value`: the primary key and the value of the unique column, each as a struct
      (id, second_id, text) whose unused fields are null. The struct is null if a value is missing.
    * `links`: a struct (column_name, parent_no, parent_id) for each foreign key, if the table has any.
    """
    tables = TABLES.items()
    primary_keys = {name: _value_sql(table, table.key) for name, table in tables}
    unique_values = {
        name: _value_sql(table, [table.unique])
        for name, table in tables
        if table.unique
    }
    foreign_keys = {
        name: _foreign_keys_sql(table) for name, table in tables if table.links
    }
    return lines.withColumns(
        {
            "row_key": case_by_table(primary_keys),
            "unique_value": case_by_table(unique_values),
            "links": case_by_table(foreign_keys),
        }
    )


def parent_keys(lines: DataFrame) -> DataFrame:
    """Return the (parent_no, parent_id) keys that foreign keys can reference."""
    return with_keys(lines).selectExpr(
        "table_no AS parent_no", "row_key.id AS parent_id"
    )


def find_orphaned_references(lines: DataFrame, parents: DataFrame) -> DataFrame:
    """Return one row per line and non-null foreign key with no match in `parents`, including that key's fields."""
    references = (
        with_keys(lines)
        .selectExpr("*", "inline(links)")
        .filter("parent_id IS NOT NULL")
    )
    return skew_join(references, parents, ["parent_no", "parent_id"], "left_anti")


def key_sql(first_id: str = "NULL", second_id: str = "NULL", text: str = "NULL") -> str:
    """Return SQL for a struct with the same schema as `row_key`."""
    return f"struct(bigint({first_id}) AS id, bigint({second_id}) AS second_id, string({text}) AS text)"


def _value_sql(table: Table, columns: list[str]) -> str:
    slots = [get_slot(table, column) for column in columns]
    struct_sql = key_sql(*slots) if slots[0].startswith(ID) else key_sql(text=slots[0])
    return f"if({' AND '.join(f'{slot} IS NOT NULL' for slot in slots)}, {struct_sql}, NULL)"


def _foreign_keys_sql(table: Table) -> str:
    fk_structs = (
        f"struct('{fk.name}' AS column_name, {list(TABLES).index(fk.parent)} AS parent_no, "
        f"{get_slot(table, fk.name)} AS parent_id)"
        for fk in table.links
    )
    return f"array({', '.join(fk_structs)})"
