"""Loads a library from a SQL seed script, assigning auto-increment keys to its rows in script order.

Tables and columns may use their declared names or their Spanish aliases. Supported statements:

* `INSERT INTO table (columns) VALUES (...), (...);` with quoted strings and dates, numbers, TRUE, FALSE and NULL.
* `UPDATE copies SET status = '...' WHERE copy_id IN (...);`, applied after all inserts. The last update wins.
* `SELECT`, `BEGIN` and `COMMIT`, which are skipped as no-ops.

Most clauses are continuation rows of a multi-row insert. Statement structure is parsed from the remaining clauses,
with one placeholder per run of continuation rows, and then joined back to the rows by position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from duecard.functions.parsing import try_cast_strict
from duecard.loading.statements import ROW_COUNTS
from duecard.operators.bitmaps import broadcast_if_small
from duecard.operators.keyed import row_counts, union_all
from duecard.operators.ordered import (
    POSITION,
    SLICE,
    latest,
    with_running_aggregates,
    total,
)
from duecard.schema import ID, AUTO_INCREMENT_TABLES, TABLES, Field, Table
from duecard.sources.library import empty_table
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.spanish import SPANISH_NAMES
from duecard.sources.sql_text import read_clauses
from duecard.sources.warehouse import Replace, Snapshot, Warehouse

_QUOTED_STRING_PATTERN = r"'(?:[^']++|'')*+'"
_LITERAL_PATTERN = rf"(?:{_QUOTED_STRING_PATTERN}|[^\s,'();]++)"
_LIST_PATTERN = rf"\(\s*+{_LITERAL_PATTERN}\s*+(?:,\s*+{_LITERAL_PATTERN}\s*+)*+\)"
_STATUS_UPDATE_PATTERN = rf"UPDATE\s+(?:copies|ejemplar)\s+SET\s+(?:status|estado)\s*=\s*{_QUOTED_STRING_PATTERN}\s*WHERE\s+(?:copy_id|id_ejemplar)\s+IN"

# Clause kind -> (regex pattern, kinds allowed to precede it).
_CLAUSE_GRAMMAR = {
    "next_row": (rf",\s*{_LIST_PATTERN}", ("first_row", "next_row")),
    "first_row": (rf"VALUES\s*{_LIST_PATTERN}", ("insert",)),
    "end": (";", ("first_row", "next_row", "update", "end")),
    "insert": (rf"INSERT\s+INTO\s+\w+\s*{_LIST_PATTERN}", ("end",)),
    "update": (rf"{_STATUS_UPDATE_PATTERN}\s*{_LIST_PATTERN}", ("end",)),
    "idle": (r"(?:SELECT|BEGIN|COMMIT)\b.*[);]", ("end",)),
    "blank": ("", ("end",)),
}

# Maximum clauses per range join block. A row is only compared with the statements that overlap its block.
_MAX_BLOCK_SIZE = 1_024


class ScriptParseError(ValueError):
    """A statement has unsupported syntax or a value that is invalid for its column. Nothing was published."""


def load_script(warehouse: Warehouse, folder: str) -> Snapshot:
    """Load the UTF-8 files under `folder` in filename order and publish the twelve tables with `ROW_COUNTS`.

    Omitted columns take their default or null. Constraints are not checked and no fines are generated.
    """
    with scratch_scope(warehouse.spark):
        clauses = read_clauses(warehouse.spark, folder)
        collapsed_clauses = materialize(
            _with_statement_context(_collapse_row_clauses(clauses))
        )
        inserts = materialize(_summarize_inserts(collapsed_clauses))
        updates = _parse_status_updates(collapsed_clauses)
        tables = {
            name: empty_table(warehouse.spark, table.ddl)
            for name, table in TABLES.items()
        }
        observations = []
        for extent in _collect_table_extents(inserts):
            table = TABLES[extent.table_name]
            rows = _cast_rows(_extract_table_rows(clauses, inserts, extent), table)
            rows = (
                _apply_status_updates(rows, updates) if table.name == "copies" else rows
            )
            observations.append(Observation())
            tables[table.name] = rows.observe(
                observations[-1], _first_error_position()
            ).select(table.columns)

        staged = warehouse.stage_library(tables)
        error_flags = union_all(
            rows.select(POSITION, "is_faulty") for rows in (collapsed_clauses, updates)
        )
        metrics = [
            error_flags.agg(_first_error_position()).first(),
            *(observation.get for observation in observations),
        ]
        if error_positions := [
            metric["fault"] for metric in metrics if metric["fault"] is not None
        ]:
            file, excerpt = (
                clauses.filter(F.col(POSITION) == min(error_positions))
                .selectExpr("file", "left(text, 200)")
                .first()
            )
            raise ScriptParseError(f"cannot read {excerpt.strip()!r} in {file}")
        return staged.commit(
            {
                ROW_COUNTS: Replace(
                    row_counts({name: staged.table(name) for name in TABLES})
                )
            }
        )


def _collapse_row_clauses(clauses: DataFrame) -> DataFrame:
    """Classify clauses and collapse each run of 'next_row' clauses into one row. `size` is the clause count per row."""
    other_clauses = materialize(
        _classify_clauses(clauses.filter(~_matches_clause_kind("next_row"))).drop(
            "file"
        )
    )
    positions = with_running_aggregates(
        other_clauses.select(SLICE, POSITION), [], earlier=latest(F.col(POSITION))
    )
    start_sql = "coalesce(earlier + 1, 0)"
    runs = positions.selectExpr(
        SLICE, f"{POSITION} - {start_sql} AS size", f"{start_sql} AS {POSITION}"
    ).filter("size > 0")
    return union_all(
        [
            other_clauses.selectExpr("*", "1L AS size"),
            runs.selectExpr("*", "'next_row' AS kind", "')' AS text"),
        ]
    )


def _matches_clause_kind(kind: str) -> Column:
    return F.col("text").rlike(rf"(?is)\A\s*+{_CLAUSE_GRAMMAR[kind][0]}\z")


def _classify_clauses(clauses: DataFrame) -> DataFrame:
    """Add each clause's `kind` (null if unrecognised) and the `items` of its trailing list."""
    kinds = (F.when(_matches_clause_kind(kind), kind) for kind in _CLAUSE_GRAMMAR)
    list_text = F.regexp_replace(
        "text", rf"\A(?:[^'(]++|{_QUOTED_STRING_PATTERN})*+", ""
    )
    items = F.regexp_extract_all(list_text, F.lit(_LITERAL_PATTERN), 0)
    return clauses.withColumns({"kind": F.coalesce(*kinds), "items": items})


def _with_statement_context(clauses: DataFrame) -> DataFrame:
    """Forward-fill `table_name` and column `names` from the latest insert, and flag invalid clauses as `is_faulty`."""
    ends_statement = F.col("text").endswith(";")
    table_name = F.lower(F.regexp_extract("text", r"(?i)INTO\s+(\w+)", 1))
    table_name = _map_lookup(
        table_name,
        {alias: name for name in TABLES for alias in (name, SPANISH_NAMES[name][0])},
    )
    column_names = F.transform("items", lambda name: F.lower(name))
    header = F.when(
        F.col("kind") == "insert",
        F.struct(table_name.alias("table_name"), column_names.alias("names")),
    )
    annotated = with_running_aggregates(
        clauses,
        [],
        previous=latest(F.coalesce(F.when(ends_statement, "end"), "kind")),
        heading=latest(header),
    )
    valid_transitions = [
        f"{predecessor} {kind}"
        for kind, (_, predecessors) in _CLAUSE_GRAMMAR.items()
        for predecessor in predecessors
    ]
    is_valid_transition = F.concat_ws(
        " ", F.coalesce("previous", F.lit("end")), "kind"
    ).isin(valid_transitions)
    # Unclassified clauses do not update `previous`, so a no-op statement extends to its terminator.
    is_noop = F.expr(
        "previous <=> 'idle' AND (kind IS NULL OR kind = 'end') AND right(text, 1) IN (')', ';')"
    )
    is_faulty = ~(is_valid_transition | is_noop) | (
        (F.col("kind") == "insert") & table_name.isNull()
    )
    return annotated.select(*clauses.columns, "heading.*", is_faulty.alias("is_faulty"))


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry))[
        key
    ]


def _summarize_inserts(collapsed_clauses: DataFrame) -> DataFrame:
    """Return each insert's header, its row range (`start`, `size`) and the position-to-key offset (`shift`)."""
    rows = collapsed_clauses.filter(
        "kind IN ('first_row', 'next_row') AND table_name IS NOT NULL"
    )
    running_counts = with_running_aggregates(
        rows, ["table_name"], before=total(F.col("size"))
    )
    return running_counts.groupBy(
        "table_name", "names", F.expr(f"before + 1 - {POSITION}").alias("shift")
    ).agg(
        F.min(POSITION).alias("start"),
        F.sum("size").alias("size"),
        F.min(SLICE).alias("first_slice"),
        F.max(SLICE).alias("last_slice"),
    )


def _collect_table_extents(inserts: DataFrame) -> list[Row]:
    """Collect the row count (`size`), insert count (`inserts`) and slice range of each table that receives rows."""
    slice_bounds = (
        F.min("first_slice").alias("first_slice"),
        F.max("last_slice").alias("last_slice"),
    )
    counts = (F.sum("size").alias("size"), F.count("*").alias("inserts"))
    return inserts.groupBy("table_name").agg(*counts, *slice_bounds).collect()


def _insertable_fields(table: Table) -> tuple[Field, ...]:
    return table.fields[1:] if table in AUTO_INCREMENT_TABLES else table.fields


def _extract_table_rows(
    clauses: DataFrame, inserts: DataFrame, extent: Row
) -> DataFrame:
    """Range-join one table's rows to their inserts, adding `shift`, the column count (`width`) and column positions."""
    table = TABLES[extent.table_name]
    block_size = min(extent.size // extent.inserts, _MAX_BLOCK_SIZE)
    spanish_names = dict(zip(table.columns, SPANISH_NAMES[table.name][1]))
    column_positions = {
        f"{name}_place": F.greatest(
            F.array_position("names", name),
            F.array_position("names", spanish_names[name]),
        )
        for name in (field.name for field in _insertable_fields(table))
    }
    table_inserts = inserts.filter(F.col("table_name") == table.name).withColumns(
        {**column_positions, "width": F.size("names")}
    )
    insert_blocks = table_inserts.withColumn(
        "block",
        F.expr(
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size}))"
        ),
    )
    insert_blocks = broadcast_if_small(
        insert_blocks, extent.size // block_size + 2 * extent.inserts
    )
    join_condition = F.expr(
        f"{POSITION} div {block_size} = block AND {POSITION} >= start AND {POSITION} < start + size"
    )
    rows = clauses.filter(
        F.col(SLICE).between(extent.first_slice, extent.last_slice)
    ).join(insert_blocks, join_condition)
    return rows.withColumn(
        "items",
        F.regexp_extract_all(
            F.expr("substr(text, instr(text, '('))"), F.lit(_LITERAL_PATTERN), 0
        ),
    )


def _cast_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Cast one table's rows to its declared schema, keeping `POSITION` and adding an `is_faulty` flag."""
    fields = _insertable_fields(table)
    column_positions = {field.name: F.col(f"{field.name}_place") for field in fields}
    literals = {
        f"{name}_literal": F.get("items", (position - 1).cast("int"))
        for name, position in column_positions.items()
    }
    values = {
        field.name: _parse_literal(F.col(f"{field.name}_literal"), field)
        for field in fields
    }
    cast_failed_sql = " OR ".join(
        f"{name} IS NULL AND upper({name}_literal) != 'NULL'" for name in values
    )
    num_matched_columns = sum(
        (position > 0).cast("int") for position in column_positions.values()
    )
    is_faulty = (
        (F.col("width") != num_matched_columns)
        | (F.size("items") != num_matched_columns)
        | F.expr(cast_failed_sql)
    )
    generated_keys = (
        {table.key[0]: F.col(POSITION) + F.col("shift")}
        if table in AUTO_INCREMENT_TABLES
        else {}
    )
    typed_rows = rows.withColumns(literals).withColumns(generated_keys | values)
    return typed_rows.select(*table.columns, POSITION, is_faulty.alias("is_faulty"))


def _parse_literal(literal: Column, field: Field) -> Column:
    """Parse a SQL literal as the field's type, returning null if it is invalid. Strings must be quoted."""
    inner_text = F.substr(literal, F.lit(2), F.length(literal) - 2)
    unquoted = F.when(
        literal.startswith("'"), F.replace(inner_text, F.lit("''"), F.lit("'"))
    )
    if field.type == "string":
        return unquoted
    return try_cast_strict(
        F.lower(F.coalesce(unquoted, literal, F.lit(field.default))), field.type
    )


def _parse_status_updates(clauses: DataFrame) -> DataFrame:
    """Return (copy_id, status, `POSITION`, is_faulty) for each id listed in an update."""
    status = _parse_literal(
        F.regexp_extract("text", _QUOTED_STRING_PATTERN, 0), Field("status", "string")
    )
    update_clauses = clauses.filter("kind = 'update'").select(
        "items", status.alias("status"), POSITION
    )
    updates = update_clauses.withColumn("copy_id", F.explode("items")).withColumn(
        "copy_id", try_cast_strict(F.col("copy_id"), ID)
    )
    return updates.drop("items").withColumn("is_faulty", F.isnull("copy_id"))


def _apply_status_updates(copies: DataFrame, updates: DataFrame) -> DataFrame:
    latest_statuses = updates.groupBy("copy_id").agg(
        F.max_by("status", POSITION).alias("new_status")
    )
    return copies.join(latest_statuses, "copy_id", "left").withColumn(
        "status", F.coalesce("new_status", "status")
    )


def _first_error_position() -> Column:
    # A filter would be pushed down below the casts and re-parse each literal wherever it is referenced.
    return F.min(F.when(F.col("is_faulty"), F.col(POSITION))).alias("fault")
