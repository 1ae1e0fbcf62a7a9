"""Export a library as SQL INSERT statements to seed an empty database whose auto-increment keys start at 1."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.operators.bitmaps import KeyMapping
from duecard.operators.kernels import join_consecutive
from duecard.operators.keyed import row_counts, union_all
from duecard.operators.ordered import number_rows
from duecard.parallel import run_concurrently
from duecard.schema import (
    DEPENDENCY_DEPTHS,
    AUTO_INCREMENT_TABLES,
    TABLES,
    Field,
    Table,
)
from duecard.sources.library import Library
from duecard.sources.scratch import scratch_scope
from duecard.sources.warehouse import Replace, Snapshot, Warehouse

# Output tables: the exported rows (table_name, place, row_text), and exported and skipped row counts per table.
SEED_ROWS = "seed_rows"
SEED_COUNTS = "seed_counts"

_SCRIPT = "seed_script"

_PARENT_TABLES = {
    foreign_key.parent for table in TABLES.values() for foreign_key in table.links
}


def export_seed(
    library: Library, warehouse: Warehouse, rows_per_statement: int = 1_000
) -> Snapshot:
    """Write the seed script and publish it with `SEED_ROWS` and `SEED_COUNTS`, replacing any previous export.

    Each row gets a row number (`place`) in ascending key order, and foreign keys are remapped to the
    parent's row number. Rows whose parent is not exported are skipped. When read in path order, the files
    in `script_folder` list parent tables first and each table's rows by row number. Every file contains
    complete statements of at most `rows_per_statement` rows each.
    """
    snapshot = warehouse.latest()
    folder = f"{_SCRIPT}/{uuid4().hex}"
    numbered: dict[str, DataFrame] = {}
    key_mappings: dict[str, KeyMapping] = {}

    def renumber_table(table: Table) -> None:
        numbered[table.name] = _renumber_keys(library, table, key_mappings)
        if table.name in _PARENT_TABLES:
            key_mappings[table.name] = KeyMapping(
                numbered[table.name], table.key[0], "place"
            )

    with scratch_scope(warehouse.spark):
        for depth in sorted(set(DEPENDENCY_DEPTHS.values())):
            tables = (
                table
                for name, table in TABLES.items()
                if DEPENDENCY_DEPTHS[name] == depth
            )
            run_concurrently(
                warehouse.spark, *(partial(renumber_table, table) for table in tables)
            )
        seed_dfs = []
        for table_number, (name, table) in enumerate(TABLES.items(), 1):
            seed_dfs.append(
                numbered[name].selectExpr(
                    f"'{name}' AS table_name", "place", f"{_row_sql(table)} AS row_text"
                )
            )
            partition_col = f"{table_number:02}_{name}"
            statements = _build_insert_statements(
                seed_dfs[-1], table, rows_per_statement, partition_col
            )
            statements.write.mode("append").partitionBy(partition_col).text(
                f"{warehouse.root}/{folder}"
            )

        source_counts = row_counts({name: library.table(name) for name in TABLES})
        counts = (
            row_counts(numbered)
            .toDF("table_name", "exported")
            .join(source_counts, "table_name")
        )
        changes = {
            SEED_ROWS: Replace(union_all(seed_dfs)),
            SEED_COUNTS: Replace(
                counts.selectExpr(
                    "table_name", "exported", "total - exported AS left_out"
                )
            ),
        }
        return snapshot.commit(changes, {_SCRIPT: folder})


def script_folder(snapshot: Snapshot) -> str:
    """Return the folder containing the latest complete seed script."""
    return f"{snapshot.warehouse.root}/{snapshot.progress[_SCRIPT]}"


def _exported_fields(table: Table) -> tuple[Field, ...]:
    return table.fields[1:] if table in AUTO_INCREMENT_TABLES else table.fields


def _renumber_keys(
    library: Library, table: Table, key_mappings: dict[str, KeyMapping]
) -> DataFrame:
    """Remap the table's foreign keys and number its rows in primary key order.

    The mappings are monotonic, so rows whose primary key consists of foreign keys keep their order.
    """
    df = library.table(table.name)
    for foreign_key in table.links:
        df = key_mappings[foreign_key.parent].rewrite(df)
    return number_rows(df, table.key, "place")


def _row_sql(table: Table) -> str:
    def build_literal_expr(field: Field) -> str:
        text = f"string({field.name})"
        quoted = f"""concat("'", replace({text}, "'", "''"), "'")"""
        return f"coalesce({quoted if field.type in ('string', 'date') else f'upper({text})'}, 'NULL')"

    return f"'(' || concat_ws(', ', {', '.join(map(build_literal_expr, _exported_fields(table)))}) || ')'"


def _build_insert_statements(
    df: DataFrame, table: Table, size: int, partition_col: str
) -> DataFrame:
    """Build one row per INSERT statement, in order, with its output partition in `partition_col`.

    Each task reads long runs of consecutive row numbers. Each run gets a partition folder named after its
    first row number, which orders the files without another shuffle.
    """
    header = f"INSERT INTO {table.name} ({', '.join(field.name for field in _exported_fields(table))}) VALUES\n"
    batch_rows = partial(join_consecutive, size=size, separator=",\n")
    batches = df.selectExpr("place", "row_text AS text").mapInArrow(
        batch_rows, "run bigint, place bigint, text string"
    )
    ordered = batches.withColumn(
        partition_col, F.format_string("%019d", "run")
    ).sortWithinPartitions(partition_col, "place")
    return ordered.select(partition_col, F.concat(F.lit(header), "text", F.lit(";")))
