"""Deduplicates member accounts and books by merging each duplicate group into one canonical record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.loading.inserts import assign_copy_numbers
from duecard.operators.keyed import union_all
from duecard.parallel import run_concurrently
from duecard.plans.matching import duplicate_books, linked_members
from duecard.schema import ARCHIVE_NAMES, STORED_KEYS
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import Append, JobTable, Replace, Snapshot, Warehouse
from duecard.upkeep.archive import dated_archive

# One entry per deleted or remapped row: its primary key, the duplicate member or book id, and the canonical id.
CHANGE_LOG = JobTable(
    "consolidation_log",
    "table_name string, row_key bigint, old_id bigint, new_id bigint, new_copy_number int",
)


def consolidate(warehouse: Warehouse) -> Snapshot:
    """Keep the lowest id in each duplicate group and remap the others' loans, reservations and copies to it.

    Remapped copies are renumbered in id order, following the canonical book's existing copies. Archived loans
    are remapped too. The tables and `CHANGE_LOG` are committed atomically. The job is idempotent.
    """
    snapshot = warehouse.latest()
    library = snapshot.library
    with scratch_scope(warehouse.spark):
        member_id_map, book_id_map = run_concurrently(
            warehouse.spark,
            lambda: _build_id_mapping(linked_members(library)),
            lambda: _build_id_mapping(duplicate_books(library).drop("group_size")),
        )
        tables, log_dfs = {}, []
        for name, key, id_map in (
            ("members", "member_id", member_id_map),
            ("books", "book_id", book_id_map),
        ):
            tables[name] = _exclude_remapped_rows(library.table(name), key, id_map)
            log_dfs.append(
                id_map.selectExpr(
                    f"'{name}' AS table_name", "old_id AS row_key", "old_id", "new_id"
                )
            )
        tables["book_authors"] = _exclude_remapped_rows(
            library.book_authors, "book_id", book_id_map
        )

        child_tables = [
            (name, name, library.table(name))
            for name in ("loans", "reservations", "copies")
        ]
        if ARCHIVE_NAMES["loans"] in snapshot.tables:
            child_tables.append(
                (ARCHIVE_NAMES["loans"], "loans", dated_archive(snapshot, "loans"))
            )
        for physical_name, name, df in child_tables:
            fk_column, id_map = (
                ("book_id", book_id_map)
                if name == "copies"
                else ("member_id", member_id_map)
            )
            remapped_df = df.join(
                id_map, F.col(fk_column) == F.col("old_id")
            ).withColumn(fk_column, F.col("new_id"))
            log_exprs = [
                f"'{name}' AS table_name",
                f"{STORED_KEYS[name]} AS row_key",
                "old_id",
                "new_id",
            ]
            if name == "copies":
                remapped_df = assign_copy_numbers(
                    library.copies, remapped_df, "copy_id"
                )
                log_exprs.append("copy_number AS new_copy_number")
            tables[physical_name] = _exclude_remapped_rows(df, fk_column, id_map).union(
                remapped_df.select(df.columns)
            )
            log_dfs.append(remapped_df.selectExpr(*log_exprs))
        changes = {name: Replace(df) for name, df in tables.items()}
        return snapshot.commit(changes | {CHANGE_LOG.name: Append(union_all(log_dfs))})


def _build_id_mapping(groups_df: DataFrame) -> DataFrame:
    return materialize(groups_df.toDF("old_id", "new_id").filter("old_id != new_id"))


def _exclude_remapped_rows(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    return df.join(id_map, F.col(column) == F.col("old_id"), "left_anti")
