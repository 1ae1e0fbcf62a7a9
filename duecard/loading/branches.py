"""Merges a branch's dump into the network's library.

Ids in a dump are local to its branch. Names, books and members that already exist in the library are matched and
reused; employees, copies and their history are always inserted. Foreign keys are then remapped to library ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.desk.effects import mark_copies_loaned
from duecard.functions.text import normalize_nfd, normalize_email, normalize_text
from duecard.loading.inserts import to_stored_schema, assign_ids, assign_copy_numbers
from duecard.loading.keys import with_keys
from duecard.loading.quarantine import ValidatedLines, rejected_lines, validate_lines
from duecard.operators.keyed import skew_join, union_all
from duecard.operators.similarity import set_fingerprint
from duecard.parallel import run_concurrently
from duecard.schema import (
    CATALOG_KINDS,
    AUTO_INCREMENT_TABLES,
    STORED_SCHEMAS,
    TABLES,
    Table,
    stored_table_name,
)
from duecard.sources.library import Library
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import Append, Snapshot, Warehouse

MERGE_LOG = "merge_log"

_INSERT_ONLY_TABLES = [
    "employees",
    "copies",
    "loans",
    "loan_returns",
    "fines",
    "reservations",
]


def merge_branch(warehouse: Warehouse, staged: DataFrame, branch: str) -> Snapshot:
    """Merge the valid lines of a dump into the library in a single commit.

    Names match ignoring case, whitespace and Unicode form, and members match on email unless it is blank.
    Books match on title, year, publisher and author set. Merging the same dump under the same `branch`
    again is a no-op; merging a different dump under that name raises `ValueError`.

    The `MERGE_LOG` table records every line: its `action` is 'reused', 'inserted' or the rejection
    reason, and `branch_id` and `library_id` give its key mapping. Existing rows are never modified.
    """
    snapshot = warehouse.latest()
    merged_dumps = snapshot.progress.get("merged_dumps", {})
    line_hashes = staged.select(
        "line_id", F.xxhash64("table_name", "payload").alias("content")
    ).distinct()
    fingerprint = list(
        line_hashes.agg(set_fingerprint(*line_hashes.columns)).first()[0]
    )
    if merged_dumps.get(branch) == fingerprint:
        return snapshot
    if branch in merged_dumps:
        raise ValueError(
            f"another dump was already merged as {branch!r}; give this one a name of its own"
        )
    library = snapshot.library
    with scratch_scope(warehouse.spark):
        dump = validate_lines(staged)
        id_mapping = materialize(_build_id_mapping(library, dump))
        new_rows = {
            table.name: _get_rows_to_insert(dump, id_mapping, table)
            for table in AUTO_INCREMENT_TABLES
        }
        book_authors, copies = run_concurrently(
            warehouse.spark,
            lambda: materialize(_match_book_authors(library, dump, id_mapping)),
            lambda: assign_copy_numbers(
                library.copies, new_rows["copies"], "copy_number", "copy_id"
            ),
        )
        new_rows["members"] = _with_unique_emails(library, new_rows["members"])
        new_rows["book_authors"] = book_authors.filter("action = 'inserted'")
        new_rows["copies"] = mark_copies_loaned(
            copies,
            new_rows["loans"].join(new_rows["loan_returns"], "loan_id", "left_anti"),
        )

        rejected = rejected_lines(staged, dump).withColumnRenamed("outcome", "action")
        merge_log = union_all(
            [
                id_mapping,
                book_authors.select("line_id", "table_name", "action"),
                rejected,
            ]
        )
        changes = {MERGE_LOG: Append(merge_log.withColumn("branch", F.lit(branch)))}
        for stored_name in STORED_SCHEMAS:
            parts = (
                to_stored_schema(df, TABLES[name])
                for name, df in new_rows.items()
                if stored_table_name(name) == stored_name
            )
            changes[stored_name] = Append(union_all(parts))
        return snapshot.commit(
            changes, {"merged_dumps": {**merged_dumps, branch: fingerprint}}
        )


def _normalize_name(column: str) -> Column:
    return normalize_text(normalize_nfd(column))


def _build_match_keys(
    read_table: Callable[[str], DataFrame], *extra_columns: str
) -> DataFrame:
    """Return (table_name, id, identity) and `extra_columns` for the tables that support matching.

    `identity` is the match key, and is null for rows that have none.
    """
    authors = read_table("authors").select(
        "author_id", _normalize_name("name").alias("author")
    )
    book_authors = (
        read_table("book_authors")
        .join(authors, "author_id")
        .select("book_id", "author")
        .distinct()
    )
    books = (
        read_table("books")
        .join(
            read_table("publishers").select(
                "publisher_id", _normalize_name("name").alias("publisher")
            ),
            "publisher_id",
        )
        .join(
            book_authors.groupBy("book_id").agg(
                set_fingerprint("author").alias("authors")
            ),
            "book_id",
            "left",
        )
    )
    match_specs = {
        **{name: (read_table(name), _normalize_name("name")) for name in CATALOG_KINDS},
        "members": (read_table("members"), normalize_email("email")),
        "books": (
            books,
            F.to_json(
                F.struct(
                    _normalize_name("title"), "publication_year", "publisher", "authors"
                )
            ),
        ),
    }
    return union_all(
        df.select(F.lit(name), TABLES[name].key[0], match_key, *extra_columns).toDF(
            "table_name", "id", "identity", *extra_columns
        )
        for name, (df, match_key) in match_specs.items()
    )


def _match_existing_rows(library: Library, dump: ValidatedLines) -> DataFrame:
    """Return the matchable lines with the `stored_id` (if any) and the dump's `first_line_id` for their match key."""
    join_keys = ["table_name", "identity"]
    existing = (
        _build_match_keys(library.table)
        .groupBy(join_keys)
        .agg(F.min("id").alias("stored_id"))
    )
    incoming = _build_match_keys(lambda name: dump.rows(name, "line_id"), "line_id")
    first_lines = (
        incoming.groupBy(join_keys)
        .agg(F.min("line_id").alias("first_line_id"))
        .join(existing, join_keys, "left")
    )
    matches = skew_join(incoming, first_lines, join_keys).withColumn(
        "first_line_id", F.coalesce("first_line_id", "line_id")
    )
    return materialize(matches.drop("identity"))


def _build_id_mapping(library: Library, dump: ValidatedLines) -> DataFrame:
    """Return (line_id, table_name, action, branch_id, library_id) for every valid line with a generated key.

    For duplicates within the dump, the first line is inserted and the others reuse its id.
    """
    matches = _match_existing_rows(library, dump)
    is_new = F.expr("stored_id IS NULL AND line_id = first_line_id")
    insert_only = with_keys(dump.loaded(*_INSERT_ONLY_TABLES)).select(
        "line_id", "table_name", "row_key.id"
    )
    inserted = assign_ids(
        library, matches.filter(is_new).select(insert_only.columns).union(insert_only)
    )
    new_ids = inserted.selectExpr("line_id AS first_line_id", "new_id")
    reused = matches.filter(~is_new).join(new_ids, "first_line_id", "left")
    id_mapping = union_all(
        [inserted.withColumn("action", F.lit("inserted")), reused]
    ).fillna({"action": "reused"})
    return id_mapping.selectExpr(
        "line_id",
        "table_name",
        "action",
        "id AS branch_id",
        "coalesce(stored_id, new_id) AS library_id",
    )


def _remap_foreign_keys(
    df: DataFrame, id_mapping: DataFrame, table: Table
) -> DataFrame:
    for fk in table.links:
        parent_ids = id_mapping.filter(F.col("table_name") == fk.parent).selectExpr(
            f"branch_id AS {fk.name}", "library_id"
        )
        df = (
            df.join(parent_ids, fk.name)
            .drop(fk.name)
            .withColumnRenamed("library_id", fk.name)
        )
    return df


def _get_rows_to_insert(
    dump: ValidatedLines, id_mapping: DataFrame, table: Table
) -> DataFrame:
    new_ids = id_mapping.filter(f"table_name = '{table.name}' AND action = 'inserted'")
    df = _remap_foreign_keys(
        dump.rows(table.name, "line_id").drop(*table.key), id_mapping, table
    )
    return df.join(
        new_ids.selectExpr("line_id", f"library_id AS {table.key[0]}"), "line_id"
    ).drop("line_id")


def _match_book_authors(
    library: Library, dump: ValidatedLines, id_mapping: DataFrame
) -> DataFrame:
    """Remap the `book_authors` lines to library ids, marking existing or duplicate pairs as 'reused'."""
    table = TABLES["book_authors"]
    book_authors = _remap_foreign_keys(
        dump.rows(table.name, "line_id", "table_name"), id_mapping, table
    )
    first_lines = book_authors.groupBy(table.key).agg(F.min("line_id").alias("line_id"))
    inserted = first_lines.join(
        library.book_authors, table.key, "left_anti"
    ).selectExpr("line_id", "'inserted' AS action")
    return book_authors.join(inserted, "line_id", "left").fillna({"action": "reused"})


def _with_unique_emails(library: Library, members: DataFrame) -> DataFrame:
    """Keep emails unique by using a placeholder when a new member's blank email collides with an existing one."""
    blank_emails = library.members.filter(normalize_email("email").isNull()).selectExpr(
        "email", "true AS is_taken"
    )
    unique_email = F.expr(
        "if(is_taken, 'member-' || member_id || '@email.invalid', email)"
    )
    return (
        members.join(blank_emails, "email", "left")
        .withColumn("email", unique_email)
        .select(members.columns)
    )
