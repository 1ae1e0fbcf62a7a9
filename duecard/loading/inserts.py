"""Inserts rows into a live library's tables, enforcing the declared constraints but not the lending rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.desk.effects import late_fines, mark_copies_loaned, mark_copies_returned
from duecard.functions.parsing import enforce_max_length
from duecard.loading.lines import case_by_table, parse_lines, extract_table_rows
from duecard.operators.keyed import skew_join, lookup, top_n_per_group
from duecard.operators.ordered import (
    slice_by_order,
    number_rows,
    with_running_aggregates,
    total,
)
from duecard.parallel import run_concurrently
from duecard.policy import Policy
from duecard.schema import (
    CATALOG_KINDS,
    AUTO_INCREMENT_TABLES,
    STORED_KEYS,
    TABLES,
    Field,
    Table,
    stored_table_name,
)
from duecard.sources.library import Library
from duecard.sources.scratch import materialize, scratch_scope
from duecard.sources.warehouse import Append, Change, Replace, Snapshot, Warehouse

MEMBER_CHANGES = "member_changes"
REFUSED_INSERTS = "refused_inserts"


def assign_ids(library: Library, lines: DataFrame) -> DataFrame:
    """Add a `new_id` that continues the id sequence of each line's stored table, in `line_id` order.

    `lines` must have `table_name` and a unique `line_id`. Lines of tables without a generated key are dropped.
    """
    targets = {
        table.name: stored_table_name(table.name) for table in AUTO_INCREMENT_TABLES
    }
    target = case_by_table({name: repr(target) for name, target in targets.items()})
    lines_with_target = lines.withColumn("target", target).dropna(subset="target")
    numbered, last_ids = run_concurrently(
        lines.sparkSession,
        lambda: number_rows(lines_with_target, ["line_id"], "new_id", series="target"),
        lambda: library.last_ids(*STORED_KEYS),
    )
    last_id = case_by_table(
        {name: f"{last_ids[target]}L" for name, target in targets.items()}
    )
    return numbered.select(*lines.columns, (F.col("new_id") + last_id).alias("new_id"))


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add the declared default for each column missing from `df`. Explicit nulls are preserved."""
    missing_fields = (
        field
        for field in table.fields
        if field.default is not None and field.name not in df.columns
    )
    return df.selectExpr(
        "*", *(f"{field.default} AS {field.name}" for field in missing_fields)
    )


def to_stored_schema(df: DataFrame, table: Table) -> DataFrame:
    """Project a declared table's rows onto the schema of its stored table."""
    if table.name not in CATALOG_KINDS:
        return df.select(table.columns)
    return df.selectExpr(
        f"{table.key[0]} AS name_id", f"'{CATALOG_KINDS[table.name]}' AS kind", "name"
    )


def assign_copy_numbers(
    existing_copies: DataFrame, new_copies: DataFrame, *order_by: str
) -> DataFrame:
    """Number each book's `new_copies` in `order_by` order, continuing from its highest existing copy number."""
    last_numbers = existing_copies.groupBy("book_id").agg(
        F.max("copy_number").alias("last_number")
    )
    ranked = with_running_aggregates(
        slice_by_order(new_copies, "book_id", *order_by),
        ["book_id"],
        before=total(F.lit(1)),
    )
    copy_number = F.expr("int(zeroifnull(last_number) + before + 1)")
    return (
        skew_join(ranked, last_numbers, "book_id")
        .withColumn("copy_number", copy_number)
        .select(new_copies.columns)
    )


def with_foreign_key_violation(
    library: Library, table: Table, df: DataFrame
) -> DataFrame:
    """Add `unknown_link`: the name of the first foreign key column with no matching parent, if any."""
    parents = {
        fk.name: library.table(fk.parent)
        .selectExpr(fk.name, f"true AS {fk.name}_known")
        .distinct()
        for fk in table.links
    }
    unmatched_fk = first_matching_name(
        {name: F.isnull(f"{name}_known") for name in parents}
    )
    return lookup(df, **parents).select(*df.columns, unmatched_fk.alias("unknown_link"))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(None).cast("string"),
    )


def validate_inserts(
    library: Library, table: Table, df: DataFrame, order_by: str
) -> DataFrame:
    """Validate rows as if they were inserted one at a time, ordered by the unique column `order_by`.

    Returns `order_by`, the typed columns, the input row as JSON (`offered`) and the first violated `constraint_name`.
    """
    input_fields = table.fields[1:] if table in AUTO_INCREMENT_TABLES else table.fields
    value_violations = {
        f"{'length' if field.limit else 'type'}:{field.name}": F.isnotnull(field.name)
        & _cast_to_declared_type(field).isNull()
        for field in input_fields
    }
    null_violations = {
        f"not_null:{field.name}": F.isnull(field.name)
        for field in input_fields
        if field.required
    }
    typed = with_defaults(df, table).select(
        order_by,
        *(_cast_to_declared_type(field).alias(field.name) for field in input_fields),
        F.to_json(F.struct(*df.columns)).alias("offered"),
        first_matching_name(value_violations | null_violations).alias(
            "constraint_name"
        ),
    )
    check_violations = (
        {f"check:{table.check.name}": ~F.expr(table.check.sql())} if table.check else {}
    )
    violation = F.coalesce(
        "constraint_name",
        first_matching_name(check_violations),
        F.expr("'foreign_key:' || unknown_link"),
    )
    validated = (
        with_foreign_key_violation(library, table, typed)
        .withColumn("constraint_name", violation)
        .drop("unknown_link")
    )
    if table in AUTO_INCREMENT_TABLES and not table.unique:
        return validated

    constraint_type, unique_columns = (
        ("unique", [table.unique]) if table.unique else ("primary_key", table.key)
    )
    first_rows = top_n_per_group(
        validated.filter("constraint_name IS NULL"), unique_columns, [order_by], 1
    )
    accepted = first_rows.join(
        library.table(table.name), unique_columns, "left_anti"
    ).select(order_by, "place")
    violation = F.coalesce(
        "constraint_name",
        F.when(F.isnull("place"), f"{constraint_type}:{','.join(unique_columns)}"),
    )
    return (
        validated.join(accepted, order_by, "left")
        .withColumn("constraint_name", violation)
        .drop("place")
    )


def insert_rows(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    order_by: str,
    effects: Policy | None = None,
) -> Snapshot:
    """Append the valid rows to a declared table by column name, assigning consecutive ids in `order_by` order.

    Rejected rows overwrite the previous run's `REFUSED_INSERTS`. If a policy is passed as `effects`, a new
    loan also marks its copy as on loan, and a new return marks its copy as returned and issues any late fine.
    """
    snapshot = warehouse.latest()
    table = TABLES[table_name]
    stored_name = stored_table_name(table_name)
    library = snapshot.library
    with scratch_scope(warehouse.spark):
        validated = materialize(validate_inserts(library, table, df, order_by))
        rejected = validated.selectExpr(
            f"'{table_name}' AS table_name", "constraint_name", "offered"
        ).dropna()
        inserted = validated.filter("constraint_name IS NULL").drop("offered")
        if table in AUTO_INCREMENT_TABLES:
            inserted = _assign_primary_keys(library, table, inserted, order_by)
        changes = {
            stored_name: Append(to_stored_schema(inserted, table)),
            REFUSED_INSERTS: Replace(rejected),
        }
        return snapshot.commit(
            changes
            | (
                _build_side_effects(library, table_name, inserted, effects)
                if effects
                else {}
            )
        )


def upsert_members(warehouse: Warehouse, staged: DataFrame) -> Snapshot:
    """Upsert staged members on exact email, using the latest complete line for each email.

    Existing members keep their id and have their name and phone updated; new members get new ids. The
    `MEMBER_CHANGES` table records who was 'inserted' or 'updated'. Rerunning the same lines changes no members.
    """
    snapshot = warehouse.latest()
    table = TABLES["members"]
    library = snapshot.library
    incoming = (
        extract_table_rows(parse_lines(staged, [table]), table, "line_id")
        .drop("member_id")
        .dropna()
    )
    latest = top_n_per_group(incoming, ["email"], [F.desc("line_id")], 1)
    existing = library.members.selectExpr(
        "member_id", "email", "struct(name, phone) AS stored"
    )
    with scratch_scope(warehouse.spark):
        changed = latest.join(existing, "email", "left").filter(
            "struct(name, phone) IS DISTINCT FROM stored"
        )
        changed = materialize(changed.select("line_id", *table.columns))
        updated = changed.filter("member_id IS NOT NULL").withColumn(
            "action", F.lit("updated")
        )
        inserted = (
            changed.filter("member_id IS NULL")
            .drop("member_id")
            .withColumn("action", F.lit("inserted"))
        )
        upserts = updated.unionByName(
            _assign_primary_keys(library, table, inserted, "line_id")
        )
        members = library.members.join(updated, "member_id", "left_anti").unionByName(
            upserts.select(table.columns)
        )
        actions = upserts.select("member_id", "action")
        return snapshot.commit(
            {"members": Replace(members), MEMBER_CHANGES: Replace(actions)}
        )


def _build_side_effects(
    library: Library, table_name: str, inserted: DataFrame, policy: Policy
) -> dict[str, Change]:
    if table_name == "loans":
        return {"copies": Replace(mark_copies_loaned(library.copies, inserted))}
    if table_name != "loan_returns":
        return {}
    fines = _assign_primary_keys(
        library,
        TABLES["fines"],
        late_fines(library.loans, inserted, policy),
        "return_id",
    )
    copies = mark_copies_returned(library.copies, library.loans, inserted)
    return {
        "copies": Replace(copies),
        "fines": Append(fines.select(TABLES["fines"].columns)),
    }


def _cast_to_declared_type(field: Field) -> Column:
    """Cast a column to its declared type and length, returning null where the value does not fit."""
    value = F.col(field.name).try_cast(field.type)
    return enforce_max_length(value, F.lit(field.limit)) if field.limit else value


def _assign_primary_keys(
    library: Library, table: Table, df: DataFrame, order_by: str
) -> DataFrame:
    key = table.key[0]
    stored_name = stored_table_name(table.name)
    numbered, last_ids = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, [order_by], key),
        lambda: library.last_ids(stored_name),
    )
    return numbered.withColumn(key, F.col(key) + last_ids[stored_name])
