"""Table schemas and constraints for a lending library.

Parquet enforces none of these constraints. The load jobs and validation checks read them from here,
so each column or constraint is declared only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass

ID = "bigint"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `limit` is the maximum string length, `parent` is the table a foreign key references, and `default` is a literal.
    """

    name: str
    type: str
    limit: int | None = None
    parent: str | None = None
    required: bool = True
    default: str | None = None


@dataclass(frozen=True)
class Check:
    """A CHECK constraint `column >= minimum`, where `minimum` is a number or another column. Nulls pass."""

    name: str
    column: str
    minimum: int | str

    def sql(self, aliases: Mapping[str, str] | None = None) -> str:
        aliases = aliases or {}
        return f"{aliases.get(self.column, self.column)} >= {aliases.get(self.minimum, self.minimum)}"


@dataclass(frozen=True)
class Table:
    """A table definition whose first `key_width` fields form the primary key."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    unique: str | None = None
    check: Check | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", limit=max_length)


def _foreign_key_field(name: str, parent: str) -> Field:
    return Field(name, ID, parent=parent)


_DECLARED_TABLES = (
    Table("categories", (Field("category_id", ID), _text_field("name", 50))),
    Table("publishers", (Field("publisher_id", ID), _text_field("name", 100))),
    Table("authors", (Field("author_id", ID), _text_field("name", 100))),
    Table(
        "employees",
        (
            Field("employee_id", ID),
            _text_field("name", 100),
            _text_field("job_title", 50),
        ),
    ),
    Table(
        "members",
        (
            Field("member_id", ID),
            _text_field("name", 100),
            _text_field("phone", 15),
            _text_field("email", 100),
        ),
        unique="email",
    ),
    Table(
        "books",
        (
            Field("book_id", ID),
            _text_field("title", 150),
            Field("publication_year", "int"),
            _foreign_key_field("category_id", "categories"),
            _foreign_key_field("publisher_id", "publishers"),
        ),
        check=Check("publication_year", "publication_year", 1000),
    ),
    Table(
        "book_authors",
        (
            _foreign_key_field("book_id", "books"),
            _foreign_key_field("author_id", "authors"),
        ),
        key_width=2,
    ),
    Table(
        "copies",
        (
            Field("copy_id", ID),
            Field("copy_number", "int"),
            _text_field("status", 20),
            _text_field("shelf", 50),
            _foreign_key_field("book_id", "books"),
        ),
    ),
    Table(
        "loans",
        (
            Field("loan_id", ID),
            Field("loan_date", "date"),
            Field("due_date", "date"),
            _foreign_key_field("member_id", "members"),
            _foreign_key_field("copy_id", "copies"),
            _foreign_key_field("employee_id", "employees"),
        ),
        check=Check("loan_dates", "due_date", "loan_date"),
    ),
    Table(
        "loan_returns",
        (
            Field("return_id", ID),
            Field("return_date", "date"),
            _foreign_key_field("loan_id", "loans"),
        ),
        unique="loan_id",
    ),
    Table(
        "fines",
        (
            Field("fine_id", ID),
            Field("amount", MONEY),
            Field("paid", "boolean", required=False, default="false"),
            _foreign_key_field("return_id", "loan_returns"),
        ),
        unique="return_id",
        check=Check("fine_amount", "amount", 0),
    ),
    Table(
        "reservations",
        (
            Field("reservation_id", ID),
            Field("reservation_date", "date"),
            _foreign_key_field("member_id", "members"),
            _foreign_key_field("copy_id", "copies"),
        ),
    ),
)

# Declared tables by name, in dependency order (parents first).
TABLES = {table.name: table for table in _DECLARED_TABLES}

# Tables with a single-column, auto-increment primary key.
AUTO_INCREMENT_TABLES = [table for table in _DECLARED_TABLES if table.key_width == 1]

# These three lookup tables are stored together in `catalog_names`, with `kind` as the discriminator column.
CATALOG_KINDS = {
    "categories": "category",
    "publishers": "publisher",
    "authors": "author",
}

_CATALOG_NAMES = Table(
    "catalog_names",
    (Field("name_id", ID), Field("kind", "string"), _text_field("name", 100)),
)

STORED_TABLES = {
    table.name: table
    for table in (_CATALOG_NAMES, *_DECLARED_TABLES)
    if table.name not in CATALOG_KINDS
}

STORED_SCHEMAS = {name: table.ddl for name, table in STORED_TABLES.items()}

# The auto-increment key column of each stored table that has one.
STORED_KEYS = {
    "catalog_names": "name_id",
    **{
        table.name: table.key[0]
        for table in AUTO_INCREMENT_TABLES
        if table.name not in CATALOG_KINDS
    },
}

# Maps each table whose settled rows can be archived to its archive table.
ARCHIVE_NAMES = {
    name: f"archived_{name}" for name in ("loans", "loan_returns", "fines")
}

_DESK_REQUEST_SCHEMA = (
    "seq bigint, requested_at timestamp_ntz, kind string, request_date date, due_date date, "
    "member_id bigint, copy_id bigint, employee_id bigint, loan_id bigint, fine_id bigint"
)

INPUT_SCHEMAS = {
    "desk_requests": _DESK_REQUEST_SCHEMA,
    # Instead of a loan or fine id, a return or payment may reference the originating request via `origin_seq`.
    "desk_journal": f"{_DESK_REQUEST_SCHEMA}, origin_seq bigint",
    "import_rows": "line_id bigint, statement_id bigint, table_name string, payload string",
    # Holds rows from any stored table, so its schema is the union of their columns.
    "recovered_rows": ", ".join(
        dict.fromkeys(
            [
                "row_id bigint",
                "table_name string",
                *", ".join(STORED_SCHEMAS.values()).split(", "),
            ]
        )
    ),
}

SCHEMAS = STORED_SCHEMAS | INPUT_SCHEMAS


def stored_table_name(table_name: str) -> str:
    """Return the name of the stored table that backs a declared table."""
    return "catalog_names" if table_name in CATALOG_KINDS else table_name


def max_length_sql(table: Table, field: Field) -> str:
    """Return SQL for the maximum length of a stored string column. In `catalog_names`, it depends on `kind`."""
    if table is not _CATALOG_NAMES:
        return str(field.limit)
    return (
        f"if(kind = 'category', {TABLES['categories'].fields[1].limit}, {field.limit})"
    )


def _dependency_depth(table: Table) -> int:
    return max(
        (
            _dependency_depth(TABLES[foreign_key.parent]) + 1
            for foreign_key in table.links
        ),
        default=0,
    )


# Length of each table's longest foreign key chain. Loading in depth order puts parents first.
DEPENDENCY_DEPTHS = {table.name: _dependency_depth(table) for table in _DECLARED_TABLES}
