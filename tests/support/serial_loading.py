"""Pure Python reference implementation that parses and loads staged lines sequentially."""

import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from duecard.schema import TABLES

CHECK_CONSTRAINTS = {
    "books": lambda row: row["publication_year"] >= 1000,
    "loans": lambda row: row["due_date"] >= row["loan_date"],
    "fines": lambda row: row["amount"] >= 0,
}


def _cast_value(text, field):
    """Cast a string to the field's type. Raise ValueError if it is malformed or exceeds the field's limits."""
    if field.limit and len(text.rstrip(" ")) <= field.limit:
        return text[: field.limit]
    if field.type in ("int", "bigint") and re.fullmatch("-?[0-9]+", text):
        bound = 2**31 if field.type == "int" else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    if field.type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if field.type == "boolean" and text in ("true", "false"):
        return text == "true"
    is_amount = field.name == "amount" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
    if is_amount and abs(Decimal(text)) < Decimal("99999999.995"):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise ValueError(text)


def parse_staged_line(line):
    """Parse and validate a staged line, returning (error code, typed row)."""
    try:
        table = TABLES[line["table_name"]]
        payload = json.loads(line["payload"])
        raw_values = {"paid": "false", **payload}
    except (KeyError, TypeError, ValueError):
        return "unreadable", None
    try:
        row = {
            f.name: (
                None
                if raw_values.get(f.name) is None
                else _cast_value(raw_values[f.name], f)
            )
            for f in table.fields
        }
    except ValueError:
        return "bad_value", None
    if any(value is None for name, value in row.items() if name != "paid"):
        return "null_value", None
    if table.name in CHECK_CONSTRAINTS and not CHECK_CONSTRAINTS[table.name](row):
        return "check_failed", None
    return None, row


def deduplicate_lines(staged):
    return [
        line for _, line in sorted({line["line_id"]: line for line in staged}.items())
    ]


def _get_unique_keys(table, row):
    primary_key = (table.name, *(row[column] for column in table.key))
    return (
        [primary_key, (table.name, "unique", row[table.unique])]
        if table.unique
        else [primary_key]
    )


def _satisfies_foreign_keys(table, row, loaded_keys):
    return all(
        (foreign_key.parent, row[foreign_key.name]) in loaded_keys
        for foreign_key in table.links
    )


def load_by_statement(staged):
    """Load each statement as a transaction and return (report, tables)."""
    statements = defaultdict(list)
    for line in deduplicate_lines(staged):
        statements[line["table_name"], line["statement_id"]].append(
            parse_staged_line(line)[1]
        )
    tables = {name: [] for name in TABLES}
    loaded_keys = set()
    loaded_statements = set()
    for table in TABLES.values():
        for statement in sorted(key for key in statements if key[0] == table.name):
            rows = statements[statement]
            if not all(
                row and _satisfies_foreign_keys(table, row, loaded_keys) for row in rows
            ):
                continue
            unique_keys = [
                unique_key
                for row in rows
                for unique_key in _get_unique_keys(table, row)
            ]
            if len(set(unique_keys)) == len(unique_keys) and loaded_keys.isdisjoint(
                unique_keys
            ):
                loaded_keys.update(unique_keys)
                tables[table.name] += rows
                loaded_statements.add(statement)
    on_loan_copy_ids = {
        loan["copy_id"]
        for loan in tables["loans"]
        if ("loan_returns", "unique", loan["loan_id"]) not in loaded_keys
    }
    tables["copies"] = [
        row | {"status": "Prestado"} if row["copy_id"] in on_loan_copy_ids else row
        for row in tables["copies"]
    ]
    report = [
        {
            "table_name": key[0],
            "statement_id": key[1],
            "line_count": len(rows),
            "loaded": key in loaded_statements,
        }
        for key, rows in statements.items()
    ]
    return report, tables


def load_by_line(staged):
    """Insert each line individually and return (report, tables)."""
    lines = deduplicate_lines(staged)
    outcomes = {line["line_id"]: "unreadable" for line in lines}
    tables = {name: [] for name in TABLES}
    seen_keys = set()
    loaded_keys = set()
    for table in TABLES.values():
        for line in (line for line in lines if line["table_name"] == table.name):
            error, row = parse_staged_line(line)
            if not error and not _satisfies_foreign_keys(table, row, loaded_keys):
                error = "unknown_key"
            for unique_key, reason in zip(
                [] if error else _get_unique_keys(table, row),
                ("duplicate_key", "duplicate_value"),
            ):
                if unique_key in seen_keys:
                    error = reason
                    break
                seen_keys.add(unique_key)
            if not error:
                loaded_keys.update(_get_unique_keys(table, row))
                tables[table.name].append(row)
            outcomes[line["line_id"]] = error or "loaded"
    report = [
        {
            "line_id": line["line_id"],
            "table_name": line["table_name"],
            "outcome": outcomes[line["line_id"]],
        }
        for line in lines
    ]
    return report, tables
