"""Helpers for converting small tables between Python rows, Parquet, Spark and DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duecard.schema import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table_name, rows):
    columns = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, tables):
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_multiset(rows):
    """Convert dict rows to a multiset for comparisons that ignore row and column order."""

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        return f"{value:.12g}" if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(df, folder, sql):
    """Assert that a DataFrame and a DuckDB query result have the same column names, column types and rows."""

    def get_column_types(table):
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
