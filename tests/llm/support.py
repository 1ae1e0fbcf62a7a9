"""Synthetic texts and reference implementations shared by the corpus tests."""

import math
import re
from collections import Counter
from random import Random

import duckdb

from duecard.definitions import load_sql_definition
from tests.support.tables import assert_same_rows, records

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases that tend to break string handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "?!",
    "It's 3.14, isn't it?  Yes…\r\n\tNo. \n x \n",
    "Straße ÉCOLE école ΟΔΟΣ İstanbul",
    "鹿が走る。 🦌 𠀋   x　",
    "\x00\x1c\x1f\x85 ﻿",
    "<|endoftext|> <|startoftext|>.",
]

# Column names that collide with the operators' internal columns or need special handling, such as quoting.
CONFLICTING_COLUMN_NAMES = [
    *"found row_hash digest claim winner place lines chunks node buckets item kind edits people count".split(),
    "Found_",
    "a.b `c`",
]


def generate_text(seed, num_words):
    """Generate `num_words` random words. Texts from different seeds share no five-word shingle."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def numbered(spark, texts):
    """Create a corpus DataFrame from `texts`, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in records(df)}


def assert_query_matches_sql(spark, query, folder, *tables):
    """Assert that the query's schema and rows match its SQL definition in DuckDB. Each table is one Parquet file."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = conn.sql(load_sql_definition(query)).to_arrow_table()
    actual = query(spark, str(folder)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def shingle_weights(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )
