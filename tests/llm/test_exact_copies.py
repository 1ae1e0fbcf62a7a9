"""Exact deduplication produces the same groups regardless of which texts are treated as heavy hitters."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from duecard.definitions import load_sql_definition
from duecard.llm.exact_copies import drop_copies, find_heavy_hitters, mark_copies
from duecard.llm.queries import exact_duplicates
from tests.llm.support import DOCS_SCHEMA
from tests.support.tables import (
    assert_same_rows,
    get_query_plan,
    records,
    collect_tuples,
)

LONG_TEXT = "long " * 400_000
ROWS = [
    *((doc_id, "hot") for doc_id in range(100, 140)),
    *[
        (139, "hot"),
        (None, "hot"),
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (-6, "a"),
        (7, "b"),
        (7, "b"),
    ],
    *[(None, "c"), (None, "c"), (8, LONG_TEXT), (9, LONG_TEXT), (10, LONG_TEXT + "!")],
]
EXPECTED_ID_BY_TEXT = {
    "hot": 139,
    "": 2,
    "a": 3,
    "A": 4,
    "a ": 5,
    "b": 7,
    "c": None,
    LONG_TEXT: 9,
    LONG_TEXT + "!": 10,
}


@pytest.mark.parametrize("frequent_share", [1e-4, 0.3, 1])
def test_keeps_max_doc_id_per_text(spark, many_partitions, frequent_share):
    docs_df = spark.createDataFrame(ROWS, DOCS_SCHEMA)
    group_sizes = Counter(text or "" for _, text in ROWS)

    marked_df = mark_copies(docs_df, frequent_share)

    rows = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            EXPECTED_ID_BY_TEXT[text],
            group_sizes[text],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in rows
    ]
    assert Counter(collect_tuples(marked_df.drop("kept"))) == Counter(expected)
    assert Counter(row.doc_id for row in marked_df.where("kept").collect()) == Counter(
        EXPECTED_ID_BY_TEXT.values()
    )
    assert Counter(
        collect_tuples(drop_copies(docs_df, frequent_share).select("text", "doc_id"))
    ) == Counter(EXPECTED_ID_BY_TEXT.items())


def test_heavy_hitters_include_all_frequent_digests_and_no_false_positives(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 4600 THEN -2 WHEN id < 9000 THEN -3 ELSE id END"
    digests_df = spark.range(0, 60_000, 1, 70).selectExpr(
        f"binary(string({text_expr})) AS digest", "id AS claim"
    )
    assert sorted(collect_tuples(find_heavy_hitters(digests_df, 0.05))) == [
        (b"-1", 59_997, 20_000),
        (b"-2", 4_598, 3_066),
    ]


def test_exact_duplicates_matches_reference_sql_without_python_udfs(
    spark, sample_folder
):
    result_df = exact_duplicates(spark, sample_folder)
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'")
        assert_same_rows(
            records(result_df),
            conn.sql(load_sql_definition(exact_duplicates))
            .to_arrow_table()
            .to_pylist(),
        )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
