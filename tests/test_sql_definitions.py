"""Test that every query with a SQL definition matches it on typical, edge-case and empty datasets."""

import re

import pytest

from duecard.definitions import load_sql_definition
from duecard.registry import named_queries
from tests.support.tables import assert_equals_sql, get_query_plan

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if load_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, any_folder, name):
    query = QUERIES_WITH_SQL[name]
    result_df = query(spark, any_folder)
    assert_equals_sql(result_df, any_folder, load_sql_definition(query))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
