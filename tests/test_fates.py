"""Test that batches and loads run few Spark jobs. Only statements that depend on a shared key need conflict resolution."""

import pytest
from duecard.loading.queries import bulk_load
from duecard.loading.statements import ROW_COUNTS, STATEMENTS, load_statements
from duecard.schema import TABLES
from tests.support.effort import count_spark_jobs
from tests.support.tables import collect_tuples
from tests.test_loading import staged


def make_dependent_statements(key):
    """Build nine related statements, from category to fine, using `key` for every id. The member is synthetic."""
    return [
        ("categories", (key, "Novel")),
        ("publishers", (key, "Press")),
        ("employees", (key, "Eva", "Clerk")),
        ("members", (key, "Ana", "0", f"ana{key}@example.org")),
        ("books", (key, "Title", 2000, key, key)),
        ("copies", (key, 1, "Disponible", "A", key)),
        ("loans", (key, "2026-01-01", "2026-01-15", key, key, key)),
        ("loan_returns", (key, "2026-01-20", key)),
        ("fines", (key, "5.00", "false", key)),
    ]


# 1-based positions of the statements above that depend on the category, directly or transitively.
DESCENDANT_STATEMENTS = {5, 6, 7, 8, 9}


@pytest.fixture
def failed_of(spark, warehouse):
    """Provide a loader that checks written tables against reported row counts and returns failed statement ids."""

    def load(*statements):
        schema = (
            "line_id bigint, statement_id bigint, table_name string, payload string"
        )
        snapshot = load_statements(
            warehouse, spark.createDataFrame(staged(*statements), schema)
        )
        assert dict(collect_tuples(snapshot.table(ROW_COUNTS))) == {
            name: len(snapshot.table(name).collect()) for name in TABLES
        }
        return {
            row.statement_id
            for row in snapshot.table(STATEMENTS).filter("NOT loaded").collect()
        }

    return load


@pytest.mark.parametrize(("query", "most_jobs"), [(bulk_load, 40)])
def test_spark_job_count_stays_within_limit(spark, sample_folder, query, most_jobs):
    assert 0 < count_spark_jobs(spark, lambda: query(spark, sample_folder)) <= most_jobs
