"""Test that the seed export shuffles rows only to assign row numbers."""

from duecard import open_library
from duecard.publishing.seed import SEED_ROWS, export_seed
from tests.support.effort import rows_handled
from tests.support.history import generate_loan_history


def test_export_shuffles_each_row_once(spark, make_folder, warehouse, tmp_path):
    tables = generate_loan_history()
    with rows_handled(spark, tmp_path / "events") as metrics:
        snapshot = export_seed(open_library(spark, make_folder(**tables)), warehouse)

    total_rows = sum(map(len, tables.values()))
    assert snapshot.table(SEED_ROWS).count() == total_rows
    assert metrics["shuffled"] < 1.2 * total_rows
