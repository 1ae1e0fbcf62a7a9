"""Test that constraint checks shuffle few rows, even when no table is under the auto-broadcast threshold."""

from duecard import open_library
from duecard.loading import integrity
from tests.support.effort import rows_handled
from tests.support.history import NUM_LOANS, generate_loan_history
from tests.support.tables import collect_tuples


def test_rows_are_not_shuffled_per_constraint(
    spark, make_folder, many_partitions, tmp_path
):
    tables = generate_loan_history()
    tables["loans"].append((*tables["loans"][0][:3], 404, 1, 1))
    with rows_handled(spark, tmp_path / "events") as metrics:
        violations = collect_tuples(
            integrity.find_violations(
                open_library(spark, make_folder(**tables))
            ).select("rule", "row_key")
        )

    assert sorted(violations) == [
        ("duplicate_key", "1"),
        ("duplicate_key", "1"),
        ("unknown_key", "1"),
    ]
    assert metrics["shuffled"] < 4 * NUM_LOANS


def test_duplicate_key_check_does_not_shuffle_every_unique_id(
    spark, make_folder, tmp_path
):
    tables = generate_loan_history()
    tables["loans"].append(tables["loans"][0])
    with rows_handled(spark, tmp_path / "events") as metrics:
        counts = collect_tuples(
            integrity.constraint_violations(open_library(spark, make_folder(**tables)))
        )

    assert [row for row in counts if row[-1]] == [("loans", "primary_key:loan_id", 2)]
    assert metrics["shuffled"] < NUM_LOANS / 4
