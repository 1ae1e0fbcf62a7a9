"""Test that rows from a SQL script are loaded by the tasks that read them, without a shuffle."""

from duecard.loading.script import load_script
from tests.support.effort import rows_handled
from tests.support.tables import collect_tuples


def test_load_script_does_not_shuffle_rows(spark, configure, warehouse, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "999",
        }
    )
    # The synthetic names contain a newline so that some input splits and Arrow batches start inside a string literal.
    names = [f"Author ({n});\n-- {n}" for n in range(20_000)]
    value_lists = (
        ",\n".join(f"('{name}')" for name in names[start : start + 3_000])
        for start in range(0, 20_000, 3_000)
    )
    (tmp_path / "script").mkdir()
    (tmp_path / "script" / "1.sql").write_text(
        "".join(f"INSERT INTO authors (name) VALUES\n{x};\n" for x in value_lists)
    )

    with rows_handled(spark, tmp_path / "events") as metrics:
        snapshot = load_script(warehouse, str(tmp_path / "script"))

    assert sorted(collect_tuples(snapshot.table("authors"))) == list(
        enumerate(names, 1)
    )
    assert metrics["shuffled"] < len(names) / 10
