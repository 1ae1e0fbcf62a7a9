"""Test that stored rows violating a constraint are reported with their keys and values."""

import json

from duecard import open_library
from duecard.loading.integrity import VIOLATIONS, publish_violations
from tests.support.tables import collect_tuples


def test_catalog_names_are_validated_as_single_table(spark, make_folder, warehouse):
    names = [
        *((1, kind, "twice") for kind in ("author", "publisher")),
        (2, None, "no kind"),
        (3, "series", None),
        (4, "category", "x" * 51),
        (5, "author", "x" * 51),
        (6, "category", "𠀋" * 50 + "   "),
    ]
    folder = make_folder(
        catalog_names=names,
        books=[(1, "A", 999, 4, 5)],
        book_authors=[(1, 1), (None, 6), (None, 6)],
    )

    violations_df = VIOLATIONS.read(
        publish_violations(open_library(spark, folder), warehouse)
    )

    assert sorted(collect_tuples(violations_df.drop("row_values")), key=str) == [
        *[("book_authors", "stored:6", "null_value", "book_id", None)] * 2,
        *[("book_authors", "stored:6", "unknown_key", "author_id", None)] * 2,
        ("books", "stored:1", "check_failed", "publication_year", "1"),
        ("books", "stored:1", "unknown_key", "publisher_id", "1"),
        *[("catalog_names", "stored:1", "duplicate_key", "name_id", "1")] * 2,
        ("catalog_names", "stored:2", "null_value", "kind", "2"),
        ("catalog_names", "stored:3", "null_value", "name", "3"),
        ("catalog_names", "stored:4", "too_long", "name", "4"),
    ]
    assert json.loads(violations_df.filter("row_key = '3'").first().row_values) == {
        "name_id": 3,
        "kind": "series",
        "name": None,
    }
