"""Unknown person names are detected by context, word shape or lookup table. All people and sentences are fictional."""

import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duecard.llm.entities import GIVEN_NAMES, extract_person_names
from duecard.llm.pseudonyms import pseudonymize
from duecard.sources.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, collect_by_doc_id, numbered
from tests.support.tables import get_query_plan, records

KEY = b"a key made up for the tests"

# Brackets mark the names that must be replaced. All other text must remain unchanged.
ANNOTATED_TEXTS = [
    "We saw [Kevin] [Nguyen] and [Priya] [Sharma] there, and later [Nguyen] alone.",
    "Yesterday [Tobit] [Quillfeather] said no.",
    "Dear [Ysolde] [Marrowby]-[Fenn], welcome.",
    "Signed by [ORRIN] [VALE] in May.",
    "Ask for [Wiktor] [Zielewski] or [Ardal] [McTavish].",
    "昨天[王伟明]先生到了，我们和[王伟明]吃饭。",
    "[田中]さんが来ました。",
    "وصل السيد [خالد] [منصور] أمس",
    "The Apache License says so, and the New York Times wrote about it. Contact Customer Support in Buenos Aires.",
    "Word " * 20_000,
]
SENTENCE_TEMPLATES = [
    "Dear {}, your book is due.",
    "On Monday {} borrowed an atlas.",
    "Member: {}\nFine: 3.00",
    "Me llamo {}.",
]


def get_unicode_scripts(text):
    return [unicodedata.name(char).split()[0] for char in text]


def collect_detected_words(spark, texts):
    detected_df = numbered(spark, texts).select(
        "doc_id", extract_person_names(F.col("text"))["word"].alias("words")
    )
    return [
        set(row["words"] or [])
        for _, row in sorted(collect_by_doc_id(detected_df).items())
    ]


@pytest.fixture(scope="module")
def rewritten(spark):
    return collect_by_doc_id(
        pseudonymize(
            numbered(spark, [re.sub(r"[][]", "", text) for text in ANNOTATED_TEXTS]),
            KEY,
        )
    )


@pytest.mark.parametrize("number", range(len(ANNOTATED_TEXTS)))
def test_replaces_only_names_and_preserves_unicode_script(rewritten, number):
    segments = re.split(r"[][]", ANNOTATED_TEXTS[number])
    surrogates = re.fullmatch(
        r"(\w+)".join(map(re.escape, segments[::2])), rewritten[number]["text"]
    ).groups()
    replacements = set(zip(segments[1::2], surrogates, strict=True))

    assert all(
        old != new and get_unicode_scripts(old) == get_unicode_scripts(new)
        for old, new in replacements
    )
    assert len(replacements) == len(set(surrogates)) == len(set(segments[1::2]))


def test_detects_at_least_90_percent_of_unlisted_full_names_from_context(
    spark, sample_folder
):
    names = pq.read_table(f"{sample_folder}/members.parquet")["name"].to_pylist()
    detected_words = collect_detected_words(
        spark,
        [
            SENTENCE_TEMPLATES[i % len(SENTENCE_TEMPLATES)].format(name)
            for i, name in enumerate(names)
        ],
    )
    assert sum(
        words == set(name.split()) for name, words in zip(names, detected_words)
    ) >= 0.9 * len(names)


def test_false_positive_rate_is_low_on_text_without_names(spark, sample_folder):
    texts = pq.read_table(f"{sample_folder}/documents.parquet")["text"].to_pylist()
    assert sum(map(bool, collect_detected_words(spark, texts))) <= 0.002 * len(texts)


def test_given_name_lookup_detects_names_without_context_and_preserves_gender(spark):
    lookup_rows = [
        ("YSOLDE", "female"),
        ("ysolde", None),
        ("Tóbit", "male"),
        ("Kai", "male"),
        ("Kai", "female"),
        (None, ""),
    ]
    given_names_df = spark.createDataFrame(lookup_rows, "name string, gender string")
    text = "Soon Ysolde Marrowby Fenn, Tobit Quill and Kai Orrin left; Fenn came back."
    docs_df = spark.createDataFrame(
        [(None, text), (None, text), (1, "Poor Tobit."), (2, None)], DOCS_SCHEMA
    )

    result_df = pseudonymize(materialize(docs_df), KEY, given_names_df)

    rows = sorted(records(result_df), key=lambda row: row["doc_id"] or 0)
    match = re.fullmatch(
        r"Soon (\w+) (\w+) (\w+), (\w+) (\w+) and (\w+) (\w+) left; \3 came back\.",
        rows[0]["text"],
    )
    assert not set(match.groups()) & set(re.findall(r"\w+", text))
    assert (
        match[1] in GIVEN_NAMES["female", "Latin"].split()
        and match[4] in GIVEN_NAMES["male", "Latin"].split()
    )
    assert [row["text"] for row in rows[1:]] == [match[0], "Poor Tobit.", None]
    assert "Python" not in get_query_plan(result_df)
