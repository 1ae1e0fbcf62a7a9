"""All operators and stages handle empty tables, nulls, duplicate rows and collisions with internal column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duecard.llm import queries
from duecard.llm.byte_pairs import BytePairCodec, encode_and_decode
from duecard.llm.contamination import mark_contaminated
from duecard.llm.exact_copies import drop_copies, mark_copies
from duecard.llm.html_text import extract_text
from duecard.llm.languages import identify_languages, train_language_model
from duecard.llm.pseudonyms import pseudonymize
from duecard.llm.token_files import TextEncoder, read_token_files, write_token_files
from duecard.llm.toxicity import score_severity, train_severity_model
from duecard.sources.scratch import materialize, scratch_path
from tests.llm.support import EDGE_CASE_TEXTS, CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA
from tests.support.tables import records

# The email address is fictional.
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "no id"),
    *[(50, "write to\nbo@example.org")] * 2,
]
DISTINCT_TEXT_COUNT = len({text or "" for _, text in ROWS})


@pytest.fixture(scope="module")
def operators(spark, data_root, tokenizer_dir):
    def round_trip_token_files(df):
        output_dir = scratch_path(spark, "tokens")
        write_token_files(
            df,
            output_dir,
            TextEncoder(tokenizer_dir / queries.WORD_TOKENIZER, by_word=True),
            end_id=2,
        )
        return read_token_files(spark, output_dir)

    def as_operator(stage):
        return lambda df: stage(spark, df, data_dir)

    data_dir = str(data_root / "sf0.001")
    return {
        "languages": lambda df: identify_languages(
            df, train_language_model(df, steps=2)
        ),
        "html": lambda df: extract_text(df, "text"),
        "leaks": lambda df: mark_contaminated(
            df, queries.read_benchmark_items(spark, data_dir)
        ),
        "token_files": round_trip_token_files,
        "mark_copies": mark_copies,
        "drop_copies": drop_copies,
        "round_trip": lambda df: encode_and_decode(
            df, BytePairCodec.from_file(tokenizer_dir / queries.BYTE_PAIR_RANKS)
        ),
        "surrogates": lambda df: pseudonymize(df, b"made-up key"),
        "severity": lambda df: score_severity(df, train_severity_model(df, df)),
        **{name: as_operator(stage) for name, stage in corpus_pipeline.STAGES},
    }


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    extra_columns = {
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")),
        "lang": F.expr("elt(1 + int(doc_id % 3), 'en', 'de', NULL)"),
        "grade": F.expr("int(doc_id % 2)"),
        "score": F.lit("replaced"),
        "n_chars": F.lit(None).cast("bigint"),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    return materialize(
        spark.createDataFrame(
            ROWS if request.param == "odd" else [], DOCS_SCHEMA
        ).withColumns(extra_columns)
    )


def test_pipeline_handles_empty_input_tables(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, sample_folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        *"languages html leaks token_files mark_copies drop_copies round_trip surrogates severity".split(),
        *dict(corpus_pipeline.STAGES),
    ],
)
def test_returns_expected_row_count_and_preserves_passthrough_columns(
    operators, docs, name
):
    result_df = operators[name](docs)

    rows = records(materialize(result_df))

    expected_count = (
        DISTINCT_TEXT_COUNT if name in ("drop_copies", "near_dedup") else len(ROWS)
    )
    assert len(rows) == (expected_count if docs.count() else 0)
    if name not in ("token_files", "mark_copies", "byte_bpe"):
        assert result_df.columns[: len(docs.columns)] == docs.columns
        assert all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMN_NAMES
        )
    if name in dict(corpus_pipeline.STAGES[:-1]):
        assert result_df.dtypes == docs.dtypes
