"""Each pipeline stage applies its filter to the previous stage's full output and leaves clean documents unchanged."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duecard.llm.__main__ import main
from duecard.llm.excerpts import find_excerpt_originals
from duecard.llm.near_copies import drop_near_duplicates
from tests.llm.support import DOCS_SCHEMA, collect_by_doc_id, generate_text
from tests.support.tables import collect_tuples

CLEAN_DOCS = {
    doc_id: "\n".join(generate_text(100 * doc_id + line, 9) for line in range(6))
    for doc_id in range(1, 101)
}
# The toxic term is made up for the test.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} zhwarf zhwarf" for doc_id in range(201, 231)
}
FOOTER = "\n".join(generate_text(90_000 + line, 7) for line in range(15))
BENCHMARK_ITEM = f"{generate_text(91_000, 30)}? {generate_text(91_001, 6)}."
ARTICLE_LINES = [generate_text(94_000 + line, 30) for line in range(12)]
OTHER_DOCS = {
    301: f"{generate_text(95_000, 40)}\n{FOOTER}",
    302: f"second\n{FOOTER}",
    303: CLEAN_DOCS[1],
    304: generate_text(92_000, 200),
    305: generate_text(92_000, 195),
    306: f"{generate_text(93_000, 80)} {BENCHMARK_ITEM} {generate_text(93_001, 80)}",
    307: "\n".join(ARTICLE_LINES),
    # A near duplicate of 307. Line deduplication leaves little more than the edited line.
    308: "\n".join(
        [*ARTICLE_LINES[:6], f"{ARTICLE_LINES[6]} indeed", *ARTICLE_LINES[7:]]
    ),
}


def write_corpus(output_dir):
    texts = CLEAN_DOCS | TOXIC_DOCS | OTHER_DOCS
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": "web",
                "n_chars": len(text),
            }
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
            for doc_id in texts
            if doc_id % 2
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_each_stage_produces_expected_output(
    spark, tmp_path, monkeypatch, may_broadcast
):
    monkeypatch.setattr(
        "duecard.llm.frames.MAX_BROADCAST_ROWS", 1_000 if may_broadcast else -1
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(
            collect_by_doc_id(docs_df)
        ) or stage(spark, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    encoded_docs = collect_by_doc_id(corpus_pipeline.run(spark, write_corpus(tmp_path)))

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, [*stage_inputs[1:], encoded_docs])
    ]
    assert dropped_ids == [TOXIC_DOCS.keys(), {303}, {305, 308}, {306}, set()]
    assert len(stage_inputs[2][308]["text"]) < len(OTHER_DOCS[308]) / 2
    assert stage_inputs[-1][302] == stage_inputs[0][302] | {
        "text": "second",
        "n_chars": 6,
    }
    assert all(
        stage_inputs[-1][doc_id] == stage_inputs[0][doc_id]
        for doc_id in [*CLEAN_DOCS, 301, 304, 307]
    )
    for doc_id, row in encoded_docs.items():
        assert (
            row["decoded_sha256"]
            == sha256(stage_inputs[-1][doc_id]["text"].encode()).hexdigest()
        )
        assert row["n_tokens"] == len(row["ids"]) > 0


def test_finds_originals_only_for_excerpts_with_unique_ids(spark):
    full_text = "one\ntwo\nthree"
    originals_df = spark.createDataFrame(
        [(doc_id, full_text) for doc_id in (1, 2, 3, 4, 5, 6, 6, None, 9)], DOCS_SCHEMA
    )
    rows = [
        (1, "one\nthree"),
        (2, full_text),
        (3, "four"),
        (4, None),
        (5, "one"),
        (5, "two"),
        (6, "one"),
        (None, "one"),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (8, "one"), (9, f"{full_text}\none")], DOCS_SCHEMA
    )

    assert collect_tuples(find_excerpt_originals(docs_df, originals_df)) == [
        (1, full_text)
    ]
    assert find_excerpt_originals(docs_df.limit(0), originals_df).isEmpty()


def test_document_is_not_a_near_duplicate_of_its_own_original_text(spark):
    original_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    docs_df = spark.createDataFrame(
        [(doc_id, generate_text(doc_id, 195)) for doc_id in range(20)], DOCS_SCHEMA
    )

    deduplicated_df = drop_near_duplicates(
        docs_df,
        former_texts=spark.createDataFrame(
            [*original_rows, (19, generate_text(3, 200))], DOCS_SCHEMA
        ),
    )

    assert (
        sorted(collect_tuples(deduplicated_df)) == sorted(collect_tuples(docs_df))[:19]
    )


def test_cli_writes_job_output(spark, tmp_path):
    main(["exact_duplicates", write_corpus(tmp_path), str(tmp_path / "result")])
    assert (
        collect_by_doc_id(spark.read.parquet(str(tmp_path / "result")))[1]["keep_id"]
        == 303
    )
