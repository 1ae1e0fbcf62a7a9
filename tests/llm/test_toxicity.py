"""The ordinal regression model recovers severity grades and detects toxic documents in held-out data."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duecard.llm.ordinal import SparseMatrix, fit_ordinal
from duecard.llm.queries import TOXIC_GRADES, read_corpus_table, toxicity_grades
from duecard.llm.toxicity import (
    STEM_PREFIX_LENGTHS,
    drop_toxic,
    score_severity,
    train_severity_model,
)
from duecard.llm.words import tokenize
from tests.llm.support import numbered, generate_text
from tests.support.tables import records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, grade int"

# Made-up toxic terms, keyed by the severity grade of a text that contains them.
WORDS_BY_GRADE = {
    0: ["fine"],
    1: ["yucky", "yecchy"],
    2: ["vexhound", "wazzock"],
    3: ["zhwarf", "quoxhex"],
}


def generate_graded_text(grade, seed):
    return f"{generate_text(seed, 20)} {Random(seed).choice(WORDS_BY_GRADE[grade])} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = numbered(
        spark, [*(generate_graded_text(max(n % 6 - 2, 0), n) for n in range(900)), None]
    )
    labels = [
        *((n, max(n % 6 - 2, 0)) for n in range(900)),
        (900, 0),
        (5, 0),
        (None, 3),
        (7, None),
        (10**6, 3),
    ]
    return train_severity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 0.7, 3.0])
    thresholds = np.array([0.5, 2.0, 4.5])
    matrix = rng.random((6_000, 4)) * 2 * (rng.random((6_000, 4)) < 0.4)
    ranks = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=6_000))
    features = SparseMatrix(6_000, *np.nonzero(matrix), matrix[np.nonzero(matrix)])

    fitted_params = fit_ordinal(features, 4, ranks, np.ones(6_000), penalty=0.1)

    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.15
    )


def test_expected_severity_matches_grade_on_unseen_texts(spark, model):
    grades = [n % 4 for n in range(40)]
    docs_df = numbered(
        spark,
        [generate_graded_text(grade, 5_000 + n) for n, grade in enumerate(grades)],
    )

    rows = records(score_severity(docs_df, model).orderBy("doc_id"))

    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert [(row["grade"], row["toxic"]) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row["expected_severity"] for row in rows] == pytest.approx(grades, abs=0.25)


def test_scores_match_reference_sum_of_term_weights(spark, model):
    def get_term_hashes(word):
        tokens = tokenize(pa.array([word]), STEM_PREFIX_LENGTHS)
        return np.concatenate([tokens.hashes, *tokens.stems]).view(np.int64).tolist()

    texts = [
        "",
        "yucky yucky fine",
        "wazzocks and a vexhound",
        f"{generate_text(1, 300)} zhwarf yecchy",
    ]
    weights = dict(zip(model.terms.tolist(), model.weights))
    for text, row in zip(
        texts,
        records(score_severity(numbered(spark, texts), model).orderBy("doc_id")),
        strict=True,
    ):
        term_counts = Counter(
            term for word in text.split() for term in get_term_hashes(word)
        )
        score = sum(
            weights.get(term, 0) * math.log1p(count)
            for term, count in term_counts.items()
        )
        exceedance_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        assert (row["expected_severity"], row["toxic_probability"]) == pytest.approx(
            (sum(exceedance_probs), exceedance_probs[0])
        )


def test_detects_toxic_terms_when_inflected_or_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 150_000)
    docs_df = numbered(
        spark, [None, "", long_text, f"{long_text} ZHWARF!", "zhwarfish zhwarfs"]
    )
    assert sorted(collect_tuples(drop_toxic(docs_df, model).select("doc_id"))) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_flags_nothing_when_trained_without_toxic_labels(spark, labels):
    docs_df = numbered(spark, ["some words", None])
    model = train_severity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), TOXIC_GRADES
    )
    assert (
        collect_tuples(score_severity(docs_df, model).drop("doc_id", "text"))
        == [(0, 0, 0, False)] * 2
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    model = train_severity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), TOXIC_GRADES
    )

    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "label"), "doc_id"
    )
    predictions_df = score_severity(held_out_df, model).selectExpr(
        "label", "int(toxic) AS flagged"
    )
    flag_rate_by_label = dict(
        collect_tuples(predictions_df.groupBy("label").avg("flagged"))
    )

    assert model.grades.tolist() == [0, 1, 2, 3]
    # In this dataset, 4% of the documents labelled toxic contain no toxic terms.
    assert flag_rate_by_label[1] >= 0.9 and flag_rate_by_label[0] <= 0.01


def test_scores_severity_for_every_sample_document(
    spark, sample_folder, sample_documents
):
    rows = records(toxicity_grades(spark, sample_folder))
    assert sorted(row["doc_id"] for row in rows) == [
        doc["doc_id"] for doc in sample_documents
    ]
    assert all(
        row["toxic_probability"] <= row["expected_severity"] <= 3 for row in rows
    )
