"""The byte-level network learns to identify languages and bases each prediction on the full text."""

import zlib
from random import Random

import numpy as np
import pytest

from duecard.llm.byte_network import PAD_BYTE, ByteNetwork, NetworkShape
from duecard.llm.fitting import balanced_sample
from duecard.llm.languages import identify_languages, train_language_model
from duecard.llm.queries import document_languages
from tests.llm.support import collect_by_doc_id, numbered
from tests.support.tables import collect_tuples

LABELLED_SCHEMA = "text string, lang string"

# Three synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["ab", "bc", "cd", "da"],
    "down": ["ba", "cb", "dc", "ad"],
    "east": ["жа", "ко", "ми"],
}


def generate_language_text(language, num_words, seed=0):
    rng = Random(seed)
    return " ".join(rng.choice(SYLLABLES[language]) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    edge_case_rows = [
        (None, "lost"),
        ("123", "digits"),
        ("text without a label", None),
        *rows[:1] * 200,
    ]
    return train_language_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA), steps=120
    )


def test_predictions_match_reference_forward_pass(spark, model):
    embedding, *kernels, feature_bias, output_weights, output_bias = (
        model.network.parameters
    )

    def predict_proba(window):
        pooled = [
            max(
                weights @ embedding[list(window[i : i + width])].ravel()
                for i in range(len(window) - width + 1)
            )
            for kernel, width in zip(kernels, model.network.shape.widths)
            for weights in kernel
        ]
        exp_logits = np.exp(
            output_weights @ np.maximum(pooled + feature_bias[:, 0], 0)
            + output_bias[:, 0],
            dtype=float,
        )
        return exp_logits / exp_logits.sum()

    texts = [
        "a",
        "abc dcb",
        f"{generate_language_text('up', 30)} 12345 {generate_language_text('down', 25)} {generate_language_text('east', 9)}",
    ]
    predictions = collect_by_doc_id(identify_languages(numbered(spark, texts), model))
    for doc_id, text_bytes in enumerate(text.encode() for text in texts):
        windows = (
            text_bytes[offset : offset + 64] for offset in range(0, len(text_bytes), 64)
        )
        weighted_scores = sum(
            predict_proba(window.ljust(64, bytes([PAD_BYTE])))
            * len(window.translate(None, b" 12345"))
            for window in windows
        )
        assert (
            predictions[doc_id]["lang_pred"]
            == model.languages[weighted_scores.argmax()]
        )
        assert predictions[doc_id]["score"] == pytest.approx(
            weighted_scores.max() / weighted_scores.sum(), abs=1e-4
        )


def test_gradients_match_finite_differences():
    network = ByteNetwork(NetworkShape(12, 3, (1, 4), 4), classes=3)
    rng = np.random.default_rng(1)
    windows = rng.integers(97, 123, (6, 12)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1, 2])

    def compute_perturbed_loss(parameter, step):
        parameter += step
        loss = -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
        parameter -= step
        return loss

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        step = 3e-4 * gradient / np.linalg.norm(gradient)
        loss_delta = compute_perturbed_loss(parameter, step) - compute_perturbed_loss(
            parameter, -step
        )
        assert loss_delta == pytest.approx(2 * (step * gradient).sum(), rel=0.05)


def test_identifies_language_of_held_out_documents(
    spark, sample_folder, sample_documents
):
    result_df = document_languages(spark, sample_folder)

    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    predictions = collect_by_doc_id(result_df)
    held_out = [
        doc
        for doc in sample_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(sample_documents) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.97
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_down = (
        generate_language_text("up", 20_000, 98)
        + " "
        + generate_language_text("down", 300_000, 99)
    )
    texts = [
        *(generate_language_text(language, 15, 99) for language in SYLLABLES),
        mostly_down,
        None,
        "",
        "12 € ?!",
    ]

    predictions = collect_tuples(
        identify_languages(numbered(spark, texts), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )

    assert model.languages == ("down", "east", "up")
    assert [language for language, _ in predictions[:4]] == [
        "up",
        "down",
        "east",
        "down",
    ]
    assert 0.85 < predictions[3][1] < 0.95
    assert predictions[4:] == [("und", 0)] * 3


@pytest.mark.parametrize(
    "labelled, expected", [([], ("und", 0)), ([("ab", "up")], ("up", 1))]
)
def test_handles_empty_or_single_language_training_set(spark, labelled, expected):
    model = train_language_model(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    assert collect_tuples(
        identify_languages(numbered(spark, ["word"]), model).select(
            "lang_pred", "score"
        )
    ) == [expected]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "id", "if(id < 30, 'rare', if(id < 8000, 'common', NULL)) AS label"
    )

    sample = collect_tuples(balanced_sample(df, "label", 400))

    weights = {
        label: [weight for _, row_label, weight in sample if row_label == label]
        for label in ("rare", "common")
    }
    assert weights["rare"] == [1] * 30 and 150 < len(weights["common"]) < 250
    assert sum(weights["common"]) == pytest.approx(7_970, rel=0.25)
    assert collect_tuples(balanced_sample(df.repartition(5), "label", 400)) == sample
