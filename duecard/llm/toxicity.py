"""Score toxicity severity with ordinal regression on words and their stems.

Features are log(1 + count) over the full text. Weights are non-negative, so abuse cannot be hidden
by adding harmless text. There is no built-in word list: Spark selects predictive terms from the labels.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.llm.arrays import (
    list_array,
    parent_indices,
    find_run_offsets,
    struct_array,
)
from duecard.llm.fitting import balanced_sample
from duecard.llm.frames import (
    broadcast_if_small,
    apply_arrow_udf,
    sanitize_text,
    with_struct_fields,
)
from duecard.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from duecard.llm.words import tokenize
from duecard.sources.scratch import materialize, scratch_scope

# Word prefixes of these lengths are also counted as stems, so inflected forms share learned weights.
STEM_PREFIX_LENGTHS = (4, 7)

# Feature selection thresholds: a term's minimum lift in toxic over clean texts, and its minimum G statistic.
# About one term in 100,000 passes by chance.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 18

_SCORE_SCHEMA = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model holding term hashes, their weights, ascending grades and the thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array, cutoff: float = 0.5) -> pa.Array:
        exceedance_probs = exceedance_probabilities(
            _log_scale_counts(_term_counts(texts, self.terms)).times(self.weights),
            self.thresholds,
        )
        toxic_probability = exceedance_probs.max(axis=1, initial=0)
        return struct_array(
            expected_severity=self.grades[0] + exceedance_probs @ np.diff(self.grades),
            grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)],
            toxic_probability=toxic_probability,
            toxic=toxic_probability > cutoff,
        )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_toxic_grades: int | None = None,
    sample_size: int = 24_000,
    max_features: int | None = None,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model to `labels` (doc_id, grade), where grade 0 is clean and higher integers are more severe.

    Training uses at most `sample_size` labelled documents, balanced across grades and reweighted to the
    original distribution. Only counts of the selected terms are collected to the driver. If `max_features`
    is set, only that many top-ranked terms are used.

    Set `num_toxic_grades` to refine binary labels. An initial fit then learns weights for the abusive
    terms, the toxic texts are binned into that many quantiles by their resulting score, and the model
    is refitted with those bins as grades.

    Labels with a null id, a null grade or no matching document are dropped. If a document or text has
    several labels, the highest grade is used. With fewer than two distinct grades, predictions are constant.
    """
    doc_grades = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(grade)) AS grade"))
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast_if_small(
            balanced_sample(doc_grades, "grade", sample_size), sample_size
        )
        grouped_by_text = (
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(sampled_labels, "doc_id")
            .groupBy("text")
        )
        examples = materialize(
            grouped_by_text.agg(
                F.max("grade").alias("grade"), F.min("weight").alias("weight")
            )
        )
        terms = _select_toxic_terms(examples, max_features)
        term_counts = apply_arrow_udf(
            F.col("text"),
            "slots array<int>, counts array<int>",
            partial(_term_counts_to_arrow, terms),
        )
        training_df = examples.select(
            "grade",
            "weight",
            term_counts.alias("terms"),
            F.xxhash64("text").alias("key"),
        )
        sample = training_df.toArrow().sort_by("key").flatten()

    term_indices, counts = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("terms.slots", "terms.counts")
    )
    row_indices = parent_indices(pc.list_value_length(sample["terms.slots"]).to_numpy())
    features = _log_scale_counts(
        SparseMatrix(len(sample), row_indices, term_indices, counts)
    )
    grades = sample["grade"].to_numpy()
    fit = partial(
        fit_ordinal,
        features,
        len(terms),
        importance=sample["weight"].to_numpy(),
        penalty=penalty,
    )
    if num_toxic_grades and len(terms):
        is_toxic = grades > 0
        scores = features.times(fit(is_toxic.astype(int))[0])
        bin_edges = np.quantile(
            scores[is_toxic], np.arange(1, num_toxic_grades) / num_toxic_grades
        )
        grades = is_toxic * (1 + np.searchsorted(bin_edges, scores))
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit(ranks)
    return SeverityModel(
        terms[weights > 0],
        weights[weights > 0],
        levels if len(levels) else np.array([0]),
        thresholds,
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, column: str = "text"
) -> DataFrame:
    """Add `expected_severity`, the median `grade`, `toxic_probability`, and `toxic` (probability above `cutoff`).

    A null or empty text has no features, so it gets the minimum score. All rows are kept, including
    duplicates. Existing columns with those four names are replaced and others pass through. No shuffle is needed.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            sanitize_text(column), _SCORE_SCHEMA, partial(model.predict, cutoff=cutoff)
        ),
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, column: str = "text"
) -> DataFrame:
    """Drop the rows that `score_severity` flags as toxic, leaving the columns unchanged."""
    return docs.filter(
        ~apply_arrow_udf(
            sanitize_text(column), _SCORE_SCHEMA, partial(model.predict, cutoff=cutoff)
        )["toxic"]
    )


def _select_toxic_terms(examples: DataFrame, max_features: int | None) -> np.ndarray:
    """Return the hashes of the terms most associated with toxicity, ranked by a G-test on document frequency."""
    num_toxic, num_clean = examples.selectExpr(
        "count_if(grade > 0)", "count_if(grade <= 0)"
    ).first()
    if not num_toxic or not num_clean:
        return np.zeros(0, np.int64)
    terms = F.explode(
        apply_arrow_udf(F.col("text"), "array<bigint>", _distinct_terms)
    ).alias("term")
    doc_freqs = (
        examples.select("grade", terms)
        .groupBy("term")
        .agg(
            F.expr("count_if(grade > 0) AS toxic"),
            F.expr("count_if(grade <= 0) AS clean"),
        )
    )
    g_statistic = sum(
        F.expr(
            f"2 * {label} * zeroifnull(ln({label} / (toxic + clean) * {(num_toxic + num_clean) / total}D))"
        )
        for label, total in (("toxic", num_toxic), ("clean", num_clean))
    )
    significant_terms = doc_freqs.filter(
        f"toxic / {num_toxic} >= {_MIN_LIFT} * clean / {num_clean}"
    ).filter(g_statistic >= _MIN_G_STATISTIC)
    ranked = significant_terms.orderBy(g_statistic.desc(), "term")
    return np.array(
        [
            row.term
            for row in (
                ranked if max_features is None else ranked.limit(max_features)
            ).collect()
        ],
        np.int64,
    )


def _term_counts(texts: pa.Array, terms: np.ndarray) -> SparseMatrix:
    """Build a document-term count matrix for `terms`, matching both words and stems."""
    words = tokenize(texts, STEM_PREFIX_LENGTHS)
    term_indices = pc.index_in(
        np.concatenate([words.hashes, *words.stems]).view(np.int64), pa.array(terms)
    )
    term_indices = (
        term_indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_PREFIX_LENGTHS), -1)
    )
    flat_indices = np.sort(
        (parent_indices(np.diff(words.bounds)) * len(terms) + term_indices)[
            term_indices >= 0
        ]
    )
    run_offsets = find_run_offsets(flat_indices)
    return SparseMatrix(
        len(texts),
        *np.divmod(flat_indices[run_offsets[:-1]], len(terms)),
        np.diff(run_offsets),
    )


def _log_scale_counts(counts: SparseMatrix) -> SparseMatrix:
    return counts._replace(values=np.log1p(counts.values))


def _term_counts_to_arrow(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    counts = _term_counts(texts, terms)
    offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
    return struct_array(
        slots=list_array(counts.columns, offsets),
        counts=list_array(counts.values, offsets),
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = tokenize(texts, STEM_PREFIX_LENGTHS)
    terms = np.stack([words.hashes, *words.stems], axis=1).view(np.int64)
    return pa.array(
        [
            np.unique(doc_terms[doc_terms != 0])
            for doc_terms in np.split(terms, words.bounds[1:-1])
        ],
        pa.list_(pa.int64()),
    )
