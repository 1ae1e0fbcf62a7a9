"""Signatures estimate weighted Jaccard similarity, and clusters match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duecard.llm import near_copies
from duecard.llm.arrays import sizes_to_offsets
from duecard.llm.darts import WeightedSets, compute_dart_signatures
from duecard.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from duecard.llm.queries import near_duplicates
from duecard.llm.shingle_sets import SimilarityConfig
from tests.llm.support import (
    DOCS_SCHEMA,
    numbered,
    generate_text,
    shingle_weights,
    weighted_jaccard,
)
from tests.support.tables import collect_tuples


def compute_signatures(sets, size):
    elements = np.array(
        [element for weighted_set in sets for element in weighted_set], np.uint64
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()], float
    )
    return compute_dart_signatures(
        WeightedSets(
            elements,
            weights,
            sizes_to_offsets([len(weighted_set) for weighted_set in sets]),
        ),
        size,
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def cluster_by_brute_force(texts):
    """Compare all pairs and return (doc_id, class_id, class_size, kept) per text, using its index as doc_id."""
    sets, labels = [shingle_weights(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(labels[:], 2):
        if labels[a] != labels[b] and (
            texts[a] == texts[b] or weighted_jaccard(sets[a], sets[b]) >= 0.8
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1.0}, {1: 0.25}),
        ({1: 7.5, 2: 1.0}, {1: 2.0, 2: 3.2, 3: 0.1}),
        (dict.fromkeys(range(90), 1.0), dict.fromkeys(range(10, 100), 1.0)),
        (dict.fromkeys(range(60_000), 1.5), dict.fromkeys(range(30_000, 70_000), 1.0)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_signatures([left, right], 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.025
    )


def test_signatures_are_fully_populated_and_independent_of_batching():
    sets = [
        {},
        *(
            {set_size * 100 + element: 1 + element / 7 for element in range(set_size)}
            for set_size in range(1, 80)
        ),
    ]
    batch_signatures = compute_signatures(sets, 192)
    assert batch_signatures[1:].all() and not batch_signatures[0].any()
    assert (
        batch_signatures
        == [compute_signatures([weighted_set], 192)[0] for weighted_set in sets]
    ).all()


def test_pairs_at_similarity_threshold_share_an_lsh_bucket():
    full_texts = [generate_text(seed, 104) for seed in range(1_000)]
    full_buckets, truncated_buckets = (
        SimilarityConfig().sketch(pa.array(texts)).field("buckets").to_pylist()
        for texts in (full_texts, [text.split(" ", 20)[20] for text in full_texts])
    )
    shared_counts = [
        len(set(left) & set(right))
        for left, right in zip(full_buckets, truncated_buckets)
    ]
    assert min(shared_counts) > 0 and np.mean(shared_counts) == pytest.approx(
        32 * 0.8**6, rel=0.05
    )


def test_clusters_match_brute_force(spark, many_partitions):
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 70)
    edit_chain = [generate_text(3, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [
        apply_random_edits(base_text, 1 + seed % 4, seed) for seed in range(100, 160)
    ]
    boundary_cases = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    repetitive_texts = [
        "to and fro " * count + generate_text(6, 30) for count in (3, 4, 5_000)
    ]
    long_texts = [
        generate_text(7, 120_000),
        apply_random_edits(generate_text(7, 120_000), 500, 7),
        generate_text(7, 60_000) + " " + generate_text(8, 60_000),
    ]
    texts = [
        *edit_chain,
        *variants,
        *boundary_cases,
        *repetitive_texts,
        *long_texts,
        *(f"{shared_prefix} {generate_text(seed, 15)}" for seed in range(200, 240)),
    ]
    texts += [base_text] * 50
    Random(0).shuffle(texts)

    assert sorted(
        collect_tuples(cluster_near_duplicates(numbered(spark, texts)))
    ) == cluster_by_brute_force(texts)


def test_sample_document_clusters_match_brute_force(
    spark, sample_folder, sample_documents
):
    expected = cluster_by_brute_force([doc["text"] for doc in sample_documents])
    assert sorted(collect_tuples(near_duplicates(spark, sample_folder))) == expected


def test_comparison_count_is_bounded_for_skewed_buckets(spark, monkeypatch):
    comparison_counts = []
    original_similar = near_copies._similar

    def similar_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.select("node", "parent").distinct().count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(near_copies, "_similar", similar_spy)
    variants = [
        apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(1_000)
    ]
    near_misses = [
        generate_text(1, 175) + " " + generate_text(-seed, 25)
        for seed in range(2_000, 2_500)
    ]
    templated_texts = [
        f"{generate_text(2, 80)} {generate_text(seed, 18)}" for seed in range(10, 1_010)
    ]

    clusters_df = cluster_near_duplicates(
        numbered(spark, variants + near_misses + templated_texts)
    )

    assert Counter(row.class_size for row in clusters_df.collect()) == {
        1_000: 1_000,
        1: 1_500,
    }
    assert sum(comparison_counts) < 10 * 2_500


def test_skips_comparing_templated_documents_already_in_same_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_similar = near_copies._similar
    rng = Random(1)
    template = generate_text(1, 300).split()

    def similar_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.select("node", "parent").distinct().count())
        return original_similar(pairs_df, *args)

    def fill_template():
        field_positions = rng.sample(range(5, 300, 10), 5)
        return " ".join(
            f"other{i}" if i in field_positions else word
            for i, word in enumerate(template)
        )

    monkeypatch.setattr(near_copies, "_similar", similar_spy)
    texts = [fill_template() for _ in range(500)]

    assert sorted(
        collect_tuples(cluster_near_duplicates(numbered(spark, texts)))
    ) == cluster_by_brute_force(texts)
    assert sum(comparison_counts) < 40 * len(texts), comparison_counts


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    text_counts = []
    original_similar = near_copies._similar

    def similar_spy(pairs_df, texts_df, config):
        text_counts.append(texts_df.count())
        return original_similar(pairs_df, texts_df, config)

    monkeypatch.setattr(near_copies, "_similar", similar_spy)
    docs_df = spark.createDataFrame(
        [(1, generate_text(1, 100)), (2, generate_text(1, 99))] * 300, DOCS_SCHEMA
    )

    assert collect_tuples(drop_near_duplicates(docs_df)) == [(1, generate_text(1, 100))]
    assert text_counts == [2]


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 50)
    rows = [
        (7, text),
        (7, text),
        (None, text.upper()),
        (8, None),
        (9, ""),
        (3, "?!"),
        (4, "!?"),
        (5, "Hi, you"),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (-6, "hi you"), (5, "hi me"), (None, "alone")], DOCS_SCHEMA
    )

    assert Counter(collect_tuples(cluster_near_duplicates(docs_df))) == Counter(
        [
            (7, 7, 3, True),
            (7, 7, 3, False),
            (None, 7, 3, False),
            (8, 8, 2, True),
            (9, 8, 2, False),
            (3, 3, 1, True),
        ]
        + [
            (4, 4, 1, True),
            (5, -6, 2, False),
            (-6, -6, 2, True),
            (5, 5, 1, True),
            (None, None, 1, True),
        ]
    )
    expected = [
        (7, text),
        (8, None),
        (3, "?!"),
        (4, "!?"),
        (-6, "hi you"),
        (5, "hi me"),
        (None, "alone"),
    ]
    assert Counter(collect_tuples(drop_near_duplicates(docs_df))) == Counter(expected)
