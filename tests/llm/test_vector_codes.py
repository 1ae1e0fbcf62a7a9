"""Tests that ball k-means produces exactly the same codes and codebooks as a brute-force search."""

import math
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duecard.llm.balls import Codebook
from duecard.llm.queries import compressed_embeddings
from duecard.llm.vector_codes import compress_vectors
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support.tables import collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def quantize_by_brute_force(
    vectors, num_subspaces=4, num_centroids=256, num_iterations=4
):
    """Return product quantization codes, errors and codebooks for valid, equal-length vectors sorted by key."""
    codes, errors, codebooks = [], 0, []
    for points in np.split(
        np.array([[math.floor(1024 * x) for x in vector] for vector in vectors]),
        num_subspaces,
        axis=1,
    ):
        codebook = points[:num_centroids].copy()
        for _ in range(num_iterations):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        distances = squared_distances(points, codebook)
        codes, errors = [
            *codes,
            distances.argmin(axis=1).tolist(),
        ], errors + distances.min(axis=1)
        codebooks.append(codebook)
    return [bytes(code) for code in zip(*codes)], errors.tolist(), np.array(codebooks)


def expected_report(rows):
    keys, vectors, labels = zip(*sorted(rows))
    codes, errors, codebooks = quantize_by_brute_force(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    return [
        (key, code.hex(), e, error_by_label[label], digest)
        for key, code, e, label in zip(keys, codes, errors, labels)
    ]


@pytest.mark.parametrize(
    "width, spread, offset", [(1, 3, 0), (2, 4, 0), (16, 500, 0), (3, 3, 2**28)]
)
def test_reassign_finds_lowest_index_nearest_centroid_from_any_initial_assignment(
    width, spread, offset
):
    rng = np.random.default_rng(width)
    points, centroids = (
        rng.integers(-spread, spread, (count, width)) + offset for count in (3_000, 60)
    )
    codebook = Codebook(centroids)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    for assignments in (
        rng.integers(0, 60, 3_000),
        codebook.first_homes(points),
        nearest,
    ):
        assert np.array_equal(codebook.reassign(points, assignments), nearest)


def test_annulus_starts_halfway_to_each_neighbor_centroid():
    codebook = Codebook(np.array([[20], [0], [-10], [1000]]))
    points = np.array([[4], [5], [-5], [9], [10], [-400]])
    assignments = np.ones(len(points), int)
    assert codebook.rings(points, assignments).tolist() == [0, 1, 1, 1, 2, 2]
    assert codebook.reassign(points, assignments).tolist() == [1, 1, 1, 1, 0, 2]


def test_compressed_sample_embeddings_match_brute_force(spark, sample_folder):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    ]
    assert sorted(
        collect_tuples(compressed_embeddings(spark, sample_folder))
    ) == expected_report(rows)


def test_handles_ties_duplicates_null_labels_and_invalid_vectors_across_partitions(
    spark, many_partitions, tmp_path
):
    rng = Random(2)
    vectors = [
        [0.5] * 8 if key % 3 == 0 else [rng.randint(-60, 60) / 2048 for _ in range(8)]
        for key in range(900)
    ]
    valid_rows = [
        (key * 2**33 - 5, vector, rng.choice([None, 1, 1, key]))
        for key, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        *([0.0] * 7 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = spark.createDataFrame(
        [
            *valid_rows,
            *((-10 - key, vector, 1) for key, vector in enumerate(invalid_vectors)),
        ],
        VECTORS_SCHEMA,
    )
    df.repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")

    assert sorted(
        collect_tuples(compressed_embeddings(spark, str(tmp_path)))
    ) == expected_report(valid_rows)


def test_small_ragged_input_round_trips_and_preserves_columns(spark):
    rows = [
        (1, [1.0, -2.0, 0.25], 0),
        (1, [1.0, -2.0, 0.25], 0),
        (None, [], 0),
        (2, [3.0], 0),
    ]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "points", "fit", "part", "entry", "code"],
        F.lit("mine"),
    )

    compressed = compress_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(extra_columns),
        parts=2,
        rounds=1,
    )

    result = (
        compressed.rows.withColumn("decoded", compressed.decoded(F.col("code")))
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.vec_id, row.code, row.error, row.decoded) for row in result] == [
        (None, b"\3\2", 0, [0, 0, 0, 0]),
        *[(1, b"\0\0", 0, [1, -2, 0.25, 0])] * 2,
        (2, b"\2\2", 0, [3, 0, 0, 0]),
    ]
    assert all(
        row[name] == "mine"
        for row in result
        for name in extra_columns
        if name != "code"
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_and_empty_codebooks_without_valid_vectors(spark, rows):
    compressed = compress_vectors(spark.createDataFrame(rows, VECTORS_SCHEMA), rounds=1)
    assert (
        compressed.rows.isEmpty()
        and compressed.fingerprint() == sha256(b"").hexdigest()
    )


def test_rejects_components_that_would_overflow_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [-1e30], 1)], VECTORS_SCHEMA))
