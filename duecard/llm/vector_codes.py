"""Product quantization to one byte per subvector, with codebooks fitted on all vectors by ball k-means.

Only integer arithmetic is used, so results do not depend on partitioning. Each iteration is one scan that
reassigns every subvector starting from its previous centroid, and one aggregation the size of the codebooks. Vectors
are never shuffled. Assignments are checkpointed to the shared folder after each iteration, keeping only the latest.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.llm.arrays import list_array, struct_array
from duecard.llm.balls import Codebook
from duecard.llm.frames import apply_arrow_udf, share, unique_column_name
from duecard.sources.scratch import IterationCheckpointer

# A centroid index must fit in one byte.
MAX_ENTRIES = 256

# Vector components assigned per slice. Large slices give each ball enough points to justify a matrix multiplication.
_MAX_COMPONENTS_PER_SLICE = 1 << 23


@dataclass(frozen=True)
class CompressedVectors:
    """The `rows` with their `code` and `error`, and the `codebooks`, indexed by subvector, centroid and dimension."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def fingerprint(self) -> str:
        """Return the SHA-256 of all codebook components, formatted as comma-separated decimal integers."""
        return sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decoded(self, code: Column) -> Column:
        """Reconstruct the vector for `code` in the input's units, including any padding."""
        codebooks, (parts, _, subvector_dim) = (
            self.codebooks / self.scale,
            self.codebooks.shape,
        )

        def decode(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
            ).reshape(-1, parts)
            return list_array(
                codebooks[np.arange(parts), centroid_ids].ravel(),
                np.arange(len(codes) + 1) * parts * subvector_dim,
            )

        return F.when(code.isNotNull(), apply_arrow_udf(code, "array<double>", decode))


def compress_vectors(
    vectors: DataFrame,
    column: str = "embedding",
    key: str = "vec_id",
    parts: int = 4,
    num_centroids: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
) -> CompressedVectors:
    """Replace the vector `column` with a binary `code` and its squared reconstruction `error`.

    Each component x is quantized to floor(scale * x), and each vector is split into `parts` equal subvectors.
    Codebooks are initialized from the vectors with the lowest keys. Each iteration assigns every subvector to its
    nearest centroid (lowest index on ties), then updates every centroid in use to the floored mean of its
    subvectors. A final assignment produces the codes.

    Rows are dropped if the vector is null or has a null or non-finite component. The rest, including empty vectors,
    are zero-padded to a common length divisible by `parts`. Null keys sort last, and ties are broken by the vector.
    Duplicate rows each count. Fewer than `num_centroids` vectors give smaller codebooks, and no vectors give empty
    ones. Existing `code` and `error` columns are replaced, and all others pass through. Raises ValueError if a
    squared distance could overflow 64 bits; use a lower `scale` in that case.
    """
    if parts < 1 or rounds < 0 or not 0 < num_centroids <= MAX_ENTRIES:
        raise ValueError(
            f"expected at least one part, no negative rounds, and 1 to {MAX_ENTRIES} entries"
        )
    points_col, assignment_col = (
        unique_column_name(vectors, name) for name in ("points", "fit")
    )
    checkpointer = IterationCheckpointer(vectors.sparkSession)
    df, subvector_dim = _quantize_vectors(
        vectors, column, points_col, parts, scale, checkpointer
    )

    seed_vectors = (
        df.orderBy(F.asc_nulls_last(key), points_col)
        .limit(num_centroids)
        .select(points_col)
        .toArrow()[points_col]
    )
    codebooks = (
        seed_vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(seed_vectors), parts, subvector_dim)
        .swapaxes(0, 1)
    )
    codebooks = codebooks.astype(np.int64)
    centroid_ids = F.array().cast("array<int>")
    for iteration in range(rounds + 1):
        if iteration:
            codebooks = _means(df, points_col, assignment_col, codebooks)
            centroid_ids = F.col(assignment_col)["homes"]
        df = checkpointer.advance(
            df.withColumn(
                assignment_col,
                _assign_centroids(df, F.col(points_col), centroid_ids, codebooks),
            )
        )

    code = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.col(assignment_col)["homes"][part]), 2, "0")
                for part in range(parts)
            )
        )
    )
    encoded_df = df.withColumns({"code": code, "error": F.col(assignment_col)["error"]})
    return CompressedVectors(
        encoded_df.drop(points_col, assignment_col), codebooks, scale
    )


def _quantize_vectors(
    vectors: DataFrame,
    column: str,
    points_col: str,
    parts: int,
    scale: int,
    checkpointer: IterationCheckpointer,
) -> tuple[DataFrame, int]:
    """Return the valid rows, with `column` replaced by padded integers in `points_col`, and the subvector dimension."""
    components = F.col(column).cast("array<double>")
    valid_df = vectors.filter(
        F.forall(components, lambda value: F.abs(value) < float("inf"))
    )
    quantized = F.transform(components, lambda value: F.floor(value * scale))
    df = checkpointer.advance(valid_df.withColumn(points_col, quantized).drop(column))

    max_dim, min_value, max_value = df.agg(
        F.max(F.size(points_col)),
        F.min(F.array_min(points_col)),
        F.max(F.array_max(points_col)),
    ).first()
    subvector_dim = max(1, -(-(max_dim or 0) // parts))
    max_abs = max(-(min_value or 0), max_value or 0)
    # Two components differ by at most 2 * max_abs, and ball k-means compares four times a squared distance.
    if 16 * parts * subvector_dim * max_abs**2 >= 2**63:
        raise ValueError(
            f"components of up to {max_abs / scale:g} are too large for the scale {scale}"
        )
    padding = F.array_repeat(F.lit(0), parts * subvector_dim - F.size(points_col))
    return (
        df.withColumn(
            points_col, F.concat(F.col(points_col).cast("array<int>"), padding)
        ),
        subvector_dim,
    )


def _assign_centroids(
    df: DataFrame, points: Column, centroid_ids: Column, codebooks: np.ndarray
) -> Column:
    """Assign each subvector to its nearest centroid, returning a struct of the new ids (`homes`) and `error`.

    The search starts from the previous `centroid_ids`, which are empty on the first iteration.
    """
    parts, _, subvector_dim = codebooks.shape
    broadcast_codebooks = share(
        df.sparkSession, [Codebook(centroids) for centroids in codebooks]
    )

    def assign_batch(batch: pa.Array) -> pa.Array:
        subvectors = (
            batch.field("points")
            .flatten()
            .to_numpy()
            .reshape(len(batch), parts, subvector_dim)
            .astype(np.int64)
        )
        previous_ids = batch.field("homes").flatten().to_numpy().reshape(len(batch), -1)
        new_ids = np.empty((len(batch), parts), np.int32)
        error = np.zeros(len(batch), np.int64)
        for part, codebook in enumerate(broadcast_codebooks.value):
            initial_ids = (
                previous_ids[:, part]
                if previous_ids.size
                else codebook.first_homes(subvectors[:, part])
            )
            new_ids[:, part] = codebook.reassign(subvectors[:, part], initial_ids)
            error += codebook.errors(subvectors[:, part], new_ids[:, part])
        return struct_array(
            homes=list_array(new_ids.ravel(), np.arange(len(batch) + 1) * parts),
            error=error,
        )

    state = F.struct(points.alias("points"), centroid_ids.alias("homes"))
    return apply_arrow_udf(
        state,
        "struct<homes: array<int>, error: bigint>",
        assign_batch,
        _MAX_COMPONENTS_PER_SLICE,
    )


def _means(
    df: DataFrame, points_col: str, assignment_col: str, codebooks: np.ndarray
) -> np.ndarray:
    """Return the codebooks with each centroid in use updated to the floored mean of its subvectors."""
    subvector_dim = codebooks.shape[2]
    assignments = df.select(
        F.col(points_col).alias("points"),
        F.posexplode(F.col(assignment_col)["homes"]).alias("part", "entry"),
    )
    sums = F.array(
        *(
            F.sum(F.expr(f"points[part * {subvector_dim} + {dim}]"))
            for dim in range(subvector_dim)
        )
    )
    totals = (
        assignments.groupBy("part", "entry")
        .agg(F.count("*").alias("size"), sums.alias("sums"))
        .toArrow()
    )
    part_ids, centroid_ids, cluster_sizes = (
        totals[name].to_numpy() for name in ("part", "entry", "size")
    )
    updated = codebooks.copy()
    updated[part_ids, centroid_ids] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, subvector_dim)
        // cluster_sizes[:, None]
    )
    return updated
