"""Segments members by borrowing volume, recency and late-return rate."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecard.functions.lending import is_returned_late
from duecard.plans.common import loans_with_returns
from duecard.sources.library import Library
from duecard.sources.scratch import materialize

_FEATURES = ("ln(loan_count)", "late_share", "idle_days")


def segment_members(
    library: Library, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each borrower's loan count, late share and idle days, with a k-means `segment` based on them.

    The loan count is log-transformed, and each feature is standardized to mean 0 and variance 1. Segments are
    numbered in ascending order of borrowing volume.
    """
    member_stats = materialize(
        loans_with_returns(library)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loan_count"),
            (F.count_if(is_returned_late()) / F.count("*")).alias("late_share"),
            F.datediff(F.lit(as_of), F.max("loan_date")).alias("idle_days"),
        )
    )
    standardized = member_stats.withColumn("point", _standardize_features(member_stats))
    points = materialize(standardized.groupBy("point").count())
    distances = _squared_distances(sorted(_fit_centroids(points, num_segments, seed)))
    nearest_centroid = F.array_position(distances, F.array_min(distances)) - 1
    return standardized.select(
        *member_stats.columns, nearest_centroid.cast("int").alias("segment")
    )


def _standardize_features(member_stats: DataFrame) -> Column:
    moments = member_stats.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in _FEATURES)
    )
    scaled = (
        (F.expr(feature) - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, moments.first())
    )
    return F.array(*scaled)


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the centroids of `k` non-empty clusters, or the points themselves if there are at most `k`."""
    first_rows = points.select("point").take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows]
    k_means = KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=0.01)
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    centroids = [
        center.tolist()
        for center, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    while len(centroids) < k:
        centroids.append(
            points.orderBy(F.array_min(_squared_distances(centroids)).desc())
            .first()
            .point
        )
    return centroids


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return an array of the squared distances from `point` to each centroid."""
    squares = (
        " + ".join(f"pow(point[{axis}] - ({x!r}D), 2)" for axis, x in enumerate(center))
        for center in centroids
    )
    return F.expr(f"CAST(array({', '.join(squares)}) AS array<double>)")
