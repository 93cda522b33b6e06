"""K-means clustering of anime by their distribution of viewers across the five viewing states.

A single random initialization often merges a small cluster into a large one. Several are therefore
sampled from the data and updated together in shared passes over all rows, then the best is run to
convergence. Sampling is hash-based and sums are exact, so the clusters are reproducible.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog.normalize import get_viewer_counter
from reelshelf.schemas import COUNTERS
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

_NUM_INITIALIZATIONS = 12
_WARMUP_ITERATIONS = 3

# Stop once no center moves more than this fraction of the smallest nonzero inter-center distance.
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_audiences(anime: DataFrame, k: int = 4) -> DataFrame:
    """Cluster the anime that have five valid counters and at least one viewer.

    Return each anime's viewer shares, total `viewers`, zero-based `cluster` and centroid `distance`.
    """
    counts = anime.select("id", *[get_viewer_counter(name) for name in COUNTERS])
    with_totals = counts.withColumn(
        "viewers", sum(F.col(name).cast("long") for name in COUNTERS)
    )
    shares = {name: F.col(name) / F.col("viewers") for name in COUNTERS}
    points = materialize(
        with_totals.filter(F.col("viewers") > 0).withColumns(shares), "audiences"
    )

    center_sets = _sample_initial_centers(points, k)
    for _ in range(_WARMUP_ITERATIONS):
        center_sets, sizes = _compute_centroids(points, center_sets)
    centers = np.array(
        sorted(
            center_sets[
                np.argmax(_compute_between_cluster_dispersion(center_sets, sizes))
            ].tolist()
        )
    )
    # Each iteration reduces the sum of squared distances, so the loop is guaranteed to converge.
    while not _has_converged(
        centers, centroids := _compute_centroids(points, centers[None])[0][0]
    ):
        centers = centroids

    assignments = points.withColumn(
        "cluster", _find_nearest_center(_to_sql_constant(centers), k)
    )
    squared_distances = _compute_squared_distances(_to_sql_constant(centroids), k)
    return assignments.withColumn(
        "distance", F.sqrt(squared_distances[F.col("cluster")])
    )


def summarize_clusters(points: DataFrame) -> DataFrame:
    """Return the `size` and centroid of each `cluster`."""
    centroid_cols = [
        (F.sum(F.col(name).cast("decimal(16,15)")).cast("double") / F.count("*")).alias(
            name
        )
        for name in COUNTERS
    ]
    return points.groupBy("cluster").agg(F.count("*").alias("size"), *centroid_cols)


def write_audience_clusters(anime: DataFrame, output_path: str, k: int = 4) -> Snapshot:
    """Publish the cluster assignments as `members` and their summary as `clusters`."""
    snapshot = Snapshot(anime.sparkSession, output_path)
    assignments = cluster_audiences(anime, k)
    snapshot.write_all(
        {"members": assignments, "clusters": summarize_clusters(assignments)}
    )
    return snapshot.publish()


def _to_sql_constant(values: np.ndarray) -> str:
    """Render a nested array as one SQL constant, so all iterations reuse the generated code."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return f"from_json('{json.dumps(values.tolist())}', '{schema}')"


def _explode_initializations(points: DataFrame, center_sets: np.ndarray) -> DataFrame:
    return points.selectExpr(
        "*", f"posexplode({_to_sql_constant(center_sets)}) AS (start, centers)"
    )


def _compute_squared_distances(centers_sql: str, k: int) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {centers_sql}[{cluster}][{axis}], 2)"
            for axis, name in enumerate(COUNTERS)
        )
        for cluster in range(k)
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _find_nearest_center(centers_sql: str, k: int) -> Column:
    squared_distances = _compute_squared_distances(centers_sql, k)
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _has_converged(centers: np.ndarray, centroids: np.ndarray) -> bool:
    squared_distances = ((centers[:, None] - centers) ** 2).sum(axis=2)
    squared_shifts = ((centroids - centers) ** 2).sum(axis=1)
    return squared_shifts.max() <= _CONVERGENCE_TOLERANCE**2 * squared_distances[
        squared_distances > 0
    ].min(initial=np.inf)


def _sample_initial_centers(points: DataFrame, k: int) -> np.ndarray:
    """Sample initial centers with k-means++ (Arthur and Vassilvitskii, 2007).

    The result has shape (initializations, clusters, features). For weighted sampling, each point
    gets an exponential random key whose rate is its squared distance to the nearest chosen center,
    and the smallest key is selected. Centers not yet sampled are copies of the previous one.
    """
    center_sets = np.zeros((_NUM_INITIALIZATIONS, k, len(COUNTERS)))
    for cluster in range(k):
        uniform = (
            F.pmod(F.xxhash64("id", "start", F.lit(cluster)), F.lit(2**52)) + 1
        ) / 2**52
        weight = (
            F.array_min(_compute_squared_distances("centers", k))
            if cluster
            else F.lit(1)
        )
        sampling_key = F.try_divide(-F.log(uniform), weight)
        sampled_point = F.min_by(F.struct(*COUNTERS), sampling_key)
        for init_index, point in (
            _explode_initializations(points, center_sets)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            if point:
                center_sets[init_index, cluster:] = tuple(point)
    return center_sets


def _compute_centroids(
    points: DataFrame, center_sets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's updated centroid and size. Empty clusters keep their center."""
    cluster_key = F.struct(
        "start", _find_nearest_center("centers", center_sets.shape[1])
    )
    centroids = center_sets.copy()
    sizes = np.zeros(center_sets.shape[:2])
    for row in summarize_clusters(
        _explode_initializations(points, center_sets).withColumn("cluster", cluster_key)
    ).collect():
        centroids[tuple(row["cluster"])] = [row[name] for name in COUNTERS]
        sizes[tuple(row["cluster"])] = row["size"]
    return centroids, sizes


def _compute_between_cluster_dispersion(
    center_sets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the between-cluster dispersion per initialization. Higher means lower inertia."""
    squared_distances = ((center_sets[:, :, None] - center_sets[:, None, :]) ** 2).sum(
        axis=3
    )
    return np.einsum("sa,sb,sab->s", sizes, sizes, squared_distances)
