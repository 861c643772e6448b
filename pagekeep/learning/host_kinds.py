"""Cluster hosts with k-means by the shares of HTML, images and other files that they serve.

Standard k-means often converges to a poor local optimum, and each restart would take many passes over all hosts.
Instead, Spark aggregates the hosts into a fixed grid. The restarts run on that small summary, and the best result is
refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekeep.operators.captures import filter_valid_captures
from pagekeep.scratch import materialize_with_metrics
from pagekeep.sources.outputs import VersionedOutput

SHARE_COLUMNS = ("html_share", "image_share", "other_share")

# Number of grid steps across the range of each of the first two shares, which determine the third.
_GRID_STEPS = 100
_NUM_RESTARTS = 30
_MIN_GAIN = 0.005


def compute_media_shares(captures: DataFrame) -> DataFrame:
    """Compute each host's shares of HTML, images and other media types among its captures with status 200."""
    return (
        filter_valid_captures(captures, "200")
        .selectExpr("host", "coalesce(lower(mimetype), '') AS kind")
        .selectExpr(
            "host",
            "startswith(kind, 'text/html') AS is_html",
            "startswith(kind, 'image/') AS is_image",
        )
        .groupBy("host")
        .agg(
            F.expr("count_if(is_html) / count(*) AS html_share"),
            F.expr("count_if(is_image) / count(*) AS image_share"),
            F.expr("count_if(NOT (is_html OR is_image)) / count(*) AS other_share"),
        )
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `cluster_no`."""
    distances = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(SHARE_COLUMNS, c)
        )
        for c in centroids.tolist()
    )
    candidates = (
        f"struct({distance} AS distance, {cluster_no} AS cluster_no)"
        for cluster_no, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def assign_clusters(hosts_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    return hosts_df.withColumn("cluster_no", _nearest_centroid(centroids).cluster_no)


def load_centroids(output: VersionedOutput) -> np.ndarray:
    return np.array(
        output.read("centres").orderBy("cluster_no").select(*SHARE_COLUMNS).collect()
    )


def _run_kmeans_once(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from a single k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, len(SHARE_COLUMNS))), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while True:
        distances = squared_distances(centroids)
        previous_cost, cost, nearest = (
            cost,
            weights @ distances.min(axis=1),
            distances.argmin(axis=1),
        )
        if cost >= previous_cost * (1 - _MIN_GAIN / 10):
            return cost, centroids
        centroids = np.array(
            [
                np.average(points[nearest == n], 0, weights[nearest == n])
                for n in np.unique(nearest)
            ]
        )


def cluster(
    hosts_df: DataFrame, output: VersionedOutput, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add `cluster_no` to the output of `compute_media_shares` and publish the centroids as the `centres` table."""
    range_exprs = {
        name: F.expr(f"max({name}) - min({name})") for name in SHARE_COLUMNS[:2]
    }
    hosts_df, ranges = materialize_with_metrics(hosts_df, "host-shares", **range_exprs)
    mean_exprs = [F.avg(name) for name in SHARE_COLUMNS]
    grid_keys = [
        F.floor(F.col(name) * (_GRID_STEPS / (width or 1)))
        for name, width in ranges.items()
    ]
    grid_cells = np.array(
        sorted(hosts_df.groupBy(grid_keys).agg(*mean_exprs, F.count("*")).collect())
    )

    centroids, cost = np.zeros((1, len(SHARE_COLUMNS))), 0.0
    if len(grid_cells):
        rng = np.random.default_rng(seed)
        runs = (
            _run_kmeans_once(grid_cells[:, 2:-1], grid_cells[:, -1], clusters, rng)
            for _ in range(_NUM_RESTARTS)
        )
        centroids, cost = min(runs, key=lambda run: run[0])[1], np.inf
    while cost > 0:
        by_cluster = hosts_df.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).groupBy("nearest.cluster_no")
        cluster_stats = np.array(
            sorted(by_cluster.agg(*mean_exprs, F.sum("nearest.distance")).collect())
        )
        previous_cost, cost, centroids = (
            cost,
            cluster_stats[:, -1].sum(),
            cluster_stats[:, 1:-1],
        )
        if cost >= previous_cost * (1 - _MIN_GAIN):
            break

    with output.publish(replace=True) as part_uri:
        schema = ", ".join(
            ["cluster_no int", *(f"{name} double" for name in SHARE_COLUMNS)]
        )
        rows = [
            (cluster_no, *centroid)
            for cluster_no, centroid in enumerate(centroids.tolist())
        ]
        hosts_df.sparkSession.createDataFrame(rows, schema).repartition(
            1
        ).write.parquet(f"{part_uri}/centres")
    return assign_clusters(hosts_df, centroids)
