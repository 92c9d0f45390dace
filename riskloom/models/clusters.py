"""Borrower segmentation using k-means on income, debt-to-income ratio and employment length.

Lloyd's iterations run as aggregations over all loans. They are warm-started from centroids fitted on
a grid summary, so two or three scans suffice where a cold start needs dozens and may stall on outliers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import literal
from riskloom.models.features import clamp

type Point = tuple[float, ...]

_FEATURES = {
    "log_income": "ln(annual_income)",
    "debt_to_income": "debt_to_income",
    "emp_length": "emp_length",
}
_SCALED_COLUMNS = tuple(f"z_{name}" for name in _FEATURES)

# Outliers are clamped into the outermost cells, so the grid has at most 41 ** 3 cells.
_CELLS_PER_STDDEV = 5
_MAX_CELL_INDEX = 20

_RESTARTS = 16
_MAX_ITERATIONS = 200

# Stop once an iteration reassigns at most this fraction of loans to another cluster.
_CONVERGENCE_THRESHOLD = 0.004


@dataclass(frozen=True)
class ClusteringResult:
    """Each loan's ``cluster_id``, and each cluster's size and centroid in the original units."""

    assignments: DataFrame
    centres: DataFrame


def cluster_borrowers(loans: DataFrame, num_clusters: int = 4) -> ClusteringResult:
    """Cluster the cleaned loans that have an income, a valid debt-to-income ratio and an employment length."""
    is_valid = "annual_income IS NOT NULL AND debt_to_income BETWEEN 0 AND 100 AND emp_length IS NOT NULL"
    points = _standardise(
        loans.filter(is_valid).selectExpr(
            "row_id", *(f"{v} AS {k}" for k, v in _FEATURES.items())
        )
    )
    initial_centroids = _init_centroids(points, num_clusters)
    assigned = points.withColumn(
        "cluster_id",
        F.expr(
            _nearest_centroid_sql(
                _refine_centroids(points, initial_centroids, num_clusters)
            )
            if initial_centroids
            else "0"
        ),
    )
    centroids = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("loan_count"),
        *(F.avg(name).alias(name) for name in _FEATURES),
        F.expr("exp(avg(log_income)) AS typical_income"),
    )
    return ClusteringResult(assigned.select("row_id", "cluster_id"), centroids)


def _standardise(points: DataFrame) -> DataFrame:
    moments = points.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in _FEATURES
        )
    ).first()
    z_scores = (
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(_FEATURES, moments)
    )
    return points.selectExpr(
        "*",
        *(
            f"{z_score} AS {column}"
            for z_score, column in zip(z_scores, _SCALED_COLUMNS)
        ),
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    """Return the best centroids from several k-means runs on the grid summary, or an empty list for empty input."""
    bin_exprs = (
        clamp(
            f"floor({column} * {_CELLS_PER_STDDEV})", -_MAX_CELL_INDEX, _MAX_CELL_INDEX
        )
        for column in _SCALED_COLUMNS
    )
    cells = points.groupBy(*map(F.expr, bin_exprs)).agg(
        F.array(F.count("*"), *map(F.avg, _SCALED_COLUMNS)).alias("summary")
    )
    summary = np.array([cell.summary for cell in sorted(cells.collect())]).reshape(
        -1, 1 + len(_SCALED_COLUMNS)
    )
    weights, centroids = summary[:, 0], summary[:, 1:]
    if len(centroids) > num_clusters:
        runs = [
            _weighted_kmeans(centroids, weights, num_clusters, seed)
            for seed in range(_RESTARTS)
        ]
        _, centroids = min(runs, key=lambda run: run[0])
    return sorted(map(tuple, centroids.tolist()))


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation. Return the sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    seed_indices = []
    sampling_weights = weights
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(cells[seed_indices]).min(axis=1)
    centroids = cells[seed_indices]
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        means = np.array(
            [
                np.average(cells, 0, weights * (labels == cluster))
                for cluster in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Run Lloyd's algorithm over all points and return the converged centroids."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            points.selectExpr(
                *_SCALED_COLUMNS,
                f"{_nearest_centroid_sql(centroids)} AS cluster",
                f"{_nearest_centroid_sql(previous or centroids)} AS was",
            )
            .groupBy("cluster")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("count_if(cluster != was) AS moved"),
                *map(F.avg, _SCALED_COLUMNS),
            )
            .collect()
        )
        means = [tuple(row[-len(_SCALED_COLUMNS) :]) for row in sorted(cluster_stats)]
        if len(cluster_stats) < num_clusters and (
            split_centroids := _split_cluster(points, centroids)
        ):
            previous, centroids = None, split_centroids
        elif previous and sum(
            row.moved for row in cluster_stats
        ) <= _CONVERGENCE_THRESHOLD * sum(row.size for row in cluster_stats):
            return previous
        else:
            previous, centroids = centroids, means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _split_cluster(points: DataFrame, centroids: list[Point]) -> list[Point] | None:
    """Return centroids that give one more non-empty cluster, or ``None`` if each cluster has one distinct point."""
    point = F.struct(*_SCALED_COLUMNS)
    bounds = sorted(
        points.groupBy(F.expr(_nearest_centroid_sql(centroids)))
        .agg(F.min(point), F.max(point))
        .collect()
    )
    candidates = [tuple(high) for _, low, high in bounds if low != high]
    return (
        [*(tuple(low) for _, low, _ in bounds), candidates[0]] if candidates else None
    )


def _nearest_centroid_sql(centroids: list[Point]) -> str:
    """Return SQL for the index of the centroid nearest to a point."""

    def squared_distance_sql(centroid: Point) -> str:
        diffs = (
            f"({column} - {literal(value)})"
            for column, value in zip(_SCALED_COLUMNS, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance_sql, centroids))})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"
