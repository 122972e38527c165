"""K-means clustering of packages by repository metrics."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.operators.scratch import checkpoint
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry
from ripeness.session import run_concurrently

FEATURE_COLUMNS = (
    "stars",
    "forks",
    "contributors",
    "dependent_projects",
    "issues",
    "size_kb",
)

_RESTARTS = 3


def _standardise_features(registry: Registry) -> DataFrame:
    """Log-transform the per-package maximum of each metric and scale it to zero mean and unit variance."""
    log_features = registry.curated_repositories.groupBy(PACKAGE_KEY).agg(
        *(
            F.expr(f"log1p(greatest(max({name}), 0)) AS {name}")
            for name in FEATURE_COLUMNS
        )
    )
    features = checkpoint(
        log_features.join(registry.latest.select(*PACKAGE_KEY, "phase"), PACKAGE_KEY)
    )
    stats = features.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev({name}), NULL))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    }
    return features.withColumns(scaled).fillna(0.0, FEATURE_COLUMNS)


def _fit_best_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    # Fitting fails unless initialisation finds k distinct centres; each initialisation step adds at least one.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=0.01,
        predictionCol="segment",
    )
    fit_tasks = [
        partial(kmeans.fit, vectors, {kmeans.seed: seed}) for seed in range(_RESTARTS)
    ]
    models = run_concurrently(vectors.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)


def repository_segments(registry: Registry, segments: int = 5) -> DataFrame:
    """Assign each package a k-means `segment` based on six repository metrics, with its distance to the centroid."""
    features = _standardise_features(registry)
    num_clusters = features.select(*FEATURE_COLUMNS).distinct().limit(segments).count()
    if num_clusters < 2:
        assignments = features.withColumn("segment", F.lit(0))
    else:
        vectors = features.withColumn(
            "features", array_to_vector(F.array(*FEATURE_COLUMNS))
        )
        assignments = _fit_best_kmeans(vectors, num_clusters).transform(vectors)
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURE_COLUMNS
    )
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "ecosystem",
        "package",
        "phase",
        "segment",
        f"sqrt({squared_distance}) AS distance",
    )
