"""Behavioral segmentation of members using k-means on standardized activity features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.learning.activity import ACTIVITY_FEATURES
from riskloom.session import run_in_parallel
from riskloom.storage.files import Files
from riskloom.storage.scratch import materialize

# K-means converges to a local optimum, so run it with several fixed seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)


@dataclass(frozen=True)
class Segmentation:
    """The scaling parameters and cluster centers needed to assign new members to segments."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    centers: list[list[float]]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        Files(spark).write_json(f"{folder}/segmentation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load a saved model."""
        return cls(**Files(spark).read_json(f"{folder}/segmentation.json"))

    def standardize(self, features: DataFrame) -> DataFrame:
        """Convert the features to z-scores; a constant feature becomes 0."""
        scaled_cols = {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        }
        return features.withColumns(scaled_cols)

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each member's nearest ``segment`` and the ``distance`` to its center."""
        assignments = self.place(self.standardize(features))
        return assignments.select("member_id", "segment", "distance")

    def place(self, points: DataFrame) -> DataFrame:
        """Add ``segment`` and ``distance`` to standardized points."""

        def squared_distance(center: Sequence[float]) -> Column:
            return sum(
                (F.col(name) - value) ** 2 for name, value in zip(self.columns, center)
            )

        squared_distances = F.array(*map(squared_distance, self.centers)).cast(
            "array<double>"
        )
        min_squared_distance = F.array_min("squares")
        return points.withColumn("squares", squared_distances).select(
            *points.columns,
            (F.array_position("squares", min_squared_distance) - 1)
            .cast("int")
            .alias("segment"),
            F.sqrt(min_squared_distance).alias("distance"),
        )


def fit_segments(
    features: DataFrame,
    num_segments: int = 5,
    columns: Sequence[str] = ACTIVITY_FEATURES,
) -> Segmentation:
    """Fit ``num_segments`` non-empty segments, or fewer if there are too few distinct points.

    The features are small counts, so many members share a feature vector. K-means therefore runs on
    the distinct points, weighted by member count; their number grows far more slowly than the
    population. Segments are numbered from least active to most active.
    """
    means, stddevs = features.agg(
        F.array(*[zero_if_null(F.avg(name)) for name in columns]),
        F.array(*[zero_if_null(F.stddev_pop(name)) for name in columns]),
    ).first()
    model = Segmentation(list(columns), means, stddevs, centers=[])
    points = materialize(model.standardize(features.groupBy(*columns).count()))

    first_points = (
        points.orderBy(*columns).select(F.array(*columns)).head(num_segments + 1)
    )
    centers = [point for (point,) in first_points]
    if len(centers) > num_segments:
        initial_model = replace(
            model, centers=_fit_best_kmeans(points, columns, num_segments)
        )
        centers = _refine_centroids(initial_model, points, num_segments).centers
    return replace(
        model, centers=sorted(centers, key=lambda center: round(sum(center), 6))
    )


def _fit_best_kmeans(
    points: DataFrame, columns: Sequence[str], num_segments: int
) -> list[list[float]]:
    # Initialization samples by position, so partitioning and order must depend only on the data.
    num_partitions = 1 + points.count() // 200_000
    vectors = (
        points.repartition(num_partitions, *[F.round(name, 6) for name in columns])
        .sortWithinPartitions(*columns)
        .select(array_to_vector(F.array(*columns)).alias("features"), "count")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0)
        for seed in SEEDS
    ]
    models = run_in_parallel(
        points.sparkSession, *[partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return [center.tolist() for center in best_model.clusterCenters()]


def _refine_centroids(
    model: Segmentation, points: DataFrame, num_segments: int
) -> Segmentation:
    """Run Lloyd's algorithm to convergence, reseeding empty segments from the farthest point."""
    weight = F.col("count")
    centroid = F.array(
        *[F.sum(F.col(name) * weight) / F.sum(weight) for name in model.columns]
    )
    while True:
        assignments = model.place(points)
        centers = [
            center
            for _, center in sorted(
                assignments.groupBy("segment").agg(centroid).collect()
            )
        ]
        if len(centers) < num_segments:
            farthest_point = assignments.orderBy(
                F.desc("distance"), *model.columns
            ).first()
            centers.append([farthest_point[name] for name in model.columns])
        elif np.allclose(centers, model.centers, rtol=0, atol=1e-9):
            return model
        model = replace(model, centers=centers)
