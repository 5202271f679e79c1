"""Multivariate anomaly detection on member activity, relative to the whole population."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.learning.activity import ACTIVITY_FEATURES
from riskloom.storage.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

# Component variances below this fraction of the largest are treated as floating-point noise.
NOISE_FLOOR = 1e-12


def compute_anomaly_scores(
    features_df: DataFrame,
    columns: Sequence[str] = ACTIVITY_FEATURES,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each member's squared Mahalanobis distance from the mean and flag anomalies.

    Means and covariances are computed in a single aggregation. The score is then built as a column
    expression over the principal components, excluding those with near-zero variance.
    """
    features_df = materialize(features_df)
    means, covariance = features_df.agg(
        F.array(*[zero_if_null(F.avg(name)) for name in columns]),
        F.array(
            *[
                zero_if_null(F.covar_pop(col1, col2))
                for col1 in columns
                for col2 in columns
            ]
        ),
    ).first()
    variances, components = np.linalg.eigh(np.reshape(covariance, (len(columns), -1)))
    has_variance = variances > NOISE_FLOOR * max(variances.max(), NOISE_FLOOR)
    whitening = (
        components[:, has_variance] / np.sqrt(variances[has_variance])
    ).T.tolist()

    centered = [F.col(name) - mean for name, mean in zip(columns, means)]
    projections = [
        sum(col * weight for col, weight in zip(centered, axis)) for axis in whitening
    ]
    score = sum((projection**2 for projection in projections), F.lit(0.0))
    scored_df = features_df.select("member_id", score.alias("anomaly_score"))
    return scored_df.withColumn("is_anomaly", F.col("anomaly_score") > threshold)
