"""Batch inference: apply saved models to new loads without retraining."""

from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.learning import predictions
from riskloom.learning.activity import build_activity_features
from riskloom.learning.classifier import Classifier
from riskloom.learning.segments import Segmentation
from riskloom.operators.merge import compute_high_water_mark
from riskloom.sources.data_folder import DataFolder


def score_payments(data: DataFolder, model_folder: str) -> DataFrame:
    """Predict the fraud probability of each payment."""
    features = predictions.build_fraud_features(data.payments())
    return _score(features, model_folder, "txn_id", "fraud_probability")


def score_claims(data: DataFolder, model_folder: str) -> DataFrame:
    """Predict the denial probability of each claim."""
    features = predictions.build_denial_features(data.claims(through="is_emergency"))
    return _score(features, model_folder, "visit_id", "denial_probability")


def forecast_members(data: DataFolder, model_folder: str) -> DataFrame:
    """Predict each member's high-cost visit probability for the period after the latest load."""
    latest_load_time = max(
        compute_high_water_mark(df, "load_time") for df in data.loads.values()
    )
    features = predictions.build_high_cost_features(
        data.member_loads,
        data.visit_loads,
        data.txn_loads,
        latest_load_time + timedelta(seconds=1),
    )
    return _score(features, model_folder, "member_id", "probability")


def assign_segments(data: DataFolder, model_folder: str) -> DataFrame:
    """Assign each member to the nearest segment of a saved model."""
    features = build_activity_features(
        data.member_ids, data.visit_loads, data.txn_loads
    )
    return Segmentation.load(data.spark, model_folder).assign(features)


def _score(
    features: DataFrame, model_folder: str, key_col: str, probability_col: str
) -> DataFrame:
    model = Classifier.load(features.sparkSession, model_folder)
    return model.score(features, probability_col).select(key_col, probability_col)


# Keyed by the name of the query that trains and saves the model.
SCORERS = {
    "fraud_model": score_payments,
    "claim_denial_model": score_claims,
    "high_cost_forecast": forecast_members,
    "behavior_segments": assign_segments,
}
