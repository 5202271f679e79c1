"""Named ML queries over a data folder. Each trained model is saved to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics.queries import HOLDOUT_END_DATE, HOLDOUT_START
from riskloom.learning import predictions
from riskloom.learning.activity import build_activity_features
from riskloom.learning.anomalies import compute_anomaly_scores
from riskloom.learning.behavior import detect_behavior_changes
from riskloom.learning.segments import fit_segments
from riskloom.sources.data_folder import DataFolder
from riskloom.storage.scratch import materialize, new_output_path


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments by healthcare utilization and payment behavior."""
    data = DataFolder(spark, data_dir)
    features = materialize(
        build_activity_features(data.member_ids, data.visit_loads, data.txn_loads)
    )
    segmentation = fit_segments(features)
    segmentation.save(spark, new_output_path(spark, "segments"))
    return segmentation.assign(features)


def member_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's anomaly score from healthcare utilization and payment behavior."""
    data = DataFolder(spark, data_dir)
    return compute_anomaly_scores(
        build_activity_features(data.member_ids, data.visit_loads, data.txn_loads)
    )


def fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed payments and predict the fraud probability of newer ones."""
    data = DataFolder(spark, data_dir)
    model_folder = new_output_path(spark, "fraud_model")
    return predictions.train_and_score_fraud(
        data.payments(), data.fraud_reviews, HOLDOUT_START.date(), model_folder
    )


def claim_denial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on settled claims and predict the denial probability of newer and pending ones."""
    claims = DataFolder(spark, data_dir).claims()
    model_folder = new_output_path(spark, "denial_model")
    return predictions.train_and_score_denials(
        claims, HOLDOUT_START.date(), model_folder
    )


def high_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which members are likely to have a high-cost visit in the next six months."""
    data = DataFolder(spark, data_dir)
    model_folder = new_output_path(spark, "high_cost_model")
    return predictions.train_and_score_high_cost(
        data.member_loads,
        data.visit_loads,
        data.txn_loads,
        HOLDOUT_START,
        HOLDOUT_END_DATE,
        model_folder,
    )


def behavior_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts, with reasons, for changes in a member's event frequency, order or amounts."""
    data = DataFolder(spark, data_dir)
    return detect_behavior_changes(
        data.members,
        data.claims(through="is_emergency"),
        data.payments(through="amount"),
    )
