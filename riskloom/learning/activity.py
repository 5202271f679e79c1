"""The six activity features used for member segmentation and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.plans.marts import spending_metrics, utilization_metrics

ACTIVITY_FEATURES = (
    "total_visits",
    "emergency_visits",
    "high_cost_visits",
    "total_transactions",
    "large_txn_count",
    "international_txn_count",
)


def build_activity_features(
    member_ids_df: DataFrame,
    visits_df: DataFrame,
    transactions_df: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ln(1 + count) per member for each activity feature, using 0 for no activity."""
    return (
        member_ids_df.join(utilization_metrics(visits_df, rules), "member_id", "left")
        .join(spending_metrics(transactions_df, rules), "member_id", "left")
        .select(
            "member_id",
            *[F.log1p(zero_if_null(name)).alias(name) for name in ACTIVITY_FEATURES]
        )
    )
