"""Binary classifiers for payment fraud, claim denial and future high-cost visits.

Each uses a time-based split: it is trained on data before a cutoff and evaluated on later data. To
score new data, pass it through the same feature function and a loaded ``Classifier``.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.analytics.care import DENIED, PAID
from riskloom.analytics.fraud import get_latest_fraud_labels, merchant_key
from riskloom.functions.basic import flag, zero_if_null
from riskloom.functions.dates import timestamp_literal
from riskloom.functions.rules import (
    DEFAULT_RULES,
    RiskRules,
    has_status,
    is_emergency,
    is_international,
)
from riskloom.learning.classifier import Features, train_and_score
from riskloom.operators.dedupe import get_latest_member_rows
from riskloom.storage.scratch import materialize

FRAUD_FEATURES = Features(
    numbers=(
        "size",
        "refund",
        "large",
        "international",
        "suspicious_name",
        "suspicious_word",
    ),
    categories=("payment_method", "category", "merchant_key"),
)
DENIAL_FEATURES = Features(
    numbers=("size", "emergency"), categories=("diagnosis", "provider")
)
HIGH_COST_FEATURES = Features(
    numbers=(
        "age_decades",
        "is_active",
        "visits",
        "emergencies",
        "high_cost_visits",
        "billed",
        "largest_bill",
        "payments",
    ),
    categories=("gender", "income_bracket"),
)
# A fixed lookback window keeps count features comparable between training and scoring.
HIGH_COST_LOOKBACK = timedelta(days=365)


def _size(amount_col: str) -> Column:
    """Log-scale an amount relative to a typical value. Return null unless it is positive."""
    return F.when(F.col(amount_col) > 0, F.ln(F.col(amount_col) / 2000))


def build_fraud_features(
    payments_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add the derived ``FRAUD_FEATURES`` columns to payments."""
    return payments_df.withColumns(
        {
            "merchant_key": merchant_key(),
            "size": _size("amount"),
            "refund": flag(F.col("amount") < 0),
            "large": flag(rules.is_large_payment()),
            "international": flag(is_international()),
            "suspicious_name": flag(rules.is_suspicious_merchant()),
            "suspicious_word": flag(rules.has_suspicious_word()),
        }
    )


def train_and_score_fraud(
    payments_df: DataFrame, reviews_df: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on reviewed payments dated before the cutoff and score all payments on or after it."""
    is_train = (F.col("txn_date") < cutoff) & F.col("label").isNotNull()
    labelled_df = payments_df.join(
        get_latest_fraud_labels(reviews_df), "txn_id", "left"
    )
    features_df = materialize(
        build_fraud_features(
            labelled_df.filter(is_train | (F.col("txn_date") >= cutoff))
        ).select(
            "txn_id", "label", is_train.alias("is_example"), *FRAUD_FEATURES.columns
        )
    )
    train_df = features_df.filter("is_example")
    holdout_df = features_df.filter("NOT is_example")
    return train_and_score(
        train_df, holdout_df, FRAUD_FEATURES, "txn_id", "fraud_probability", model_dir
    )


def build_denial_features(claims_df: DataFrame) -> DataFrame:
    """Add ``DENIAL_FEATURES`` to claims. The paid amount is not used, to avoid target leakage."""
    return claims_df.withColumns(
        {"size": _size("billed_amt"), "emergency": flag(is_emergency())}
    )


def train_and_score_denials(
    claims_df: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on settled claims dated before the cutoff and score all other claims."""
    status = F.col("claim_status")
    label = F.when(status == DENIED, 1).when(status == PAID, 0)
    is_train = (F.col("visit_date") < cutoff) & label.isNotNull()
    features_df = materialize(
        build_denial_features(claims_df).select(
            "visit_id",
            label.alias("label"),
            is_train.alias("is_example"),
            *DENIAL_FEATURES.columns,
        )
    )
    train_df = features_df.filter("is_example")
    holdout_df = features_df.filter("NOT is_example")
    return train_and_score(
        train_df,
        holdout_df,
        DENIAL_FEATURES,
        "visit_id",
        "denial_probability",
        model_dir,
    )


def build_high_cost_features(
    member_loads_df: DataFrame,
    visits_df: DataFrame,
    transactions_df: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RULES,
    lookback: timedelta = HIGH_COST_LOOKBACK,
) -> DataFrame:
    """Build point-in-time ``HIGH_COST_FEATURES`` for members loaded before ``as_of``.

    Activity features use only the visits and transactions loaded within the ``lookback`` window.
    """
    load_time = F.col("load_time")
    is_loaded = load_time < timestamp_literal(as_of)
    in_lookback = is_loaded & (load_time >= timestamp_literal(as_of - lookback))
    billed_thousands = F.greatest("billed_amt", F.lit(0.0)) / 1000
    utilization_df = (
        visits_df.filter(in_lookback)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_emergency()).alias("emergencies"),
            F.count_if(rules.is_high_cost()).alias("high_cost_visits"),
            F.sum(billed_thousands).alias("billed"),
            F.max(billed_thousands).alias("largest_bill"),
        )
    )
    spending_df = (
        transactions_df.filter(in_lookback)
        .groupBy("member_id")
        .agg(F.count("*").alias("payments"))
    )
    age = F.col("age")
    return (
        get_latest_member_rows(member_loads_df.filter(is_loaded))
        .join(utilization_df, "member_id", "left")
        .join(spending_df, "member_id", "left")
        .select(
            "member_id",
            F.when(age.between(1, 120), (age - 45) / 10).alias("age_decades"),
            "gender",
            "income_bracket",
            flag(has_status("active")).alias("is_active"),
            *[
                F.log1p(zero_if_null(name)).alias(name)
                for name in [*utilization_df.columns[1:], "payments"]
            ],
        )
    )


def train_and_score_high_cost(
    member_loads_df: DataFrame,
    visits_df: DataFrame,
    transactions_df: DataFrame,
    cutoff: datetime,
    end_date: date,
    model_dir: str,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability of a high-cost visit from the cutoff through ``end_date``.

    Scores every member loaded before the cutoff. The model is trained on the period of equal length
    ending at the cutoff, using only data loaded by then, so later loads cannot leak into the
    predictions.
    """
    horizon = end_date + timedelta(days=1) - cutoff.date()

    def build_dataset(start: datetime, outcomes_df: DataFrame) -> DataFrame:
        visit_date = F.col("visit_date")
        in_period = (visit_date >= start.date()) & (
            visit_date < (start + horizon).date()
        )
        high_cost_df = outcomes_df.filter(in_period & rules.is_high_cost())
        labels_df = high_cost_df.select("member_id", F.lit(1).alias("label")).distinct()
        features_df = build_high_cost_features(
            member_loads_df, visits_df, transactions_df, start, rules
        )
        return features_df.join(labels_df, "member_id", "left").withColumn(
            "label", zero_if_null("label")
        )

    train_df = build_dataset(
        cutoff - horizon,
        visits_df.filter(F.col("load_time") < timestamp_literal(cutoff)),
    )
    holdout_df = materialize(build_dataset(cutoff, visits_df))
    return train_and_score(
        train_df, holdout_df, HIGH_COST_FEATURES, "member_id", "probability", model_dir
    )
