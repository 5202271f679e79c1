"""Payment fraud indicators by merchant, by member, and across members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.basic import flag, zero_if_null
from riskloom.functions.money import from_cents, rounded_sum, to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules, is_international
from riskloom.operators.graph import (
    propagate_bipartite,
    connected_components,
    build_star_edges,
)
from riskloom.operators.joins import KEY_COUNT_COLUMN, lookup_join, join_key_summary
from riskloom.storage.scratch import materialize


def merchant_key() -> Column:
    """Normalize case and whitespace in ``merchant``, returning null if it is blank."""
    normalized = F.regexp_replace(F.lower("merchant"), r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.trim(normalized), F.lit(""))


def build_merchant_scorecard(
    transactions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute refund, large-payment and international rates and top member share per merchant."""
    conditions = {
        "refund": F.col("amount") < 0,
        "large": rules.is_large_payment(),
        "international": is_international(),
    }
    per_member = transactions.groupBy(
        merchant_key().alias("merchant_key"), "member_id"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(to_cents("amount")).alias("cents"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    row_count = F.sum("rows")
    return per_member.groupBy("merchant_key").agg(
        row_count.alias("txn_rows"),
        F.count("*").alias("members"),
        zero_if_null(from_cents(F.sum("cents"))).alias("total_amount"),
        *[(F.sum(name) / row_count).alias(f"{name}_rate") for name in conditions],
        (F.max("rows") / row_count).alias("top_member_share"),
    )


def spend_outliers(
    transactions: DataFrame,
    lookback_days: int = 180,
    min_rows: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return payments whose z-score against the member's trailing baseline exceeds the threshold.

    Baselines use daily aggregates per member, so a window holds at most one row per day, even for
    pooled accounts. Only days that contain an outlier are joined back to the payments.
    """
    spending = transactions.filter(F.col("amount") > 0).select(
        "txn_id", "member_id", "txn_date", "amount"
    )
    daily = spending.groupBy("member_id", "txn_date").agg(
        F.unix_date("txn_date").alias("day"),
        F.count("*").alias("rows"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
        (F.var_pop("amount") * F.count("*")).alias("squares"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )

    window = (
        Window.partitionBy("member_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    row_count = F.sum("rows").over(window)
    mean = F.sum("total").over(window) / row_count
    # Between-day sum of squares, sum(rows * (daily mean - mean)^2). Computed from covariances
    # to avoid the catastrophic cancellation that raw sums of squares are prone to.
    between_day_ss = F.count("*").over(window) * (
        F.covar_pop("total", "mean").over(window)
        - mean * F.covar_pop("rows", "mean").over(window)
    )
    variance = F.try_divide(
        F.sum("squares").over(window) + between_day_ss, row_count - 1
    )
    has_variance = (F.min("lowest").over(window) < F.max("highest").over(window)) & (
        variance > 0
    )

    def z_score(amount_col: str) -> Column:
        return (F.col(amount_col) - F.col("baseline_mean")) / F.col("baseline_sd")

    baselines = daily.select(
        "member_id",
        "txn_date",
        "highest",
        F.col("rows").alias(KEY_COUNT_COLUMN),
        row_count.alias("baseline_rows"),
        mean.alias("baseline_mean"),
        F.when(has_variance, F.sqrt(variance)).alias("baseline_sd"),
    )
    has_outlier = (F.col("baseline_rows") >= min_rows) & (
        z_score("highest") > z_threshold
    )
    return (
        join_key_summary(
            spending, baselines, ["member_id", "txn_date"], wanted=has_outlier
        )
        .drop("highest")
        .withColumn("z_score", z_score("amount"))
        .filter(F.col("z_score") > z_threshold)
    )


def find_payment_bursts(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Return days when a member's trailing 7-day payment count exceeds the prior 28-day count."""
    daily = payments.groupBy("member_id", "txn_date").agg(
        F.unix_date("txn_date").alias("day"),
        F.count("*").alias("payments"),
        F.sum(to_cents("amount")).alias("cents"),
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    week_window = member_window.rangeBetween(-6, 0)
    prior_window = member_window.rangeBetween(-34, -7)
    week_payments = F.col("week_payments")
    return daily.select(
        "member_id",
        "txn_date",
        F.sum("payments").over(week_window).alias("week_payments"),
        zero_if_null(F.sum("payments").over(prior_window)).alias("prior_payments"),
        zero_if_null(from_cents(F.sum("cents").over(week_window))).alias("week_amount"),
    ).filter(
        (week_payments >= min_payments) & (week_payments > F.col("prior_payments"))
    )


def find_split_payments(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Find payments per member, merchant and day that meet the large threshold only in total."""
    return (
        payments.filter(F.col("merchant").isNotNull() & (F.col("amount") > 0))
        .filter(~rules.is_large_payment())
        .groupBy("member_id", "merchant", "txn_date")
        .agg(
            F.count("*").alias("payments"),
            rounded_sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
            F.min("txn_id").alias("first_txn_id"),
        )
        .filter(
            (F.col("payments") > 1) & (F.col("total_amount") >= rules.large_payment)
        )
    )


def get_latest_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest review result per ``txn_id`` as ``label``, resolving ties as fraud."""
    labeled_reviews = reviews.filter(F.col("is_fraud").isNotNull())
    last_fraud_at = F.max(F.when(F.col("is_fraud") == 1, F.col("reviewed_at")))
    return labeled_reviews.groupBy("txn_id").agg(
        flag(last_fraud_at == F.max("reviewed_at")).alias("label")
    )


def flag_precision(
    payments: DataFrame, reviews: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each fraud flag's confusion matrix, precision and recall on reviewed payments."""
    flags = {
        "large": rules.is_large_payment(),
        "international": is_international(),
        "merchant_exact": rules.is_suspicious_merchant(),
        "merchant_contains": rules.has_suspicious_word(),
    }
    outcomes = {
        "true_positives": (1, 1),
        "false_positives": (1, 0),
        "false_negatives": (0, 1),
        "true_negatives": (0, 0),
    }

    def confusion_matrix(flag_name: str) -> Column:
        counts = [
            F.count_if(
                (F.col(flag_name) == predicted) & (F.col("label") == label)
            ).alias(outcome)
            for outcome, (predicted, label) in outcomes.items()
        ]
        return F.struct(F.lit(flag_name).alias("flag"), *counts)

    tp = F.col("true_positives")
    return (
        payments.join(get_latest_fraud_labels(reviews), "txn_id")
        .select(
            "label", *[flag(condition).alias(name) for name, condition in flags.items()]
        )
        .agg(F.array(*map(confusion_matrix, flags)).alias("matrices"))
        .select(F.inline("matrices"))
        .withColumn("precision_rate", F.try_divide(tp, tp + F.col("false_positives")))
        .withColumn("recall_rate", F.try_divide(tp, tp + F.col("false_negatives")))
    )


def find_fraud_rings(
    transactions: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster members connected by large international payments with the same merchant and date."""
    is_risky = (
        rules.is_large_payment() & is_international() & F.col("merchant").isNotNull()
    )
    risky_activity = transactions.filter(is_risky).select(
        F.col("member_id").alias("node"), "merchant", "txn_date"
    )
    risky_activity = materialize(risky_activity.distinct())
    edges = materialize(build_star_edges(risky_activity, ["merchant", "txn_date"]))
    shared_day_counts = edges.groupBy("node").agg(F.count("*").alias("shared_days"))
    return (
        connected_components(edges)
        .join(shared_day_counts, "node")
        .select(
            F.col("node").alias("member_id"),
            F.col("component").alias("ring_id"),
            F.col("size").alias("ring_size"),
            "shared_days",
        )
    )


def propagate_fraud_exposure(
    transactions: DataFrame, reviews: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate exposure scores from members with confirmed fraud through shared merchants.

    Each iteration sets a merchant's score to the mean of its members' scores, then sets a member's
    score to the average of its own confirmed-fraud flag and its merchants' mean score.
    """
    fraud_labels = reviews.filter(F.col("is_fraud") == 1).select(
        "txn_id", F.lit(1).alias("fraud")
    )
    txn_parties = transactions.select("txn_id", "member_id", "merchant")
    member_merchants = materialize(
        lookup_join(txn_parties, fraud_labels.distinct(), ["txn_id"], "left")
        .groupBy("member_id", "merchant")
        .agg(F.max("fraud").alias("fraud"))
    )
    members = materialize(
        member_merchants.groupBy("member_id").agg(
            zero_if_null(F.max("fraud")).alias("confirmed"),
            F.count("merchant").alias("merchants"),
        )
    )
    neighbors = member_merchants.filter(F.col("merchant").isNotNull()).drop("fraud")
    edges = materialize(
        lookup_join(neighbors, members.drop("merchants"), ["member_id"])
    )

    steps = [
        ("merchant", F.avg("value")),
        ("member_id", (F.max("confirmed") + F.avg("value")) / 2),
    ]
    exposure = propagate_bipartite(edges, F.col("confirmed"), steps, iterations)
    return members.join(exposure.withColumnRenamed("value", "exposure"), "member_id")
