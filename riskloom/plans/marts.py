"""Per-member measures, the weighted risk score and the rule-based risk level.

Visits and payments are pre-aggregated to one row per member before joining. This avoids join skew
from pooled accounts and a many-to-many join between visits and payments.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import timestamp_literal
from riskloom.functions.money import from_cents, money_sum, rounded_sum, to_cents
from riskloom.functions.rules import (
    DEFAULT_RULES,
    RiskRules,
    is_emergency,
    is_international,
)


def _visit_flag_aggregates(rules: RiskRules) -> list[Column]:
    return [
        F.count_if(is_emergency()).alias("emergency_visits"),
        F.count_if(rules.is_high_cost()).alias("high_cost_visits"),
    ]


def _payment_flag_aggregates(rules: RiskRules) -> list[Column]:
    return [
        F.count_if(rules.is_large_payment()).alias("large_txn_count"),
        F.count_if(is_international()).alias("international_txn_count"),
        F.count_if(rules.is_suspicious_merchant()).alias(
            "suspicious_merchant_txn_count"
        ),
    ]


def utilization_metrics(
    visits: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate visit counts, billed and paid amounts, and flagged visit counts per member."""
    return visits.groupBy("member_id").agg(
        F.count("*").alias("total_visits"),
        rounded_sum("billed_amt").alias("total_billed"),
        rounded_sum("paid_amt").alias("total_paid"),
        rounded_sum(F.col("billed_amt") - F.col("paid_amt")).alias("total_gap"),
        *_visit_flag_aggregates(rules),
    )


def spending_metrics(
    payments: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate payment counts, total amounts and flagged payment counts per member."""
    return payments.groupBy("member_id").agg(
        F.count("*").alias("total_transactions"),
        rounded_sum("amount").alias("total_amount"),
        *_payment_flag_aggregates(rules),
    )


def risk_fact(
    members: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    run_time: datetime,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Return visit totals, payment totals and a weighted risk score per member, defaulting to 0."""
    visit_totals = visits.groupBy("member_id").agg(
        F.count("*").alias("total_visits"),
        money_sum("billed_amt").alias("total_billed"),
        money_sum("paid_amt").alias("total_paid"),
        *_visit_flag_aggregates(rules),
    )
    txn_totals = transactions.groupBy("member_id").agg(
        F.count("*").alias("total_transactions"),
        money_sum("amount").alias("total_amount"),
        *_payment_flag_aggregates(rules),
    )
    measures = [
        zero_if_null(name).alias(name)
        for name in visit_totals.columns[1:] + txn_totals.columns[1:]
    ]
    visit_score = rules.weigh_visits("high_cost_visits", "emergency_visits")
    payment_score = rules.weigh_payments(
        "large_txn_count", "suspicious_merchant_txn_count", "international_txn_count"
    )
    return (
        members.join(visit_totals, "member_id", "left")
        .join(txn_totals, "member_id", "left")
        .select(
            "member_id",
            "name",
            "age",
            "gender",
            "city",
            "income_bracket",
            F.year("join_date").alias("join_year"),
            *measures,
        )
        .withColumns(
            {
                "risk_score": visit_score + payment_score,
                "load_time": timestamp_literal(run_time),
            }
        )
    )


def _with_activity(
    members: DataFrame, visits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add each member's distinct event counts and actual and inflated spending in cents.

    ``paired_cents`` reproduces the fan-out of joining transactions to visits. It equals the actual
    total (``plain_cents``) times the number of visit rows, so that join is never materialized.
    """
    txn_totals = transactions.groupBy("member_id").agg(
        F.count_distinct("txn_id").alias("total_transactions"),
        F.sum(to_cents("amount")).alias("plain_cents"),
    )
    visit_totals = visits.groupBy("member_id").agg(
        F.count_distinct("visit_id").alias("total_visits"),
        F.count("*").alias("visit_rows"),
    )
    return (
        members.join(txn_totals, "member_id", "left")
        .join(visit_totals, "member_id", "left")
        .withColumns(
            {
                "total_transactions": zero_if_null("total_transactions"),
                "total_visits": zero_if_null("total_visits"),
                "paired_cents": F.col("plain_cents")
                * F.coalesce("visit_rows", F.lit(1)),
            }
        )
    )


def member_profile(
    members: DataFrame, visits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the legacy member profile.

    Downstream consumers rely on two quirks: ``total_spent`` counts each payment once per visit row,
    and the name column is misspelled ``memeber_name``. Use ``member_profile_exact`` for actual
    spending.
    """
    return _with_activity(members, visits, transactions).select(
        "member_id",
        F.col("name").alias("memeber_name"),
        "age",
        "gender",
        "city",
        "join_date",
        "total_transactions",
        (F.col("paired_cents") / 100).alias("total_spent"),
        "total_visits",
    )


def risk_level(profile: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Round the profile's spending to cents and add a HIGH, MEDIUM or LOW risk level."""
    rounded_df = profile.withColumn("total_spent", from_cents(to_cents("total_spent")))
    return rounded_df.withColumn(
        "risk_level", rules.level("total_spent", "total_visits")
    )


def member_profile_exact(
    members: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare actual spending with the profile's inflated total and flag risk level changes."""
    spending = _with_activity(members, visits, transactions).select(
        "member_id",
        "total_transactions",
        "total_visits",
        from_cents("plain_cents").alias("total_spent"),
        from_cents("paired_cents").alias("inflated_spent"),
    )
    risk_levels = spending.select(
        "*",
        rules.level("total_spent", "total_visits").alias("risk_level"),
        rules.level("inflated_spent", "total_visits").alias("inflated_level"),
    )
    return risk_levels.withColumn(
        "level_changed", F.col("risk_level") != F.col("inflated_level")
    )
