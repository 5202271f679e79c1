"""Scoring rule tuning: backtests, per-rule lift and threshold simulations."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.analytics.risk import with_risk_scores
from riskloom.functions.basic import zero_if_null
from riskloom.functions.dates import timestamp_literal
from riskloom.functions.money import to_cents
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.operators.columns import union_with_label
from riskloom.plans.marts import spending_metrics, utilization_metrics
from riskloom.sources.events import member_events

# Inclusive lower bound of each score band in a backtest.
SCORE_BANDS = (0, 1, 5, 10, 20, 50)

# Candidate thresholds, as percentages of the current ones.
THRESHOLD_PERCENTS = (50, 75, 90, 100, 110, 125, 150, 200)


def _filter_as_of(df: DataFrame, date_col: str, cutoff: datetime) -> DataFrame:
    """Return rows whose event date and load time are both before ``cutoff``."""
    return df.filter(
        (F.col("load_time") < timestamp_literal(cutoff))
        & (F.col(date_col) < cutoff.date())
    )


def _compute_holdout_costs(
    member_loads: DataFrame,
    visits: DataFrame,
    cutoff: datetime,
    end_date: date,
    rules: RiskRules,
) -> DataFrame:
    """Compute holdout ``paid_cents`` and ``had_high_cost`` for members loaded before ``cutoff``."""
    is_known = (F.col("load_time") < timestamp_literal(cutoff)) & F.col(
        "member_id"
    ).isNotNull()
    outcomes = (
        visits.filter(F.col("visit_date").between(cutoff.date(), end_date))
        .groupBy("member_id")
        .agg(
            F.sum(to_cents("paid_amt")).alias("paid_cents"),
            F.bool_or(rules.is_high_cost()).alias("had_high_cost"),
        )
    )
    members = member_loads.filter(is_known).select("member_id").distinct()
    return members.join(outcomes, "member_id", "left")


def backtest_scores(
    member_loads: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    end_date: date,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Group members into score bands as of ``cutoff`` and report each band's holdout costs."""
    history = _filter_as_of(member_events(visits, transactions, rules), "day", cutoff)
    band = F.greatest(
        *[F.when(F.col("risk_score") >= start, start) for start in SCORE_BANDS]
    )
    holdout_paid = zero_if_null(F.sum("paid_cents") / 100)
    return (
        with_risk_scores(
            _compute_holdout_costs(member_loads, visits, cutoff, end_date, rules),
            history,
        )
        .groupBy(band.alias("band_start"))
        .agg(
            F.count("*").alias("members"),
            holdout_paid.alias("later_paid"),
            (holdout_paid / F.count("*")).alias("paid_per_member"),
            (F.count_if("had_high_cost") / F.count("*")).alias("high_cost_rate"),
        )
    )


def compute_rule_lift(
    member_loads: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    end_date: date,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the holdout high-cost visit rate of members flagged by each rule as of ``cutoff``.

    ``lift`` is that rate divided by the rate for unflagged members. A heavily weighted rule with
    a lift near 1 adds noise to the score. Rates are null for empty groups.
    """
    rule_specs = {
        "high_cost": ("high_cost_visits", rules.high_cost_points),
        "emergency": ("emergency_visits", rules.emergency_points),
        "large_payment": ("large_txn_count", rules.large_payment_points),
        "suspicious_merchant": (
            "suspicious_merchant_txn_count",
            rules.suspicious_merchant_points,
        ),
        "international": ("international_txn_count", rules.international_points),
    }

    def high_cost_rate(condition: Column) -> Column:
        return F.try_divide(
            F.count_if(condition & F.col("had_high_cost")), F.count_if(condition)
        )

    def build_rule_stats(rule: str) -> Column:
        count_col, points = rule_specs[rule]
        is_flagged = zero_if_null(count_col) > 0
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(points).alias("points"),
            F.count_if(is_flagged).alias("flagged_members"),
            high_cost_rate(is_flagged).alias("flagged_rate"),
            high_cost_rate(~is_flagged).alias("other_rate"),
        )

    utilization = utilization_metrics(
        _filter_as_of(visits, "visit_date", cutoff), rules
    )
    spending = spending_metrics(_filter_as_of(transactions, "txn_date", cutoff), rules)
    return (
        _compute_holdout_costs(member_loads, visits, cutoff, end_date, rules)
        .join(utilization, "member_id", "left")
        .join(spending, "member_id", "left")
        .agg(F.array(*map(build_rule_stats, rule_specs)).alias("rules"))
        .select(F.inline("rules"))
        .withColumn("lift", F.try_divide("flagged_rate", "other_rate"))
    )


def simulate_thresholds(
    visits: DataFrame,
    transactions: DataFrame,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate how alternative high-cost and large-payment thresholds change flags and scores.

    Each table is scanned once regardless of the number of thresholds, and rows below the lowest
    threshold are filtered out.
    """

    def simulate_rule(
        df: DataFrame, amount_col: str, baseline: float, points: int
    ) -> DataFrame:
        thresholds = {percent: baseline * percent / 100 for percent in (*percents, 100)}
        member_counts = (
            df.filter(F.col(amount_col) >= min(thresholds.values()))
            .groupBy("member_id")
            .agg(
                *[
                    F.count_if(F.col(amount_col) >= t).alias(f"at_{p}")
                    for p, t in thresholds.items()
                ]
            )
        )

        def build_threshold_stats(percent: int) -> Column:
            flagged_count = F.col(f"at_{percent}")
            baseline_count = F.col("at_100")
            return F.struct(
                F.lit(percent).alias("percent"),
                F.lit(thresholds[percent]).alias("threshold"),
                zero_if_null(F.sum(flagged_count)).alias("flagged_rows"),
                F.count_if(flagged_count > 0).alias("flagged_members"),
                F.count_if(flagged_count != baseline_count).alias("members_changed"),
                (zero_if_null(F.sum(flagged_count - baseline_count)) * points).alias(
                    "points_change"
                ),
            )

        stats = member_counts.agg(
            F.array(*map(build_threshold_stats, percents)).alias("outcomes")
        )
        return stats.select(F.inline("outcomes"))

    bills = simulate_rule(
        visits, "billed_amt", rules.high_cost_bill, rules.high_cost_points
    )
    payments = simulate_rule(
        transactions, "amount", rules.large_payment, rules.large_payment_points
    )
    return union_with_label({"high_cost": bills, "large_payment": payments}, "rule")
