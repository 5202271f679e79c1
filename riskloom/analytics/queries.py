"""Report entry points, each exposed as a named query over a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import (
    billing,
    care,
    fraud,
    identity,
    membership,
    refunds,
    reserves,
    risk,
    sketches,
    spending,
    tuning,
)
from riskloom.sources.data_folder import DataFolder

# The as-of date for reports, and the six-month holdout period for backtests and models.
REPORTING_DATE = date(2026, 1, 1)
HOLDOUT_START = datetime(2025, 7, 1)
HOLDOUT_END_DATE = date(2025, 12, 31)


def risk_score_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many of each member's points come from duplicate rows and superseded versions."""
    data = DataFolder(spark, data_dir)
    return risk.compute_exact_scores(data.member_ids, data.visit_loads, data.txn_loads)


def risk_score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in a member's score to new, corrected or reassigned events."""
    data = DataFolder(spark, data_dir)
    return risk.build_score_ledger(data.visit_loads, data.txn_loads)


def risk_score_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's trailing 12-month risk score by month to detect rising risk."""
    return risk.compute_trailing_scores(DataFolder(spark, data_dir).events)


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transitions between risk levels across consecutive calendar years."""
    data = DataFolder(spark, data_dir)
    return risk.count_level_transitions(data.member_ids, data.events)


def top_risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's ten highest-scoring members as a work list for case managers."""
    data = DataFolder(spark, data_dir)
    return risk.get_top_members_by_city(data.members, data.events)


def risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's risk score rank, percentile and decile within the population."""
    data = DataFolder(spark, data_dir)
    return risk.compute_score_percentiles(data.member_ids, data.events)


def risk_cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk scores by gender, income bracket and age band, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return risk.build_cohort_cube(data.members, data.events)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest point-in-time risk scores against members' cost of care in the holdout period."""
    data = DataFolder(spark, data_dir)
    return tuning.backtest_scores(
        data.member_loads,
        data.visit_loads,
        data.txn_loads,
        HOLDOUT_START,
        HOLDOUT_END_DATE,
    )


def risk_rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the five scoring rules predict high-cost visits, to assess their weights."""
    data = DataFolder(spark, data_dir)
    return tuning.compute_rule_lift(
        data.member_loads,
        data.visit_loads,
        data.txn_loads,
        HOLDOUT_START,
        HOLDOUT_END_DATE,
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how other high-cost and large-payment thresholds affect rows, members and points."""
    data = DataFolder(spark, data_dir)
    return tuning.simulate_thresholds(data.visit_loads, data.txn_loads)


def visits_as_of_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each visit with the member attributes known as of the visit date."""
    data = DataFolder(spark, data_dir)
    return membership.visits_as_of_member(data.visit_loads, data.member_loads)


def activity_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits and payments made before a member enrolled or while they were inactive."""
    data = DataFolder(spark, data_dir)
    return membership.find_activity_outside_membership(data.member_loads, data.events)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of each monthly enrollment cohort with visits or payments over time."""
    data = DataFolder(spark, data_dir)
    return membership.compute_cohort_activity(data.members, data.events)


def cost_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid cost per enrolled member and visits per thousand, by month and income bracket."""
    data = DataFolder(spark, data_dir)
    return membership.compute_cost_per_member_month(data.member_loads, data.visit_loads)


def duplicate_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people enrolled under multiple member ids, which splits their risk score."""
    return identity.cluster_duplicate_members(DataFolder(spark, data_dir).members)


def person_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person across all their member ids to reveal risk masked by duplicates."""
    data = DataFolder(spark, data_dir)
    return risk.compute_person_scores(
        identity.cluster_duplicate_members(data.members), data.events
    )


def spend_after_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a member's spending in the 30 days before and after each emergency visit."""
    data = DataFolder(spark, data_dir)
    return spending.compute_spend_around_emergencies(data.visit_loads, data.txn_loads)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment paying members by recency, frequency and monetary value (RFM)."""
    return spending.assign_rfm_segments(
        DataFolder(spark, data_dir).txn_loads, REPORTING_DATE
    )


def category_spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's spending by category with that of their income bracket."""
    data = DataFolder(spark, data_dir)
    return spending.compute_category_mix(data.members, data.txn_loads)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers on volume, patients, billed vs. paid amounts, denials and emergencies."""
    return care.build_provider_scorecard(DataFolder(spark, data_dir).claims())


def diagnosis_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost per diagnosis, with month-over-month and year-over-year growth."""
    return care.compute_diagnosis_cost_trend(
        DataFolder(spark, data_dir).claims(through="billed_amt")
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all members by paid cost to show how concentrated the total cost is."""
    return care.compute_cost_concentration(DataFolder(spark, data_dir).visit_loads)


def emergency_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's 30-day emergency revisit rate."""
    return care.emergency_revisits(DataFolder(spark, data_dir).visit_loads)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims by member and diagnosis into episodes of care, with duration and cost."""
    return care.build_care_episodes(
        DataFolder(spark, data_dir).claims(through="is_emergency")
    )


def claim_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pending claims across loads to settlement, and report the age of open claims."""
    return care.track_claim_settlement(DataFolder(spark, data_dir).visit_loads)


def unreported_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly incurred but not reported costs, so recent months aren't understated."""
    return reserves.estimate_unreported_costs(
        DataFolder(spark, data_dir).visit_loads, REPORTING_DATE
    )


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses that co-occur in members more often than expected by chance."""
    return care.find_diagnosis_pairs(DataFolder(spark, data_dir).visit_loads)


def provider_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's cost index, adjusted for diagnosis case mix."""
    return care.compute_provider_cost_index(DataFolder(spark, data_dir).visit_loads)


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find treatments billed under multiple visit ids, and the amount paid for the duplicates."""
    return billing.find_duplicate_claims(
        DataFolder(spark, data_dir).claims(through="provider")
    )


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims billed far above the usual range for their diagnosis."""
    return billing.find_billing_outliers(
        DataFolder(spark, data_dir).claims(through="provider")
    )


def claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample that covers every provider and favors high-cost claims."""
    return billing.draw_audit_sample(
        DataFolder(spark, data_dir).claims(through="provider")
    )


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refund, large-payment and international rates and top-member share per merchant."""
    return fraud.build_merchant_scorecard(DataFolder(spark, data_dir).txn_loads)


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments far above the member's spending baseline for the preceding six months."""
    return fraud.spend_outliers(DataFolder(spark, data_dir).txn_loads)


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a member's payment count is far above their recent baseline."""
    return fraud.find_payment_bursts(
        DataFolder(spark, data_dir).payments(through="amount")
    )


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases split into payments that each stay below the large-payment threshold."""
    return fraud.find_split_payments(
        DataFolder(spark, data_dir).payments(through="merchant")
    )


def uncovered_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank refunds that exceed the member's cumulative net payments to the same merchant."""
    return refunds.find_uncovered_refunds(
        DataFolder(spark, data_dir).payments(through="merchant")
    )


def refund_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered refunds that don't reconcile with their original payment, with the reason."""
    data = DataFolder(spark, data_dir)
    return refunds.find_refund_exceptions(
        data.refund_loads, data.payments(through="amount")
    )


def flag_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fraud flag against fraud review verdicts."""
    data = DataFolder(spark, data_dir)
    return fraud.flag_precision(data.payments(), data.fraud_reviews)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into rings by large international payments sharing a merchant and date."""
    return fraud.find_fraud_rings(DataFolder(spark, data_dir).txn_loads)


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unreviewed members by exposure to confirmed fraud through shared merchants."""
    data = DataFolder(spark, data_dir)
    return fraud.propagate_fraud_exposure(data.txn_loads, data.fraud_reviews)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying members per category and month, with subtotals and a grand total."""
    return sketches.estimate_active_members(DataFolder(spark, data_dir).txn_loads)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bill and payment quantiles to validate the thresholds that flag them."""
    return sketches.estimate_cost_quantiles(DataFolder(spark, data_dir).events)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members and merchants that account for a large share of transactions."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).txn_loads)
