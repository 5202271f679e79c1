"""Edge-case tests for the claims reports, with hand-computed expected results.

All providers and diagnoses are synthetic.
"""

from datetime import date

from riskloom.analytics import billing, care
from tests.tables import create_df, load, collect_rows, visit


def test_outliers_must_exceed_upper_fence_and_require_twenty_claims(spark):
    """Q1 and Q3 are the 5th and 15th of 20 bills, so the upper fence is 15 + 3 * 10."""
    bills = {"Flu": [*range(1, 19), 45.0, 45.01], "Cold": [*range(1, 19), 1000.0, None]}
    claims = [
        visit(1, 1, diagnosis=d, billed_amt=bill) for d in bills for bill in bills[d]
    ]
    outliers_df = billing.find_billing_outliers(create_df(spark, "visit_loads", claims))
    assert [row[3:] for row in collect_rows(outliers_df)] == [
        ("Flu", 45.01, 5.0, 15.0, 45.0)
    ]


def test_duplicate_claims_require_complete_and_identical_fields(spark):
    bills = [*[("North", 10.0)] * 3, ("North", 10.01), ("north", 10.0)]
    bills += [(None, 10.0), ("North", 0.0)] * 2
    claims = [
        visit(visit_id, 1, diagnosis="Flu", provider=provider, billed_amt=bill)
        for visit_id, (provider, bill) in enumerate(bills)
    ]
    duplicates_df = billing.find_duplicate_claims(
        create_df(spark, "visit_loads", claims)
    )
    assert collect_rows(
        duplicates_df, "visit_id", "original_visit_id", "times_billed"
    ) == [(1, 0, 3), (2, 0, 3)]


def test_settlement_requires_later_load_and_ties_resolve_to_denied(spark):
    history = {
        1: [(0, "Pending"), (0, "Paid")],
        2: [(1, "Pending"), (3, "Paid"), (3, "Denied")],
        3: [(0, "Pending"), (2, "Pending"), (4, "Paid"), (9, "Denied")],
    }
    rows = [
        visit(key, 1, load(n), claim_status=status)
        for key in history
        for n, status in history[key]
    ]
    assert collect_rows(
        care.track_claim_settlement(create_df(spark, "visit_loads", rows))
    ) == [
        (1, load(0), None, "Open", 9),
        (2, load(1), load(3), "Denied", 2),
        (3, load(0), load(4), "Paid", 4),
    ]


def test_cost_trend_ratio_is_null_when_baseline_month_is_missing_or_zero(spark):
    bills = {
        (2024, 1): 10.0,
        (2024, 12): 20.0,
        (2025, 1): 40.0,
        (2025, 2): 0.0,
        (2025, 3): 5.0,
    }
    claims = [
        visit(1, 1, visit_date=date(*month, 9), billed_amt=bills[month])
        for month in bills
    ]
    actual = collect_rows(
        care.compute_diagnosis_cost_trend(create_df(spark, "visit_loads", claims))
    )
    assert [row[4:] for row in actual] == [
        *[(10.0, None, None), (30.0, None, None)],
        *[(40.0, 2.0, 4.0), (40.0, 0.0, None), (45.0, None, None)],
    ]


def test_cost_ranking_breaks_ties_by_member_id_despite_float_error(spark):
    paid = {1: [0.3], 2: [0.1, 0.2], 3: [0.6, -5.0], 4: [0.0, None]}
    visits = [
        visit(None, member_id, paid_amt=amount)
        for member_id in paid
        for amount in paid[member_id]
    ]
    concentration_df = care.compute_cost_concentration(
        create_df(spark, "visit_loads", visits)
    )
    ranked = collect_rows(concentration_df, "position", "member_id", "cost_share")
    assert ranked == [(1, 3, 0.5), (2, 1, 0.75), (3, 2, 1.0)]
