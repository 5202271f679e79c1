"""Tests for the risk fact, member profile and source tests against hand-computed results."""

from datetime import datetime

import pytest

from riskloom import RiskRules
from riskloom.plans import marts
from riskloom.quality.source_tests import SourceTest, run_source_tests
from riskloom.sources.schemas import MEMBERS
from tests.tables import LOAD_TIME, create_df, member, payment, collect_rows, visit


@pytest.fixture
def sources(spark):
    """Member 1 has visits and payments, 2 has only payments, 3 has neither; ID 9 is unknown."""
    visits = [
        visit(1, 1, billed_amt=20000.0, paid_amt=100.0, is_emergency=1),
        visit(1, 1, billed_amt=50.0),
        visit(None, 1),
        visit(2, 9, is_emergency=1),
    ]
    payments = [
        payment(1, 1, amount=30000.0, merchant="Unknown", is_international=1),
        payment(2, 1, amount=-1000.0, merchant="Unknown Kiosk"),
        payment(3, 2, amount=10000.0),
    ]
    return (
        create_df(spark, "member_loads", map(member, (1, 2, 3))),
        create_df(spark, "visit_loads", visits),
        create_df(spark, "txn_loads", payments),
    )


def test_risk_fact_counts_all_rows_for_known_members(sources):
    fact_df = marts.risk_fact(*sources, LOAD_TIME)
    assert collect_rows(fact_df, "member_id", *fact_df.columns[7:-1]) == [
        (1, 3, 20050.0, 100.0, 1, 1, 2, 29000.0, 1, 1, 1, 17),
        (2, 0, 0.0, 0.0, 0, 0, 1, 10000.0, 1, 0, 0, 3),
        (3, 0, 0.0, 0.0, 0, 0, 0, 0.0, 0, 0, 0, 0),
    ]


def test_risk_fact_uses_configured_thresholds_and_weights(sources):
    rules = RiskRules(high_cost_bill=50.0, large_payment=20000.0, emergency_points=100)
    fact_df = marts.risk_fact(*sources, LOAD_TIME, rules)
    assert collect_rows(fact_df, "member_id", "risk_score") == [
        (1, 118),
        (2, 0),
        (3, 0),
    ]


def test_member_profile_counts_each_payment_once_per_visit_row(sources):
    levels_df = marts.risk_level(marts.member_profile(*sources))
    assert collect_rows(
        levels_df, "member_id", "total_spent", "total_visits", "risk_level"
    ) == [
        (1, 87000.0, 1, "HIGH"),
        (2, 10000.0, 0, "MEDIUM"),
        (3, None, 0, "LOW"),
    ]


def test_exact_profile_flags_risk_levels_inflated_by_join_fan_out(sources):
    changed_df = marts.member_profile_exact(*sources).filter("level_changed")
    assert collect_rows(changed_df) == [
        (1, 2, 1, 29000.0, 87000.0, "MEDIUM", "HIGH", True)
    ]


def test_source_tests_count_nulls_and_duplicate_ids_within_a_load(spark):
    rows = [*map(member, (1, 1, 1, 2, None, None)), member(2, datetime(2025, 4, 1))]
    tests = [SourceTest(MEMBERS, "member_id", kind) for kind in ("not_null", "unique")]
    result_df = run_source_tests(
        {MEMBERS: create_df(spark, "member_loads", rows)}, tests
    )
    assert collect_rows(
        result_df, "test_name", "rows_checked", "failures", "status"
    ) == [
        ("not_null", 7, 2, "fail"),
        ("unique", 7, 1, "fail"),
    ]
