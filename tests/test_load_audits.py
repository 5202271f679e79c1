"""Tests for the load history audits, using small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from riskloom.quality import loads
from riskloom.sources.events import member_events
from tests.tables import create_df, load, member, payment, collect_rows, visit


def test_duplicate_keys_conflict_only_within_same_load(spark, like_a_cluster):
    history = {
        None: [(0, 1.0), (0, 2.0)],
        1: [(0, 1.0)],
        2: [(0, None), (0, None), (1, None)],
        3: [(0, 1.0), (1, None), (2, 1.0)],
        4: [(0, 1.0), (0, 2.0)],
    }
    rows = [
        payment(key, 1, load(n), amount=amount)
        for key in history
        for n, amount in history[key]
    ]
    assert collect_rows(
        loads.duplicate_keys(create_df(spark, "txn_loads", rows), "txn_id")
    ) == [
        (2, 3, 2, 1, "repeated"),
        (3, 3, 3, 2, "corrected"),
        (4, 2, 1, 2, "conflict"),
    ]


def test_event_in_same_load_as_its_member_is_not_orphaned(spark):
    members_df = create_df(
        spark, "member_loads", [member(None), member(1), member(2, load(1))]
    )
    visits = [
        visit(None, member_id, load(n), billed_amt=2.5)
        for member_id in (1, 2, 3)
        for n in (0, 1)
    ]
    events_df = member_events(
        create_df(spark, "visit_loads", visits), create_df(spark, "txn_loads", [])
    )
    assert collect_rows(loads.find_orphan_events(members_df, events_df)) == [
        ("visits", 2, 1, 2.5, load(0), load(1), "late"),
        ("visits", 3, 2, 5.0, load(0), None, "missing"),
    ]


def test_arrival_lag_of_two_or_more_days_is_late(spark):
    """With 20 sorted lags, the median is the 10th value and the 95th percentile is the 19th."""
    lags = [-1, 0, *[1] * 8, *[2] * 8, 7, 40]
    visits_df = create_df(
        spark, "visit_loads", [visit(None, 1, load(lag - 1)) for lag in lags]
    )
    lags_df = loads.compute_arrival_lags(
        member_events(visits_df, create_df(spark, "txn_loads", []))
    )
    assert collect_rows(lags_df) == [("visits", date(2025, 3, 1), 20, 10, 1, 1, 7, 40)]


def test_amount_drift_assigns_boundary_values_to_upper_bucket(spark):
    """Two buckets swap proportions 1/7 and 2/7. May's drift is null because April has no amounts."""
    amounts = {1: 99.99, 2: 100.0, 3: 499.99, 4: None, 5: 1.0}
    rows = [
        payment(None, 1, txn_date=date(2025, m, 9), amount=amounts[m]) for m in amounts
    ]
    actual = collect_rows(
        loads.amount_drift(create_df(spark, "txn_loads", rows)), "month_start", "drift"
    )
    assert [drift for _, drift in actual] == [
        None,
        pytest.approx(2 / 7 * math.log(2)),
        0,
        None,
    ]
