"""Tests for events on the dates a member record changes, against hand-computed results."""

from datetime import date, datetime

from riskloom.analytics import membership
from riskloom.sources.events import member_events
from tests.tables import day, create_df, load, member, payment, collect_rows, visit


def test_visit_joins_member_version_as_of_visit_date_preserving_nulls(
    spark, like_a_cluster
):
    members_df = create_df(
        spark, "member_loads", [member(1, load(0), age=40), member(1, load(2))]
    )
    visits_df = create_df(
        spark, "visit_loads", [visit(n, 1, visit_date=day(n)) for n in (0, 1, 2, 2, 3)]
    )
    result_df = membership.visits_as_of_member(visits_df, members_df)
    assert collect_rows(result_df, "visit_id", "age", "member_load_time") == [
        (0, None, None),
        *[(visit_id, 40, load(0)) for visit_id in (1, 2, 2)],
        (3, None, load(2)),
    ]


def test_activity_outside_membership_uses_latest_join_date_and_as_of_status(spark):
    history = [
        member(1, load(0)),
        member(1, load(2), member_status=" INACTIVE "),
        member(1, load(4)),
        member(2, load(0)),
        member(2, load(1), join_date=None),
    ]
    payments = [
        payment(n, member_id, txn_date=day(n), amount=1.5)
        for member_id in (1, 2, 3)
        for n in range(-1, 6)
    ]
    events_df = member_events(
        create_df(spark, "visit_loads", []), create_df(spark, "txn_loads", payments)
    )
    result_df = membership.find_activity_outside_membership(
        create_df(spark, "member_loads", history), events_df
    )
    assert collect_rows(result_df) == [
        (1, "transactions", "before_join", 1, 1.5, day(-1), day(-1)),
        (1, "transactions", "inactive", 2, 3.0, day(3), day(4)),
    ]


def test_enrollment_requires_active_status_at_month_end(spark):
    history = [
        member(1, datetime(2025, 1, 31, 23, 59)),
        member(1, datetime(2025, 3, 31), member_status="Inactive"),
        member(2, datetime(2025, 2, 1)),
    ]
    visits = [
        visit(month, 1, visit_date=date(2025, month, 2), paid_amt=10.0)
        for month in (1, 2, 3)
    ]
    load_dfs = create_df(spark, "member_loads", history), create_df(
        spark, "visit_loads", visits
    )
    assert [
        row[2:]
        for row in collect_rows(membership.compute_cost_per_member_month(*load_dfs))
    ] == [
        (1, 1, 10.0, 10.0, 1000.0),
        (2, 1, 10.0, 5.0, 500.0),
        (1, 0, 0.0, 0.0, 0.0),
    ]


def test_cohort_activity_uses_calendar_months_and_counts_members_without_events(spark):
    members_df = create_df(
        spark, "member_loads", [member(1), member(2), member(3, join_date=None)]
    )
    visit_dates = [
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
    ]
    visits = [
        visit(None, member_id, visit_date=d)
        for member_id in (1, 3)
        for d in visit_dates
    ]
    events_df = member_events(
        create_df(spark, "visit_loads", visits), create_df(spark, "txn_loads", [])
    )
    actual = collect_rows(membership.compute_cohort_activity(members_df, events_df))
    assert actual == [(date(2025, 3, 1), months, 2, 1, 0.5) for months in (0, 1)]
