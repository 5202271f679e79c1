"""Tests for member ranking and grouping at ties and boundaries, against hand-computed results.

The city and merchant names are synthetic.
"""

from datetime import date

from riskloom.analytics import fraud, risk, spending
from riskloom.sources.events import member_events
from tests.tables import day, create_df, member, payment, collect_rows, visit


def test_tied_scores_share_percentile_but_get_distinct_top_n_positions(spark):
    members_df = create_df(
        spark, "member_loads", [*map(member, (1, 2, 3)), member(4, city="Elm")]
    )
    visits_df = create_df(
        spark, "visit_loads", [visit(1, n, is_emergency=1) for n in (1, 2, 3, 3, 9)]
    )
    events_df = member_events(visits_df, create_df(spark, "txn_loads", []))
    assert collect_rows(
        risk.compute_score_percentiles(members_df.select("member_id"), events_df)
    ) == [
        (1, 4, 2, 25.0, 3),
        (2, 4, 2, 25.0, 3),
        (3, 8, 1, 75.0, 8),
        (4, 0, 4, 0.0, 1),
    ]
    actual = collect_rows(
        risk.get_top_members_by_city(members_df, events_df, 2),
        "city",
        "position",
        "member_id",
    )
    assert actual == [("Elm", 1, 4), (None, 1, 3), (None, 2, 1)]


def test_risk_level_changes_at_exact_spend_thresholds(spark):
    amounts = {1: (9999.99, 10000.0), 2: (50000.0, 50000.01), 3: (80000.0, 80000.01)}
    txn_dates = date(2024, 12, 31), date(2025, 1, 1)
    rows = [
        payment(None, n, txn_date=d, amount=a)
        for n in amounts
        for d, a in zip(txn_dates, amounts[n])
    ]
    events_df = member_events(
        create_df(spark, "visit_loads", []), create_df(spark, "txn_loads", rows)
    )
    assert collect_rows(
        risk.count_level_transitions(spark.range(1, 6).toDF("member_id"), events_df)
    ) == [
        (2024, "LOW", "HIGH", 1, 0.25),
        (2024, "LOW", "LOW", 2, 0.5),
        (2024, "LOW", "MEDIUM", 1, 0.25),
        (2024, "MEDIUM", "LOW", 1, 1.0),
    ]


def test_rfm_scores_count_strictly_lower_ranked_members(spark):
    """With three members, outranking zero, one or two others scores 1, 2 or 4, respectively."""
    txns = {
        1: [(0, 0.1), (1, 0.2)],
        2: [(2, 0.3), (3, -1.0)],
        3: [(4, 9.0)],
        4: [(5, 9.0)],
    }
    rows = [
        payment(None, member_id, txn_date=day(n), amount=a)
        for member_id in txns
        for n, a in txns[member_id]
    ]
    result_df = spending.assign_rfm_segments(
        create_df(spark, "txn_loads", rows), day(5)
    )
    assert collect_rows(result_df, "member_id", "segment") == [
        (1, "141"),
        (2, "211"),
        (3, "414"),
    ]


def test_fraud_ring_requires_large_international_payments_with_same_merchant_and_date(
    spark,
):
    txns = [
        (1, "A", 0),
        (2, "A", 0),
        (2, "B", 1),
        (3, "B", 1),
        (4, "B", 2),
        (4, "B", 2),
    ]
    risk_fields = {"amount": 5000.0, "is_international": 1}
    rows = [
        payment(1, member_id, merchant=merchant, txn_date=day(n), **risk_fields)
        for member_id, merchant, n in txns
    ]
    rows.append(payment(1, 5, merchant="A", amount=4999.99, is_international=1))
    rows.append(payment(1, 6, merchant="A", amount=5000.0))
    result_df = fraud.find_fraud_rings(create_df(spark, "txn_loads", rows))
    assert collect_rows(result_df) == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]
