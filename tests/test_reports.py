"""Boundary tests for reports, using small inputs and hand-computed results.

All people, merchants and malformed values are synthetic.
"""

from datetime import date, datetime

from riskloom.analytics import care, fraud, refunds, reserves, risk, spending, tuning
from riskloom.quality import delivery
from riskloom.quality.loads import check_load_volumes
from riskloom.sources.events import member_events
from riskloom.sources.schemas import TRANSACTIONS, VISITS
from tests.tables import day, create_df, load, member, payment, collect_rows, visit


def test_stopped_feed_is_flagged_missing_through_report_date(spark):
    row_counts = {0: 6, 1: 6, 2: 2, 3: 1, 5: 13}
    payments = [
        payment(1, 1, load(offset))
        for offset, count in row_counts.items()
        for _ in range(count)
    ]
    load_dfs = {
        TRANSACTIONS: create_df(spark, "txn_loads", payments),
        VISITS: create_df(spark, "visit_loads", [visit(1, 1, load(3))]),
    }
    actual = collect_rows(check_load_volumes(load_dfs))
    assert [row[2:] for row in actual] == [
        *[(6, None, "ok"), (6, 6, "ok"), (2, 6, "ok"), (1, 6, "low")],
        *[(0, 4, "missing"), (13, 4, "high")],
        *[(1, None, "ok"), (0, 1, "missing"), (0, 1, "missing")],
    ]
    added_rows = set(collect_rows(check_load_volumes(load_dfs, load(6).date()))) - set(
        actual
    )
    assert [(row[1], row[-1]) for row in added_rows] == [
        (load(6).date(), "missing")
    ] * 2


def test_score_ledger_tracks_new_corrected_and_reassigned_points(spark):
    visits = [visit(None, 1, is_emergency=1)] * 2
    payments = [
        payment(7, 1, amount=5000.0),
        payment(7, 1, load(1), amount=5000.0),
        payment(7, 1, load(2), amount=4999.99, is_international=1),
        payment(7, 3, load(3), amount=1.0),
        payment(7, 2, load(3), amount=5000.0, merchant="Fraud"),
        payment(None, 1, amount=5000.0),
    ]
    load_dfs = create_df(spark, "visit_loads", visits), create_df(
        spark, "txn_loads", payments
    )
    assert collect_rows(risk.build_score_ledger(*load_dfs)) == [
        (1, load(0), 8, 3, 0, 0, 11),
        (1, load(2), 0, 0, -1, 0, 10),
        (1, load(3), 0, 0, 0, -2, 8),
        (2, load(3), 0, 0, 0, 6, 6),
    ]
    member_ids_df = create_df(spark, "member_id bigint", [(1,), (2,)])
    assert collect_rows(risk.compute_exact_scores(member_ids_df, *load_dfs)) == [
        (1, 19, 11, 8),
        (2, 6, 6, 0),
    ]


def test_trailing_score_drops_points_after_twelve_months(spark):
    visit_dates = [date(2024, 1, 31), date(2024, 12, 1), date(2025, 1, 1)]
    visits_df = create_df(
        spark,
        "visit_loads",
        [visit(1, 1, visit_date=d, is_emergency=1) for d in visit_dates],
    )
    scores_df = risk.compute_trailing_scores(
        member_events(visits_df, create_df(spark, "txn_loads", []))
    )
    assert [row[2:] for row in collect_rows(scores_df)] == [
        (4, 4, 4),
        (4, 8, 8),
        (4, 8, 12),
    ]


def test_uncovered_refunds_are_ranked_by_uncovered_amount(spark):
    amounts_by_member = {1: [10.0, -10.0], 2: [10.0, -35.0], 3: [-75.0, 100.0]}
    payments = [
        payment(None, member_id, txn_date=day(offset), amount=amount, merchant="Shop")
        for member_id, amounts in amounts_by_member.items()
        for offset, amount in enumerate(amounts)
    ]
    assert collect_rows(
        refunds.find_uncovered_refunds(create_df(spark, "txn_loads", payments))
    ) == [
        (2, "Shop", day(1), 35.0, -25.0, 25.0, 2, 1.0),
        (3, "Shop", day(0), 75.0, -75.0, 75.0, 1, 0.75),
    ]


def test_refund_exceptions_allow_full_refunds_and_flag_excess_or_mismatched_refunds(
    spark,
):
    refund_rows = [
        (1, 7, 1, day(0), 0.1, None, load(0)),
        (2, 7, 1, day(1), 99.0, None, load(0)),
        (2, 7, 1, day(1), 0.2, None, load(1)),
        (3, 7, 1, day(2), 0.01, None, load(0)),
        (4, 8, 2, day(0), 0.1, None, load(0)),
        (5, 8, 1, day(-1), 0.1, None, load(0)),
        (6, 9, 1, day(0), 0.1, None, load(0)),
        (7, None, 1, day(0), 0.1, None, load(0)),
    ]
    payments_df = create_df(
        spark, "txn_loads", [payment(txn_id, 1, amount=0.3) for txn_id in (7, 8)]
    )
    result_df = refunds.find_refund_exceptions(
        create_df(spark, "refund_loads", refund_rows), payments_df
    )
    assert collect_rows(result_df, "refund_id", "reason", "returned") == [
        (3, "exceeds_payment", 0.31),
        (4, "other_member", 0.2),
        (5, "before_payment", 0.1),
        (6, "unknown_payment", 0.1),
    ]


def test_payment_bursts_compare_seven_day_window_to_prior_four_weeks(spark):
    offsets = {
        1: [0, 6, 6, 6, 6],
        2: [-1, 6, 6, 6, 6],
        3: [-28] * 5 + [6] * 5,
        4: [-29] * 5 + [6] * 5,
    }
    payments = [
        payment(None, member_id, txn_date=day(n))
        for member_id in offsets
        for n in offsets[member_id]
    ]
    bursts = collect_rows(
        fraud.find_payment_bursts(create_df(spark, "txn_loads", payments))
    )
    assert [row[0] for row in bursts if row[1] == day(6)] == [1, 4]


def test_split_payments_reach_threshold_in_total_but_not_individually(spark):
    amounts = {1: [4999.99, 0.01], 2: [4999.98, 0.01], 3: [5000.0, 1.0]}
    payments = [
        payment(None, n, amount=a, merchant="Shop") for n in amounts for a in amounts[n]
    ]
    result_df = fraud.find_split_payments(create_df(spark, "txn_loads", payments))
    assert collect_rows(result_df, "member_id", "total_amount") == [(1, 5000.0)]


def test_spend_outlier_requires_five_baseline_payments_within_180_days(spark):
    """The baseline has a mean of 10 and a standard deviation of 1."""
    baseline = [
        payment(None, member_id, amount=a)
        for member_id in (1, 2)
        for a in (9, 9, 10, 11, 11)
    ]
    candidates = [(1, 1, 180, 13.01), (2, 1, 180, 12.99), (3, 2, 181, 1000.0)]
    candidates = [
        payment(n, member_id, txn_date=day(d), amount=amount)
        for n, member_id, d, amount in candidates
    ]
    result_df = fraud.spend_outliers(
        create_df(spark, "txn_loads", baseline + candidates)
    )
    assert collect_rows(result_df, "txn_id", "baseline_rows", "baseline_mean") == [
        (1, 5, 10.0)
    ]


def test_thirty_day_windows_include_day_thirty_and_exclude_day_zero(spark):
    visits = [
        visit(n, 1, visit_date=day(n), is_emergency=1, diagnosis="Flu")
        for n in (0, 30, 61)
    ]
    visits = create_df(spark, "visit_loads", visits)
    episodes = collect_rows(care.build_care_episodes(visits), "start_date", "end_date")
    assert episodes == [(day(0), day(30)), (day(61), day(61))]
    assert collect_rows(care.emergency_revisits(visits), "encounters", "revisits") == [
        (3, 1)
    ]

    payments = [
        payment(None, 1, txn_date=day(n), amount=abs(n))
        for n in (-31, -30, 0, 1, 30, 31)
    ]
    spend_df = spending.compute_spend_around_emergencies(
        visits, create_df(spark, "txn_loads", payments)
    )
    assert collect_rows(spend_df)[0] == (1, day(0), 1, 30.0, 2, 31.0)


def test_unreported_costs_are_projected_from_historical_development(spark):
    """January's billed total grew from 100 to 150 in its second month."""
    bills = [(1, 1, 100.0), (1, 2, 50.0), (2, 2, 200.0), (2, 3, 999.0)]
    visits = [
        visit(
            n,
            1,
            datetime(2025, load_month, 20),
            visit_date=date(2025, visit_month, 5),
            billed_amt=amount,
        )
        for n, (visit_month, load_month, amount) in enumerate(bills)
    ]
    result_df = reserves.estimate_unreported_costs(
        create_df(spark, "visit_loads", visits), date(2025, 3, 25)
    )
    assert [row[1:] for row in collect_rows(result_df)] == [
        (1, 150.0, 150.0, 0.0),
        (0, 200.0, 300.0, 100.0),
    ]


def test_rule_lift_and_threshold_simulation_count_per_member(spark):
    """Both members with an emergency later have a high-cost visit, as does one of the other two."""
    earlier_visits = [
        visit(None, member_id, is_emergency=1, billed_amt=10000.0)
        for member_id in (1, 2)
    ]
    later_visits = [
        visit(None, member_id, visit_date=day(9), billed_amt=20000.0)
        for member_id in (1, 2, 3)
    ]
    load_dfs = create_df(
        spark, "visit_loads", earlier_visits + later_visits
    ), create_df(spark, "txn_loads", [])
    members_df = create_df(spark, "member_loads", map(member, (1, 2, 3, 4)))
    lift_df = tuning.compute_rule_lift(members_df, *load_dfs, load(1), day(9))
    assert collect_rows(lift_df)[0] == ("emergency", 4, 2, 1.0, 0.5, 2.0)
    assert collect_rows(tuning.simulate_thresholds(*load_dfs, percents=(50, 110)))[
        :2
    ] == [
        ("high_cost", 50, 10000.0, 5, 3, 2, 10),
        ("high_cost", 110, 22000.0, 0, 0, 3, -15),
    ]


def test_reports_unparsed_values_and_member_conflicts_dropped_by_cleaning(spark):
    amount_rows = [{"amount": amount} for amount in ("1,250.00", "9,000.5", " 12 ", "")]
    raw_df = create_df(
        spark, "raw_transactions", [*amount_rows, {"is_international": "Y"}]
    )
    assert collect_rows(delivery.count_unparsed_values(raw_df)) == [
        ("amount", "9,9.9", 2, "1,250.00"),
        ("is_international", "Y", 1, "Y"),
    ]
    members_df = create_df(
        spark, "raw_members", [("1", "Ann", 41), (" 1 ", "Ann", 40), ("2", "Bo", 7)]
    )
    assert collect_rows(delivery.find_member_conflicts(members_df)) == [
        (1, "age", "40", "41", 1)
    ]
