"""Tests for the ML jobs: NumPy reference results, holdout evaluation and data leakage checks."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import DataFolder
from riskloom.functions.dates import timestamp_literal
from riskloom.learning import behavior, predictions, queries, scoring
from riskloom.learning.anomalies import compute_anomaly_scores
from riskloom.learning.behavior import detect_behavior_changes
from riskloom.learning.classifier import Classifier, Features
from riskloom.learning.segments import Segmentation, fit_segments
from tests.brute_force import area_under_roc
from tests.comparing import run_sql
from tests.tables import create_df, member, payment, collect_rows, visit

CUT = datetime(2025, 7, 1)
LAST_DAY = date(2025, 12, 31)

ACTIVITY_COUNTS_SQL = """
    SELECT coalesce(COLUMNS(* EXCLUDE (member_id)), 0)::DOUBLE
    FROM (SELECT DISTINCT member_id FROM member_loads WHERE member_id IS NOT NULL)
    LEFT JOIN (
        SELECT member_id, count(*) a, count_if(is_emergency = 1) b, count_if(billed_amt >= 20000) c
        FROM visit_loads GROUP BY member_id
    ) USING (member_id)
    LEFT JOIN (
        SELECT member_id, count(*) d, count_if(amount >= 5000) e, count_if(is_international = 1) f
        FROM txn_loads GROUP BY member_id
    ) USING (member_id)
    ORDER BY member_id
"""


def centered_features(folder: str) -> np.ndarray:
    features = np.log1p(np.column_stack(run_sql(ACTIVITY_COUNTS_SQL, folder).columns))
    return features - features.mean(axis=0)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_anomaly_scores_are_squared_mahalanobis_distances(request, spark, tables):
    folder = request.getfixturevalue(tables)
    points = centered_features(folder)
    expected = (points @ np.linalg.pinv(np.cov(points.T, bias=True)) * points).sum(
        axis=1
    )
    _, scores, flags = zip(*collect_rows(queries.member_anomaly_scores(spark, folder)))
    assert scores == pytest.approx(expected)
    assert list(flags) == list(expected > 22.46)


def test_anomaly_scores_handle_constant_and_collinear_features(spark):
    rows = [(member_id, x, 2 * x, 0.7) for member_id, x in enumerate([1.0, 3.0])]
    features_df = create_df(
        spark, "member_id int, x double, twice double, constant double", rows
    )
    scored_df = compute_anomaly_scores(features_df, ["x", "twice", "constant"])
    assert [score for _, score, _ in collect_rows(scored_df)] == pytest.approx(
        [1.0, 1.0]
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_members_are_assigned_to_nearest_centroid(request, spark, tables):
    folder = request.getfixturevalue(tables)
    points = centered_features(folder)
    points /= points.std(axis=0)
    _, segments, distances = map(
        np.array, zip(*collect_rows(queries.behavior_segments(spark, folder)))
    )
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1)) == list(segments)
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-6)
    assert (distances**2).sum() <= (points**2).sum() / 2


def test_saved_segmentation_fit_on_few_distinct_points_assigns_new_members(
    spark, tmp_path
):
    schema = "member_id int, x double, constant double"
    path = str(tmp_path)
    train_df = create_df(
        spark, schema, [(1, 0.0, 0.3), (2, 0.0, 0.3), (3, 4.0, 0.3), (4, 4.0, 0.3)]
    )
    fit_segments(train_df, columns=["x", "constant"]).save(spark, path)
    test_df = create_df(spark, schema, [(5, 1.0, 9.0), (6, 4.0, 0.3)])
    assert collect_rows(Segmentation.load(spark, path).assign(test_df)) == [
        (5, 0, 0.5),
        (6, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.fraud_model, 0.65),
        (queries.claim_denial_model, 0.65),
        (queries.high_cost_forecast, 0.70),
    ],
)
def test_models_meet_minimum_holdout_auc_and_are_calibrated(
    spark, sample_tables, query, least_area
):
    rows = collect_rows(query(spark, sample_tables))
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    _, labels, probabilities = zip(*[row for row in rows if row[1] is not None])
    assert area_under_roc(labels, probabilities) >= least_area
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


@pytest.fixture
def data(spark, awkward_tables) -> DataFolder:
    return DataFolder(spark, awkward_tables)


def assert_same_probabilities(left, right) -> None:
    left, right = ({row[0]: row[-1] for row in df.collect()} for df in (left, right))
    assert left and all(0 <= probability <= 1 for probability in left.values())
    assert left == pytest.approx(right, abs=1e-9)


def test_holdout_labels_do_not_leak_into_fraud_model(data, tmp_path):
    payments_df = data.payments()
    reviews_df = data.fraud_reviews
    train_reviews_df = reviews_df.join(
        payments_df.filter(F.col("txn_date") < CUT.date()), "txn_id", "left_semi"
    )
    scored_df = predictions.train_and_score_fraud(
        payments_df, reviews_df, CUT.date(), f"{tmp_path}/all"
    )
    predictions.train_and_score_fraud(
        payments_df, train_reviews_df, CUT.date(), f"{tmp_path}/earlier"
    )
    baseline_df = scoring.score_payments(data, f"{tmp_path}/earlier")
    assert_same_probabilities(
        scored_df, baseline_df.join(scored_df, "txn_id", "left_semi")
    )


def test_saved_model_scores_claims_without_status_or_paid_amount(spark, data, tmp_path):
    scored_df = predictions.train_and_score_denials(
        data.claims(), CUT.date(), str(tmp_path)
    )
    unlabeled_df = (
        data.claims()
        .join(scored_df, "visit_id", "left_semi")
        .drop("claim_status", "paid_amt")
    )
    model = Classifier.load(spark, str(tmp_path))
    assert_same_probabilities(
        scored_df,
        model.score(predictions.build_denial_features(unlabeled_df), "denial"),
    )

    _, labels, probabilities = zip(*scored_df.dropna().collect())
    reported_auc = json.loads((tmp_path / "quality.json").read_text())["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(labels, probabilities))


def test_rows_loaded_after_cutoff_do_not_leak_into_forecast(data, tmp_path):
    loads = list(data.loads.values())
    pre_cutoff_loads = [
        df.filter(F.col("load_time") < timestamp_literal(CUT)) for df in loads
    ]
    assert_same_probabilities(
        predictions.train_and_score_high_cost(*loads, CUT, LAST_DAY, f"{tmp_path}/all"),
        predictions.train_and_score_high_cost(
            *pre_cutoff_loads, CUT, LAST_DAY, f"{tmp_path}/earlier"
        ),
    )
    forecast_df = scoring.forecast_members(data, f"{tmp_path}/all").filter(
        "probability > 0"
    )
    assert collect_rows(forecast_df, "member_id") == collect_rows(data.member_ids)


@pytest.mark.parametrize("positives", [0, 40])
def test_classifier_falls_back_to_prior_on_empty_or_single_class_data(
    spark, tmp_path, positives
):
    schema = "label int, size double, shop string"
    train_df = create_df(spark, schema, [(1, 1.0, "seen")] * positives)
    model = Classifier.train(train_df, Features(("size",), ("shop",)), str(tmp_path))
    test_df = create_df(
        spark, schema, [(None, 1.0, "seen"), (None, 1.0, "unseen"), (None, None, None)]
    )
    p_seen, p_unseen, p_missing = (
        p for _, p in collect_rows(model.score(test_df, "p"), "shop", "p")
    )
    assert (p_unseen, p_missing) == pytest.approx(
        ((positives + 1) / (positives + 2), 0.5)
    )
    assert p_unseen <= p_seen < 1


def test_only_injected_behavior_changes_trigger_alerts(spark):
    start, last_week = date(2020, 1, 6), 250
    anomaly_date = start + timedelta(weeks=last_week)

    def make_food_txn(member_id: int, week: int, amount: float | None = 40.0) -> dict:
        txn_date = start + timedelta(weeks=week)
        return payment(
            None, member_id, txn_date=txn_date, category="Food", amount=amount
        )

    baseline = [
        make_food_txn(member_id, week, 40.0 + week % 5)
        for member_id in range(1, 6)
        for week in range(last_week)
    ]
    high_volume = [
        make_food_txn(6, week) for week in range(last_week) for _ in range(20)
    ]
    benign = [
        make_food_txn(4, last_week, None),
        make_food_txn(5, last_week, -40.0),
        make_food_txn(99, last_week, 1e6),
    ]
    benign += [
        {**make_food_txn(member_id, 0), "txn_date": date(1970, 1, 1)}
        for member_id in (2, 5, 6)
    ]
    anomalous = [
        make_food_txn(1, last_week, 4000.0),
        *[make_food_txn(2, last_week)] * 15,
    ]
    alerts_df = detect_behavior_changes(
        create_df(spark, "member_loads", map(member, range(1, 8))),
        create_df(
            spark, "visit_loads", [visit(1, 3, visit_date=anomaly_date, is_emergency=1)]
        ),
        create_df(spark, "txn_loads", [*baseline, *high_volume, *benign, *anomalous]),
    )
    assert collect_rows(
        alerts_df, "member_id", "alert_date", "reason", "explanation"
    ) == [
        (1, anomaly_date, "amount", "food payment of about 4000, usually 42"),
        (2, anomaly_date, "pace", "15 events in 7 days, usually 1.0"),
        (
            3,
            anomaly_date,
            "sequence",
            "emergency visit after food payment, a chance of 0.00%",
        ),
    ]


@pytest.mark.parametrize("members", [100, 400])
def test_behavior_scoring_bounds_partition_size_without_changing_alerts(
    spark, monkeypatch, members
):
    payments = [
        payment(
            None,
            member_id,
            txn_date=date(2025, 3, 4 * n),
            category=f"Shop {n % 3}",
            amount=n + member_id,
        )
        for member_id in range(members)
        for n in range(1, 6)
    ]
    tables = (
        create_df(spark, "member_loads", map(member, range(members))),
        create_df(spark, "visit_loads", []),
        create_df(spark, "txn_loads", payments),
    )
    expected = collect_rows(
        detect_behavior_changes(*tables, min_surprise=0, min_history=0)
    )
    assert len(expected) == len(payments)

    steps_per_task = 50
    monkeypatch.setattr(behavior, "STEPS_PER_TASK", steps_per_task, raising=False)
    alerts_df = detect_behavior_changes(*tables, min_surprise=0, min_history=0)
    actual = collect_rows(alerts_df.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row[-1] for row in actual).values()) <= 3 * steps_per_task
    assert [row[:-1] for row in actual] == [pytest.approx(row) for row in expected]


def test_behavior_alerts_are_rare_and_have_explanations(spark, sample_tables):
    alerts = queries.behavior_change_alerts(spark, sample_tables).collect()
    assert 0 < len(alerts) < DataFolder(spark, sample_tables).events.count() / 50
    assert len({(row.member_id, row.alert_date) for row in alerts}) == len(alerts)
    assert all(None not in row and "null" not in row.explanation for row in alerts)
