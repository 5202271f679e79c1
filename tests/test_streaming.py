"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom import RiskRules
from riskloom.plans.dimensions import null_key_table
from riskloom.sources.schemas import MONTH_COLUMNS, TABLE_SCHEMAS
from riskloom.storage.table import StoredTable
from riskloom.streaming import alerts, confirmations, ingest, totals
from riskloom.streaming.replay import run_available_now
from tests.tables import (
    LOAD_TIME,
    OUTAGE_MESSAGE,
    arrow_table,
    failing_writes,
    create_df,
    member,
    payment,
    collect_rows,
    visit,
)


class StreamInput:
    """A landing folder for the rows of one input table, and the stream that reads it."""

    def __init__(self, spark: SparkSession, root: Path, table_name: str) -> None:
        self._schema = TABLE_SCHEMAS[table_name]
        self._folder = root / table_name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def send(self, *rows: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            arrow_table(self._schema, rows), self._folder / f"{file_index}.parquet"
        )


@pytest.fixture
def visits(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path, "visit_loads")


@pytest.fixture
def payments(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path, "txn_loads")


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))


def days_later(days: float) -> datetime:
    return LOAD_TIME + timedelta(days=days)


def read_last_written_members(spark: SparkSession, path: str) -> list[tuple]:
    """Return the member IDs in the table's most recently written folder."""
    folder = StoredTable(spark, path).version().folders[-1]
    return collect_rows(spark.read.parquet(f"{path}/{folder}"), "member_id")


def fail_batch_and_restart(
    spark: SparkSession, job: DataStreamWriter, table_path: str
) -> None:
    """Fail the next batch just before it commits to the given table, then restart the job."""
    with failing_writes(table_path), pytest.raises(
        StreamingQueryException, match=OUTAGE_MESSAGE
    ):
        run_available_now(spark, job)
    run_available_now(spark, job)


def test_late_member_record_does_not_overwrite_newer_record(spark, tmp_path, table):
    members = StreamInput(spark, tmp_path, "member_loads")
    job = ingest.upsert_members(members.stream, table)
    members.send(
        member(1, city="new"), member(2, city="old"), member(3, city="untouched")
    )
    run_available_now(spark, job)
    members.send(
        member(1, days_later(-1), city="old"), member(2, days_later(1)), member(None)
    )
    fail_batch_and_restart(spark, job, table.path)

    assert collect_rows(table.read(), "member_id", "city") == [
        (1, "new"),
        (2, None),
        (3, "untouched"),
    ]
    assert null_key_table(table).read().count() == 1
    assert read_last_written_members(spark, table.path) == [(1,), (2,)]


def test_payments_are_deduplicated_regardless_of_lateness(spark, tmp_path, payments):
    deduplicated_table = StoredTable(spark, str(tmp_path / "passed"), MONTH_COLUMNS)
    job = ingest.deduplicate_payments(payments.stream, deduplicated_table)
    payments.send(payment(1, 7), payment(1, 7), payment(None, 7))
    run_available_now(spark, job)
    payments.send(
        payment(1, 7, days_later(900)), payment(1, 7, amount=2.0), payment(None, 7)
    )
    fail_batch_and_restart(spark, job, deduplicated_table.path)

    actual_rows = collect_rows(deduplicated_table.read(), "txn_id", "amount")
    assert actual_rows == [(1, 2.0), (1, None), (None, None), (None, None)]


def test_visit_costs_do_not_double_count_replayed_batch(spark, visits, table):
    job = totals.visit_costs(
        visits.stream, create_df(spark, "member_loads", [member(1)]), table
    )
    visits.send(visit(1, 1, billed_amt=0.1), visit(2, 9))
    run_available_now(spark, job)
    visits.send(visit(3, 1, days_later(-400), billed_amt=20000.2, is_emergency=1))
    fail_batch_and_restart(spark, job, table.path)

    assert collect_rows(table.read().drop("month_start", "billed_cents")) == [
        ("F", "Low", 2, 1, 1, 20000.3),
        (None, None, 1, 0, 0, 0.0),
    ]


def test_risk_scores_recover_from_failure_between_write_and_checkpoint(
    spark, visits, payments, table, monkeypatch
):
    original_upsert = table.upsert

    def upsert_then_fail(*args) -> None:
        original_upsert(*args)
        raise OSError(OUTAGE_MESSAGE)

    job = totals.risk_scores(visits.stream, payments.stream, table)
    visits.send(visit(1, 1, is_emergency=1), visit(2, 2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=OUTAGE_MESSAGE
    ):
        patch.setattr(table, "upsert", upsert_then_fail)
        run_available_now(spark, job)
    run_available_now(spark, job)
    payments.send(payment(1, 1, days_later(-1), is_international=1))
    run_available_now(spark, job)

    assert collect_rows(table.read()) == [
        (1, 1, 1, 6, LOAD_TIME),
        (2, 1, 0, 0, LOAD_TIME),
    ]
    assert read_last_written_members(spark, table.path) == [(1,)]


def test_alert_fires_once_per_member_on_first_threshold_breach(
    spark, visits, payments, table
):
    rules = RiskRules(high_spending=100.0, high_visits=2)
    job = alerts.risk_alerts(visits.stream, payments.stream, table, rules)
    payments.send(payment(1, 1, amount=100.0), payment(2, 3, amount=101.0))
    payments.send(payment(3, 4, amount=101.0))
    visits.send(visit(1, 2), visit(2, 2), visit(None, 2))
    run_available_now(spark, job)

    payments.send(
        payment(4, 1, days_later(1), amount=0.01),
        payment(5, 1, days_later(2), amount=-90.0),
        payment(6, 3, days_later(2), amount=500.0),
    )
    visits.send(visit(2, 2, days_later(1)), visit(3, 2, days_later(2)))
    fail_batch_and_restart(spark, job, f"{table.path}_state")

    assert collect_rows(table.read()) == [
        (1, days_later(1), "spending", 100.01, 0),
        (2, days_later(2), "visits", 0.0, 3),
        (3, LOAD_TIME, "spending", 101.0, 0),
        (4, LOAD_TIME, "spending", 101.0, 0),
    ]
    assert read_last_written_members(spark, f"{table.path}_state") == [(1,), (2,), (3,)]


def test_weekly_window_closes_on_load_time_not_future_txn_date(
    spark, tmp_path, payments, table
):
    week_start = date(2025, 3, 10)
    future_week_start = date(2052, 1, 1)
    jobs = totals.weekly_spend(payments.stream, table, str(tmp_path / "late"))
    payments.send(payment(1, 7, txn_date=future_week_start))
    run_available_now(spark, *jobs)
    payments.send(
        payment(2, 7, datetime(2025, 3, 23, 23, 59), amount=5000.0),
        payment(3, 7, datetime(2025, 3, 24), amount=1.0),
    )
    run_available_now(spark, *jobs)

    weekly_totals = collect_rows(table.read().drop("category"))
    assert weekly_totals == [
        (week_start, 1, 1, 5000.0, 1),
        (future_week_start, 1, 0, 0.0, 0),
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "late")), "txn_id") == [(3,)]


def test_fraud_is_confirmed_once_regardless_of_arrival_order(
    spark, tmp_path, payments, table
):
    def make_review(txn_id: int, days: float, is_fraud: int = 1) -> dict:
        return {"txn_id": txn_id, "reviewed_at": days_later(days), "is_fraud": is_fraud}

    reviews = StreamInput(spark, tmp_path, "fraud_reviews")
    job = confirmations.confirmed_fraud(payments.stream, reviews.stream, table)
    reviews.send(
        make_review(1, 0),
        make_review(2, 30),
        make_review(3, 30.001),
        make_review(4, -0.001),
    )
    reviews.send(make_review(5, 1, is_fraud=0), make_review(9, 400))
    run_available_now(spark, job)
    payments.send(*[payment(txn_id, 7) for txn_id in (1, 1, 2, 3, 4, 5, 6, None)])
    reviews.send(make_review(6, 1))
    fail_batch_and_restart(spark, job, table.path)
    assert collect_rows(table.read(), "txn_id") == [(1,), (1,), (2,), (6,)]

    reviews.send(make_review(5, 29))
    run_available_now(spark, job)
    assert collect_rows(table.read(), "txn_id") == [(1,), (1,), (2,), (5,), (6,)]
