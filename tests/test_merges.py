"""Tests for upserts, the high-water mark, and the dimensions and backfills built on them."""

from datetime import date, datetime, timedelta

import pytest

from riskloom.operators.merge import (
    DEFAULT_HIGH_WATER_MARK,
    compute_high_water_mark,
    merge_into,
    semi_join_on_key,
)
from riskloom.plans import dimensions
from riskloom.plans.backfill import backfill, build_monthly_payments
from riskloom.session import session_settings
from riskloom.sources.schemas import MONTH_COLUMNS
from riskloom.storage.table import StoredTable
from tests.tables import (
    LOAD_TIME,
    OUTAGE_MESSAGE,
    failing_writes,
    create_df,
    payment,
    collect_rows,
)

SCHEMA = "id int, text string, year int"
EARLIER = LOAD_TIME - timedelta(microseconds=1)
LATER = LOAD_TIME + timedelta(microseconds=1)
FIRST_RUN, SECOND_RUN, THIRD_RUN = (datetime(2026, 1, day) for day in (1, 2, 3))


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_merge_upserts_whole_rows_and_is_idempotent(spark, tmp_path, partition_by):
    table = StoredTable(spark, str(tmp_path), partition_by)
    merge_into(table, create_df(spark, SCHEMA, [(1, "a", 2023), (2, "b", 2024)]), "id")
    for _ in range(2):
        merge_into(
            table, create_df(spark, SCHEMA, [(2, None, 2025), (3, "d", 2025)]), "id"
        )
        assert collect_rows(table.read()) == [
            (1, "a", 2023),
            (2, None, 2025),
            (3, "d", 2025),
        ]


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_merge_rejects_duplicate_or_null_keys(spark, tmp_path, ids):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="can't merge"):
        merge_into(table, create_df(spark, "id int", [(key,) for key in ids]), "id")
    assert not table.exists()


def test_semi_join_returns_matching_rows_with_or_without_broadcast(spark):
    target_df = spark.range(3)
    batch_df = create_df(spark, "id bigint", [(1,), (1,), (None,), (7,)])
    assert collect_rows(semi_join_on_key(target_df, batch_df, "id")) == [(1,)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert collect_rows(semi_join_on_key(target_df, batch_df, "id")) == [(1,)]


def test_empty_table_has_default_high_water_mark(spark):
    assert (
        compute_high_water_mark(create_df(spark, "txn_loads", []), "load_time")
        == DEFAULT_HIGH_WATER_MARK
    )


@pytest.fixture
def dimension(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "dimension"), MONTH_COLUMNS)


def merge(dimension: StoredTable, rows: list[dict], run_time: datetime) -> None:
    conformed_df = dimensions.conform_transactions(
        create_df(dimension.spark, "txn_loads", rows)
    )
    dimensions.merge_dimension(dimension, conformed_df, "txn_id", run_time)


def test_merges_only_rows_strictly_above_high_water_mark(dimension):
    merge(dimension, [payment(1, 10), payment(2, 10), payment(None, 10)], FIRST_RUN)
    next_batch = [
        payment(2, 20, LATER),
        payment(3, 10, EARLIER),
        payment(4, 10),
        payment(None, 10),
    ]
    for run_time in (SECOND_RUN, THIRD_RUN):
        merge(dimension, [*next_batch, payment(None, 30, LATER)], run_time)
    actual = collect_rows(dimension.read(), "txn_id", "member_id", "modified_time")
    assert actual == [(1, 10, FIRST_RUN), (2, 20, SECOND_RUN)]
    assert collect_rows(dimensions.null_key_table(dimension).read(), "member_id") == [
        (10,),
        (30,),
    ]


def test_merge_scans_target_keys_once_and_does_not_rewrite_insert_only_partitions(
    dimension, event_log, like_a_cluster
):
    february = date(2025, 2, 1)
    merge(dimension, [payment(1, 10), payment(2, 10, txn_date=february)], FIRST_RUN)
    (march_file,) = dimension.read({(2025, 3)}).inputFiles()
    with event_log.scans() as scans:
        merge(
            dimension,
            [payment(2, 20, LATER, txn_date=february), payment(3, 10, LATER)],
            LATER,
        )

    key_scan, row_scan = [scan for scan in scans if f"{dimension.path}/" in scan]
    assert (
        "struct<txn_id:bigint>" in key_scan
        and "GreaterThanOrEqual(txn_id,2)" in key_scan
    )
    assert "month=2" in row_scan and "month=3" not in row_scan
    assert march_file in dimension.read().inputFiles()
    assert collect_rows(dimension.read(), "txn_id", "member_id") == [
        (1, 10),
        (2, 20),
        (3, 10),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(dimension):
    merge(dimension, [payment(1, 10)], FIRST_RUN)
    next_batch = [payment(1, 20, LATER), payment(None, 30, LATER)]
    with failing_writes(dimension.path), pytest.raises(OSError, match=OUTAGE_MESSAGE):
        merge(dimension, next_batch, SECOND_RUN)
    assert collect_rows(dimension.read(), "member_id") == [(10,)]

    merge(dimension, next_batch, THIRD_RUN)
    assert collect_rows(dimension.read(), "member_id") == [(20,)]
    assert collect_rows(dimensions.null_key_table(dimension).read(), "member_id") == [
        (30,)
    ]


def test_backfill_moves_payment_without_rewriting_unaffected_partitions(
    spark, dimension
):
    def make_payment(txn_id: int, month: int, load_time: datetime) -> dict:
        return payment(txn_id, 10, load_time, txn_date=date(2025, month, 5), amount=1.5)

    initial_rows = [
        make_payment(1, 1, LOAD_TIME),
        make_payment(2, 2, LOAD_TIME),
        make_payment(3, 3, LOAD_TIME),
    ]
    dimension.replace(
        build_monthly_payments(create_df(spark, "txn_loads", initial_rows))
    )
    (january_file,) = dimension.read({(2025, 1)}).inputFiles()

    report_df = backfill(
        dimension, create_df(spark, "txn_loads", [make_payment(2, 3, LATER)])
    )
    assert collect_rows(report_df) == [
        (2025, 1, 1, 1, 1.5, False),
        (2025, 2, 1, 0, 0.0, True),
        (2025, 3, 1, 2, 3.0, True),
    ]
    files = dimension.read().inputFiles()
    assert january_file in files
    assert not any("month=2" in path for path in files)
