"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import re

import pytest

from riskloom import DataFolder
from riskloom.analytics import queries as analytics
from riskloom.jobs import discover_queries
from riskloom.plans import cleaning, marts
from riskloom.sources.schemas import TRANSACTIONS, VISITS
from tests.tables import LOAD_TIME, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def data(spark, awkward_tables) -> DataFolder:
    return DataFolder(spark, awkward_tables)


def columns_read(plan: str) -> list[set[str]]:
    """Return the columns read by each scan in the plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_clean_transactions_scans_once_without_shuffle(data):
    plan = get_physical_plan(
        cleaning.clean_transactions(data.raw(TRANSACTIONS), LOAD_TIME)
    )
    assert (len(columns_read(plan)), count_shuffles(plan)) == (1, 0)


def test_clean_visits_scans_raw_visits_once(data, event_log):
    with event_log.scans() as scans:
        cleaning.clean_visits(data.raw(VISITS), data.member_loads, LOAD_TIME).toArrow()
    assert sum("raw_visits" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    ("report", "table"),
    [
        ("duplicate_keys", "txn_loads"),
        ("emergency_revisits", "visit_loads"),
        ("spend_outliers", "txn_loads"),
        ("visits_as_of_member", "visit_loads"),
    ],
)
def test_events_are_scanned_once_for_aggregation_and_once_for_join(
    data, event_log, report, table
):
    with event_log.scans() as scans:
        discover_queries()[report](data.spark, data.path).toArrow()
    assert sum(table in scan for scan in scans) == 2


def test_risk_fact_shuffles_each_source_once_and_prunes_columns(data):
    plan = get_physical_plan(
        marts.risk_fact(data.members, data.visit_loads, data.txn_loads, LOAD_TIME)
    )
    assert count_shuffles(plan) == 3
    assert columns_read(plan)[1:] == [
        {"member_id", "billed_amt", "paid_amt", "is_emergency"},
        {"member_id", "amount", "merchant", "is_international"},
    ]


def test_duplicate_keys_are_dropped_before_shuffle(data):
    plan = get_physical_plan(data.payments(through="txn_date"))
    assert "row_number(), 1, Partial" in plan
    assert columns_read(plan) == [{"txn_id", "member_id", "txn_date", "load_time"}]


def test_filters_are_pushed_down_to_scan(data):
    plan = get_physical_plan(analytics.spend_after_emergency(data.spark, data.path))
    assert "PushedFilters: [IsNotNull(is_emergency), EqualTo(is_emergency,1)]" in plan
    assert "Join" not in plan
