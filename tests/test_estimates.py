"""Tests comparing the sketches and audit sample with exact results computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom import DataFolder
from riskloom.analytics import billing, queries, sketches
from tests.tables import collect_rows


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_active_member_estimates_are_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for row in read(folder, "txn_loads"):
        category = row["category"]
        month = row["txn_date"].replace(day=1)
        exact["category_month", category, month].add(row["member_id"])
        exact["category", category, None].add(row["member_id"])
        exact["month", None, month].add(row["member_id"])
        exact["all", None, None].add(row["member_id"])

    estimates = queries.approx_active_members(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        assert row.members == pytest.approx(len(exact[row[:3]]), rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = defaultdict(list)
    for row in read(folder, "visit_loads"):
        groups["visits", row["diagnosis"]].append(row["billed_amt"])
    for row in read(folder, "txn_loads"):
        groups["transactions", row["category"]].append(row["amount"])
    amounts = {
        group: sorted(v for v in groups[group] if v is not None) for group in groups
    }

    estimates = queries.approx_cost_quantiles(spark, folder).collect()
    assert {row[:2] for row in estimates} == {
        group for group in amounts if amounts[group]
    }
    for row in estimates:
        values, n = amounts[row[:2]], row.value_count
        threshold = 20000 if row.dataset == "visits" else 5000
        assert n == len(values)
        assert row.threshold_share == pytest.approx(
            1 - bisect_left(values, threshold) / n
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank, "a quantile is one of the group's values"
            assert (
                min_rank - (n / 1000 + 1) <= quantile * n <= max_rank + (n / 1000 + 1)
            )


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(spark, folder):
    rows = read(folder, "txn_loads")
    exact = Counter(("member", str(row["member_id"])) for row in rows)
    exact.update(
        ("merchant", row["merchant"]) for row in rows if row["merchant"] is not None
    )

    heavy_hitters = {
        row[:2]: row for row in queries.approx_heavy_hitters(spark, folder).collect()
    }
    assert {
        item for item, count in exact.items() if count >= len(rows) / 100
    } <= heavy_hitters.keys()
    for item, row in heavy_hitters.items():
        assert exact[item] >= len(rows) / 200
        assert abs(row.estimated_rows - exact[item]) <= len(rows) / 200
        assert row.total_rows == len(rows)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    txns_df = spark.range(300_000, numPartitions=6).select(
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .otherwise(row_id)
        .alias("member_id"),
        F.when(row_id % 2 == 0, row_id.cast("string")).alias("merchant"),
        F.lit("Food").alias("category"),
        F.lit("2025-03-10").cast("date").alias("txn_date"),
    )
    ((kind, item, estimate, _),) = collect_rows(sketches.find_heavy_hitters(txns_df))
    assert (kind, item, estimate) == ("member", "-1", pytest.approx(3000, abs=300))
    for (member_count,) in collect_rows(
        sketches.estimate_active_members(txns_df), "members"
    ):
        assert member_count == pytest.approx(295_802, rel=0.03)


def test_audit_sample_draws_exact_quota_uniformly_per_stratum(spark, folder):
    strata = defaultdict(list)
    for claim in sorted(DataFolder(spark, folder).claims().collect()):
        strata[claim.provider, int((claim.billed_amt or 0) >= 20000)].append(
            claim.visit_id
        )
    quotas = {
        key: math.ceil(len(ids) / (10 if key[1] else 100))
        for key, ids in strata.items()
    }

    sample = queries.claim_audit_sample(spark, folder).collect()
    assert Counter((row.provider, row.is_high_cost) for row in sample) == quotas
    relative_ranks = []
    for row in sample:
        ids, quota = (
            strata[row.provider, row.is_high_cost],
            quotas[row.provider, row.is_high_cost],
        )
        assert (row.stratum_size, row.weight) == (len(ids), len(ids) / quota)
        relative_ranks.append((ids.index(row.visit_id) + 0.5) / len(ids))
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 2 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_tables):
    claims_df = DataFolder(spark, sample_tables).claims()
    sample = collect_rows(billing.draw_audit_sample(claims_df))
    assert (
        collect_rows(billing.draw_audit_sample(claims_df.repartition(5, "diagnosis")))
        == sample
    )
    assert collect_rows(billing.draw_audit_sample(claims_df, seed=1)) != sample
