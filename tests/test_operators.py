"""Tests for generic operators against brute force, mostly with a hot key on a third of the rows."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ranking
from riskloom.operators.as_of import as_of_join
from riskloom.operators.columns import normalize_columns
from riskloom.operators.dedupe import first_per_key, latest_per_key
from riskloom.operators.graph import connected_components
from riskloom.operators.history import build_change_feed, apply_scd2_changes
from riskloom.operators.joins import (
    KEY_COUNT_COLUMN,
    lookup_join,
    salts_per_key,
    single_pass_join,
    join_key_summary,
)
from riskloom.session import session_settings
from riskloom.storage.table import StoredTable
from tests.brute_force import components
from tests.tables import create_df, sort_rows, get_physical_plan, collect_rows


def test_normalize_columns_is_idempotent(spark):
    df = spark.range(1).select(F.col("id").alias("a.b"), F.lit(None).alias("Note"))
    normalized_df = normalize_columns(df)
    assert (
        normalized_df.dtypes
        == normalize_columns(normalized_df).dtypes
        == [("A_B", "bigint"), ("NOTE", "string")]
    )
    assert collect_rows(normalized_df) == [(0, None)]


def test_normalize_columns_raises_error_listing_colliding_names(spark):
    with pytest.raises(ValueError, match=r"a\.b.*A_b"):
        normalize_columns(spark.range(1).select("id", "id").toDF("a.b", "A_b"))


@pytest.mark.parametrize("step", [1, -1])
def test_first_per_key_keeps_smallest_row_regardless_of_input_order(spark, step):
    rows = [
        (1, None, 1),
        (1, "a", 2),
        (1, "Z", None),
        (1, "Z", 9),
        (None, "b", 1),
        (None, "a", 2),
    ]
    deduped_df = first_per_key(
        create_df(spark, "id int, text string, n int", rows[::step]), ["id"]
    )
    assert collect_rows(deduped_df) == [(1, "Z", 9), (None, "a", 2)]


def test_latest_per_key_keeps_whole_latest_row_and_drops_null_keys(spark):
    rows = [(1, "old", 1, 1), (1, None, 5, 2), (1, None, 4, 2), (None, "keyless", 1, 3)]
    versions_df = create_df(spark, "id int, text string, n int, load_time int", rows)
    assert collect_rows(latest_per_key(versions_df, "id")) == [(1, None, 4, 2)]
    assert collect_rows(latest_per_key(versions_df, "id", through="text")) == [
        (1, None, 2)
    ]


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third have key 7 and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 10 != 0, F.col("id") % 5000
    )
    return spark.range(30_000, numPartitions=4).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, skewed, how):
    lookup_df = spark.range(1, 5000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def largest_partition_fraction(df) -> float:
    counts = dict(df.groupBy(F.spark_partition_id()).count().collect()).values()
    return max(counts) / sum(counts)


def test_lookup_join_spreads_hot_key_across_partitions(spark, like_a_cluster, skewed):
    lookup_df = spark.range(5000).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 1 / 5


@pytest.mark.parametrize("condition", ["true", "key != 7", "key < 0"])
def test_join_key_summary_salts_hot_key_regardless_of_filter(
    like_a_cluster, skewed, condition
):
    summary_df = skewed.groupBy("key").agg(
        F.count("*").alias(KEY_COUNT_COLUMN), F.max("id").alias("last")
    )
    joined_df = join_key_summary(skewed, summary_df, ["key"], "left", F.expr(condition))
    expected_df = skewed.join(
        summary_df.filter(condition).drop(KEY_COUNT_COLUMN), "key", "left"
    )
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    assert (
        "_salt" in get_physical_plan(joined_df)
        and largest_partition_fraction(joined_df) < 0.3
    )


def test_single_pass_join_splits_skewed_partition_with_aqe(
    spark, like_a_cluster, skewed
):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_settings):
        joined_df = single_pass_join(
            skewed, spark.range(5000).toDF("key"), ["key"], "left"
        )
        row_counts = Counter(
            partition
            for partition, _ in joined_df.select(F.spark_partition_id(), "id").collect()
        )
    assert row_counts.total() == 30_000 and max(row_counts.values()) < 30_000 / 5


def test_uniform_keys_are_not_salted_and_small_lookups_are_broadcast(spark, skewed):
    assert salts_per_key(spark.range(30_000), ["id"]) is None
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, spark.range(9).toDF("key"), ["key"])
    )


def test_null_keys_match_only_in_null_safe_join(spark, like_a_cluster, skewed):
    lookup_df = create_df(spark, "key bigint", [(None,)])
    assert lookup_join(skewed, lookup_df, ["key"]).count() == 0
    assert lookup_join(skewed, lookup_df, ["key"], null_safe=True).count() == 2000


def test_as_of_join_picks_latest_version_on_or_before_date(spark, like_a_cluster):
    rng = Random(1)
    versions = {(rng.randrange(8), rng.randrange(40)): rng.random() for _ in range(40)}
    versions[1, 20] = None
    rows = [(rng.choice([1, 1, 1, *range(10)]), rng.randrange(40)) for _ in range(400)]

    def get_value_as_of(key: int, day: int) -> float | None:
        candidates = [
            version for version in versions if version[0] == key and version[1] <= day
        ]
        return versions[max(candidates)] if candidates else None

    history_df = create_df(
        spark, "key int, day int, value double", [(*k, v) for k, v in versions.items()]
    )
    joined_df = as_of_join(
        create_df(spark, "key int, day int", rows), history_df, "key", "day"
    )
    assert collect_rows(joined_df) == sort_rows(
        (*row, get_value_as_of(*row)) for row in rows
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, like_a_cluster, keys):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, 2, 3, None]), i, rng.randrange(-5, 50)) for i in range(500)
    ]
    totals, running_totals = defaultdict(int), []
    for key, _, value in rows:
        totals[key if keys else "all"] += value
        running_totals.append(totals[key if keys else "all"])
    expected = [
        (*row, n, totals[row[0] if keys else "all"])
        for row, n in zip(rows, running_totals)
    ]

    df = create_df(spark, "key int, at int, value int", rows)
    result_df = ranking.with_running_totals(
        df, keys, [F.asc("at")], {"value": F.col("value")}
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_quantiles_and_medians_are_exact(spark, like_a_cluster):
    rng = Random(3)
    groups = {
        size: sorted(rng.choices(range(60), k=size)) for size in (1, 2, 3, 20, 301)
    }
    df = create_df(
        spark, "key int, value int", [(k, v) for k in groups for v in groups[k]]
    )
    result_df = (
        ranking.value_distribution(df, ["key"], "value")
        .groupBy("key")
        .agg(ranking.quantile("value", Fraction(95, 100)), ranking.median("value"))
    )
    assert collect_rows(result_df) == [
        (
            size,
            values[math.ceil(Fraction(95, 100) * size) - 1],
            statistics.median(values),
        )
        for size, values in groups.items()
    ]


def _generate_edges() -> list[tuple[int, int]]:
    """Generate a long chain, a hub, random edges, duplicates, a self-loop and min/max bigint IDs."""
    rng = Random(4)
    chain_edges = [(node, node + 1) for node in range(200)]
    hub_edges = [(1000, 1001 + spoke) for spoke in range(200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    return [
        *chain_edges,
        *hub_edges,
        *hub_edges[:20],
        *random_edges,
        (5000, 5000),
        (-(2**63), 2**63 - 1),
    ]


@pytest.mark.parametrize("edges", [_generate_edges(), []], ids=["mixed", "empty"])
def test_connected_components_match_brute_force(spark, like_a_cluster, edges):
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components(edges) for node in nodes
    ]
    result_df = connected_components(
        create_df(spark, "node bigint, other bigint", edges)
    )
    assert collect_rows(result_df, "node", "component", "size") == sorted(expected)


JAN, FEB, MAR, APR = (datetime(2025, month, 1) for month in range(1, 5))
LOADS = [
    (1, "Alden", JAN),
    (1, "Alden", FEB),
    (1, None, MAR),
    (1, "Alden", APR),
    (2, None, FEB),
    (2, None, MAR),
    (3, "Brill", JAN),
    (None, "Brill", JAN),
]


@pytest.fixture
def loads(spark):
    return create_df(spark, "id int, city string, load_time timestamp_ntz", LOADS)


@pytest.mark.parametrize("runs", [[(1, 4)], [(1, 2), (3, 3), (3, 4), (1, 4)]])
def test_scd2_history_is_independent_of_batching_and_replays(loads, tmp_path, runs):
    history_table = StoredTable(loads.sparkSession, str(tmp_path))
    for month_range in runs:
        batch_df = loads.filter(F.month("load_time").between(*month_range))
        apply_scd2_changes(history_table, batch_df, "id", ["city"])
    assert collect_rows(history_table.read()) == [
        (1, 1, "Alden", JAN, MAR, False),
        (1, 2, None, MAR, APR, False),
        (1, 3, "Alden", APR, None, True),
        (2, 1, None, FEB, None, True),
        (3, 1, "Brill", JAN, None, True),
    ]


def test_change_feed_skips_unchanged_reloads(loads):
    df = loads.withColumn("joined", F.lit(date(2020, 5, 1)))
    assert collect_rows(build_change_feed(df, "id", ["city", "joined"])) == [
        (1, JAN, None, "insert", None, None),
        (1, MAR, "city", "update", "Alden", None),
        (1, APR, "city", "update", None, "Alden"),
        (2, FEB, None, "insert", None, None),
        (3, JAN, None, "insert", None, None),
    ]
