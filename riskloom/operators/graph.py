"""Graph algorithms implemented with joins and aggregations."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join, salted_join, salts_per_key
from riskloom.operators.sizes import estimate_partition_count
from riskloom.storage.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5

# Each task contracts its edges in chunks of this many Arrow batches (a million edges by default).
BATCHES_PER_CHUNK = 100
# Minimum bytes of a stored graph per task, since local contraction gains little on few edges.
TASK_BYTES = 8 << 20


def build_star_edges(memberships_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Link each distinct (``node``, group) row to the group's smallest node, added as ``other``.

    A star connects a group with one edge per node, avoiding a quadratic number of pairwise edges.
    Single-node groups are dropped.
    """
    hubs_df = (
        memberships_df.groupBy(*group_cols)
        .agg(F.min("node").alias("other"), F.max("node").alias("_last"))
        .filter(F.col("other") != F.col("_last"))
        .drop("_last")
    )
    return lookup_join(memberships_df, hubs_df, group_cols)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its component's smallest node (``component``) and ``size``.

    ``edges_df`` has bigint columns ``node`` and ``other``; self-loops are ignored. Uses randomized
    contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020):
    every node merges into the neighbor with the lowest hash, which shrinks the graph by a constant
    factor per round regardless of its diameter. Each task first contracts its own edges locally,
    which avoids a long tail of rounds over a small remaining graph.
    """
    edges_df = _deduplicate_edges(edges_df)
    rounds: list[DataFrame] = []
    while not rounds or not edges_df.isEmpty():
        num_tasks = estimate_partition_count(edges_df, TASK_BYTES)
        stars_df = materialize(
            _contract_local_components(edges_df.coalesce(num_tasks), seed=len(rounds))
        )
        leaders_df = materialize(
            _select_representatives(stars_df, seed=len(rounds)).coalesce(num_tasks)
        )
        rounds.append(leaders_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(stars_df, "node", leaders_df), "other", leaders_df
        )
        edges_df = materialize(_deduplicate_edges(contracted_df).coalesce(num_tasks))

    labels_df = rounds.pop()
    for leaders_df in reversed(rounds):
        labels_df = materialize(_relabel_nodes(leaders_df, "leader", labels_df))
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, ["leader"]).drop("leader")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return (
        edges_df.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _node_priority(node_col: str, seed: int) -> Column:
    """Return a hash that orders nodes pseudorandomly. It is collision-free on a single bigint."""
    return F.xxhash64(F.lit(seed), node_col)


def _contract_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Link each node to the lowest-hash node reachable in its chunk, preserving connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints, priorities = np.vstack(
                pa.Table.from_batches(chunk).columns
            ).reshape(2, -1)
            _, indices, ranks = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            nodes = endpoints[indices]
            roots = np.arange(len(indices))
            edges = ranks.reshape(2, -1)
            while (edges[0] != edges[1]).any():
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edges = roots[edges]
            yield pa.record_batch({"node": nodes, "other": nodes[roots]})

    hashed_df = edges_df.select(
        "node", "other", _node_priority("node", seed), _node_priority("other", seed)
    )
    return hashed_df.mapInArrow(contract_batches, "node bigint, other bigint")


def _select_representatives(stars_df: DataFrame, seed: int) -> DataFrame:
    representative = F.min_by("other", _node_priority("other", seed))
    return stars_df.groupBy("node").agg(representative.alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    joined_df = lookup_join(
        df, leaders_df.toDF(node_col, "_leader"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )


def propagate_bipartite(
    edges_df: DataFrame,
    initial_value: Column,
    steps: Sequence[tuple[str, Column]],
    iterations: int,
) -> DataFrame:
    """Run iterative message passing over a bipartite graph.

    Each edge's ``value`` starts as ``initial_value``. A step ``(side, aggregate)`` aggregates the
    edges of each node on that side and propagates the result back to those edges. Returns the
    nodes on the last step's side with their ``value`` after all iterations.

    High-degree nodes are salted. Between checkpoints, Spark shuffles the edges once per side and
    reuses the exchange. Tasks have far fewer nodes than edges, so a hash join is used to avoid
    sorting the edges.
    """
    salt_counts = {side: salts_per_key(edges_df, [side]) for side, _ in steps}
    edge_values_df = edges_df.withColumn("value", initial_value)
    schedule = list(steps) * iterations
    for step_number, (side, aggregate) in enumerate(schedule, start=1):
        node_values_df = edge_values_df.groupBy(side).agg(aggregate.alias("value"))
        if step_number % (ITERATIONS_PER_CHECKPOINT * len(steps)) == 0:
            node_values_df = materialize(node_values_df)
        edge_values_df = salted_join(
            edges_df, node_values_df.hint("shuffle_hash"), [side], salt_counts[side]
        )
    return node_values_df
