"""Approximate nearest neighbor search by inner product, using a permutation index.

Follows Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate
similarity search" (2014). Each vector is represented by a ranked list of its nearest pivots and is
added, with the pivot's rank, to each pivot's posting list. A query reads the posting lists of its
own nearest pivots, ranks the vectors by Spearman footrule distance, and reranks the top candidates.

Vectors are partitioned into shards of bounded size, each with its own inverted index, so hot pivots
and duplicate vectors do not cause task skew. Each block of queries is run against every shard.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import map_chunks
from riskloom.llm.spans import to_list_array, counts_to_bounds, from_lists
from riskloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# A pivot ranking captures only direction, so vectors are sharded into bands of similar L2 norm.
# This is the number of bands for each doubling of the norm.
BANDS_PER_DOUBLING = 4
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, depth double"


@dataclass(frozen=True)
class IndexSettings:
    """Index settings: sample ``pivots`` pivots and index each vector under its nearest ``posted``.

    Each task processes about ``shard_rows`` vectors and ``block_queries`` queries. Recall is
    estimated on at most ``probe_queries`` queries.
    """

    pivots: int = 1024
    posted: int = 64
    shard_rows: int = 8192
    block_queries: int = 4096
    probe_queries: int = 256


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner product.
    Ties are broken by the smaller id, and a query never matches its own id. The number of
    candidates to rerank is tuned on a sample of the queries to reach ``recall``.

    Rows are dropped if the id is null, or the vector is null, zero, not of the most common
    dimension or has a null or non-finite component. Ids are deduplicated, keeping the
    lexicographically smallest vector. The result is empty if either input is empty.
    """
    index = PermutationIndex.build(vectors, settings)
    return index.search(queries, k, index.share_for_recall(queries, k, recall))


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index of the pivots and each vector's ``shard`` and pivot ranking (``order``)."""

    pivots: np.ndarray
    rows: DataFrame
    shards: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PermutationIndex":
        """Build an index over all valid vectors."""
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        band = F.round(F.log2(norm) * BANDS_PER_DOUBLING)
        valid_df = materialize(_clean_vectors(vectors).withColumn("band", band))
        dimension = (
            valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
            or 1
        )
        valid_df = valid_df.filter(F.size("embedding") == dimension)

        sample = valid_df.orderBy(F.xxhash64("vec_id")).limit(settings.pivots).toArrow()
        pivots = _l2_normalize(
            np.unique(_to_matrix(sample["embedding"], dimension), axis=0)
        )
        num_shards, shard_exprs = 0, []
        for band_id, band_size in sorted(valid_df.groupBy("band").count().collect()):
            band_shards = ceil(band_size / settings.shard_rows)
            shard = num_shards + F.pmod(F.hash("vec_id"), F.lit(band_shards))
            shard_exprs.append(F.when(F.col("band") == band_id, shard))
            num_shards += band_shards
        shard = F.coalesce(*shard_exprs, F.lit(0)).alias("shard")
        index_df = valid_df.select(
            "vec_id", "embedding", _nearest_pivot_ids(pivots, settings.posted), shard
        )
        return cls(pivots, materialize(index_df), max(num_shards, 1), settings)

    def search(self, queries: DataFrame, k: int, rerank_fraction: float) -> DataFrame:
        """Find the top ``k`` neighbors, reranking a fraction of each shard (1 is brute force)."""
        return self._search(self._usable_queries(queries), k, rerank_fraction).drop(
            "depth"
        )

    def share_for_recall(self, queries: DataFrame, k: int, recall: float) -> float:
        """Estimate the rerank fraction needed to reach ``recall`` from a sample of the queries."""
        probes = self._usable_queries(queries).orderBy(F.xxhash64("vec_id", F.lit(1)))
        exact_matches = self._search(probes.limit(self.settings.probe_queries), k, 1.0)
        depths = exact_matches.select("depth").toArrow()["depth"].to_numpy()
        if not len(depths):
            return 1.0
        rerank_fraction = float(np.quantile(depths, recall, method="higher"))
        log.info(
            "reranking %.3f of the rows gives recall %.3f",
            rerank_fraction,
            np.mean(depths <= rerank_fraction),
        )
        return rerank_fraction

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(
            F.size("embedding") == self.pivots.shape[1]
        )

    def _search(self, queries: DataFrame, k: int, rerank_fraction: float) -> DataFrame:
        queries = materialize(
            queries.select("*", _nearest_pivot_ids(self.pivots, self.settings.posted))
        )
        num_blocks = max(ceil(queries.count() / self.settings.block_queries), 1)
        block = F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        replicated_queries = queries.withColumn("block", block).withColumn(
            "shard", _explode_range(self.shards)
        )
        replicated_vectors = self.rows.withColumn("block", _explode_range(num_blocks))
        num_pivots, dimension = self.pivots.shape

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            empty_columns = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2
            matches = _search_shard(
                query_block,
                shard.sort_by("vec_id"),
                num_pivots,
                dimension,
                k,
                rerank_fraction,
            )
            columns = [
                np.concatenate(chunks) for chunks in zip(empty_columns, *matches)
            ]
            return pa.table(columns, ["query_id", "vec_id", "score", "depth"])

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            replicated_queries.groupBy("shard", "block")
            .cogroup(replicated_vectors.groupBy("shard", "block"))
            .applyInArrow(search_shard, MATCH_SCHEMA)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "depth")
        )


class PivotIndex:
    """Inverted index from each pivot to the rows that rank it, and its position in each ranking."""

    def __init__(self, rankings: np.ndarray, num_pivots: int) -> None:
        self._size, self._posted = rankings.shape
        sort_indices = np.argsort(rankings.ravel(), kind="stable")
        split_points = counts_to_bounds(
            np.bincount(rankings.ravel(), minlength=num_pivots)
        )[1:-1]
        self._rows = np.split(sort_indices // self._posted, split_points)
        self._positions = np.split(
            (sort_indices % self._posted).astype(np.int16), split_points
        )

    def footrules(self, ranking: list[int]) -> np.ndarray:
        """Return the Spearman footrule distance from ``ranking`` to each row's pivot ranking.

        A pivot missing from a ranking is placed one position past its end, so all disjoint rankings
        have the same maximum distance. Each shared pivot reduces that by twice the smaller of its
        two offsets from that position, so only the query's posting lists need to be read.
        """
        posting_lists = [self._rows[pivot] for pivot in ranking]
        positions = np.concatenate([self._positions[pivot] for pivot in ranking])
        query_positions = np.repeat(
            np.arange(self._posted, dtype=np.int16),
            [len(rows) for rows in posting_lists],
        )
        weights = self._posted - np.maximum(positions, query_positions)
        overlap = np.bincount(
            np.concatenate(posting_lists), weights, self._size
        ).astype(np.int64)
        return self._posted * (self._posted + 1) - 2 * overlap


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    num_pivots: int,
    dimension: int,
    k: int,
    rerank_fraction: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's id, neighbor ids, scores, and the rerank fraction needed to find each."""
    if not (num_rows := len(shard)):
        return
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dimension)
    pivot_index = PivotIndex(
        from_lists(shard["order"])[0].reshape(num_rows, -1), num_pivots
    )
    num_candidates = min(max(ceil(rerank_fraction * num_rows), k + 1), num_rows)
    query_vectors = _to_matrix(queries["embedding"], dimension)
    for query_id, ranking, query_vector in zip(
        queries["vec_id"].to_numpy(), queries["order"], query_vectors
    ):
        sort_keys = pivot_index.footrules(
            ranking.values.to_numpy().tolist()
        ) * num_rows + np.arange(num_rows)
        candidates = (
            np.sort(np.partition(sort_keys, num_candidates - 1)[:num_candidates])
            % num_rows
        )
        scores = np.einsum("rd,d->r", vectors[candidates], query_vector)
        kth = min(k, num_candidates - 1)
        top_k = np.flatnonzero(
            (-scores <= np.partition(-scores, kth)[kth]) & (ids[candidates] != query_id)
        )
        top_k = top_k[np.lexsort((candidates[top_k], -scores[top_k]))[:k]]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k], (
            top_k + 1
        ) / num_rows


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _nearest_pivot_ids(pivots: np.ndarray, num_nearest: int) -> Column:
    """Return the ids of each embedding's nearest pivots, nearest first."""
    num_nearest = min(num_nearest, len(pivots))

    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        distances = -_l2_normalize(_to_matrix(embeddings, pivots.shape[1])) @ pivots.T
        nearest = np.argpartition(distances, num_nearest - 1)[:, :num_nearest]
        rankings = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        return to_list_array(
            rankings.astype(np.int16).ravel(),
            num_nearest * np.arange(len(rankings) + 1),
        )

    return map_chunks(rank_pivots, "array<smallint>", F.col("embedding")).alias("order")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return from_lists(embeddings)[0].astype(np.float64).reshape(-1, dimension)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
