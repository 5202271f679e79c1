"""Word shingle sets for documents, compressed to weighted tokens for computing set overlap.

Most shingles occur in only one set, and the shingles of near-duplicates occur in exactly the same
sets. Posting lists of length one are therefore dropped, and shingles with identical posting lists
are merged into one *token*, weighted by their count. The intersection size of two sets is then
exactly the total weight of their common tokens.

Words, shingles, sets and tokens are identified by 64-bit hashes. A posting takes about 7 bytes in
the shuffle: the bucket replaces the shingle's high bits, and the set is referenced by a
task-assigned *member* id.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import map_chunks, row_key, document_text
from riskloom.llm.hash_table import MISSING, HashTable
from riskloom.llm.spans import (
    Spans,
    to_binary_array,
    to_list_array,
    counts_to_bounds,
    iter_chunks,
    distinct_per_group,
    group_sums,
    is_run_start,
    mix64,
    hash_ngrams,
    bounds_to_group_ids,
    concat_ranges,
)
from riskloom.storage.scratch import materialize

# Bytes of text whose postings are partitioned in one batch, and the target bucket size.
POSTING_BATCH_BYTES = 8 << 20
POSTINGS_PER_BUCKET = 1 << 20
LOW_48_BITS = np.uint64((1 << 48) - 1)

# Sample one in SAMPLE_RATE postings to detect hot keys: shingles whose posting lists are too long
# for a single task. Sampling affects only performance, not results.
SAMPLE_RATE = 256
FREQUENT_FROM = 2048
MAX_FREQUENT_SHINGLES = 1 << 19


def build_shingle_sets(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, their bounds, and a hash of each set.

    A shingle is ``size`` consecutive ASCII-lowercased words, or all words if the text has fewer.
    """
    words = Spans.of(pc.ascii_lower(texts)).words()
    counts = np.diff(words.bounds)
    pad_counts = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
    shingles, bounds = distinct_per_group(
        *hash_ngrams(padded, counts_to_bounds(counts + pad_counts), size)
    )
    return shingles, bounds, mix64(group_sums(shingles, bounds))


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Return each row's id, row key, ``set_id``, ``n_shingles`` and a shingle ``sample``."""

    def describe_chunk(texts: pa.Array) -> pa.Array:
        shingles, bounds, set_ids = build_shingle_sets(texts, size)
        is_sampled = (shingles.view(np.int64) + np.arange(len(shingles))) & (
            SAMPLE_RATE - 1
        ) == 0
        sample = to_list_array(
            shingles[is_sampled].view(np.int64),
            counts_to_bounds(group_sums(is_sampled, bounds)),
        )
        fields = [pa.array(set_ids.view(np.int64)), pa.array(np.diff(bounds)), sample]
        return pa.StructArray.from_arrays(fields, ["set_id", "n_shingles", "sample"])

    schema = "struct<set_id: bigint, n_shingles: bigint, sample: array<bigint>>"
    set_stats = docs.select(
        "doc_id", *row_key(), map_chunks(describe_chunk, schema).alias("found")
    )
    return materialize(set_stats.select("*", "found.*").drop("found"))


def build_token_profiles(docs: DataFrame, set_stats: DataFrame, size: int) -> DataFrame:
    """Return one or more rows per ``set_id`` with its ``size`` and ``shared`` shingle count.

    ``tokens`` and their ``weights`` are ordered rarest first. Postings are packed into binary
    blocks and shuffled once. To avoid skew, the postings of a frequent shingle are partitioned by
    set and never collected together. Such a shingle becomes its own token with an estimated
    document frequency (``holders``), which is used only to order the tokens.
    """
    spark = docs.sparkSession
    frequent_bc = spark.sparkContext.broadcast(vars(_find_frequent_shingles(set_stats)))
    n_postings = set_stats.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        ceil(n_postings / POSTINGS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_member = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in iter_chunks(batch["text"], POSTING_BATCH_BYTES):
                yield from _partition_postings(
                    texts, first_member, size, HashTable(**frequent_bc.value), buckets
                )
                first_member += len(texts)

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        if blocks["bucket"][0].as_py() < 0:
            columns = _members(blocks)
        else:
            columns = _postings_to_tokens(
                *_postings(blocks), HashTable(**frequent_bc.value)
            )
        names = ["member", "token", "holders", "weight"]
        return pa.table([column.astype(np.int64) for column in columns], names)

    is_token = F.col("holders") > 0
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(is_token, F.struct("holders", "token", "weight")))
    )
    return (
        docs.select(document_text().alias("text"))
        .mapInArrow(
            emit_blocks,
            "bucket bigint, first_member bigint, keys binary, values binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            reduce_bucket, "member bigint, token bigint, holders bigint, weight bigint"
        )
        .repartition("member")
        .groupBy("member", "token", "holders")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("member")
        .agg(
            F.max(F.when(~is_token, F.col("token"))).alias("set_id"),
            F.max(F.when(~is_token, F.col("weight"))).alias("size"),
            F.sum(F.when(is_token, F.col("weight"))).alias("shared"),
            sorted_tokens.alias("held"),
        )
        .selectExpr(
            "set_id", "size", "shared", "held.token AS tokens", "held.weight AS weights"
        )
    )


def _find_frequent_shingles(set_stats: DataFrame) -> HashTable:
    counts = (
        set_stats.select(F.explode("sample").alias("shingle"))
        .groupBy(F.col("shingle").bitwiseAND(int(LOW_48_BITS)).alias("key"))
        .count()
        .filter(F.col("count") * SAMPLE_RATE >= FREQUENT_FROM)
        .orderBy(F.desc("count"))
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    return HashTable.of(
        counts["key"].to_numpy().view(np.uint64), counts["count"].to_numpy()
    )


def _iter_distinct_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the shingles, sizes and ids of each chunk's sets, deduplicated across ``texts``."""
    seen_ids = np.zeros(0, np.uint64)
    for chunk in iter_chunks(texts):
        shingles, bounds, set_ids = build_shingle_sets(chunk, size)
        sizes = np.diff(bounds)
        is_new = np.zeros(len(set_ids), bool)
        is_new[np.unique(set_ids, return_index=True)[1]] = True
        is_new &= ~np.isin(set_ids, seen_ids)
        seen_ids = np.append(seen_ids, set_ids[is_new])
        yield shingles[np.repeat(is_new, sizes)], sizes[is_new], set_ids[is_new]


def _partition_postings(
    texts: pa.Array,
    first_member: int,
    size: int,
    frequent_shingles: HashTable,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Partition the postings of a batch of texts into packed blocks.

    A metadata block, in a negative bucket, holds the members' set ids and sizes. Every other block
    holds one bucket's postings: the shingles' low bits and the delta-encoded member ids.
    """
    shingles, sizes, set_ids = map(
        np.concatenate, zip(*_iter_distinct_sets(texts, size))
    )

    def pack_blocks(
        bucket_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        bounds = _run_bounds(bucket_ids)
        return pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]].astype(np.int64),
                "first_member": np.full(len(bounds) - 1, first_member),
                "keys": to_binary_array(keys, bounds),
                "values": to_binary_array(values, bounds),
            }
        )

    yield pack_blocks(
        np.full(len(sizes), -1 - (first_member >> 32) % buckets), set_ids, sizes
    )

    keys = shingles & LOW_48_BITS
    members = bounds_to_group_ids(counts_to_bounds(sizes)).astype(np.uint16)
    partition_keys = np.where(
        frequent_shingles.get(keys) == MISSING, shingles, set_ids[members]
    )
    bucket_ids = ((partition_keys >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, members = bucket_ids[order], members[order]
    deltas = np.where(is_run_start(bucket_ids), members, members - np.roll(members, 1))
    yield pack_blocks(bucket_ids, keys[order].view("V8").astype("V6"), deltas)


def _members(blocks: pa.Table) -> list[np.ndarray]:
    """Unpack each member's set id and size as a token row with ``holders`` set to 0."""
    set_ids, counts = _unpack_blocks(blocks["keys"], "i8")
    members = concat_ranges(blocks["first_member"].to_numpy(), counts)
    return [
        members,
        set_ids,
        np.zeros_like(members),
        _unpack_blocks(blocks["values"], "i8")[0],
    ]


def _postings(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = _unpack_blocks(blocks["values"], "u2")
    prefix_sums = counts_to_bounds(deltas)
    base_ids = (
        blocks["first_member"].to_numpy() - prefix_sums[counts_to_bounds(counts)[:-1]]
    )
    members = np.repeat(base_ids, counts) + prefix_sums[1:]
    return _unpack_blocks(blocks["keys"], "V6")[0].astype("V8").view(
        np.uint64
    ), members.view(np.uint64)


def _unpack_blocks(blocks: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(blocks.to_pylist()), kind)
    return values, pc.binary_length(blocks).to_numpy() // values.itemsize


def _postings_to_tokens(
    shingles: np.ndarray, members: np.ndarray, frequent_shingles: HashTable
) -> list[np.ndarray]:
    """Convert one bucket's postings to member, token, document frequency and weight columns."""
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_singleton = is_first & np.append(is_first[1:], True)
    order = order[~is_singleton | (frequent_shingles.get(shingles) != MISSING)[order]]
    members = members[order]
    bounds = _run_bounds(shingles[order])
    shingles = shingles[order[bounds[:-1]]]

    lengths = np.diff(bounds)
    sample_counts = frequent_shingles.get(shingles).astype(np.int64)
    tokens = np.where(
        sample_counts == MISSING, group_sums(mix64(~members), bounds), shingles
    )
    doc_freqs = np.where(sample_counts == MISSING, lengths, sample_counts * SAMPLE_RATE)
    _, first_indices, weights = np.unique(tokens, return_index=True, return_counts=True)
    token_columns = (tokens[first_indices], doc_freqs[first_indices], weights)
    token_members = members[
        concat_ranges(bounds[first_indices], lengths[first_indices])
    ]
    return [
        token_members,
        *(np.repeat(column, lengths[first_indices]) for column in token_columns),
    ]


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(sorted_values)), len(sorted_values))
