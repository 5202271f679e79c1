"""Exact token counts using a two-tier lookup, without shuffling texts or pre-tokens.

Frequent pre-tokens are found with Misra-Gries summaries, which preserve their error bound when
merged (Agarwal et al., "Mergeable summaries", 2012). Each task reduces its texts to one fixed-size
summary, and the summaries are merged by tree aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import map_chunks, document_text
from riskloom.llm.hash_table import MISSING, HashTable
from riskloom.llm.spans import (
    Spans,
    to_binary_array,
    to_list_array,
    iter_chunks,
    group_sums,
)
from riskloom.llm.vocabularies import SharedTokenizer
from riskloom.storage.scratch import materialized

SUMMARY_SCHEMA = (
    "part bigint, entries array<struct<hash: bigint, length: bigint, count: bigint>>"
)
# Bytes of text counted per summary update, and the number of summaries combined per merge.
COUNT_CHUNK_BYTES = 1 << 21
FAN_IN = 8
# Longer pre-tokens fall through to the second tier, which keeps the summary size bounded.
MAX_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    column: str = "n_tokens",
    table_entries: int = 1 << 16,
) -> DataFrame:
    """Add or replace a column with the token count of each text, without truncation.

    The first tier is a broadcast lookup table from ``build_token_length_table``, at most 1.5 MB by
    default. Lookup misses are encoded once per worker and cached there, so ``table_entries``
    affects only performance, not the counts.

    No BOS or EOS token is added, and special token strings in a text are handled as in the
    tokenizer's library. All rows are preserved, including duplicates, and empty input gives empty
    output. A null or empty text has 0 tokens.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    length_table_bc = spark.sparkContext.broadcast(
        vars(build_token_length_table(docs, tokenizer, table_entries))
    )

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.encoder()
        pre_tokens = encoder.vocabulary.split(texts)
        hashes = pre_tokens.hashes()
        lengths = HashTable(**length_table_bc.value).get(hashes)
        misses = np.flatnonzero(lengths == MISSING)
        _, lengths[misses] = encoder.look_up(pre_tokens.take(misses), hashes[misses])
        return pa.array(group_sums(lengths, pre_tokens.bounds))

    return docs.withColumn(column, map_chunks(count_chunk_tokens, "bigint"))


def build_token_length_table(
    docs: DataFrame, tokenizer: SharedTokenizer, entries: int
) -> HashTable:
    """Map the hashes of at most ``entries`` frequent pre-tokens to their lengths in tokens.

    Scans the full corpus. Among pre-tokens of up to ``MAX_PRE_TOKEN_BYTES``, any with a relative
    frequency above ``1 / entries`` is guaranteed to be included, regardless of where it occurs.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        heavy_hitters = _count_pre_tokens(Spans.of(pa.array([], pa.string())))
        for batch in batches:
            for texts in iter_chunks(batch["text"], COUNT_CHUNK_BYTES):
                chunk_counts = _count_pre_tokens(encoder.vocabulary.split(texts))
                heavy_hitters = _reduce_to_heavy_hitters(
                    pa.concat_tables([heavy_hitters, chunk_counts]), entries
                )
        pre_tokens = Spans.of(heavy_hitters["pre_token"].combine_chunks())
        hashes = pre_tokens.hashes()
        _, lengths = encoder.look_up(pre_tokens, hashes)
        summary = pa.table(
            {
                "hash": hashes.view(np.int64),
                "length": lengths,
                "count": heavy_hitters["count"],
            }
        )
        yield from _pack_summary(TaskContext.get().partitionId(), summary).to_batches()

    def merge_summaries(group: pa.Table) -> pa.Table:
        return _pack_summary(
            group["part"][0].as_py(),
            _reduce_to_heavy_hitters(_unpack_summaries(group), entries),
        )

    texts = docs.select(document_text().alias("text"))
    with materialized(
        texts.mapInArrow(summarize_partition, SUMMARY_SCHEMA)
    ) as summaries:
        max_partition_id = summaries.agg(F.max("part")).first()[0]
        while max_partition_id:
            parents = summaries.withColumn("part", F.floor(F.col("part") / FAN_IN))
            summaries = parents.groupBy("part").applyInArrow(
                merge_summaries, SUMMARY_SCHEMA
            )
            max_partition_id //= FAN_IN
        merged = _unpack_summaries(summaries.toArrow())
    return HashTable.of(
        merged["hash"].to_numpy().view(np.uint64), merged["length"].to_numpy()
    )


def _count_pre_tokens(pre_tokens: Spans) -> pa.Table:
    """Count each distinct pre-token of up to ``MAX_PRE_TOKEN_BYTES``. Spans must be contiguous."""
    offsets = np.append(pre_tokens.starts, len(pre_tokens.data))
    values, counts = pc.value_counts(
        to_binary_array(pre_tokens.data, offsets)
    ).flatten()
    is_short = pc.less_equal(pc.binary_length(values), MAX_PRE_TOKEN_BYTES)
    return pa.table({"pre_token": values, "count": counts}).filter(is_short)


def _reduce_to_heavy_hitters(partial_counts: pa.Table, entries: int) -> pa.Table:
    """Sum ``count`` by key, then decrement all counts until at most ``entries`` stay positive."""
    keys = [name for name in partial_counts.column_names if name != "count"]
    totals = partial_counts.group_by(keys, use_threads=False).aggregate(
        [("count", "sum")]
    )
    counts = totals["count_sum"].to_numpy()
    if len(counts) > entries:
        counts = counts - np.partition(counts, -entries - 1)[-entries - 1]
    return (
        totals.select(keys)
        .append_column("count", [counts])
        .filter(pa.array(counts > 0))
    )


def _pack_summary(partition_id: int, entries: pa.Table) -> pa.Table:
    columns = [column.combine_chunks() for column in entries.columns]
    structs = pa.StructArray.from_arrays(columns, entries.column_names)
    return pa.table(
        {"part": [partition_id], "entries": to_list_array(structs, [0, len(structs)])}
    )


def _unpack_summaries(summaries: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(summaries["entries"].combine_chunks().flatten())
