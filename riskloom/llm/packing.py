"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each piece, a piece of ``n`` tokens costs ``n`` in the dense layers and a
multiple of ``n * n`` in attention. A training step waits for its slowest sequence, so pieces are
assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import document_text
from riskloom.llm.spans import to_binary_array, counts_to_bounds, iter_chunks
from riskloom.llm.vocabularies import CachingEncoder, SharedTokenizer
from riskloom.operators.sizes import estimate_partition_count

PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""
# Coalesce input partitions up to this size, since each one leaves part of a sequence as padding.
MIN_PARTITION_BYTES = 4 << 20

# (document ids, token count per document, concatenated token ids)
TokenPool = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PackingPlan:
    """Sequence length and cost model for packing.

    ``attention_parity`` is the length at which a piece's attention costs as much as its dense
    layers: about six times the hidden size. Costs are balanced within pools of ``pool_sequences``
    sequences, which bounds task memory. Padding totals less than one sequence per pool.
    """

    capacity: int = 4096
    attention_parity: int = 12_288
    pool_sequences: int = 1024

    def cost(self, length: int) -> float:
        """Estimate a piece's compute cost, in units of one token's dense-layer cost."""
        return length + length * length / self.attention_parity

    def place(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Pack into the fewest sequences; return (sequence, offset, document, start, length) tuples.

        A document is split only if it fits in no sequence. It then fills the one with the most free
        space, and the remainder is requeued. Ties go to the lower document and sequence index.
        """
        queue = sorted((-length, doc_idx, 0) for doc_idx, length in enumerate(lengths))
        num_sequences = -(-sum(lengths) // self.capacity)
        cost_heap = [(0.0, seq_idx, self.capacity) for seq_idx in range(num_sequences)]
        deferred_heap: list[tuple[int, float, int]] = []
        pieces = []
        while queue:
            neg_size, doc_idx, start = heappop(queue)
            required = -neg_size
            while deferred_heap and -deferred_heap[0][0] >= required:
                neg_size, cost, seq_idx = heappop(deferred_heap)
                heappush(cost_heap, (cost, seq_idx, -neg_size))
            while cost_heap and cost_heap[0][2] < required:
                cost, seq_idx, available = heappop(cost_heap)
                heappush(deferred_heap, (-available, cost, seq_idx))
            if cost_heap:
                cost, seq_idx, available = heappop(cost_heap)
            else:
                neg_size, cost, seq_idx = heappop(deferred_heap)
                available = -neg_size
                heappush(queue, (available - required, doc_idx, start + available))
            length = min(required, available)
            pieces.append((seq_idx, self.capacity - available, doc_idx, start, length))
            if length < available:
                heappush(
                    cost_heap, (cost + self.cost(length), seq_idx, available - length)
                )
        return sorted(pieces)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, plan: PackingPlan = PackingPlan()
) -> DataFrame:
    """Pack documents without a shuffle, returning one row per piece in sequence order.

    Each text is tokenized in full and ``eos_id`` is appended, giving ``doc_tokens`` tokens. A piece
    stores ``length`` tokens from ``start`` in ``ids``, as little-endian 32-bit integers, and begins
    at ``offset`` in its sequence. ``sequence_id`` values are unique but not consecutive.

    Every row is packed, including duplicates and null ids; a null or empty text yields only
    ``eos_id``. Long documents span sequences, other columns are ignored, and empty input gives
    empty output. Packing depends on the input's partitioning and row order, so read from a stored
    table if task retries or reruns must produce the same sequences.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        encoded = _encode_batches(batches, tokenizer.encoder(), eos_id)
        for doc_ids, token_counts, token_ids in _iter_token_pools(
            encoded, plan.pool_sequences * plan.capacity
        ):
            seq_idx, offset, doc_idx, start, length = np.array(
                plan.place(token_counts.tolist())
            ).T
            pool_offsets = counts_to_bounds(token_counts)[doc_idx] + start
            packed = np.concatenate(
                [
                    token_ids[begin:end]
                    for begin, end in zip(pool_offsets, pool_offsets + length)
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "sequence_id": next_sequence_id + seq_idx,
                    "offset": offset,
                    "ids": to_binary_array(packed, counts_to_bounds(length)),
                }
            )
            next_sequence_id += seq_idx[-1] + 1

    texts = docs.select(F.col("doc_id").cast("bigint"), document_text().alias("text"))
    return texts.coalesce(
        estimate_partition_count(docs, MIN_PARTITION_BYTES)
    ).mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and piece ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, eos_id: int
) -> Iterator[TokenPool]:
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            token_ids, bounds = encoder.encode(texts)
            ids_with_eos = np.insert(token_ids, bounds[1:], eos_id).astype("<u4")
            yield batch["doc_id"].slice(row_offset, len(texts)), np.diff(
                bounds
            ) + 1, ids_with_eos
            row_offset += len(texts)


def _iter_token_pools(
    chunks: Iterable[TokenPool], min_tokens: int
) -> Iterator[TokenPool]:
    """Buffer chunks into pools of at least ``min_tokens`` tokens; the last may be smaller."""

    def concat_chunks(buffer: list[TokenPool]) -> TokenPool:
        doc_ids, token_counts, token_ids = zip(*buffer)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_counts),
            np.concatenate(token_ids),
        )

    buffer, buffered_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_tokens += len(chunk[2])
        if buffered_tokens >= min_tokens:
            yield concat_chunks(buffer)
            buffer, buffered_tokens = [], 0
    if buffered_tokens:
        yield concat_chunks(buffer)
