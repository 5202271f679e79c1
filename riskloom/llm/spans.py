"""Vectorized text splitting and hashing with NumPy on Arrow buffers."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound the size of temporary arrays.
CHUNK_BYTES = 1 << 19
# Per-row overhead counted toward the chunk size, which also caps the rows per chunk.
ROW_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each contiguous group, returning 0 for empty groups. Booleans count as 0 or 1."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values[:0].sum().dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted columns that differ from the previous row."""
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_first


def distinct_per_group(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each group and return them with the new group bounds."""
    salted = hashes + bounds_to_group_ids(bounds).view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(salted)
    keep_mask = np.zeros(len(hashes), bool)
    keep_mask[order] = is_run_start(salted[order])
    return hashes[keep_mask], counts_to_bounds(group_sums(keep_mask, bounds))


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of all n-grams of length ``size`` within each group."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows] + np.uint64(size)
    for shift in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    cross_group_starts = (bounds[1:, None] - np.arange(1, size)).ravel()
    is_valid = np.ones(n_windows, bool)
    is_valid[
        cross_group_starts[(cross_group_starts >= 0) & (cross_group_starts < n_windows)]
    ] = False
    return mix64(combined[is_valid]), counts_to_bounds(
        np.maximum(np.diff(bounds) - size + 1, 0)
    )


def iter_chunks(rows: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list elements, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(rows.type) else pc.binary_length
    )
    starts = counts_to_bounds(length_fn(rows).fill_null(0).to_numpy() + ROW_BYTES)[:-1]
    chunk_bounds = [0, *(np.flatnonzero(np.diff(starts // size)) + 1), len(rows)]
    return (rows[start:end] for start, end in pairwise(chunk_bounds))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each group."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into its values and group bounds."""
    counts = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), counts_to_bounds(np.asarray(counts))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return data - np.uint8(ord("0")) < 10


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return is_digit(data) | ((data | 32) - np.uint8(ord("a")) < 26)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter or digit.

    All non-ASCII characters count as alphanumeric, except Latin-1 symbols and the punctuation and
    symbols from U+2000 to U+2FFF.
    """
    mask = is_ascii_alphanumeric(data) | (data >= 0x80)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class Spans:
    """Byte ranges in the UTF-8 buffer of a batch of texts; ``bounds`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spans":
        """Create one span per text from a string array without nulls. The bytes are not copied."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        return cls(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))

    def runs(self, byte_classes: np.ndarray) -> "Spans":
        """Split whole texts into maximal runs of the same byte class, dropping class 0."""
        is_boundary = np.zeros(len(byte_classes), bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:])
        segments = self.cut_before(is_boundary)
        return segments.take(np.flatnonzero(byte_classes[segments.starts]))

    def cut_before(self, split_mask: np.ndarray) -> "Spans":
        """Split whole texts before each byte flagged in ``split_mask``, keeping all bytes."""
        split_mask = np.append(split_mask, True)
        split_mask[self.starts] = True
        offsets = np.flatnonzero(split_mask)
        bounds = np.searchsorted(offsets, np.append(self.starts, len(self.data)))
        return Spans(self.data, offsets[:-1], offsets[1:], bounds)

    def words(self) -> "Spans":
        """Split whole texts on ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def terms(self) -> "Spans":
        """Split whole texts into runs of letters and digits."""
        return self.runs(is_alphanumeric(self.data))

    def take(self, indices: np.ndarray) -> "Spans":
        """Select the spans at ``indices``, which must be in ascending order."""
        bounds = np.searchsorted(indices, self.bounds)
        return Spans(self.data, self.starts[indices], self.ends[indices], bounds)

    def longer_than(self, length: int) -> "Spans":
        """Select the spans longer than ``length`` bytes."""
        return self.take(np.flatnonzero(self.ends - self.starts > length))

    def stems(self, length: int) -> "Spans":
        """Truncate each span to ``length`` bytes, rounding up to a code point boundary."""
        ends = np.minimum(self.ends, self.starts + length)
        is_continuation = np.append(~is_code_point_start(self.data), False)
        while len(misaligned := np.flatnonzero(is_continuation[ends])):
            ends[misaligned] += 1
        return replace(self, ends=ends)

    def strings(self) -> list[str]:
        """Decode each span to a string."""
        lengths = self.ends - self.starts
        span_bytes = to_binary_array(
            self.data[concat_ranges(self.starts, lengths)], counts_to_bounds(lengths)
        )
        return span_bytes.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Hash each span to 64 bits by summing position-salted hashes of its 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            block = blocks[starts] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(
                mix64(block) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        counts = (lengths[long_indices] - 1) // 8
        starts = np.repeat(self.starts[long_indices], counts) + 8 * concat_ranges(
            np.ones_like(counts), counts
        )
        tail_hashes = hash_blocks(
            starts, np.repeat(self.ends[long_indices], counts) - starts
        )
        hashes[long_indices] += group_sums(tail_hashes, counts_to_bounds(counts))
        return hashes
