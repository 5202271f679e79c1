"""Feature hashing of texts into sparse vectors."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from riskloom.llm.spans import group_sums

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS

# Added to each text's length when normalizing counts, so words in short texts are not overweighted.
LENGTH_PRIOR = 20

# The hashes of one feature type, such as word bigrams, and their per-text offsets.
FeatureFamily = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix. Slots (column indices) are unique within a row."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.slots[row_slice].astype(np.intp), self.values[row_slice]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense weight vector."""
        return group_sums(
            (weights.take(self.slots) * self.values).astype(np.float64), self.bounds
        )


def build_hashed_features(
    families: Iterable[FeatureFamily], lengths: np.ndarray
) -> SparseRows:
    """Build length-normalized slot counts, taking the square root to dampen frequent features."""
    key_dtype = np.uint32 if len(lengths) < 1 << (32 - SLOT_BITS) else np.uint64
    row_keys = np.arange(len(lengths) + 1, dtype=key_dtype) << SLOT_BITS
    keys = [
        np.repeat(row_keys[:-1], np.diff(bounds))
        | (hashes >> (64 - SLOT_BITS)).astype(key_dtype)
        for hashes, bounds in families
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(keys, row_keys)
    smoothed_lengths = np.repeat(
        (lengths + LENGTH_PRIOR).astype(np.float32), np.diff(bounds)
    )
    values = np.sqrt(counts.astype(np.float32) / smoothed_lengths)
    return SparseRows((keys & (SLOTS - 1)).astype(np.int32), values, bounds)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities / (1 - probabilities))
