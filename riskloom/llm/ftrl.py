"""Sparse logistic regression trained with follow-the-regularized-leader updates.

Implements FTRL-Proximal from McMahan et al., "Ad click prediction: a view from the trenches"
(2013). Each slot has its own learning rate, and the L1 penalty leaves most weights at exactly 0.
As in the paper, ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.features import SLOTS, SparseRows, sigmoid
from riskloom.llm.training import iter_shuffled_epochs


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-slot learning rate of ``alpha / (beta + sqrt(n))``."""

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.1
    l2: float = 0.01
    passes: int = 3

    def fit(
        self, features: SparseRows, targets: np.ndarray, train_indices: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Train online on the rows at ``train_indices`` and return the weights and bias."""
        z, n = np.zeros((2, SLOTS + 1), np.float32)
        for index in iter_shuffled_epochs(train_indices, self.passes):
            slots, values = features.row(index)
            slots = np.append(slots, SLOTS)
            values = np.append(values, np.float32(1))
            z_old, n_old = z[slots], n[slots]
            weights = self._weights(z_old, n_old)
            gradient = (
                float(sigmoid((weights * values).sum()) - targets[index]) * values
            )
            n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
            z[slots], n[slots] = z_old + gradient - sigma * weights, n_new
        weights = self._weights(z, n)
        return weights[:SLOTS], float(weights[SLOTS])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus regularization."""
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
