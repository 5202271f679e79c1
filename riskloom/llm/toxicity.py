"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent factor vector, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model cannot,
such as an insult and a group name that are toxic only in combination. The sum of all pairwise
interactions is computed in linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.documents import map_chunks
from riskloom.llm.features import (
    SLOTS,
    SparseRows,
    build_hashed_features,
    logit,
    sigmoid,
)
from riskloom.llm.spans import Spans, group_sums, mix64
from riskloom.llm.training import (
    SampleLimits,
    TextModel,
    collect_labeled_sample,
    iter_shuffled_epochs,
)

TOXICITY_THRESHOLD = 0.3
# Prior probability that a text is toxic.
PRIOR_SHARE = 0.05
# Word prefixes of these lengths are added as features so that inflected forms share parameters.
# The longer prefix distinguishes compounds that start with the same harmless word.
STEM_BYTES = (5, 7)
# Pseudo-count for smoothing each term's toxicity rate toward the overall rate.
SALIENCE_PRIOR = 16


@dataclass(frozen=True)
class ToxicityModel(TextModel):
    """Factorization machine with a bias, plus a weight and a factor vector per feature slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        features = _extract_features(texts)
        term_factors = (
            self.factors.take(features.slots, axis=0) * features.values[:, None]
        )
        self_interactions = group_sums(
            np.einsum("tf,tf->t", term_factors, term_factors), features.bounds
        )
        interactions = (
            np.square(group_sums(term_factors, features.bounds)).sum(axis=1)
            - self_interactions
        ) / 2
        return sigmoid(self.bias + features.dot(self.weights) + interactions)


@dataclass(frozen=True)
class FactorizationLearner:
    """Minimizes the logistic loss with AdaGrad. A ``rank`` of 0 gives a linear model."""

    rank: int = 4
    weight_rate: float = 2.5
    factor_rate: float = 0.5
    passes: int = 3

    def fit(self, features: SparseRows, targets: np.ndarray) -> ToxicityModel:
        """Fit a model, updating the parameters one example at a time."""
        slot_counts = np.bincount(features.slots, minlength=SLOTS)
        salience = _compute_salience(features, targets, slot_counts)
        bias = logit((targets.sum() + PRIOR_SHARE) / (len(targets) + 1))
        bias_grad_sq = 1.0
        weights = np.zeros(SLOTS, np.float32)
        factors = np.zeros((SLOTS, self.rank), np.float32)
        factors[slot_counts > 1] = np.random.default_rng(0).normal(
            0, 0.1, factors[slot_counts > 1].shape
        )
        weight_grad_sq, factor_grad_sq = np.full((2, SLOTS), 0.04, np.float32)

        for row_index in iter_shuffled_epochs(np.arange(len(targets)), self.passes):
            slots, values = features.row(row_index)
            scaled_values = values * salience[slots]
            row_factors = factors.take(slots, axis=0)
            interaction_grads = (
                values @ row_factors - row_factors * values[:, None]
            ) * values[:, None]
            margin = (
                bias
                + (weights[slots] * scaled_values).sum()
                + (row_factors * interaction_grads).sum() / 2
            )
            error = float(sigmoid(margin) - targets[row_index])

            bias_grad_sq += error**2
            weight_grad_sq[slots] += (error * scaled_values) ** 2
            factor_grad_sq[slots] += error**2 * np.einsum(
                "tf,tf->t", interaction_grads, interaction_grads
            )
            bias -= error / np.sqrt(bias_grad_sq)
            weights[slots] -= (
                self.weight_rate
                * error
                * scaled_values
                / np.sqrt(weight_grad_sq[slots])
            )
            steps = self.factor_rate * error / np.sqrt(factor_grad_sq[slots])
            factors[slots] = row_factors - steps[:, None] * interaction_grads
        return ToxicityModel(float(bias), weights * salience, factors)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    learner: FactorizationLearner = FactorizationLearner(),
) -> ToxicityModel:
    """Train on a sample, capped by ``bound``, of the documents labeled 0 or 1 in ``labels``.

    Features come only from the text, and null texts are treated as empty. Null labels are ignored,
    and duplicate or conflicting labels are averaged. With no training examples, every text scores
    ``PRIOR_SHARE``.
    """
    return learner.fit(
        *collect_labeled_sample(docs, labels, label, _extract_features, bound)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose full text scores strictly below ``threshold``, leaving them unchanged.

    Null texts are treated as empty, duplicate rows are kept or dropped together, and empty input
    gives empty output.
    """
    return docs.filter(
        map_chunks(model.scorer(docs.sparkSession), "double") < threshold
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    words = Spans.of(pc.utf8_lower(texts)).terms()
    feature_groups = [(words.hashes(), words.bounds)]
    for length in STEM_BYTES:
        stems = words.longer_than(length).stems(length)
        feature_groups.append((mix64(stems.hashes()), stems.bounds))
    return build_hashed_features(feature_groups, np.diff(words.bounds))


def _compute_salience(
    features: SparseRows, targets: np.ndarray, slot_counts: np.ndarray
) -> np.ndarray:
    """Compute each slot's squared log odds ratio to scale its weight (cf. Wang and Manning, 2012).

    A toxic text has only a few informative terms among hundreds. Without scaling, the model would
    overfit to rare uninformative terms.
    """
    toxic_counts = np.bincount(
        features.slots, np.repeat(targets, np.diff(features.bounds)), SLOTS
    )
    base_rate = (toxic_counts.sum() + PRIOR_SHARE) / (slot_counts.sum() + 1)
    smoothed_rates = (toxic_counts + SALIENCE_PRIOR * base_rate) / (
        slot_counts + SALIENCE_PRIOR
    )
    return np.square(logit(smoothed_rates) - logit(base_rate), dtype=np.float32)
