"""Text quality classifier: logistic regression over hashed word n-grams, trained with FTRL."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.features import (
    FeatureFamily,
    SparseRows,
    build_hashed_features,
    sigmoid,
)
from riskloom.llm.ftrl import Ftrl
from riskloom.llm.spans import (
    Spans,
    is_alphanumeric,
    is_digit,
    is_space,
    hash_ngrams,
    bounds_to_group_ids,
)
from riskloom.llm.training import SampleLimits, TextModel, collect_labeled_sample


@dataclass(frozen=True)
class QualityClassifier(TextModel):
    """Scores a text by the sparse dot product of its word n-grams with the weights."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(self.bias + _extract_features(texts).dot(self.weights))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    learner: Ftrl = Ftrl(),
) -> QualityClassifier:
    """Train on a sample, limited by ``bound``, of the documents labeled 0 or 1 in ``labels``.

    Features come from the text only, with null treated as empty. Null labels are ignored, and
    duplicate or conflicting labels are averaged. With no training examples, every text scores 0.5.
    """
    features, targets = collect_labeled_sample(
        docs, labels, label, _extract_features, bound
    )
    return QualityClassifier(*learner.fit(features, targets, np.arange(len(targets))))


def extract_word_ngrams(texts: pa.Array) -> tuple[list[FeatureFamily], np.ndarray]:
    """Return unigrams and bigrams of words and word shapes, plus each text's word count.

    A run of punctuation counts as a word. Shape features let patterns such as all caps, numbers
    and repetition generalize to words not seen in training.
    """
    text_spans = Spans.of(texts)
    alnum_mask = is_alphanumeric(text_spans.data)
    words = text_spans.runs(alnum_mask.view(np.uint8) + ~is_space(text_spans.data))
    word_hashes = words.hashes()
    families = [
        hash_ngrams(hashes, words.bounds, ngram_size)
        for hashes in (
            word_hashes,
            _compute_word_shapes(words, word_hashes, alnum_mask[words.starts]),
        )
        for ngram_size in (1, 2)
    ]
    return families, np.diff(words.bounds)


def _compute_word_shapes(
    words: Spans, word_hashes: np.ndarray, alnum_mask: np.ndarray
) -> np.ndarray:
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    text_ids = bounds_to_group_ids(words.bounds)
    is_repeat = np.zeros(len(word_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    uppercase_flags = [
        chars - np.uint8(ord("A")) < 26 for chars in (first_bytes, last_bytes)
    ]
    length_flags = [words.ends - words.starts > length for length in (1, 4)]
    flags = [
        alnum_mask,
        is_digit(first_bytes),
        is_repeat,
        *uppercase_flags,
        *length_flags,
    ]
    return sum(flag.view(np.uint8) << bit for bit, flag in enumerate(flags)).astype(
        np.uint64
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    return build_hashed_features(*extract_word_ngrams(texts))
