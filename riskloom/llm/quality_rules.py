"""Quality filtering based on text statistics and a calibrated word and character n-gram model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.documents import map_chunks
from riskloom.llm.features import SparseRows, build_hashed_features, sigmoid
from riskloom.llm.ftrl import Ftrl
from riskloom.llm.quality_classifier import extract_word_ngrams
from riskloom.llm.spans import (
    GOLDEN_RATIO_64,
    Spans,
    is_code_point_start,
    counts_to_bounds,
    distinct_per_group,
    group_sums,
    is_space,
    hash_ngrams,
    bounds_to_group_ids,
    concat_ranges,
)
from riskloom.llm.training import SampleLimits, TextModel, collect_labeled_sample

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Markup and formatting characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
CHARACTER_NGRAM = 3
# Every Nth example is held out from training and used for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. They are fixed, not relative to the corpus."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class CalibratedQualityModel(TextModel):
    """Logistic regression with weights rescaled to output calibrated probabilities."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return sigmoid(self.bias + _extract_features(texts).dot(self.weights))


def train_calibrated_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    learner: Ftrl = Ftrl(),
) -> CalibratedQualityModel:
    """Train on 80% of a labeled sample limited by ``bound``, and calibrate on the rest.

    Null labels are ignored, and duplicate or conflicting labels are averaged. With no training
    examples every probability is 0.5, so the default thresholds filter on the statistics alone.
    """
    features, targets = collect_labeled_sample(
        docs, labels, label, _extract_features, bound
    )
    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    weights, bias = learner.fit(features, targets, np.flatnonzero(~is_holdout))
    slope, intercept = fit_platt_scaling(
        (bias + features.dot(weights))[is_holdout], targets[is_holdout]
    )
    return CalibratedQualityModel(weights * slope, bias * slope + intercept)


def fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999).

    A weak prior keeps them close to 1 and 0 on small samples. Each step uses an upper bound on
    the Hessian, so the loss never increases.
    """
    positives = targets.sum()
    negatives = (1 - targets).sum()
    smoothed_targets = targets * (positives + 1) / (positives + 2) + (1 - targets) / (
        negatives + 2
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    prior = params = np.array([1.0, 0.0])
    for _ in range(1000):
        params = params - inv_hessian @ (
            inputs.T @ (sigmoid(inputs @ params) - smoothed_targets) + params - prior
        )
    return float(params[0]), float(params[1])


def apply_quality_rules(
    docs: DataFrame,
    model: CalibratedQualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text statistics and quality flags in a single pass, without a shuffle.

    Words are delimited by ASCII whitespace. The following columns are added or overwritten:

    - ``n_words`` and ``word_chars``: the number of words, and of code points in them
    - ``n_symbols``: the number of characters from ``SYMBOLS``
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: the number of words covered by a 5-gram that repeats within the text
    - ``base_failed``: whether there are too few words, or too many repeated words
    - ``probability`` (the model's score) and ``kept``: whether all thresholds are met

    No rows are dropped, and duplicates get the same result. A null or empty text has zero counts
    and fails. Thresholds are inclusive. Empty input gives empty output.
    """
    score = model.scorer(docs.sparkSession)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        columns = [*map(pa.array, _compute_statistics(texts)), score(texts)]
        return pa.StructArray.from_arrays(columns, [*STATISTIC_COLUMNS, "probability"])

    count_fields = ", ".join(f"{name}: bigint" for name in STATISTIC_COLUMNS)
    metrics = map_chunks(
        compute_metrics, f"struct<{count_fields}, probability: double>"
    )
    is_repetitive = (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    failed = (metrics.n_words < thresholds.min_words) | is_repetitive
    return docs.withColumns(
        {
            **{name: metrics[name] for name in STATISTIC_COLUMNS},
            "base_failed": failed,
            "probability": metrics.probability,
            "kept": ~failed & (metrics.probability >= thresholds.min_probability),
        }
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    text_spans = Spans.of(texts)
    data, words = text_spans.data, text_spans.words()
    text_bounds = np.append(text_spans.starts, len(data))
    return [
        np.diff(words.bounds),
        group_sums(is_code_point_start(data) & ~is_space(data), text_bounds),
        group_sums(np.any([data == symbol for symbol in SYMBOLS], axis=0), text_bounds),
        _count_duplicate_lines(text_spans, words),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text_spans: Spans, words: Spans) -> np.ndarray:
    lines = text_spans.runs(text_spans.data != ord("\n"))
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    lines = lines.take(np.flatnonzero(first_word < end_word))
    _, distinct_bounds = distinct_per_group(lines.hashes(), lines.bounds)
    return np.diff(lines.bounds - distinct_bounds)


def _count_repeated_words(words: Spans) -> np.ndarray:
    ngram_hashes, bounds = hash_ngrams(words.hashes(), words.bounds, REPEAT_WINDOW)
    salted_hashes = (
        ngram_hashes + bounds_to_group_ids(bounds).view(np.uint64) * GOLDEN_RATIO_64
    )
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[
        counts[inverse] > 1
    ]
    is_repeat = np.zeros(len(words.starts), bool)
    is_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return group_sums(is_repeat, words.bounds)


def _extract_features(texts: pa.Array) -> SparseRows:
    families, word_counts = extract_word_ngrams(texts)
    utf32_bytes = Spans.of(texts).data.tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    text_bounds = counts_to_bounds(pc.utf8_length(texts).to_numpy())
    return build_hashed_features(
        [*families, hash_ngrams(code_points, text_bounds, CHARACTER_NGRAM)], word_counts
    )
