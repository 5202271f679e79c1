"""Bounded sampling of training data from a labeled corpus, and model persistence."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.documents import map_chunks, document_text
from riskloom.llm.features import SparseRows
from riskloom.llm.spans import to_list_array, from_lists
from riskloom.storage.scratch import materialized


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the document count and total feature count of a training sample.

    A feature takes 8 bytes, so the default sample is at most 48 MB regardless of corpus size.
    """

    documents: int = 10_000
    features: int = 6_000_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds == fold``, hashing the id as text. False if null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def collect_labeled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    extract_features: Callable[[pa.Array], SparseRows],
    limits: SampleLimits,
) -> tuple[SparseRows, np.ndarray]:
    """Collect full-text features and targets in [0, 1] for a sample of labeled documents.

    Sampling and ordering are hash-based and independent of partitioning. Labels other than 0 or 1
    and labels with a null id are ignored. Duplicate texts are merged and their labels averaged.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        rows = extract_features(texts)
        fields = [
            to_list_array(rows.slots, rows.bounds),
            to_list_array(rows.values, rows.bounds),
        ]
        return pa.StructArray.from_arrays(fields, ["slots", "values"])

    sampled_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("target"))
        .filter(F.col("doc_id").isNotNull() & F.col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.documents)
    )
    features = map_chunks(featurize, "struct<slots: array<int>, values: array<float>>")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(document_text().alias("text"))
        .agg(F.avg("target").alias("target"))
        .select(F.xxhash64("text").alias("place"), "target", features.alias("features"))
        .select("place", "target", "features.*", F.size("features.slots").alias("size"))
    )
    with materialized(examples) as materialized_examples:
        sizes = (
            materialized_examples.select("place", "size")
            .orderBy("place")
            .limit(limits.documents)
            .toArrow()
        )
        sort_keys = sizes["place"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= limits.features
        ]
        within_limits = (
            F.col("place") <= int(sort_keys[-1]) if len(sort_keys) else F.lit(False)
        )
        sample = materialized_examples.filter(within_limits).toArrow().sort_by("place")
    slots, _ = from_lists(sample["slots"])
    return SparseRows(slots, *from_lists(sample["values"])), sample["target"].to_numpy()


def iter_shuffled_epochs(examples: np.ndarray, n_epochs: int) -> Iterator[int]:
    """Yield the examples for ``n_epochs`` epochs, reshuffling deterministically each epoch."""
    rng = np.random.default_rng(0)
    for _ in range(n_epochs):
        yield from rng.permutation(examples)


class TextModel:
    """Base class for binary text classifiers defined as dataclasses with fixed-size fields."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text in a chunk."""
        raise NotImplementedError

    def scorer(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Wrap ``probabilities`` for use in tasks, broadcasting the weights once per executor."""
        model_cls, params_bc = type(self), spark.sparkContext.broadcast(vars(self))
        return lambda texts: pa.array(
            model_cls(**params_bc.value).probabilities(texts), pa.float64()
        )

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace a column with the probability for each full text, without a shuffle.

        All rows and other columns are preserved, and empty input gives empty output. Identical
        texts get identical scores regardless of length, and null texts are treated as empty.
        """
        return docs.withColumn(
            column, map_chunks(self.scorer(docs.sparkSession), "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        spark.createDataFrame(pa.table({"arrays": [archive.getvalue()]})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from a directory written by ``save``."""
        return cls(**np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))
