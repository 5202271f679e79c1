"""Train, save and evaluate binary classifiers.

Each model is a logistic regression on a few numeric features, plus one additive effect per value
of each categorical feature. The regression converges fully in a few Newton iterations, so results
are reproducible regardless of partitioning. Effects are stored as lookup tables to support
high-cardinality features, such as millions of merchants.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.basic import zero_if_null
from riskloom.operators.columns import create_literal_df
from riskloom.operators.joins import lookup_join
from riskloom.storage.files import Files
from riskloom.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Pseudo-count added to the observed and expected counts of each label when fitting effects.
# This smoothing prevents extreme effects for merchants or providers with few labelled rows.
PRIOR_ROWS = 4


@dataclass(frozen=True)
class Features:
    """Feature columns: numeric (nulls treated as 0) and categorical strings (coarsest first)."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All numeric and categorical column names."""
        return (*self.numbers, *self.categories)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on the holdout set. ROC AUC requires both classes to be present."""

    labelled_rows: int
    mean_label: float | None
    mean_probability: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class Classifier:
    """Logistic model with additive category effects on the log odds. Unseen values add 0."""

    intercept: float
    weights: Mapping[str, float]
    effects: Mapping[str, DataFrame]

    @classmethod
    def train(
        cls, train_df: DataFrame, features: Features, model_dir: str
    ) -> "Classifier":
        """Fit on rows with a 0 or 1 ``label`` and save the model to a new directory."""
        spark = train_df.sparkSession
        with materialized(train_df.select("label", *features.columns)) as df:
            model = cls(*_fit_logistic_regression(df, features.numbers), effects={})
            for category_col in features.categories:
                path = f"{model_dir}/effects/{category_col}"
                _fit_category_effects(
                    model.score(df, "expected"), category_col
                ).write.parquet(path)
                effects_df = _read_category_effects(spark, model_dir, category_col)
                model = replace(
                    model, effects={**model.effects, category_col: effects_df}
                )
        params = {"intercept": model.intercept, "weights": model.weights}
        Files(spark).write_json(
            f"{model_dir}/model.json", {**params, "effects": list(model.effects)}
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        """Load a saved model for scoring new data."""
        params = Files(spark).read_json(f"{model_dir}/model.json")
        effects = {
            name: _read_category_effects(spark, model_dir, name)
            for name in params["effects"]
        }
        return cls(params["intercept"], params["weights"], effects)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of label 1 as ``output_col``."""
        terms = [
            zero_if_null(feature) * weight for feature, weight in self.weights.items()
        ]
        scored_df = df.withColumn("_log_odds", sum(terms, F.lit(self.intercept)))
        for category_col, effects_df in self.effects.items():
            scored_df = lookup_join(
                scored_df, effects_df, [category_col], "left", null_safe=True
            )
            scored_df = scored_df.withColumn(
                "_log_odds", F.col("_log_odds") + zero_if_null("_effect")
            )
            scored_df = scored_df.drop("_effect")
        return scored_df.withColumn(
            output_col, 1 / (1 + F.exp(-F.col("_log_odds")))
        ).drop("_log_odds")


def _fit_logistic_regression(
    df: DataFrame, numeric_cols: tuple[str, ...]
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression and return its intercept and weights.

    One synthetic row per label is added at the origin and at each unit vector. This weak prior
    keeps the fit defined and finite even with empty input, a single class or a constant column.
    """
    prior_points = [
        [float(name == axis) for name in numeric_cols] for axis in (None, *numeric_cols)
    ]
    prior_rows = [(label, point) for point in prior_points for label in (0.0, 1.0)]
    feature_array = F.array(
        *[zero_if_null(name).cast("double") for name in numeric_cols]
    )
    train_df = df.select(
        F.col("label").cast("double"), feature_array.alias("point")
    ).unionByName(
        create_literal_df(
            df.sparkSession, prior_rows, "label double, point array<double>"
        )
    )
    vectors_df = train_df.select(
        "label", array_to_vector(F.col("point")).alias("features")
    )
    # Each iteration rereads the vectors, and recomputing them costs more than the iteration itself.
    with materialized(vectors_df) as input_df:
        model = GeneralizedLinearRegression(
            family="binomial", maxIter=50, tol=1e-7
        ).fit(input_df)
    return model.intercept, dict(
        zip(numeric_cols, model.coefficients.toArray().tolist())
    )


def _fit_category_effects(scored_df: DataFrame, category_col: str) -> DataFrame:
    """Compute the observed-to-expected log odds ratio per category value, shrunk towards 0."""
    row_count = F.count("*")
    observed = F.sum("label")
    expected = F.sum("expected")
    observed_odds = (observed + PRIOR_ROWS) / (row_count - observed + PRIOR_ROWS)
    expected_odds = (expected + PRIOR_ROWS) / (row_count - expected + PRIOR_ROWS)
    return scored_df.groupBy(category_col).agg(
        F.ln(observed_odds / expected_odds).alias("_effect")
    )


def _read_category_effects(
    spark: SparkSession, model_dir: str, category_col: str
) -> DataFrame:
    schema = f"`{category_col}` string, _effect double"
    return spark.read.schema(schema).parquet(f"{model_dir}/effects/{category_col}")


def evaluate(scored_df: DataFrame, probability_col: str) -> EvaluationMetrics:
    """Compute calibration and ranking metrics on the labelled rows."""
    labelled_df = scored_df.filter(F.col("label").isNotNull())
    row_count, mean_label, mean_probability = labelled_df.agg(
        F.count("*"), F.avg("label"), F.avg(probability_col)
    ).first()
    auc = None
    if row_count and 0 < mean_label < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labelled_df
        )
    return EvaluationMetrics(row_count, mean_label, mean_probability, auc)


def train_and_score(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Features,
    key: str,
    probability_col: str,
    model_dir: str,
) -> DataFrame:
    """Score held-out rows with a new model; store it with its ``quality.json`` in the folder."""
    classifier = Classifier.train(train_df, features, model_dir)
    input_df = holdout_df.select(key, "label", *features.columns)
    scored_df = materialize(
        classifier.score(input_df, probability_col).select(
            key, "label", probability_col
        )
    )
    metrics = evaluate(scored_df, probability_col)
    log.info("held-out quality of %s: %s", probability_col, metrics)
    Files(scored_df.sparkSession).write_json(
        f"{model_dir}/quality.json", asdict(metrics)
    )
    return scored_df
