"""Helpers for training, saving and evaluating Spark ML models."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, count, lit

from gaugeflow.sources.folders import exists, publish

logger = logging.getLogger(__name__)

_UNTRAINED_MARKER = "no_examples"


class Scores(NamedTuple):
    """Mean squared errors on the holdout set; the errors are None if it is empty."""

    rows: int
    model_error: float | None
    baseline_error: float | None


def build_features_column(features: Iterable[Column]) -> Column:
    """Build a ``features`` array of doubles, casting true to 1 and replacing nulls with 0."""
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return array(*numeric_features).alias("features")


def vectorize_features(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array to the vector type that Spark ML expects."""
    return examples.withColumn("features", array_to_vector("features"))


def fit_and_save(estimator: Estimator, examples: DataFrame, path: str) -> None:
    """Fit the estimator on ``label`` and ``features``, and save the model to a new path.

    If there are no examples, skip fitting and write an untrained marker under the path instead.
    """
    if examples.isEmpty():
        logger.warning("There are no training examples for the model at %s", path)
        publish(examples, f"{path}/{_UNTRAINED_MARKER}")
    else:
        estimator.fit(vectorize_features(examples.select("label", "features"))).save(
            path
        )


def is_trained(spark: SparkSession, path: str) -> bool:
    """Return False if `fit_and_save` had no examples for the model at ``path``."""
    return not exists(spark, f"{path}/{_UNTRAINED_MARKER}")


def predict_regression(
    examples: DataFrame, path: str, *, untrained: Column
) -> DataFrame:
    """Add a saved linear regression's ``prediction``, or ``untrained`` if no model was fitted."""
    if not is_trained(examples.sparkSession, path):
        return examples.withColumn("prediction", untrained)
    return LinearRegressionModel.load(path).transform(vectorize_features(examples))


def report_scores(
    holdout: DataFrame, error: Column, baseline_error: Column, path: str
) -> Scores:
    """Write and log the mean squared errors of a model and its baseline."""
    summary = holdout.agg(count("*"), avg(error**2), avg(baseline_error**2))
    scores = Scores(*publish(summary.toDF(*Scores._fields), path).first())
    logger.info("%s: %s", path, scores)
    return scores
