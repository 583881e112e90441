"""Predict whether a fetch will return data from its request and the series' previous fetches."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    log1p,
    struct,
    when,
)

from gaugeflow.functions.times import truncate_to_date, days_in_range
from gaugeflow.models.training import (
    Scores,
    vectorize_features,
    build_features_column,
    fit_and_save,
    is_trained,
    report_scores,
)
from gaugeflow.operators.sequences import quantile_block, with_bounded_window
from gaugeflow.schemas import SERIES_KEY_COLUMNS
from gaugeflow.vocabulary import EMPTY, ERROR, HAS_DATA

LAG_FETCHES = 4


def build_fetch_examples(log: DataFrame) -> DataFrame:
    """Build one example per fetch, using only its request and fetches with a lower ``seq``."""

    def with_previous_fetches(fetches: DataFrame, window: WindowSpec) -> DataFrame:
        fetch = struct("result", "data_end")
        previous_fetches = [
            lag(fetch, index + 1).over(window) for index in range(LAG_FETCHES)
        ]
        return fetches.withColumn("earlier", array(*previous_fetches))

    block = quantile_block(log, "seq")
    fetches = with_bounded_window(
        log.distinct(),
        SERIES_KEY_COLUMNS,
        "seq",
        block,
        reach=LAG_FETCHES,
        derive=with_previous_fetches,
    )
    label = (col("result") == HAS_DATA).cast("double").alias("label")
    return fetches.select(
        "seq",
        *SERIES_KEY_COLUMNS,
        "checked_at",
        label,
        build_features_column(_build_features())
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it."""
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    fit_and_save(regression, examples, model_path)


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each fetch's predicted ``probability`` of data and its actual outcome, ``had_data``.

    Falls back to a probability of 0.5 if the saved model had no training examples.
    """
    probability = lit(0.5)
    if is_trained(examples.sparkSession, model_path):
        examples = LogisticRegressionModel.load(model_path).transform(
            vectorize_features(examples)
        )
        probability = vector_to_array("probability")[1]
    had_data = (col("label") == 1).alias("had_data")
    return examples.select(
        "seq", *SERIES_KEY_COLUMNS, had_data, probability.alias("probability")
    )


def evaluate(
    predictions: DataFrame, training_examples: DataFrame, report_path: str
) -> Scores:
    """Report the Brier score of the model and of a baseline predicting the training base rate."""
    base_rate = training_examples.agg(coalesce(avg("label"), lit(0.5))).first()[0]
    outcome = col("had_data").cast("double")
    return report_scores(
        predictions, col("probability") - outcome, base_rate - outcome, report_path
    )


def _build_features() -> list[Column]:
    previous_fetches = [col("earlier")[index] for index in range(LAG_FETCHES)]
    encoded_results = [
        when(fetch["result"] == HAS_DATA, 1).when(fetch["result"] == EMPTY, -1)
        for fetch in previous_fetches
    ]
    days_since_data = datediff(
        "start_date", greatest(*[fetch["data_end"] for fetch in previous_fetches])
    )
    return [
        *encoded_results,
        coalesce(*encoded_results),
        previous_fetches[0].isNull(),
        previous_fetches[0]["result"] == ERROR,
        days_since_data.isNotNull(),
        log1p(F.abs(days_since_data)),
        F.log(days_in_range()),
        log1p(F.abs(datediff(truncate_to_date("checked_at"), "end_date"))),
    ]
