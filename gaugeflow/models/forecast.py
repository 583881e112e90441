"""Forecast next-day river flow from the previous three days.

The model predicts the change in log flow from its last two changes, with separate slopes for
rising and falling flow. Relative changes are similar on large and small rivers, so a single model
covers all stations, including those not seen in training.
"""

import math
import sys

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expm1, greatest, least, lit, log1p

from gaugeflow.models.training import (
    Scores,
    build_features_column,
    fit_and_save,
    predict_regression,
    report_scores,
)
from gaugeflow.operators.joins import repartition_by_size
from gaugeflow.operators.readings import daily_flow

LAG_DAYS = 3
_MAX_LOG_VALUE = math.floor(math.log(sys.float_info.max))


def build_flow_examples(pool: DataFrame) -> DataFrame:
    """Build one example per station and ``forecast_date``.

    A flow is required on that date and on each of the preceding ``LAG_DAYS`` days.
    """
    station_window = Window.partitionBy("station_code").orderBy("reading_date")

    def log_flow_change(lag: int) -> Column:
        later, earlier = (
            F.lag("flow", offset).over(station_window) for offset in (lag, lag + 1)
        )
        return log1p(later) - log1p(earlier)

    changes = [log_flow_change(lag) for lag in range(1, LAG_DAYS)]
    positive_changes = [greatest(change, lit(0.0)) for change in changes]
    span_days = datediff(
        "reading_date", F.lag("reading_date", LAG_DAYS).over(station_window)
    )
    examples = repartition_by_size(daily_flow(pool), "station_code").select(
        "station_code",
        col("reading_date").alias("forecast_date"),
        col("flow").alias("observed"),
        F.lag("flow").over(station_window).alias("previous_flow"),
        build_features_column([*changes, *positive_changes]),
        log_flow_change(0).alias("label"),
        span_days.alias("span"),
    )
    return examples.filter(col("span") == LAG_DAYS).drop("span")


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model in one pass over the examples and save it."""
    regression = LinearRegression(solver="normal", regParam=1e-6)
    fit_and_save(regression, examples, model_path)


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Forecast with the saved model; ``predicted`` is finite and non-negative.

    Falls back to the previous day's flow if the model had no training examples.
    """
    scored = predict_regression(examples, model_path, untrained=lit(0.0))
    log_flow = log1p("previous_flow") + col("prediction")
    predicted = expm1(least(greatest(log_flow, lit(0.0)), lit(_MAX_LOG_VALUE)))
    return scored.withColumn("predicted", predicted).drop(
        "features", "label", "prediction"
    )


def evaluate(forecasts: DataFrame, report_path: str) -> Scores:
    """Report the log-flow MSE of the model and of a persistence (previous-day flow) baseline."""
    errors = [
        log1p(column) - log1p("observed") for column in ("predicted", "previous_flow")
    ]
    return report_scores(forecasts, *errors, report_path)
