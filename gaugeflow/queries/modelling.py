"""Train and save models, then run inference with the saved models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.models import curves, forecast, gap_fill, kriging, outcomes, regimes
from gaugeflow.queries.inputs import Inputs, resolve_output_folder
from gaugeflow.sources.folders import publish
from gaugeflow.sources.scratch import materialize


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stage-discharge rating curve for each river station."""
    return curves.fit_rating_curves(Inputs(spark, data_dir).pool)


def flood_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each river station's 2- to 100-year floods from its annual peaks."""
    return curves.estimate_flood_levels(Inputs(spark, data_dir).pool)


def rain_regime_clusters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster rain gauges by seasonal rainfall profile and write each cluster's mean profile."""
    profiles = materialize(
        regimes.build_seasonal_profiles(Inputs(spark, data_dir).pool)
    )
    assignments = regimes.assign_clusters(profiles, clusters)
    path = f"{resolve_output_folder(spark, out_dir, 'regimes')}/mean_profiles"
    return regimes.describe_cluster_members(
        assignments, publish(regimes.compute_mean_profiles(assignments), path)
    )


def flow_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Train a next-day flow model on data before ``test_from`` and evaluate it on the rest."""
    output_folder = resolve_output_folder(spark, out_dir, "flow-forecast")
    examples = materialize(forecast.build_flow_examples(Inputs(spark, data_dir).pool))
    is_test = col("forecast_date") >= lit(test_from)
    forecast.train(examples.filter(~is_test), f"{output_folder}/model")
    forecasts = forecast.predict(examples.filter(is_test), f"{output_folder}/model")
    forecast.evaluate(forecasts, f"{output_folder}/scores")
    return forecasts


def fetch_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Predict which fetches return data: train on those before ``test_from`` and score the rest."""
    fetch_log = Inputs(spark, data_dir).log
    output_folder = resolve_output_folder(spark, out_dir, "fetch-outcomes")
    is_test = col("checked_at") >= timestamp_ntz_lit(test_from)
    train_examples = materialize(
        outcomes.build_fetch_examples(fetch_log.filter(~is_test))
    )
    outcomes.train(train_examples, f"{output_folder}/model")
    test_examples = materialize(
        outcomes.build_fetch_examples(fetch_log).filter(is_test)
    )
    predictions = outcomes.predict(test_examples, f"{output_folder}/model")
    outcomes.evaluate(predictions, train_examples, f"{output_folder}/scores")
    return predictions


def rain_gap_fill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write gap-filled series for daily gauges and return estimates for gaps and holdout days."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "gap-fill")
    examples = materialize(gap_fill.build_rain_examples(inputs.pool, inputs.stations))
    gap_fill.train(examples, f"{output_folder}/model")
    imputed_rain = publish(
        gap_fill.fill_gaps(examples, f"{output_folder}/model"),
        f"{output_folder}/daily_rain",
    )
    gap_fill.evaluate(imputed_rain, f"{output_folder}/scores")
    return gap_fill.select_gap_and_holdout_estimates(imputed_rain)


def kriged_rain_map(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a variogram and interpolate daily rainfall by kriging, with uncertainty estimates."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "kriging")
    gauge_rain = materialize(kriging.get_gauge_rain(inputs.pool, inputs.stations))
    cell_rain = materialize(kriging.aggregate_rain_by_cell(gauge_rain))
    semivariances = publish(
        kriging.compute_semivariances(cell_rain), f"{output_folder}/variogram"
    )
    return kriging.krige(gauge_rain, cell_rain, kriging.fit_variogram(semivariances))
