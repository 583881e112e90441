"""Rainfall and river analytics jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gaugeflow.analytics import (
    grids,
    homogeneity,
    rain,
    rain_screening,
    river_records,
    rivers,
)
from gaugeflow.functions import times
from gaugeflow.models.curves import fit_rating_curves
from gaugeflow.operators.joins import bounded_task_count
from gaugeflow.operators.readings import current_readings
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.sites import assign_station_sites
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.sources.folders import publish
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import TELEMETRIC


def operational_day(
    spark: SparkSession, data_dir: str, *, day: date = NOW.date()
) -> DataFrame:
    """Return the current readings for one operational day (12:00 the previous day to 11:00)."""
    pool = Inputs(spark, data_dir).pool.filter(
        times.in_date_range(day - timedelta(days=1), day)
    )
    return current_readings(pool.filter(times.operational_day() == lit(day)))


def operational_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rainfall per telemetric station and operational day (12:00 to 11:00)."""
    return rain.compute_operational_day_totals(_telemetric_rain(spark, data_dir))


def regional_rain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report operational-day rainfall and the wettest station, per region and nationwide."""
    inputs = Inputs(spark, data_dir)
    region_stations = inputs.geography.stations_by_region(
        filter_by_type(inputs.positions, TELEMETRIC)
    )
    return rain.compute_regional_totals(
        operational_day_rain(spark, data_dir), region_stations
    )


def catchment_daily_rain(
    spark: SparkSession, data_dir: str, *, layer: str = "catchments"
) -> DataFrame:
    """Average daily rainfall over each feature in ``layer``, as input for river models."""
    inputs = Inputs(spark, data_dir)
    feature_stations = inputs.geography.stations_by_feature(inputs.positions, layer)
    return rain.compute_catchment_totals(inputs.pool, feature_stations)


def rain_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate operational-day rainfall onto a half-degree grid."""
    stations = filter_by_type(Inputs(spark, data_dir).stations, TELEMETRIC)
    return grids.interpolate_rainfall_idw(
        operational_day_rain(spark, data_dir), stations
    )


def monthly_rain_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly rainfall with each station's normal to detect droughts and wet spells."""
    return rain.compute_monthly_anomalies(Inputs(spark, data_dir).pool)


def peak_rain_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual maximum rainfall over 1, 6, 24 and 72 hours, for drainage design."""
    return rain.compute_peak_totals(_telemetric_rain(spark, data_dir))


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split telemetric rainfall into storm events with their timing, depth and peak."""
    return rain.detect_storms(_telemetric_rain(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of at least ten consecutive dry days at each rain gauge."""
    return rain.detect_dry_periods(Inputs(spark, data_dir).pool)


def flow_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river station's flow at fixed exceedance probabilities."""
    return rivers.compute_flow_duration_curves(Inputs(spark, data_dir).pool)


def annual_flow_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river station's annual peak flow, mean flow and seven-day low flow."""
    return rivers.compute_annual_flow_stats(Inputs(spark, data_dir).pool)


def high_water_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a river station's readings exceeded its own 95th percentile."""
    return rivers.detect_high_water_events(Inputs(spark, data_dir).pool)


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each river's daily flow into groundwater baseflow and storm runoff."""
    return rivers.separate_baseflow(Inputs(spark, data_dir).pool)


def nearest_rain_gauges(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Match every river station with the nearest daily rain gauges that have data."""
    inputs = Inputs(spark, data_dir)
    return rivers.find_nearest_gauges(inputs.pool, inputs.stations, count)


def rain_flow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days between rainfall at the nearest gauge and each river's flow."""
    inputs = Inputs(spark, data_dir)
    return rivers.correlate_flow_with_rain(inputs.pool, inputs.stations)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group colocated stations with different codes into sites."""
    return assign_station_sites(Inputs(spark, data_dir).positions)


def long_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each long-term rainfall and flow series for a trend, accounting for seasonality."""
    return homogeneity.compute_seasonal_trends(Inputs(spark, data_dir).pool)


def double_mass_curves(
    spark: SparkSession, data_dir: str, *, radius_km: float = 100.0
) -> DataFrame:
    """Compare each gauge's cumulative rainfall with that of its neighbours to detect drift."""
    inputs = Inputs(spark, data_dir)
    return homogeneity.compute_double_mass_curves(
        inputs.pool, inputs.stations, radius_km=radius_km
    )


def river_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_gap_days: int = river_records.MAX_GAP_DAYS,
) -> DataFrame:
    """Publish screened, gap-filled daily flow and nearby rainfall per river, with provenance.

    Flagged readings are quarantined. Rating curves and rain gauge rankings match those of the
    standalone jobs, which use all current readings, including flagged ones.
    """
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "river-records")
    river_readings = materialize(river_records.screen_river_readings(inputs.pool))
    rain_readings = materialize(river_records.screen_rain_readings(inputs.pool))
    quarantine_rejected(
        rain_readings.drop("month", "totals").unionByName(river_readings),
        output_folder,
        "readings",
    )

    # Base the task count on the pool: the screened tables are much smaller on disk than in memory.
    task_count = bounded_task_count(inputs.pool)
    daily_readings = filter_accepted(
        river_records.aggregate_screened_days(river_readings, task_count)
    )
    rating_curves = fit_rating_curves(
        river_readings.withColumn("seq", lit(0)), tasks=task_count
    )
    nearest_gauges = materialize(
        rivers.find_nearest_gauges(rain_readings, inputs.stations)
    )
    daily_flows = river_records.impute_daily_flows(
        daily_readings, inputs.stations, rating_curves, max_gap_days, task_count
    )
    records = river_records.with_nearby_rain(
        daily_flows, filter_accepted(rain_readings), nearest_gauges, task_count
    )
    sorted_records = records.sortWithinPartitions("station_code", "reading_date")
    return publish(sorted_records, f"{output_folder}/records")


def rain_neighbour_check(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    radius_km: float = 100.0,
) -> DataFrame:
    """Screen daily rainfall against neighbouring gauges and quarantine suspect totals."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "rain-screening")
    rule = rain_screening.NeighbourRule(radius_km=radius_km)
    screened_rain = rain_screening.check_against_neighbours(
        inputs.pool, inputs.stations, rule
    )
    is_suspect = col("verdict").isin(rain_screening.TOO_WET, rain_screening.TOO_DRY)
    labelled_rain = screened_rain.withColumn(
        "table", when(is_suspect, "quarantine").otherwise("screened")
    )
    return publish(
        labelled_rain, f"{output_folder}/daily_rain", partition_by=["table"]
    ).drop("table")


def _telemetric_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return rain.get_valid_telemetric_rain(inputs.pool, inputs.stations)
