"""Validate requests and resolve them to stations and readings."""

import logging
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.times import in_date_range
from gaugeflow.operators import selection
from gaugeflow.operators.geography import Geography, fail_on_unresolved
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import current_readings, filter_by_stations
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.requests import check_requests, summarize_experiment_coverage
from gaugeflow.operators.stations import (
    check_stations,
    is_in_box,
    get_latest_snapshot,
    filter_by_type,
)
from gaugeflow.plans.intake import Area
from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.schemas import DATE_RANGE_COLUMNS, STATION_ATTRIBUTES
from gaugeflow.sources.folders import exists
from gaugeflow.sources.quarantine import write_by_verdict, quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import table_path
from gaugeflow.vocabulary import RAIN

logger = logging.getLogger(__name__)

SOUTH_EAST = Area(south=-26.0, north=-18.0, west=-52.0, east=-42.0)


def latest_rain_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Area = SOUTH_EAST,
    start: date = date(2023, 12, 1),
    end: date = date(2024, 2, 19),
) -> DataFrame:
    """Return the current rain readings for the stations in a bounding box between two dates."""
    stations_df = select_by_bbox(spark, data_dir, box=box)
    stations_df = stations_df.select("station_code", "name", "station_type")
    pool_df = Inputs(spark, data_dir).pool
    rain_df = pool_df.filter((col("variable") == RAIN) & in_date_range(start, end))
    readings_df = current_readings(filter_by_stations(rain_df, stations_df)).drop(
        "variable"
    )
    return lookup_join(
        readings_df, stations_df, ["station_code"], spread_by=["datetime"]
    )


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Validate requests, resolve live end dates and quarantine invalid requests."""
    inputs = Inputs(spark, data_dir)
    checked_df = check_requests(inputs.requests, inputs.geography, now.date())
    written_df = write_by_verdict(
        checked_df, f"{resolve_output_folder(spark, out_dir, 'requests')}/requests"
    )
    return written_df.select(
        "request_id",
        "experiment",
        "request_name",
        "variable",
        "start_date",
        col("end_date").alias("resolved_end"),
        "reject_reason",
    )


def coverage_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Summarize each experiment's requested date range, variables and station selectors."""
    return summarize_experiment_coverage(Inputs(spark, data_dir).valid_requests(now))


def select_by_bbox(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Area = SOUTH_EAST,
    station_type: str | None = None,
) -> DataFrame:
    """List the stations in a bounding box (inclusive), optionally filtered by type."""
    stations_df = Inputs(spark, data_dir).stations.filter(is_in_box(**asdict(box)))
    return (
        stations_df
        if station_type is None
        else filter_by_type(stations_df, station_type)
    )


def select_by_codes(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the stations that any valid request lists by code; unknown codes are ignored."""
    inputs = Inputs(spark, data_dir)
    listed_codes_df = selection.explode_listed_codes(inputs.valid_requests(now))
    return inputs.stations.join(listed_codes_df, "station_code", "left_semi")


def select_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to regions, and to the whole country, by their coordinates."""
    inputs = Inputs(spark, data_dir)
    region_stations_df = inputs.geography.stations_by_region(inputs.positions)
    return region_stations_df.select("region", "station_code", "station_type")


def select_by_polygon(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find the stations inside each layer that uses geographic or Web Mercator coordinates."""
    inputs = Inputs(spark, data_dir)
    return _select_layer_stations(inputs, inputs.geography, out_dir)


def select_by_projected_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Find the stations inside each layer, using the layer's named or custom CRS.

    Layers are streamed from the GeoJSON path in ``files``. If it is omitted, they are read from
    ``layer_files`` and, if that table exists, ``survey_layers``, which holds layers with custom
    grids. Unreadable files are quarantined, but an unresolvable CRS fails the job.
    """
    inputs = Inputs(spark, data_dir)
    layers_df = inputs.layer_files(files)
    if files is None and exists(spark, table_path(data_dir, "survey_layers")):
        layers_df = inputs.table("survey_layers").unionByName(
            layers_df, allowMissingColumns=True
        )
    return _select_layer_stations(
        inputs, Geography.of(spark, layer_files=layers_df), out_dir, strict=True
    )


def _select_layer_stations(
    inputs: Inputs, geography: Geography, out_dir: str | None, *, strict: bool = False
) -> DataFrame:
    folder = resolve_output_folder(inputs.spark, out_dir, "layers")
    unusable_df = quarantine_rejected(geography.unusable_layers(), folder, "layers")
    if strict:
        fail_on_unresolved(unusable_df)
    if unusable_count := unusable_df.count():
        logger.warning(
            "%d layers select nothing; see %s/quarantine/layers", unusable_count, folder
        )
    layer_stations_df = geography.stations_by_layer(inputs.positions)
    return layer_stations_df.select("layer", "station_code", "station_type")


def select_for_requests(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Resolve all valid requests to stations by code list, bounding box, region, layer and type."""
    inputs = Inputs(spark, data_dir)
    return inputs.demand(inputs.valid_requests(now)).select(
        "request_id",
        "station_code",
        "experiment",
        "variable",
        "station_type",
        *DATE_RANGE_COLUMNS,
    )


def scan_pool(spark: SparkSession, data_dir: str, *, now: datetime = NOW) -> DataFrame:
    """Return all current readings for every series that a valid request lists by code."""
    inputs = Inputs(spark, data_dir)
    return selection.get_listed_histories(inputs.valid_requests(now), inputs.pool)


def scan_pool_by_codes(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Summarize the pool's data for each listed code, including unknown codes and empty series."""
    inputs = Inputs(spark, data_dir)
    return selection.summarize_listed_codes(
        inputs.valid_requests(now), inputs.stations, inputs.pool
    )


def union_stations(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Build each experiment's station list from the cached inventories that its requests use."""
    inputs = Inputs(spark, data_dir)
    inventory_df = materialize(
        filter_accepted(check_stations(get_latest_snapshot(inputs.snapshots)))
    )
    demand_df = selection.select_stations(
        inputs.valid_requests(now), inventory_df, inputs.geography
    )
    lineage_columns = ["request_id", "record_id", "inventory_kind"]
    stations_df = selection.get_experiment_stations(demand_df, inventory_df)
    return stations_df.select(
        "experiment", "station_code", *lineage_columns, *STATION_ATTRIBUTES
    )


def union_observations(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the distinct current readings requested by each experiment."""
    inputs = Inputs(spark, data_dir)
    windows_df = selection.get_experiment_windows(
        inputs.demand(inputs.valid_requests(now))
    )
    return selection.get_experiment_readings(windows_df, inputs.pool)


def shared_request_demand(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Merge requested date ranges per series across experiments and count the days saved."""
    inputs = Inputs(spark, data_dir)
    return selection.merge_shared_demand(inputs.demand(inputs.valid_requests(now)))
