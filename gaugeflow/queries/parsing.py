"""Parse raw XML, JSON and GeoJSON into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.text import to_number, to_timestamp
from gaugeflow.operators.containment import with_bounds
from gaugeflow.operators.rejects import fail_on_rejects
from gaugeflow.queries.inputs import Inputs, resolve_output_folder
from gaugeflow.sources import series_xml
from gaugeflow.sources.file_cache import read_state_files
from gaugeflow.sources.folders import publish
from gaugeflow.sources.geojson import layer_rings, parse_layers
from gaugeflow.sources.inventory_xml import parse_active_inventory, parse_full_inventory
from gaugeflow.sources.quarantine import write_by_verdict, quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.state_json import parse_state_files, explode_state_ranges
from gaugeflow.vocabulary import (
    DAILY_METHOD,
    TELEMETRY_METHOD,
    TELEMETRY_TAGS,
    TIME_TAG,
)


def inventory_from_xml(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the full inventory's XML pages into typed records and quarantine invalid ones.

    In ``strict`` mode a record with bad coordinates fails the job before anything is written.
    """
    records = parse_full_inventory(Inputs(spark, data_dir).pages)
    if strict:
        fail_on_rejects(records.filter(col("reject_reason") == "bad_coordinates"))
    path = f"{resolve_output_folder(spark, out_dir, 'inventory')}/full_inventory"
    return write_by_verdict(records, path).drop("inventory_kind", "fetched_at")


def active_inventory_from_xml(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the active inventory's XML pages into typed records and quarantine invalid ones."""
    records = parse_active_inventory(Inputs(spark, data_dir).pages)
    path = f"{resolve_output_folder(spark, out_dir, 'inventory')}/active_inventory"
    return write_by_verdict(records, path).drop("inventory_kind", "fetched_at")


def daily_series_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the monthly records of daily stations into one reading per response and day."""
    responses = Inputs(spark, data_dir).replies.filter(col("method") == DAILY_METHOD)
    return series_xml.select_all_readings(series_xml.parse_replies(responses))


def telemetry_from_xml(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract timestamped readings from telemetry responses and quarantine malformed responses."""
    responses = Inputs(spark, data_dir).replies.filter(
        col("method") == TELEMETRY_METHOD
    )
    parsed_responses = materialize(series_xml.parse_replies(responses))
    output_folder = resolve_output_folder(spark, out_dir, "telemetry")
    quarantine_rejected(
        series_xml.select_failed_replies(parsed_responses), output_folder, "replies"
    )
    return series_xml.select_all_readings(parsed_responses)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as data, empty or error, and return its fetch log row."""
    return series_xml.build_fetch_log(
        series_xml.parse_replies(Inputs(spark, data_dir).replies)
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value string in the responses with its count and parsed number."""
    tag_pattern = f"(?:{'|'.join(TELEMETRY_TAGS.values())})[0-9]*+"
    text_counts = series_xml.count_tag_texts(
        Inputs(spark, data_dir).replies, tag_pattern
    )
    return text_counts.withColumn("value", to_number(col("raw_text")))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time string in the responses with its count and parsed timestamp."""
    text_counts = series_xml.count_tag_texts(Inputs(spark, data_dir).replies, TIME_TAG)
    return text_counts.withColumn("datetime", to_timestamp(col("raw_text")))


def state_from_json(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Parse JSON state files into one row per checked range and quarantine corrupt files.

    Files are read from ``cache_dir`` if given, otherwise from the ``state_files`` table.
    """
    inputs = Inputs(spark, data_dir)
    state_files = (
        inputs.table("state_files")
        if cache_dir is None
        else read_state_files(spark, cache_dir)
    )
    parsed_files = parse_state_files(state_files)
    path = f"{resolve_output_folder(spark, out_dir, 'state')}/state_files"
    return explode_state_ranges(write_by_verdict(parsed_files, path))


def polygons_from_geojson(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Write the layers' polygon rings, quarantine unreadable files, and return each ring's bounds.

    Layers are streamed from the GeoJSON path ``files`` if given, otherwise read from the
    ``layer_files`` table.
    """
    output_folder = resolve_output_folder(spark, out_dir, "polygons")
    layers = parse_layers(Inputs(spark, data_dir).layer_files(files))
    quarantine_rejected(layers.drop("features"), output_folder, "layer_files")
    return with_bounds(publish(layer_rings(layers), f"{output_folder}/polygons")).drop(
        "points"
    )
