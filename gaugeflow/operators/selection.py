"""Resolve all requests to their stations and readings in a single batch."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    when,
)

from gaugeflow.functions.times import days_in_range
from gaugeflow.operators.containment import join_points_to_boxes, join_points_to_zones
from gaugeflow.operators.geography import Geography
from gaugeflow.operators.intervals import (
    range_envelope_aggregates,
    merge_ranges,
    assign_island_ids,
)
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import current_readings, of_series, within_windows
from gaugeflow.operators.requests import (
    AREA,
    CODES,
    GEOMETRY,
    REGION,
    required_inventory_kind,
    listed_codes,
    has_selection_kind,
)
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    POSITION_COLUMNS,
    SERIES_KEY_COLUMNS,
    STATION_ATTRIBUTES,
)
from gaugeflow.sources.scratch import materialize

_REQUEST_COLUMNS = [
    "request_id",
    "experiment",
    "variable",
    *DATE_RANGE_COLUMNS,
    "is_live",
]
_SELECTION_COLUMNS = [*_REQUEST_COLUMNS, "wanted_type", "wanted_inventory"]


def select_stations(
    valid_requests: DataFrame, stations: DataFrame, geography: Geography
) -> DataFrame:
    """Build the demand table: one row per valid request and selected station.

    If ``stations`` has an ``inventory_kind`` column, each request matches only its required
    inventory. If it has a ``record_id`` column, each record is matched independently.
    """
    requests = valid_requests.withColumn("wanted_inventory", required_inventory_kind())
    requests = requests.withColumnRenamed("station_type", "wanted_type")
    record_columns = [*_get_record_key(stations), "station_type"]
    candidates = stations.select(*record_columns, *POSITION_COLUMNS)
    num_requests, num_code_requests, num_zone_requests = valid_requests.agg(
        count("*"),
        count_if(has_selection_kind(CODES)),
        count_if(has_selection_kind(REGION, GEOMETRY)),
    ).first()

    branches = [_select_in_boxes(requests, candidates, num_requests)]
    if num_code_requests:
        branches.append(explode_listed_codes(requests).join(candidates, "station_code"))
    if num_zone_requests:
        branches.append(
            _select_in_zones(requests, candidates, geography, num_zone_requests)
        )
    pairs = reduce(
        DataFrame.unionByName,
        [branch.select(*_SELECTION_COLUMNS, *record_columns) for branch in branches],
    )

    requested_type = col("wanted_type")
    pairs = pairs.filter(
        requested_type.isNull() | (requested_type == col("station_type"))
    )
    if "inventory_kind" in record_columns:
        pairs = pairs.filter(col("wanted_inventory") == col("inventory_kind"))
    return pairs.select(*_REQUEST_COLUMNS, *record_columns)


def get_experiment_stations(demand: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate each experiment's stations by code, keeping the last record of the last request."""
    key = _get_record_key(stations)
    descending_order = [desc(name) for name in ("request_id", *key)]
    latest = top_n_per_group(demand, ["experiment", "station_code"], *descending_order)
    records = stations.select(*key, *STATION_ATTRIBUTES)
    return latest.select("experiment", "request_id", *key).join(records, key)


def get_experiment_windows(demand: DataFrame) -> DataFrame:
    """Merge requested dates into non-overlapping ranges per experiment and series."""
    return materialize(merge_ranges(demand, ["experiment", *SERIES_KEY_COLUMNS]))


def get_experiment_readings(windows: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the current readings in each experiment's windows, shuffling only requested rows."""
    return current_readings(within_windows(pool, windows), per=["experiment"])


def merge_shared_demand(demand: DataFrame) -> DataFrame:
    """Merge requested date ranges per series across experiments and count the days saved."""
    per_start = demand.groupBy(*SERIES_KEY_COLUMNS, "experiment", "start_date").agg(
        F.max("end_date").alias("end_date"),
        count("*").alias("requests"),
        F.sum(days_in_range()).alias("requested_days"),
    )
    return (
        assign_island_ids(per_start, SERIES_KEY_COLUMNS)
        .groupBy(*SERIES_KEY_COLUMNS, "island")
        .agg(
            *range_envelope_aggregates(),
            F.sum("requests").alias("requests"),
            count_distinct("experiment").alias("experiments"),
            F.sum("requested_days").alias("requested_days"),
        )
        .withColumn("saved_days", col("requested_days") - days_in_range())
        .drop("island")
    )


def explode_listed_codes(valid_requests: DataFrame) -> DataFrame:
    """Explode requests that list stations into one row per request and ``station_code``."""
    exploded = valid_requests.filter(has_selection_kind(CODES)).withColumn(
        "station_code", explode(listed_codes())
    )
    return exploded.drop("selection")


def get_listed_histories(valid_requests: DataFrame, pool: DataFrame) -> DataFrame:
    """Return all current readings for every series requested by station code."""
    listed_series = materialize(
        explode_listed_codes(valid_requests).select(*SERIES_KEY_COLUMNS).distinct()
    )
    return current_readings(of_series(pool, listed_series))


def summarize_listed_codes(
    valid_requests: DataFrame, stations: DataFrame, pool: DataFrame
) -> DataFrame:
    """Return a ``selected`` flag and reading statistics for each code listed in a request."""
    key = ["request_id", "station_code"]
    requested_codes = materialize(
        explode_listed_codes(valid_requests).withColumnRenamed(
            "station_type", "wanted_type"
        )
    )
    reading_stats = (
        current_readings(within_windows(pool, requested_codes), per=["request_id"])
        .groupBy(*key)
        .agg(
            count("*").alias("readings"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
            max_by("value", "datetime").alias("latest_value"),
        )
    )
    type_matches = coalesce("wanted_type", "station_type") == col("station_type")
    return (
        requested_codes.join(
            stations.select("station_code", "station_type"), "station_code", "left"
        )
        .select(*key, type_matches.eqNullSafe(True).alias("selected"))
        .join(reading_stats, key, "left")
        .fillna(0, ["readings"])
    )


def _get_record_key(stations: DataFrame) -> list[str]:
    key = ("record_id", "inventory_kind", "station_code")
    return [name for name in key if name in stations.columns]


def _select_in_boxes(
    requests: DataFrame, candidates: DataFrame, num_requests: int
) -> DataFrame:
    """Match stations to requests by bounding box. A null selection covers the whole globe."""
    boxes = requests.filter(isnull("selection") | has_selection_kind(AREA)).select(
        *_SELECTION_COLUMNS,
        coalesce("selection.west", lit(-180.0)).alias("min_x"),
        coalesce("selection.east", lit(180.0)).alias("max_x"),
        coalesce("selection.south", lit(-90.0)).alias("min_y"),
        coalesce("selection.north", lit(90.0)).alias("max_y"),
    )
    points = candidates.withColumns({"x": col("longitude"), "y": col("latitude")})
    return join_points_to_boxes(points, boxes, num_requests)


def _select_in_zones(
    requests: DataFrame, candidates: DataFrame, geography: Geography, num_requests: int
) -> DataFrame:
    """Match stations to requests by region or layer, evaluating each distinct zone only once."""

    def prefix_zone(kind: str, rings: DataFrame) -> DataFrame:
        return rings.withColumn("zone", concat_ws(":", lit(kind), "zone"))

    zone_name = when(has_selection_kind(REGION), col("selection.region")).otherwise(
        col("selection.layer")
    )
    zone_requests = requests.filter(has_selection_kind(REGION, GEOMETRY)).select(
        *_SELECTION_COLUMNS, concat_ws(":", "selection.kind", zone_name).alias("zone")
    )
    layers = requests.filter(has_selection_kind(GEOMETRY)).select("selection.layer")
    rings = prefix_zone(REGION, geography.region_rings()).unionByName(
        prefix_zone(GEOMETRY, geography.layer_rings(layers)), allowMissingColumns=True
    )
    rings = rings.join(zone_requests.select("zone"), "zone", "left_semi")
    zone_stations = join_points_to_zones(candidates, rings, geography.systems)
    return lookup_join(
        zone_stations,
        zone_requests,
        ["zone"],
        spread_by=candidates.columns,
        table_rows=num_requests,
    )
