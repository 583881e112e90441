"""Validation, deduplication and version history for station records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, struct, when

from gaugeflow.functions.text import first_failed_check, is_blank, strip
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.schemas import POSITION_COLUMNS, STATION_ATTRIBUTES
from gaugeflow.vocabulary import ACTIVE_INVENTORY, FULL_INVENTORY, TELEMETRIC

SNAPSHOT_KEY = ["inventory_kind", "fetched_at"]
LISTING_KEY = ["inventory_kind", "station_code"]


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range. Null and NaN coordinates are invalid."""
    return is_in_box(south=-90, north=90, west=-180, east=180)


def is_in_box(*, south: float, north: float, west: float, east: float) -> Column:
    """Check whether the position is within a bounding box, inclusive of all four edges."""
    return col("latitude").between(south, north) & col("longitude").between(west, east)


def filter_by_type(stations: DataFrame, station_type: str) -> DataFrame:
    """Return the stations of the given type."""
    return stations.filter(col("station_type") == station_type)


def check_stations(records: DataFrame) -> DataFrame:
    """Trim station codes and set ``reject_reason`` on invalid records."""
    reason = first_failed_check(
        blank_code=~is_blank("station_code"), bad_coordinates=has_valid_coordinates()
    )
    trimmed = records.withColumn("station_code", strip("station_code"))
    return trimmed.withColumn("reject_reason", reason)


def get_latest_snapshot(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Return the rows with the latest ``fetched_at`` for each inventory kind."""
    latest = df.groupBy("inventory_kind").agg(F.max("fetched_at").alias("fetched_at"))
    return lookup_join(
        df, latest, SNAPSHOT_KEY, "left_semi", spread_by=[id_col], table_rows=2
    )


def deduplicate_stations(snapshots: DataFrame) -> DataFrame:
    """Keep the last valid record for each snapshot and station code."""
    valid_records = filter_accepted(check_stations(snapshots))
    return top_n_per_group(
        valid_records, [*SNAPSHOT_KEY, "station_code"], desc("record_id")
    ).drop("place")


def build_station_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station history, with one row per run of consecutive unchanged snapshots.

    Each window partition has at most one row per snapshot, even if station codes are duplicated.
    """
    snapshot_window = Window.partitionBy("inventory_kind").orderBy("fetched_at")
    timeline = snapshots.select(*SNAPSHOT_KEY).distinct()
    timeline = timeline.withColumn(
        "next_snapshot", lead("fetched_at").over(snapshot_window)
    )
    records = lookup_join(
        deduplicate_stations(snapshots),
        timeline,
        SNAPSHOT_KEY,
        spread_by=["station_code"],
    )

    station_window = Window.partitionBy(*LISTING_KEY).orderBy("fetched_at")
    attributes = struct(*STATION_ATTRIBUTES)
    next_seen_at = lead("fetched_at").over(station_window)
    ended_by = when(~next_seen_at.eqNullSafe(col("next_snapshot")), "removed").when(
        lead(attributes).over(station_window) != attributes, "changed"
    )
    is_new_version = lag(col("ended_by").isNotNull(), 1, True).over(station_window)
    return (
        records.withColumn("ended_by", ended_by)
        .withColumn("opened_at", when(is_new_version, col("fetched_at")))
        .withColumn("valid_from", F.max("opened_at").over(station_window))
        .filter(col("ended_by").isNotNull() | col("next_snapshot").isNull())
        .withColumnRenamed("next_snapshot", "valid_to")
        .select(*LISTING_KEY, "valid_from", "valid_to", "ended_by", *STATION_ATTRIBUTES)
    )


def find_inventory_conflicts(snapshots: DataFrame) -> DataFrame:
    """Return the stations that are inconsistent between the latest full and active inventories."""
    latest_records = deduplicate_stations(get_latest_snapshot(snapshots))

    def pivot_column(kind: str, column: str) -> Column:
        return F.max(when(col("inventory_kind") == kind, col(column)))

    pivoted = latest_records.groupBy("station_code").agg(
        pivot_column(FULL_INVENTORY, "station_type").alias("full_type"),
        *[
            pivot_column(FULL_INVENTORY, axis).alias(f"full_{axis}")
            for axis in POSITION_COLUMNS
        ],
        *[
            pivot_column(ACTIVE_INVENTORY, axis).alias(f"active_{axis}")
            for axis in POSITION_COLUMNS
        ],
    )
    is_active = col("active_latitude").isNotNull()
    is_telemetric = col("full_type").eqNullSafe(TELEMETRIC)
    latitude_differs = col("full_latitude") != col("active_latitude")
    longitude_differs = col("full_longitude") != col("active_longitude")
    problem = (
        when(col("full_latitude").isNull(), "only_active")
        .when(is_telemetric & ~is_active, "not_active")
        .when(is_active & ~is_telemetric, "type_differs")
        .when(latitude_differs | longitude_differs, "position_differs")
    )
    report = pivoted.select(
        "station_code", problem.alias("problem"), *pivoted.columns[1:]
    )
    return report.filter(col("problem").isNotNull())
