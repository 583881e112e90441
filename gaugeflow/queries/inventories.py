"""Validate, refresh and compare station inventories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.rejects import fail_on_rejects
from gaugeflow.operators.stations import (
    check_stations,
    find_inventory_conflicts,
    build_station_versions,
)
from gaugeflow.plans.inventory import InventoryCache
from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.sources.quarantine import write_by_verdict


def validate_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Normalize cached station records and quarantine those missing a code or coordinates.

    In ``strict`` mode any rejected record fails the job before anything is written.
    """
    records = check_stations(Inputs(spark, data_dir).snapshots)
    if strict:
        fail_on_rejects(records)
    return write_by_verdict(
        records, f"{resolve_output_folder(spark, out_dir, 'stations')}/station_records"
    )


def refresh_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    offline: bool = False,
) -> DataFrame:
    """Return both cached inventories, refreshing any that is missing or over a week old."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "inventory")
    cache = InventoryCache(spark, output_folder, snapshots=inputs.snapshots)
    return cache.current(None if offline else inputs.recorded_provider, now)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build station versions with validity periods (SCD Type 2) from successive snapshots."""
    return build_station_versions(Inputs(spark, data_dir).snapshots)


def inventory_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between the two inventories that affect station selection."""
    return find_inventory_conflicts(Inputs(spark, data_dir).snapshots)
