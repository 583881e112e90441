"""Publish, update and read the experiments' stores."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from gaugeflow.operators.joins import bounded_task_count, lookup_join
from gaugeflow.operators.readings import current_readings, number_readings
from gaugeflow.operators.selection import select_stations
from gaugeflow.operators.stations import get_latest_snapshot, deduplicate_stations
from gaugeflow.plans.ingest import ingest
from gaugeflow.plans.publish import (
    StorePublisher,
    summarize_period_changes,
    summarize_store_changes,
    summarize_stored_stations,
)
from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.schemas import READING_KEY_COLUMNS, STATION_ATTRIBUTES
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.stores import OBSERVATIONS_TABLE, STATIONS_TABLE, Stores
from gaugeflow.vocabulary import FLOW, FULL_INVENTORY, RAIN


def materialize_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    overwrite: bool = False,
) -> DataFrame:
    """Build every experiment's store from the pool, offline, and summarize each stored station."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stores")
    stores, publisher = _build_publisher(inputs, folder, now)
    publisher.publish(
        Archive(spark, folder, base_pool=inputs.pool_path), now, overwrite=overwrite
    )
    return summarize_stored_stations(stores)


def update_stale_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Merge new replies into the pool, update the affected stores and summarize the changes."""
    return summarize_store_changes(
        *_build_and_update_stores(Inputs(spark, data_dir), out_dir, now)
    )


def changed_store_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Update the stores with new replies and list the periods that consumers must reload."""
    return summarize_period_changes(
        *_build_and_update_stores(Inputs(spark, data_dir), out_dir, now)
    ).drop("removed")


def follow_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Update the stores from the current catalog to the latest full inventory, period by period.

    Readings are added for stations that joined an experiment and removed for those that left it.
    Renaming a station, or moving it within a selection, does not rewrite any period.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stores")
    stores = Stores(spark, f"{folder}/stores")
    valid_requests_df = inputs.valid_requests(now, folder)
    archive = Archive(spark, folder, base_pool=inputs.pool_path)

    def publish_stores(catalog_df: DataFrame) -> None:
        demand_df = materialize(
            select_stations(valid_requests_df, catalog_df, inputs.geography)
        )
        StorePublisher(stores, valid_requests_df, demand_df, catalog_df).publish(
            archive, now
        )

    publish_stores(inputs.stations)
    previous_versions = stores.current_versions()
    latest_df = get_latest_snapshot(
        inputs.snapshots.filter(col("inventory_kind") == FULL_INVENTORY)
    )
    publish_stores(
        materialize(
            deduplicate_stations(latest_df).select("station_code", *STATION_ATTRIBUTES)
        )
    )
    return summarize_period_changes(stores, previous_versions)


def open_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    overwrite: bool = False,
) -> DataFrame:
    """Write a single store for the whole network and read it back with each kind of filter."""
    inputs = Inputs(spark, data_dir)
    store_name = "whole-network"
    stores = Stores(spark, f"{resolve_output_folder(spark, out_dir, 'stores')}/stores")
    pool_df = inputs.pool
    readings_df = current_readings(pool_df)
    stores.write(
        store_name,
        inputs.stations,
        readings_df,
        built_at=now,
        overwrite=overwrite,
        keys=pool_df,
    )

    tables = stores.open(store_name, ordered=False)
    reading_counts_df = tables[OBSERVATIONS_TABLE].groupBy("station_code").count()
    top_station = reading_counts_df.orderBy(desc("count"), "station_code").first()
    station_code = top_station["station_code"] if top_station else ""
    filters = {
        "by_variable": {"variable": FLOW},
        "by_station": {"station_code": station_code},
        "by_both": {"station_code": station_code, "variable": RAIN},
        "no_match": {"variable": "snow"},
    }

    def read_filtered(read_name: str) -> DataFrame:
        df = stores.open(
            store_name, OBSERVATIONS_TABLE, ordered=False, **filters[read_name]
        )
        return df.withColumn("read_name", lit(read_name))

    numbered_df = number_readings(
        reduce(DataFrame.union, map(read_filtered, filters)), per=["read_name"]
    )
    names_df = tables[STATIONS_TABLE].select("station_code", "name")
    enriched_df = lookup_join(
        numbered_df, names_df, ["station_code"], "left", spread_by=["datetime"]
    )
    sort_columns = ["read_name", *READING_KEY_COLUMNS]
    output_df = enriched_df.select(*sort_columns, "value", "reading_no", "name")
    partitioned_df = output_df.repartitionByRange(
        bounded_task_count(tables[OBSERVATIONS_TABLE]), *sort_columns
    )
    return partitioned_df.sortWithinPartitions(*sort_columns)


def _build_and_update_stores(
    inputs: Inputs, out_dir: str | None, now: datetime
) -> tuple[Stores, list[str]]:
    """Build the stores, update them from the replies, and return them with their prior versions."""
    folder = resolve_output_folder(inputs.spark, out_dir, "stores")
    stores, publisher = _build_publisher(inputs, folder, now)
    archive = Archive(inputs.spark, folder, base_pool=inputs.pool_path)
    publisher.publish(archive, now)
    previous_versions = stores.current_versions()
    ingest(archive, inputs.replies)
    publisher.publish(archive, now)
    return stores, previous_versions


def _build_publisher(
    inputs: Inputs, folder: str, now: datetime
) -> tuple[Stores, StorePublisher]:
    stores = Stores(inputs.spark, f"{folder}/stores")
    valid_requests_df = inputs.valid_requests(now, folder)
    return stores, StorePublisher(
        stores,
        valid_requests_df,
        materialize(inputs.demand(valid_requests_df)),
        inputs.stations,
    )
