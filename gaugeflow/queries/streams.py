"""Replay the input tables through the streaming jobs, stopping and resuming them mid-stream."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.sources.tables import TABLE_SCHEMAS, table_path
from gaugeflow.streaming.base import StreamJob, replay_as_stream
from gaugeflow.streaming.catalog import CatalogStream
from gaugeflow.streaming.fetches import SeriesStateStream, ServiceHealthStream
from gaugeflow.streaming.readings import (
    LatestReadingStream,
    OperationalRainStream,
    PoolStream,
)


def stream_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert raw replies into a pool as they arrive."""
    folder = resolve_output_folder(spark, out_dir, "pool-stream")
    pool_df = _replay_table(
        spark, data_dir, "series_replies", lambda: PoolStream(spark, folder)
    )
    return pool_df.drop("fetched_at")


def stream_station_state(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each series' state and checked ranges as fetch results arrive."""
    folder = resolve_output_folder(spark, out_dir, "state-stream")
    return _replay_table(
        spark, data_dir, "fetch_log", lambda: SeriesStateStream(spark, folder)
    )


def stream_operational_rain(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update operational-day rain totals and heavy-rain alerts as readings are revised."""
    folder = resolve_output_folder(spark, out_dir, "rain-stream")
    open_job = partial(
        OperationalRainStream, spark, folder, Inputs(spark, data_dir).stations
    )
    return _replay_table(spark, data_dir, "observation_pool", open_job)


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW
) -> DataFrame:
    """Track the two latest readings per series and flag series that have stopped reporting."""
    folder = resolve_output_folder(spark, out_dir, "board-stream")
    open_job = partial(LatestReadingStream, spark, folder, lambda: now)
    return _replay_table(spark, data_dir, "observation_pool", open_job)


def stream_service_health(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Monitor error rates in six-hour windows to distinguish service outages from station faults."""
    folder = resolve_output_folder(spark, out_dir, "health-stream")
    return _replay_table(
        spark, data_dir, "fetch_log", lambda: ServiceHealthStream(spark, folder)
    )


def stream_station_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a catalog of every station ever listed, flagging delisted stations."""
    folder = resolve_output_folder(spark, out_dir, "catalog-stream")
    catalog_df = _replay_table(
        spark, data_dir, "inventory_replies", lambda: CatalogStream(spark, folder)
    )
    return catalog_df.drop("state", "municipality", "basin", "subbasin", "river")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, open_job: Callable[[], StreamJob]
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table), TABLE_SCHEMAS[table], open_job
    )
