"""Read a gauge network's input tables with explicit schemas."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow import schemas

TABLE_SCHEMAS = {
    "stations": schemas.STATIONS_SCHEMA,
    "station_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "inventory_replies": schemas.INVENTORY_REPLIES_SCHEMA,
    "observation_pool": schemas.POOL_SCHEMA,
    "fetch_log": schemas.FETCH_LOG_SCHEMA,
    "series_replies": schemas.SERIES_REPLIES_SCHEMA,
    "state_files": schemas.STATE_FILES_SCHEMA,
    "collect_requests": schemas.REQUESTS_SCHEMA,
    "region_outlines": schemas.REGION_OUTLINES_SCHEMA,
    "layer_files": schemas.LAYER_FILES_SCHEMA,
    "cached_readings": schemas.CACHED_READINGS_SCHEMA,
    "survey_layers": schemas.SURVEY_LAYERS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimizer knows its true size."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
