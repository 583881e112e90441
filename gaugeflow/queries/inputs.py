"""Shared inputs and defaults for the built-in jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from gaugeflow.functions.projections import WEB_SYSTEMS
from gaugeflow.operators.geography import Geography
from gaugeflow.operators.selection import select_stations
from gaugeflow.plans.intake import validate_and_resolve_requests
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.geojson import read_layer_files
from gaugeflow.sources.providers import RecordedProvider
from gaugeflow.sources.scratch import new_scratch_path
from gaugeflow.sources.tables import read_table, table_path
from gaugeflow.vocabulary import VARIABLES

NOW = datetime(2024, 2, 20, 12)
HISTORY_START = date(2020, 1, 1)


class Inputs:
    """Accessors for the input tables in ``data_dir`` and common objects built from them."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def positions(self) -> DataFrame:
        return self.stations.select("station_code", "station_type", *POSITION_COLUMNS)

    @property
    def catalogued_series(self) -> DataFrame:
        variable = explode(lit(list(VARIABLES))).alias("variable")
        return self.stations.select("station_code", variable)

    @property
    def snapshots(self) -> DataFrame:
        return self.table("station_snapshots")

    @property
    def pool(self) -> DataFrame:
        return self.table("observation_pool")

    @property
    def log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def replies(self) -> DataFrame:
        return self.table("series_replies")

    @property
    def pages(self) -> DataFrame:
        return self.table("inventory_replies")

    @property
    def requests(self) -> DataFrame:
        return self.table("collect_requests")

    @property
    def geography(self) -> Geography:
        return Geography(
            self.table("region_outlines"), self.table("layer_files"), WEB_SYSTEMS
        )

    @property
    def recorded_provider(self) -> RecordedProvider:
        return RecordedProvider(self.replies, self.pages)

    @property
    def pool_path(self) -> str:
        return table_path(self.data_dir, "observation_pool")

    @property
    def log_path(self) -> str:
        return table_path(self.data_dir, "fetch_log")

    def layer_files(self, path: str | None = None) -> DataFrame:
        """Read paged GeoJSON files from ``path`` if given, otherwise the ``layer_files`` table."""
        return (
            self.table("layer_files")
            if path is None
            else read_layer_files(self.spark, path)
        )

    def archive(self, folder: str) -> Archive:
        """Return an archive in ``folder`` that uses the input pool and log as its base tables."""
        return Archive(
            self.spark, folder, base_pool=self.pool_path, base_log=self.log_path
        )

    def valid_requests(
        self, now: datetime, output_folder: str | None = None
    ) -> DataFrame:
        """Return the valid requests, quarantining invalid ones under ``output_folder`` if given."""
        return validate_and_resolve_requests(
            self.requests, self.geography, now.date(), output_folder
        )

    def demand(self, valid_requests: DataFrame) -> DataFrame:
        """Resolve valid requests against the station catalog."""
        return select_stations(valid_requests, self.stations, self.geography)

    def every_series(self, start: date, end: date) -> DataFrame:
        """Return one row per catalogued station and variable, with the given date range."""
        date_columns = {"start_date": lit(start), "end_date": lit(end)}
        return self.catalogued_series.withColumns(date_columns)


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path on the cluster's shared storage."""
    return new_scratch_path(spark, label) if out_dir is None else str(out_dir)
