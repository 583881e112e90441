"""Streaming job that builds the station catalog from inventory pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.stations import LISTING_KEY
from gaugeflow.schemas import (
    LONG,
    STATION_ATTRIBUTES,
    STATIONS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.sources.inventory_xml import parse_inventory
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.streaming.base import AggregatingTable, StreamJob, computed_once
from gaugeflow.vocabulary import INVENTORY_KINDS

_CATALOG_SCHEMA = build_schema(
    build_schema(inventory_kind=TEXT),
    STATIONS_SCHEMA,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    reply_id=LONG,
    record_pos=LONG,
)
_RECORD_ORDER_COLUMNS = ["last_seen", "reply_id", "record_pos"]


class CatalogStream(StreamJob):
    """Maintains a catalog with the latest record for every station ever listed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._catalog = AggregatingTable(
            spark, f"{folder}/catalog", _CATALOG_SCHEMA, _get_latest_station_records
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(parse_inventory(batch_df)) as parsed_df:
            valid_df = filter_accepted(parsed_df).withColumns(
                {
                    "first_seen": col("fetched_at"),
                    "last_seen": col("fetched_at"),
                    "record_pos": col("record_pos").cast(LONG),
                }
            )
            self._catalog.merge(_get_latest_station_records(valid_df), batch_id)
            quarantine_rejected(parsed_df, self.folder, "inventory_records", batch_id)

    def result(self) -> DataFrame:
        """Return the catalog; ``listed`` flags stations in the latest inventory of their kind."""
        latest_df = self._catalog.parts.read().groupBy("inventory_kind")
        latest_df = latest_df.agg(F.max("last_seen").alias("latest"))
        catalog_df = lookup_join(
            self._catalog.read(),
            latest_df,
            ["inventory_kind"],
            spread_by=["station_code"],
            table_rows=len(INVENTORY_KINDS),
        )
        is_listed = (col("last_seen") == col("latest")).alias("listed")
        return catalog_df.select(
            *LISTING_KEY, *STATION_ATTRIBUTES, "first_seen", "last_seen", is_listed
        )


def _get_latest_station_records(sightings: DataFrame) -> DataFrame:
    latest_record = max_by(
        struct(*STATION_ATTRIBUTES, *_RECORD_ORDER_COLUMNS),
        struct(*_RECORD_ORDER_COLUMNS),
    )
    return (
        sightings.groupBy(*LISTING_KEY)
        .agg(F.min("first_seen").alias("first_seen"), latest_record.alias("last"))
        .select(*LISTING_KEY, "first_seen", "last.*")
    )
