"""Cache station inventories and refresh them when they expire."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from gaugeflow.errors import InventoryError
from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.operators.stations import (
    LISTING_KEY,
    check_stations,
    get_latest_snapshot,
)
from gaugeflow.schemas import STATIONS_SCHEMA, TEXT, TIMESTAMP, build_schema
from gaugeflow.sources.folders import MultipartTable
from gaugeflow.sources.inventory_xml import parse_active_inventory, parse_full_inventory
from gaugeflow.sources.providers import Provider
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import ACTIVE_INVENTORY, FULL_INVENTORY, INVENTORY_KINDS

logger = logging.getLogger(__name__)

INVENTORY_TTL = timedelta(days=7)

_PARSERS = {
    FULL_INVENTORY: parse_full_inventory,
    ACTIVE_INVENTORY: parse_active_inventory,
}
# The TTL is measured from ``confirmed_at``, when the provider last returned the inventory as current.
_CACHE_SCHEMA = build_schema(
    build_schema(inventory_kind=TEXT),
    STATIONS_SCHEMA,
    fetched_at=TIMESTAMP,
    confirmed_at=TIMESTAMP,
)


class InventoryCache:
    """Caches the full and active inventories in a folder, overwriting each when it is stale.

    ``snapshots`` holds externally cached inventories. If the folder has no fresh inventory of a
    given kind, the latest snapshot of that kind is imported, provided it is still fresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        snapshots: DataFrame | None = None,
        lifetime: timedelta = INVENTORY_TTL,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._snapshots = snapshots
        self._lifetime = lifetime

    def current(
        self,
        provider: Provider | None,
        now: datetime,
        kinds: Sequence[str] = INVENTORY_KINDS,
    ) -> DataFrame:
        """Return one row per inventory kind and station, refreshing stale inventories first.

        The ``refreshed`` column flags the kinds fetched by this call. Raises ``InventoryError`` if
        a fetch is needed while offline (no provider), or if a fetched inventory has no valid
        stations. In both cases the cached inventory is left unchanged.
        """
        inventories = []
        for kind in kinds:
            needs_refresh = not (
                self._is_fresh(self.saved(kind), now) or self._take_over(kind, now)
            )
            if needs_refresh:
                self._fetch(kind, provider, now)
            inventory = self.saved(kind).drop("confirmed_at")
            inventories.append(inventory.withColumn("refreshed", lit(needs_refresh)))
        return reduce(DataFrame.unionByName, inventories)

    def saved(self, kind: str) -> DataFrame:
        """Read the cached inventory, even if it is stale."""
        return self._table(kind).read()

    def _table(self, kind: str) -> MultipartTable:
        return MultipartTable(
            self.spark, f"{self.folder}/inventory/{kind}", _CACHE_SCHEMA
        )

    def _is_fresh(self, stations: DataFrame, now: datetime) -> bool:
        return not stations.filter(
            col("confirmed_at") >= timestamp_ntz_lit(now - self._lifetime)
        ).isEmpty()

    def _take_over(self, kind: str, now: datetime) -> bool:
        if self._snapshots is None:
            return False
        snapshot = get_latest_snapshot(
            self._snapshots.filter(col("inventory_kind") == kind)
        )
        records = check_stations(snapshot).withColumn("confirmed_at", col("fetched_at"))
        if not self._is_fresh(filter_accepted(records), now):
            return False
        quarantine_rejected(records, self.folder, "snapshot_records")
        self._save(kind, records, "record_id")
        return True

    def _fetch(self, kind: str, provider: Provider | None, now: datetime) -> None:
        if provider is None:
            raise InventoryError(
                f"The {kind} inventory is missing or stale and the job is offline"
            )
        logger.info("Fetching the %s inventory", kind)
        raw_inventory = provider.fetch_inventory(self.spark, kind, now)
        is_xml = "payload" in raw_inventory.columns
        records = materialize(
            _PARSERS[kind](raw_inventory) if is_xml else check_stations(raw_inventory)
        )
        quarantine_rejected(records, self.folder, "inventory_records")
        if filter_accepted(records).isEmpty():
            raise InventoryError(f"The new {kind} inventory holds no station")
        order_columns = ["reply_id", "record_pos"] if is_xml else ["record_id"]
        self._save(
            kind,
            records.withColumn("confirmed_at", timestamp_ntz_lit(now)),
            *order_columns,
        )

    def _save(self, kind: str, records: DataFrame, *order_columns: str) -> None:
        desc_order = [desc(column) for column in order_columns]
        self._table(kind).replace(
            top_n_per_group(filter_accepted(records), LISTING_KEY, *desc_order)
        )
