"""End-to-end experiment lifecycle: download, publish and read."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from gaugeflow.errors import GaugeflowError, ValidationError
from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.operators.backfill import DEFAULT_POLICY, FetchPolicy, summarize_requests
from gaugeflow.operators.geography import Geography
from gaugeflow.operators.rejects import filter_accepted, fail_on_rejects
from gaugeflow.operators.requests import check_requests, required_inventory_kind
from gaugeflow.operators.selection import select_stations
from gaugeflow.plans.collect import Collector
from gaugeflow.plans.intake import Region, Request, build_request_table
from gaugeflow.plans.inventory import INVENTORY_TTL, InventoryCache
from gaugeflow.plans.publish import StorePublisher
from gaugeflow.plans.repair import repair_holes
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.file_cache import FileCache
from gaugeflow.sources.providers import Provider
from gaugeflow.sources.quarantine import quarantine_new_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.state_json import parse_state_files, extract_saved_state
from gaugeflow.sources.stores import Stores
from gaugeflow.vocabulary import RAIN, TELEMETRIC


@dataclass(frozen=True)
class Workspace:
    """A folder of experiments that share station inventories, a readings pool and a fetch log.

    Attributes:
        provider: The data provider. If None, the workspace is offline.
        geography: The regions and layers that requests can reference.
        base_pool: Existing readings, as a Parquet path or a DataFrame, read in place.
        base_log: An existing fetch log, as a Parquet path or a DataFrame, read in place.
        snapshots: Previously cached inventory snapshots.
        batch_size: Number of provider calls between writes.
        clock: Returns the local time. Called once per job.
        period_months: Store period length in months. If None, it is derived from the store size.
    """

    spark: SparkSession
    folder: str
    provider: Provider | None = None
    geography: Geography | None = None
    base_pool: DataFrame | str | None = None
    base_log: DataFrame | str | None = None
    snapshots: DataFrame | None = None
    policy: FetchPolicy = DEFAULT_POLICY
    inventory_lifetime: timedelta = INVENTORY_TTL
    batch_size: int | None = None
    clock: Callable[[], datetime] = datetime.now
    period_months: int | None = None

    @property
    def archive(self) -> Archive:
        """The shared readings pool and fetch log."""
        return Archive(
            self.spark, self.folder, base_pool=self.base_pool, base_log=self.base_log
        )

    @property
    def inventories(self) -> InventoryCache:
        """The shared station inventories."""
        return InventoryCache(
            self.spark,
            self.folder,
            snapshots=self.snapshots,
            lifetime=self.inventory_lifetime,
        )

    @property
    def stores(self) -> Stores:
        """The experiments' published stores."""
        return Stores(
            self.spark, f"{self.folder}/stores", period_months=self.period_months
        )

    def collector(
        self, *, refresh: bool = False, backfill_active: bool = False
    ) -> Collector:
        """Create a collector for the shared archive, OR-ing the flags with the policy's own."""
        if self.provider is None:
            raise GaugeflowError("The workspace is offline: it has no provider")
        policy = replace(
            self.policy,
            refresh=refresh or self.policy.refresh,
            backfill_active=backfill_active or self.policy.backfill_active,
        )
        return Collector(self.archive, self.provider, policy, self.batch_size)

    def experiment(self, name: str, /, **requests: Request) -> "Experiment":
        """Create an experiment from named requests, which run in the order given."""
        return Experiment(self, name, requests)

    def adopt_file_cache(self, cache: FileCache | str) -> None:
        """Import a file-per-station cache (or its folder) so that its data is not refetched.

        Corrupt state files and files left by interrupted writes are treated as missing and recorded
        in the quarantine. The import is idempotent and does not modify the source cache.
        """
        if not isinstance(cache, FileCache):
            cache = FileCache.in_folder(self.spark, cache)
        state_files = materialize(parse_state_files(cache.state_files))
        quarantine_new_rejected(state_files, self.folder, "state_files", "file_path")
        partial_files = cache.leftovers.withColumn(
            "reject_reason", lit("unfinished_write")
        )
        quarantine_new_rejected(
            partial_files, self.folder, "leftover_files", "file_path"
        )
        readings = cache.readings.withColumn(
            "fetched_at", timestamp_ntz_lit(self.clock())
        )
        self.archive.adopt(readings, *extract_saved_state(state_files))

    def repair(self, stations: DataFrame | None = None) -> DataFrame:
        """Refetch days incorrectly logged as having data. See `repair_holes`."""
        return repair_holes(self.collector(), self.clock(), stations)

    def probe(
        self, stations: DataFrame, *, variable: str = RAIN, days: int = 30
    ) -> DataFrame:
        """Check which stations have recently reported a variable."""
        return self.collector().probe(
            stations, self.clock(), variable=variable, days=days
        )


@dataclass(frozen=True)
class Experiment:
    """Named requests that are collected together and published as one store."""

    workspace: Workspace
    name: str
    requests: Mapping[str, Request]

    def __post_init__(self) -> None:
        if not self.requests:
            raise ValidationError(f"Experiment {self.name} needs at least one request")

    @property
    def store_path(self) -> str:
        """The store's folder, which stays the same as a live experiment grows."""
        return self.workspace.stores.path(self.name)

    def download(
        self, *, refresh: bool = False, backfill_active: bool = False
    ) -> DataFrame:
        """Fetch missing data and return a summary for each request.

        See ``FetchPolicy`` for ``refresh`` and ``backfill_active``.
        """
        collector = self.workspace.collector(
            refresh=refresh, backfill_active=backfill_active
        )
        resolved = self._resolve()
        fetches = collector.serve(resolved.demand, resolved.now)
        return summarize_requests(resolved.valid, resolved.demand, fetches)

    def publish(self, *, overwrite: bool = False) -> str:
        """Sync the store with the pool and return its path, without calling the provider."""
        return self._publish(self._resolve(offline=True), overwrite=overwrite)

    def run(self, *, refresh: bool = False, fetch_from: date | None = None) -> str:
        """Download, publish and return the store's path.

        Days before ``fetch_from`` are not fetched and are published from existing pool data.
        """
        resolved = self._resolve()
        start = greatest("start_date", lit(fetch_from))
        demand = resolved.demand.filter(start <= col("end_date")).withColumn(
            "start_date", start
        )
        self.workspace.collector(refresh=refresh).serve(demand, resolved.now)
        return self._publish(resolved, overwrite=False)

    def open(
        self,
        table: str | None = None,
        *,
        station_code: str | None = None,
        variable: str | None = None,
    ) -> DataFrame | dict[str, DataFrame]:
        """Read the ``stations`` or ``observations`` table, or both as a dict keyed by name."""
        stores = self.workspace.stores
        return stores.open(
            self.name, table, station_code=station_code, variable=variable
        )

    def _resolve(self, *, offline: bool = False) -> "_Resolved":
        workspace = self.workspace
        now = self.workspace.clock()
        geography = workspace.geography or Geography.of(workspace.spark)
        requests = build_request_table(workspace.spark, self.name, self.requests)
        checked_requests = materialize(check_requests(requests, geography, now.date()))
        fail_on_rejects(checked_requests)
        valid_requests = filter_accepted(checked_requests)
        kinds = valid_requests.agg(
            sort_array(collect_set(required_inventory_kind()))
        ).first()[0]
        stations = workspace.inventories.current(
            None if offline else workspace.provider, now, kinds
        )
        demand = materialize(select_stations(valid_requests, stations, geography))
        return _Resolved(now, valid_requests, stations, demand)

    def _publish(self, resolved: "_Resolved", *, overwrite: bool) -> str:
        workspace = self.workspace
        stores = replace(workspace.stores, only=self.name)
        publisher = StorePublisher(
            stores, resolved.valid, resolved.demand, resolved.stations
        )
        publisher.publish(workspace.archive, resolved.now, overwrite=overwrite)
        return self.store_path


@dataclass(frozen=True)
class _Resolved:
    """An experiment's validated requests and selected stations as of ``now``."""

    now: datetime
    valid: DataFrame
    stations: DataFrame
    demand: DataFrame


def collect_regional_rain(
    workspace: Workspace,
    region: str = "RJ",
    start: date | None = None,
    end: date | None = None,
    *,
    refresh: bool = False,
) -> Experiment:
    """Collect and publish a region's telemetric rainfall, by default as a live run from yesterday.

    A live run extends the region's live store and preserves its earliest published start date.
    Only days from ``start`` onward are fetched. An unknown region or invalid dates raise
    ``ValidationError`` before anything is fetched.
    """
    name = f"{region}-telemetric-rain"
    today = workspace.clock().date()
    store_start = start = start or today - timedelta(days=1)
    if end is not None:
        name = f"{name}-{start}-{end}"
    elif start <= today:
        store_start = min(start, workspace.stores.first_date(name) or start)
    request = Request(
        start=store_start, end=end, station_type=TELEMETRIC, selection=Region(region)
    )
    experiment = workspace.experiment(name, rain=request)
    experiment.run(refresh=refresh, fetch_from=start)
    return experiment
