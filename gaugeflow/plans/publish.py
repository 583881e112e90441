"""Build all experiment stores from the pool, without calling the provider."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeflow.functions.times import in_row_date_range, timestamp_ntz_lit
from gaugeflow.operators.intervals import (
    range_envelope_aggregates,
    merge_ranges,
    subtract_ranges,
)
from gaugeflow.operators.joins import lookup_join, repartition_across_cores
from gaugeflow.operators.layout import sample_for_range_bounds
from gaugeflow.operators.readings import (
    drop_incomplete_readings,
    sum_positive_values,
    recency_rank,
    within_windows,
)
from gaugeflow.operators.requests import summarize_experiment_coverage, selector_labels
from gaugeflow.operators.revisions import change_kind
from gaugeflow.operators.selection import get_experiment_stations
from gaugeflow.operators.skipping import prune_pool
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    READING_KEY_COLUMNS,
    SERIES_KEY_COLUMNS,
    STATION_ATTRIBUTES,
)
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.stores import (
    LANE_SERIES_KEY,
    MANIFEST_TABLE,
    MANIFEST_COVERAGE_FIELDS,
    MANIFEST_REQUEST_FIELDS,
    OBSERVATIONS_TABLE,
    PERIOD_KEY,
    SEEN_TO_MANIFEST_FIELDS,
    STATION_WINDOW_FIELDS,
    STATIONS_TABLE,
    Stores,
)

logger = logging.getLogger(__name__)

_STORE_STATION_KEY = ["experiment", "station_code"]
_STORE_SERIES_KEY = ["experiment", *SERIES_KEY_COLUMNS]
_STORE_READING_KEY = ["experiment", *READING_KEY_COLUMNS]
_CANDIDATE_COLUMNS = [*_STORE_READING_KEY, "value", "recency", "earlier"]


class StorePublisher:
    """Incrementally syncs stores with a pool, given valid requests and their resolved ``demand``.

    Each store tracks the pool parts it has processed and the date ranges it covers per series.
    An update upserts unprocessed rows, deletes rows that are no longer requested, and rewrites
    only the affected periods. The cost of a new reading, an added or removed station, an edited
    request or a new base pool file is therefore proportional to the data it changes. A store is
    fully rebuilt only if the base pool has changed in any other way, or if the store's size
    requires a different period length.
    """

    def __init__(
        self,
        stores: Stores,
        valid_requests: DataFrame,
        demand: DataFrame,
        stations: DataFrame,
    ) -> None:
        demand_by_station = repartition_across_cores(demand, _STORE_STATION_KEY)
        store_stations = get_experiment_stations(demand_by_station, stations).select(
            *_STORE_STATION_KEY, *STATION_ATTRIBUTES
        )
        windows = sort_array(collect_list(struct(*STATION_WINDOW_FIELDS))).alias(
            "windows"
        )
        station_windows = (
            merge_ranges(demand_by_station, _STORE_SERIES_KEY)
            .groupBy(*_STORE_STATION_KEY)
            .agg(windows)
        )
        self._stores = stores
        self._descriptions = _descriptions(valid_requests)
        self._selected = demand.select("experiment", "request_id", "station_code")
        self._stations = materialize(
            store_stations.join(station_windows, _STORE_STATION_KEY)
        )

    def publish(
        self, archive: Archive, now: datetime, *, overwrite: bool = False
    ) -> int:
        """Write missing or stale stores, or rebuild all if ``overwrite``, and return the count."""
        plan = materialize(self._plan(archive, overwrite))
        (
            rebuild_count,
            reselected_count,
            extended_count,
            min_seen_part,
            min_seen_time,
        ) = plan.agg(
            *map(count_if, ("afresh", "reselected", "grown")),
            F.min(when(col("lags"), col("seen_part"))),
            F.min(when(col("lacks_files"), col("seen_time"))),
        ).first()

        incremental_sources = []
        if min_seen_part is not None:
            windows = materialize(self._seen_days(plan.filter("lags")))
            candidates = _get_pool_candidates(
                archive.pool_after(min_seen_part), windows
            )
            incremental_sources.append(
                candidates.filter(col("part") > col("seen_part"))
            )
        if min_seen_time is not None:
            windows = materialize(self._seen_days(plan.filter("lacks_files")))
            candidates = _get_pool_candidates(
                archive.base_after(min_seen_time), windows
            )
            incremental_sources.append(
                candidates.filter(col("file_time") > col("seen_time"))
            )
        if extended_count:
            windows = materialize(self._new_days(plan.filter("grown")))
            incremental_sources.append(_get_pool_candidates(archive.pool(), windows))
        if reselected_count:
            requested_windows, stored_windows = (
                _explode_windows(
                    stations.join(plan.filter("reselected"), "experiment", "left_semi")
                )
                for stations in (self._stations, self._stores.read(STATIONS_TABLE))
            )
            added_windows = materialize(
                subtract_ranges(requested_windows, stored_windows, _STORE_SERIES_KEY)
            )
            removed_windows = subtract_ranges(
                stored_windows, requested_windows, _STORE_SERIES_KEY
            )
            incremental_sources.append(
                _get_pool_candidates(archive.pool(), added_windows)
            )

        stale_stores = plan.filter("afresh")
        sources = []
        samples = []
        update_count = 0
        if rebuild_count:
            pool = archive.pool()
            windows = materialize(self._windows_for(stale_stores))
            sources.append(_get_pool_candidates(pool, windows))
            samples.append(_sample_candidate_keys(pool, windows))
        if incremental_sources:
            new_rows = materialize(_union_all(incremental_sources))
            affected_periods = self._stores.with_periods(
                new_rows, self._stations
            ).select(*PERIOD_KEY)
            if reselected_count:
                affected_periods = affected_periods.union(
                    self._periods_holding(removed_windows, plan)
                )
            affected_periods = materialize(affected_periods.distinct())
            stores_to_update = _drop_replaced_periods(plan, affected_periods)
            if update_count := stores_to_update.count():
                stored_rows = self._held_in(plan, affected_periods)
                sources += [
                    new_rows,
                    (
                        self._still_wanted(stored_rows)
                        if reselected_count
                        else stored_rows
                    ),
                ]
                samples += [
                    sample_for_range_bounds(new_rows),
                    sample_for_range_bounds(stored_rows),
                ]
                stale_stores = stale_stores.unionByName(stores_to_update)

        logger.info("Building %d stores and updating %d", rebuild_count, update_count)
        if sources:
            manifests = stale_stores.withColumn("built_at", timestamp_ntz_lit(now))
            # Sampling a base pool that was passed as a DataFrame would recompute it.
            sample_keys = (
                _union_all(samples, _STORE_READING_KEY)
                if archive.is_stored() or not rebuild_count
                else None
            )
            self._write(manifests, _union_all(sources), sample_keys)
        if incremental_sources:
            progress_columns = {
                name: col(field) for name, field in SEEN_TO_MANIFEST_FIELDS.items()
            }
            unchanged_stores = plan.join(stale_stores, "experiment", "left_anti")
            self._stores.note_progress(unchanged_stores.withColumns(progress_columns))
        return rebuild_count + update_count

    def _plan(self, archive: Archive, overwrite: bool) -> DataFrame:
        """Return each store's next manifest, saved progress and staleness flags.

        ``afresh`` means a full rebuild is needed. Otherwise, these flags may be set:

        - ``reselected``: the store's requests or stations have changed.
        - ``grown``: a live store's date range has been extended.
        - ``lags``: the pool has unprocessed parts.
        - ``lacks_files``: the base pool has unprocessed files.
        """
        row_hash = xxhash64(to_json(struct("*"))).alias("hash")
        inputs = (self._stations.drop("windows"), self._selected)
        hashes = reduce(
            DataFrame.union, [df.select("experiment", row_hash) for df in inputs]
        )
        selection_hashes = hashes.groupBy("experiment").agg(
            bit_xor("hash").alias("members")
        )
        progress = self._stores.progress().withColumnRenamed(
            "signature", "seen_signature"
        )
        base = archive.base_history(progress.agg(collect_set("seen_time")).first()[0])
        base_fingerprints = map_from_arrays(
            lit(list(base.marks)), lit(list(base.marks.values()))
        )
        manifest_columns = {
            "basis": xxhash64(lit(archive.identity()), "months"),
            "signature": xxhash64(to_json("requests"), "members"),
            "pool_part": lit(archive.last_part()).cast("long"),
            "base_time": lit(base.latest).cast("long"),
            "base_mark": lit(base.marks[base.latest]).cast("long"),
        }
        same_files = base_fingerprints.cast("map<long, long>")[col("seen_time")] == col(
            "seen_mark"
        )
        same_pool = same_files & (col("seen_part") <= col("pool_part"))
        is_incremental = same_pool.eqNullSafe(True) & (not overwrite)
        new_days = datediff("coverage.end_date", "seen_until")
        same_selection = (col("signature") == col("seen_signature")) & (new_days >= 0)
        status_columns = {
            "afresh": ~is_incremental,
            "reselected": is_incremental & ~same_selection,
            "grown": is_incremental & same_selection & (new_days > 0),
            "lags": is_incremental & (col("seen_part") < col("pool_part")),
            "lacks_files": is_incremental & (col("seen_time") < col("base_time")),
            "periods": when(is_incremental, col("periods")),
        }
        return (
            self._descriptions.join(selection_hashes, "experiment", "left")
            .join(self._stores.layouts(self._stations), "experiment", "left")
            .withColumns(manifest_columns)
            .join(progress, ["experiment", "basis"], "left")
            .withColumns(status_columns)
        )

    def _windows_for(self, plan: DataFrame) -> DataFrame:
        """Return the planned stores' requested date windows, joined with each store's progress."""
        progress = plan.select("experiment", "grown", *SEEN_TO_MANIFEST_FIELDS)
        return _explode_windows(self._stations).join(progress, "experiment")

    def _seen_days(self, plan: DataFrame) -> DataFrame:
        """Return the planned stores' windows, excluding `_new_days`, which are read in full anyway."""
        end = least("end_date", when(col("grown"), col("seen_until")))
        windows = self._windows_for(plan).withColumn("end_date", end)
        return windows.filter(col("start_date") <= col("end_date"))

    def _new_days(self, plan: DataFrame) -> DataFrame:
        """Return the planned stores' windows, clipped to dates after the last processed day."""
        start = greatest("start_date", date_add("seen_until", 1))
        windows = self._windows_for(plan).withColumn("start_date", start)
        return windows.filter(col("start_date") <= col("end_date"))

    def _periods_holding(self, windows: DataFrame, plan: DataFrame) -> DataFrame:
        """Return the ``PERIOD_KEY`` of each stored row in ``windows``, pruning out-of-range periods."""
        windows = materialize(windows)
        date_bounds = windows.groupBy("experiment", "variable").agg(
            *range_envelope_aggregates()
        )
        periods = (
            plan.select("experiment", "months", inline("periods"))
            .join(date_bounds, ["experiment", "variable"])
            .filter(col("period") <= col("end_date"))
            .filter(add_months("period", col("months")) > col("start_date"))
        )
        stored_rows = prune_pool(self._stores.read_periods(periods), windows)
        return _filter_to_windows(stored_rows, windows).select(*PERIOD_KEY)

    def _held_in(self, plan: DataFrame, affected_periods: DataFrame) -> DataFrame:
        """Read the planned stores' rows in the affected periods, copying ``value`` to ``earlier``."""
        periods = plan.select("experiment", inline("periods")).join(
            affected_periods, PERIOD_KEY, "left_semi"
        )
        return self._stores.read_periods(periods).withColumn("earlier", col("value"))

    def _still_wanted(self, stored_rows: DataFrame) -> DataFrame:
        return _filter_to_windows(
            stored_rows, materialize(_explode_windows(self._stations))
        )

    def _write(
        self, manifests: DataFrame, candidates: DataFrame, sample_keys: DataFrame | None
    ) -> None:
        stations = self._stations.join(manifests, "experiment", "left_semi")
        observations = _select_latest_candidates(
            self._stores.in_lanes(candidates, self._stations, sample_keys)
        )
        self._stores.write_all(manifests, stations, observations)


def summarize_stored_stations(stores: Stores) -> DataFrame:
    """Return variable and reading counts, time range and value sum per experiment and station."""
    station_stats = (
        stores.read(OBSERVATIONS_TABLE)
        .groupBy(*_STORE_STATION_KEY)
        .agg(
            count_distinct("variable").alias("variables"),
            count("*").alias("readings"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
            sum_positive_values().alias("value_sum"),
        )
    )
    stations = stores.read(STATIONS_TABLE).select(
        *_STORE_STATION_KEY, "name", "station_type"
    )
    return stations.join(station_stats, _STORE_STATION_KEY, "left").fillna(
        0, ["variables", "readings", "value_sum"]
    )


def summarize_period_changes(stores: Stores, previous_versions: list[str]) -> DataFrame:
    """Summarize changes per ``PERIOD_KEY``, assuming a single publish since ``previous_versions``.

    Each row has the period's ``readings`` count, a ``rewritten`` flag, and the number of readings
    ``added``, ``revised`` and ``removed``. An emptied period is reported with zero readings. A full
    rebuild counts all old readings as removed and all new ones as added. Only manifests are read.
    """
    previous_periods = stores.periods(previous_versions).select(
        *PERIOD_KEY, col("build").alias("earlier"), col("readings").alias("held")
    )
    is_rewritten = ~col("build").eqNullSafe(col("earlier"))
    readings = zeroifnull("readings")
    added, revised = (
        zeroifnull(when(is_rewritten, col(name))) for name in ("added", "revised")
    )
    joined = stores.periods().join(previous_periods, PERIOD_KEY, "full")
    return joined.select(
        *PERIOD_KEY,
        readings.alias("readings"),
        is_rewritten.alias("rewritten"),
        added.alias("added"),
        revised.alias("revised"),
        (zeroifnull("held") + added - readings).alias("removed"),
    )


def summarize_store_changes(stores: Stores, previous_versions: list[str]) -> DataFrame:
    """Aggregate `summarize_period_changes` per store, including empty stores."""
    count_columns = ("readings", "added", "revised", "removed")
    readings_after, added, revised, removed = (
        zeroifnull(F.sum(name)) for name in count_columns
    )
    return (
        stores.read(MANIFEST_TABLE)
        .join(summarize_period_changes(stores, previous_versions), "experiment", "left")
        .groupBy("experiment")
        .agg(
            (readings_after - added + removed).alias("readings_before"),
            readings_after.alias("readings_after"),
            added.alias("added"),
            revised.alias("revised"),
            (added + revised + removed > 0).alias("changed"),
        )
    )


def _explode_windows(stations: DataFrame) -> DataFrame:
    return stations.select(*_STORE_STATION_KEY, inline("windows"))


def _get_pool_candidates(pool: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the pool rows within the stores' windows as candidates with a null ``earlier`` value."""
    candidate_columns = {
        "recency": recency_rank(pool),
        "earlier": lit(None).cast("double"),
    }
    return within_windows(drop_incomplete_readings(pool), windows).withColumns(
        candidate_columns
    )


def _sample_candidate_keys(pool: DataFrame, windows: DataFrame) -> DataFrame:
    """Sample the key distribution of `_get_pool_candidates`, joining only the sampled rows."""
    sample_keys = sample_for_range_bounds(
        prune_pool(pool, windows, dated=True).select(*READING_KEY_COLUMNS)
    )
    return sample_keys.join(windows, SERIES_KEY_COLUMNS).filter(in_row_date_range())


def _select_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the latest candidate per reading and classify its change from the stored value.

    The store's write order already makes a reading's candidates adjacent, so each task
    deduplicates with a single sort and needs no hash table.
    """
    series_window = Window.partitionBy(*LANE_SERIES_KEY).orderBy("datetime", "recency")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timestamp = col("datetime")
    stored_value = col("earlier")
    last_stored_timestamp = F.max(when(stored_value.isNotNull(), timestamp)).over(
        running_window
    )
    dedup_columns = {
        "earlier": when(
            last_stored_timestamp == timestamp,
            last(stored_value, ignorenulls=True).over(running_window),
        ),
        "is_newest": ~lead(timestamp).over(series_window).eqNullSafe(timestamp),
    }
    return (
        candidates.withColumns(dedup_columns)
        .filter("is_newest")
        .withColumn("change_kind", change_kind())
    )


def _union_all(
    sources: list[DataFrame], columns: list[str] = _CANDIDATE_COLUMNS
) -> DataFrame:
    return reduce(DataFrame.union, [df.select(*columns) for df in sources])


def _filter_to_windows(stored_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the stored rows that fall within one of their store's date windows."""
    joined = lookup_join(
        stored_rows, windows, _STORE_SERIES_KEY, spread_by=["datetime"]
    )
    return joined.filter(in_row_date_range())


def _drop_replaced_periods(plan: DataFrame, affected_periods: DataFrame) -> DataFrame:
    """Return the planned stores that need a new version, with the affected periods removed."""

    def is_unaffected(entry: Column) -> Column:
        key = struct(
            entry["period"].alias("period"), entry["variable"].alias("variable")
        )
        return ~array_contains("touched", key).eqNullSafe(True)

    affected_keys = collect_list(struct("period", "variable")).alias("touched")
    return (
        plan.join(
            affected_periods.groupBy("experiment").agg(affected_keys),
            "experiment",
            "left",
        )
        .filter(col("reselected") | col("touched").isNotNull())
        .withColumn("periods", F.filter("periods", is_unaffected))
        .drop("touched")
    )


def _descriptions(valid_requests: DataFrame) -> DataFrame:
    """Build each manifest's ``requests`` and ``coverage``. Live requests have a null end date."""
    requests = (
        valid_requests.withColumn("selectors", selector_labels())
        .withColumn("end_date", when(~col("is_live"), col("end_date")))
        .groupBy("experiment")
        .agg(
            sort_array(collect_list(struct(*MANIFEST_REQUEST_FIELDS))).alias("requests")
        )
    )
    coverage = struct(*MANIFEST_COVERAGE_FIELDS).alias("coverage")
    return requests.join(
        summarize_experiment_coverage(valid_requests).select("experiment", coverage),
        "experiment",
    )
