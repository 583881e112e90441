"""Storage for all collected data: the observation pool, the fetch log and the raw replies."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.types import StructType

from gaugeflow.functions.times import truncate_to_date
from gaugeflow.operators.joins import filter_by_keys
from gaugeflow.operators.layout import STORAGE_ORDER, sort_in_storage_order
from gaugeflow.operators.readings import current_readings, newest_rows
from gaugeflow.operators.state import checked_ranges, compute_series_state
from gaugeflow.schemas import (
    CHECKED_RANGES_SCHEMA,
    DATE,
    FETCH_LOG_SCHEMA,
    LONG,
    POOL_SCHEMA,
    READING_KEY_COLUMNS,
    SERIES_KEY_COLUMNS,
    SERIES_REPLIES_SCHEMA,
    SERIES_STATE_SCHEMA,
    TEXT,
    build_schema,
)
from gaugeflow.sources.file_facts import (
    FileHistory,
    get_file_history,
    compute_table_fingerprint,
    read_max_from_footers,
)
from gaugeflow.sources.folders import MultipartTable
from gaugeflow.sources.scratch import materialize

# Store the date alongside the timestamp, because only the date enables file and page skipping.
DATED_POOL_SCHEMA = build_schema(POOL_SCHEMA, reading_date=DATE)
# Log rows written here also record the number of readings kept and the request they served.
# ``turn`` identifies one request within one run.
LOGGED_FETCH_SCHEMA = build_schema(
    FETCH_LOG_SCHEMA, readings=LONG, request_id=LONG, turn=LONG, origin=TEXT
)

# Fetch origin: whether ``seq`` was assigned by this archive's collector or by an external one.
COLLECTED = "collected"
DELIVERED = "delivered"
# Adopted (imported) readings get this ``seq``, so that any fetch overrides them.
ADOPTED_SEQ = 0

# Pool write options that enable data skipping when reading only a few series. Parquet prunes row
# groups by their station code dictionary, and writes a Bloom filter when cardinality is too high.
POOL_LAYOUT = {
    "partition_by": ["variable"],
    "options": {
        "parquet.block.row.count.limit": 1_000_000,
        "parquet.bloom.filter.enabled#station_code": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    },
}
# Compressed XML is expensive to parse per byte, so use small row groups to increase parallelism.
_REPLY_LAYOUT = {"options": {"parquet.block.size": 1 << 20}}


class Archive:
    """Append-only tables in one folder, shared by all experiments, with one writer at a time.

    An externally written pool and log can be passed as a base. They are read in place and never
    copied or modified, so a run writes only what it fetched. Pass a large base as a Parquet path
    rather than a DataFrame: only a path allows using footer statistics instead of a scan, and
    detecting files that were added to the pool.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        base_pool: DataFrame | str | None = None,
        base_log: DataFrame | str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.readings = MultipartTable(
            spark, f"{folder}/pool", DATED_POOL_SCHEMA, **POOL_LAYOUT
        )
        self.fetches = MultipartTable(spark, f"{folder}/log", LOGGED_FETCH_SCHEMA)
        self.replies = MultipartTable(
            spark, f"{folder}/replies", SERIES_REPLIES_SCHEMA, **_REPLY_LAYOUT
        )
        self._adopted_state = MultipartTable(
            spark, f"{folder}/adopted/state", SERIES_STATE_SCHEMA
        )
        self._adopted_ranges = MultipartTable(
            spark, f"{folder}/adopted/ranges", CHECKED_RANGES_SCHEMA
        )
        self._bases = [base for base in (base_pool, base_log) if base is not None]
        self._base_pool = _as_dataframe(spark, base_pool, POOL_SCHEMA)
        self._base_has_files = base_pool is not None and not isinstance(
            base_pool, DataFrame
        )
        self._base_log = _as_dataframe(spark, base_log, FETCH_LOG_SCHEMA)

    def pool(self) -> DataFrame:
        """Return all pool rows with ``reading_date``; ``appended`` flags those written here."""
        appended_df = self.readings.read().withColumn("appended", lit(True))
        if self._base_pool is None:
            return appended_df
        base_df = self._base_pool.withColumns(
            {"reading_date": truncate_to_date(), "appended": lit(False)}
        )
        return base_df.select(*appended_df.columns).union(appended_df)

    def series(self, station_code: str, variable: str) -> DataFrame:
        """Return the current readings of one series, scanning only the matching row groups."""
        series_filter = (col("station_code") == station_code) & (
            col("variable") == variable
        )
        return current_readings(self.pool().filter(series_filter))

    def pool_after(self, part_number: int) -> DataFrame:
        """Return the rows of pool parts after ``part_number``, with their number in ``part``."""
        newer_parts = [
            part for part in self.readings.live_parts() if part.number > part_number
        ]
        return self.readings.read_numbered(newer_parts).withColumn(
            "appended", lit(True)
        )

    def last_part(self) -> int:
        """Return the pool's latest part number, or -1 if it has no parts."""
        return max((part.number for part in self.readings.live_parts()), default=-1)

    def identity(self) -> str:
        """Return a location-based identifier for this pool that is stable across appends.

        It includes the fingerprint of a DataFrame base. A path base is tracked by `base_history`.
        """
        return f"{self.folder} on {None if self.is_stored() else compute_table_fingerprint(self._base_pool)}"

    def is_stored(self) -> bool:
        """Return whether the pool is fully file-backed, with no DataFrame base to recompute."""
        return self._base_pool is None or self._base_has_files

    def base_history(self, timestamps: Iterable[int]) -> FileHistory:
        """Return `get_file_history` for a base pool passed by path, otherwise an empty history."""
        if not self._base_has_files:
            return FileHistory(0, {0: 0})
        return get_file_history(self._base_pool, timestamps)

    def base_after(self, cutoff_micros: int) -> DataFrame:
        """Read only the base pool files modified after the cutoff, adding ``file_time``."""
        file_time = unix_micros("_metadata.file_modification_time")
        metadata_columns = {"appended": lit(False), "file_time": file_time}
        return self._base_pool.filter(file_time > cutoff_micros).withColumns(
            metadata_columns
        )

    def log(self, origin: str | None = None) -> DataFrame:
        """Return the fetch log, optionally filtered by origin. Base rows count as delivered."""
        appended_df = self.fetches.read()
        if origin is not None:
            inferred_origin = when(col("turn").isNull(), DELIVERED).otherwise(COLLECTED)
            appended_df = appended_df.filter(
                coalesce("origin", inferred_origin) == origin
            )
        appended_df = appended_df.select(*FETCH_LOG_SCHEMA.names)
        if self._base_log is None or origin == COLLECTED:
            return appended_df
        return self._base_log.select(*appended_df.columns).union(appended_df)

    def history(
        self, series_df: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the state and checked ranges for the given series (all series by default)."""

        def filter_by_series(df: DataFrame, spread_by: str) -> DataFrame:
            return (
                df
                if series_df is None
                else filter_by_keys(
                    df, series_df, SERIES_KEY_COLUMNS, spread_by=[spread_by]
                )
            )

        log_df = filter_by_series(self.log(), "seq")
        if not self._adopted_state.live_parts():
            return compute_series_state(log_df), checked_ranges(log_df)
        ranges_df = checked_ranges(log_df).unionByName(
            filter_by_series(self._adopted_ranges.read(), "start_date")
        )
        return (
            compute_series_state(
                log_df, filter_by_series(self.adopted_state(), "status")
            ),
            ranges_df,
        )

    def last_seq(self) -> int:
        """Return the highest ``seq`` in use, including fetches interrupted before being logged.

        The value is read from Parquet footers. A DataFrame base has to be scanned, but only until
        the first fetch is collected, since that fetch gets a higher ``seq`` than any in the base.
        """
        tables = (self.readings, self.fetches, self.replies)
        paths = [part.path for table in tables for part in table.live_parts()]
        paths += [str(base) for base in self._bases if not isinstance(base, DataFrame)]
        max_seqs = [read_max_from_footers(self.spark, paths, "seq")]
        base_dfs = [base for base in self._bases if isinstance(base, DataFrame)]
        if base_dfs and self.log(COLLECTED).isEmpty():
            max_seqs += [df.agg(F.max("seq")).first()[0] for df in base_dfs]
        return max(seq or 0 for seq in max_seqs)

    def add_readings(self, readings_df: DataFrame) -> None:
        """Append pool rows, sorted for better compression and page skipping."""
        dated_df = readings_df.withColumn("reading_date", truncate_to_date())
        self.readings.append(dated_df.sortWithinPartitions(*STORAGE_ORDER))

    def add_fetches(self, results_df: DataFrame) -> DataFrame:
        """Append log rows and return them as written. Call after their readings are in the pool.

        Rows with a ``turn`` come from this archive's collector; all others are marked as delivered.
        """
        if "turn" in results_df.columns:
            return self.fetches.append(results_df.withColumn("origin", lit(COLLECTED)))
        null_request_columns = dict.fromkeys(
            ("request_id", "turn"), lit(None).cast(LONG)
        )
        return self.fetches.append(
            results_df.withColumns(null_request_columns | {"origin": lit(DELIVERED)})
        )

    def consolidate(self) -> None:
        """Compact the small pool and log parts left by frequent runs into one sorted part each."""
        readings_df = self.readings.read()
        self.readings.replace(sort_in_storage_order(readings_df, keys=readings_df))
        self.fetches.replace(self.fetches.read().orderBy("seq"))

    def adopt(
        self, readings_df: DataFrame, state_df: DataFrame, ranges_df: DataFrame
    ) -> None:
        """Import another collector's data that predates the log, writing the readings first.

        Idempotent: previously adopted readings and series are skipped, so a rerun writes nothing.
        """
        readings_df = newest_rows(
            readings_df.withColumn("seq", lit(ADOPTED_SEQ).cast(LONG))
        )
        if self.readings.live_parts():
            readings_df = materialize(
                readings_df.join(
                    self.adopted_readings(), READING_KEY_COLUMNS, "left_anti"
                )
            )
        if not self.readings.live_parts() or not readings_df.isEmpty():
            self.add_readings(readings_df)
        existing_df = self.adopted_state()
        if not (
            state_df := state_df.join(existing_df, SERIES_KEY_COLUMNS, "left_anti")
        ).isEmpty():
            self._adopted_ranges.append(
                ranges_df.join(existing_df, SERIES_KEY_COLUMNS, "left_anti")
            )
            self._adopted_state.append(state_df)

    def adopted_readings(self) -> DataFrame:
        """Return the adopted pool rows, including those since overridden by a fetch."""
        return self.readings.read().filter(col("seq") == ADOPTED_SEQ)

    def adopted_state(self) -> DataFrame:
        """Return the initial state of the adopted series, before any logged fetch."""
        return self._adopted_state.read()


def _as_dataframe(
    spark: SparkSession, source: DataFrame | str | None, schema: StructType
) -> DataFrame | None:
    if source is None or isinstance(source, DataFrame):
        return source
    return spark.read.schema(schema).parquet(str(source))
