"""Published stores: the stations and observations of each experiment, as plain Parquet.

    <root>/experiment=<name>/version=<id>/table=stations/
                                          table=observations/period=<first day>/variable=<variable>/
                                          table=manifest/

A store's path never changes. Each build adds a version and commits it by writing the manifest last.
Readers use the latest committed version, so an interrupted build leaves the store intact. A version
contains only the periods it changed; its manifest references earlier builds for the rest.
``<root>/checks`` tracks how far stores that needed no new version were checked against the pool.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gaugeflow import schemas
from gaugeflow.errors import ValidationError
from gaugeflow.functions.times import truncate_to_period
from gaugeflow.operators.joins import (
    bounded_task_count,
    can_broadcast,
    lookup_join,
    hash_bucket,
)
from gaugeflow.operators.layout import (
    sample_for_range_bounds,
    repartition_by_sampled_ranges,
)
from gaugeflow.operators.revisions import INSERTED, REVISED
from gaugeflow.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    READING_KEY_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.sources.folders import MultipartTable, exists, glob, make_unique_name
from gaugeflow.sources.tables import create_literal_table
from gaugeflow.vocabulary import EXPERIMENT_NAME_PATTERN, TELEMETRIC

STATIONS_TABLE = "stations"
OBSERVATIONS_TABLE = "observations"
MANIFEST_TABLE = "manifest"

# Partition key of the observations that are written and replaced as a unit.
PERIOD_KEY = ["experiment", "period", "variable"]
# Key of a series within one period and lane (write bucket). All rows of a reading share a lane.
LANE_SERIES_KEY = [*PERIOD_KEY, "station_code", "lane"]
# A store uses the longest period whose estimated reading count is within this limit. Without a
# better size estimate, a month that exceeds it is split into lanes of this size.
ROWS_PER_LANE = 8_000_000
_LONGER_PERIOD_MONTHS = (12, 6, 3)
_TELEMETRIC_READINGS_PER_DAY = 48

_LABELS_TYPE = ArrayType(TEXT)
_REQUEST_SCHEMA = build_schema(
    request_name=TEXT,
    variable=TEXT,
    station_type=TEXT,
    start_date=DATE,
    end_date=DATE,
    is_live=BOOLEAN,
    selectors=_LABELS_TYPE,
)
_COVERAGE_SCHEMA = build_schema(
    start_date=DATE,
    end_date=DATE,
    variables=_LABELS_TYPE,
    selectors=_LABELS_TYPE,
    grid=TEXT,
)
# ``added`` and ``revised`` count changes relative to the previous version of the period.
_PERIOD_SCHEMA = build_schema(
    period=DATE, variable=TEXT, build=TEXT, readings=LONG, added=LONG, revised=LONG
)
_WINDOW_SCHEMA = build_schema(variable=TEXT, start_date=DATE, end_date=DATE)
_EXPERIMENT_KEY_SCHEMA = build_schema(experiment=TEXT)
_SCHEMAS = {
    # ``windows`` lists the date ranges a version covers for each of the station's series.
    STATIONS_TABLE: build_schema(
        _EXPERIMENT_KEY_SCHEMA,
        schemas.STATIONS_SCHEMA,
        windows=ArrayType(_WINDOW_SCHEMA),
    ),
    # ``recency`` allows upserting later pool rows without rereading the earlier ones.
    OBSERVATIONS_TABLE: build_schema(
        _EXPERIMENT_KEY_SCHEMA,
        schemas.OBSERVATIONS_SCHEMA,
        period=DATE,
        recency=LONG,
        change_kind=TEXT,
    ),
    MANIFEST_TABLE: build_schema(
        _EXPERIMENT_KEY_SCHEMA,
        requests=ArrayType(_REQUEST_SCHEMA),
        coverage=_COVERAGE_SCHEMA,
        basis=LONG,
        signature=LONG,
        pool_part=LONG,
        base_time=LONG,
        base_mark=LONG,
        build=TEXT,
        built_at=TIMESTAMP,
        periods=ArrayType(_PERIOD_SCHEMA),
    ),
}
_CHECKS_SCHEMA = build_schema(
    _EXPERIMENT_KEY_SCHEMA,
    build=TEXT,
    seen_part=LONG,
    seen_time=LONG,
    seen_mark=LONG,
    seen_until=DATE,
)
# Maps each progress field to the manifest field that provides its initial value.
SEEN_TO_MANIFEST_FIELDS = {
    "seen_part": "pool_part",
    "seen_time": "base_time",
    "seen_mark": "base_mark",
    "seen_until": "coverage.end_date",
}
MANIFEST_REQUEST_FIELDS = _REQUEST_SCHEMA.names
MANIFEST_COVERAGE_FIELDS = _COVERAGE_SCHEMA.names
STATION_WINDOW_FIELDS = _WINDOW_SCHEMA.names


@dataclass(frozen=True)
class Stores:
    """Reads and writes the stores under a root directory. Supports one writer at a time.

    Attributes:
        only: If set, only this experiment's store is listed or read.
        period_months: The length of each observation partition in months. Shorter periods make
            updates cheaper and split high-volume series further, but produce more files. Defaults
            to yearly periods for small stores, down to monthly for large ones.
    """

    spark: SparkSession
    root: str
    only: str | None = None
    period_months: int | None = None

    def __post_init__(self) -> None:
        if self.period_months is not None and self.period_months < 1:
            raise ValidationError(f"A period cannot last {self.period_months} months")

    def path(self, experiment: str) -> str:
        """Return the directory of an experiment's store."""
        if not re.fullmatch(EXPERIMENT_NAME_PATTERN, experiment):
            raise ValidationError(f"{experiment!r} cannot name an experiment")
        return f"{self.root}/experiment={experiment}"

    def current_versions(self, experiment: str | None = None) -> list[str]:
        """Return the latest committed version directory of one store, or of every store."""
        experiment = self.only if experiment is None else experiment
        store_pattern = (
            f"{self.root}/experiment=*" if experiment is None else self.path(experiment)
        )
        return list(
            filter(None, map(self._newest_version, glob(self.spark, store_pattern)))
        )

    def read(self, table: str, versions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, including ``experiment``, from the given versions (default: all current)."""
        if table == OBSERVATIONS_TABLE:
            return self.read_periods(self.periods(versions))
        version_paths = self.current_versions() if versions is None else versions
        table_paths = (f"{version}/table={table}" for version in version_paths)
        return self._load(
            table, [path for path in table_paths if exists(self.spark, path)]
        )

    def periods(self, versions: Iterable[str] | None = None) -> DataFrame:
        """Return one row per ``PERIOD_KEY`` in the given versions (default: all current)."""
        return self.read(MANIFEST_TABLE, versions).select(
            "experiment", inline("periods")
        )

    def read_periods(self, periods: DataFrame) -> DataFrame:
        """Read observations for the given `periods` rows without listing other directories."""
        path_template = (
            f"experiment=%s/version=%s/table={OBSERVATIONS_TABLE}/period=%s/variable=%s"
        )
        path_columns = "experiment", "build", col("period").cast(TEXT), "variable"
        partition_paths = periods.select(
            format_string(path_template, *path_columns)
        ).collect()
        return self._load(
            OBSERVATIONS_TABLE, [f"{self.root}/{path}" for (path,) in partition_paths]
        )

    def progress(self) -> DataFrame:
        """Return each store's ``build``, ``periods`` and the inputs processed so far.

        ``basis`` identifies the pool and period length; ``signature`` identifies the requests and
        stations. For dates up to ``seen_until``, the pool was processed through part ``seen_part``,
        and its base through the files as of ``seen_time``, whose fingerprint was then ``seen_mark``.
        """
        manifests_with_checks = self.read(MANIFEST_TABLE).join(
            self._checks().read(), ["experiment", "build"], "left"
        )
        return manifests_with_checks.select(
            "experiment",
            "build",
            "basis",
            "signature",
            "periods",
            *[
                coalesce(field, fallback).alias(field)
                for field, fallback in SEEN_TO_MANIFEST_FIELDS.items()
            ],
        )

    def note_progress(self, updates: DataFrame) -> None:
        """Upsert `progress` rows for stores that need no new version."""
        unchanged = self._checks().read().join(updates, "experiment", "left_anti")
        self._checks().replace(
            unchanged.unionByName(updates.select(*_CHECKS_SCHEMA.names))
        )

    def first_date(self, experiment: str) -> date | None:
        """Return a store's coverage start date, or None if the store does not exist."""
        version_paths = self.current_versions(experiment)
        if not version_paths:
            return None
        return (
            self.read(MANIFEST_TABLE, version_paths)
            .select("coverage.start_date")
            .first()[0]
        )

    def open(
        self,
        experiment: str,
        table: str | None = None,
        *,
        station_code: str | None = None,
        variable: str | None = None,
        ordered: bool = True,
    ) -> DataFrame | dict[str, DataFrame]:
        """Read one table of a store, or a dict of both tables if ``table`` is omitted.

        Filters apply to observations only and are pushed down to the scan. Observations are sorted
        by station, variable and time; pass ``ordered=False`` to skip the sort if a shuffle follows.
        """
        if table not in (None, STATIONS_TABLE, OBSERVATIONS_TABLE):
            raise ValidationError(f"A store has no table named {table!r}")
        version_paths = self.current_versions(experiment)
        if not version_paths:
            raise FileNotFoundError(f"There is no store at {self.path(experiment)}")
        stations = self.read(STATIONS_TABLE, version_paths).select(
            *schemas.STATIONS_SCHEMA.names
        )
        stations = stations.orderBy("station_code") if ordered else stations
        if table == STATIONS_TABLE:
            return stations
        observations = self.read(OBSERVATIONS_TABLE, version_paths).select(
            *schemas.OBSERVATIONS_SCHEMA.names
        )
        for column, value in {
            "station_code": station_code,
            "variable": variable,
        }.items():
            if value is not None:
                observations = observations.filter(col(column) == value)
        observations = (
            observations.orderBy(*READING_KEY_COLUMNS) if ordered else observations
        )
        return (
            observations
            if table
            else {STATIONS_TABLE: stations, OBSERVATIONS_TABLE: observations}
        )

    def write(
        self,
        experiment: str,
        stations: DataFrame,
        observations: DataFrame,
        *,
        built_at: datetime,
        overwrite: bool = False,
        keys: DataFrame | None = None,
    ) -> str:
        """Write a store from prepared DataFrames and return its path.

        For a large store, pass ``keys``: a stored table with the same key distribution as the
        observations, such as their pool. It is sampled to balance tasks despite station skew.
        """
        if self.current_versions(experiment) and not overwrite:
            raise FileExistsError(
                f"There is a store at {self.path(experiment)} already"
            )
        manifest = {"experiment": experiment, "built_at": built_at}
        experiment_column = {"experiment": lit(experiment)}
        change_columns = {"recency": lit(None).cast(LONG), "change_kind": lit(INSERTED)}
        stations = stations.withColumns(
            experiment_column | {"windows": lit(None).cast(ArrayType(_WINDOW_SCHEMA))}
        )
        sampled_keys = (
            None
            if keys is None
            else sample_for_range_bounds(keys).withColumns(experiment_column)
        )
        self.write_all(
            create_literal_table(self.spark, _SCHEMAS[MANIFEST_TABLE], [manifest]),
            stations,
            self.in_lanes(
                observations.withColumns(experiment_column | change_columns),
                stations,
                sampled_keys,
            ),
        )
        return self.path(experiment)

    def layouts(self, stations: DataFrame) -> DataFrame:
        """Return each experiment's period length in ``months`` and number of ``lanes`` per period.

        Both are estimated from a count of its ``stations``, which avoids recomputing the readings
        just to sample them.
        """

        def estimate_lane_count(months: Column | int) -> Column:
            return ceil(readings_per_day * 31 * months / ROWS_PER_LANE)

        is_telemetric = col("station_type") == TELEMETRIC
        readings_per_day = F.sum(
            when(is_telemetric, _TELEMETRIC_READINGS_PER_DAY).otherwise(1)
        )
        single_lane_lengths = [
            when(estimate_lane_count(months) == 1, months)
            for months in _LONGER_PERIOD_MONTHS
        ]
        period_length = coalesce(lit(self.period_months), *single_lane_lengths, lit(1))
        return stations.groupBy("experiment").agg(
            period_length.alias("months"),
            estimate_lane_count(period_length).alias("lanes"),
        )

    def with_periods(self, readings: DataFrame, stations: DataFrame) -> DataFrame:
        """Add each reading's ``period`` and ``lane``, its station's hash bucket in that period."""
        layouts = self.layouts(stations)
        # Spark estimates this small table to be as large as stations and would shuffle all readings.
        row_count = None if can_broadcast(layouts) else layouts.count()
        readings_with_layout = lookup_join(
            readings,
            layouts,
            ["experiment"],
            "left",
            spread_by=READING_KEY_COLUMNS,
            table_rows=row_count,
        )
        partition_columns = {
            "period": truncate_to_period(
                coalesce("months", lit(self.period_months or 1))
            ),
            "lane": pmod(xxhash64("station_code"), coalesce("lanes", lit(1))),
        }
        return readings_with_layout.withColumns(partition_columns).drop(
            "months", "lanes"
        )

    def in_lanes(
        self,
        readings: DataFrame,
        stations: DataFrame,
        sampled_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `with_periods` and repartition, setting ``lane`` to the Spark partition ID.

        Given ``sampled_keys`` from `sample_for_range_bounds`, lanes are balanced range partitions,
        so a skewed period or station can span tasks. Otherwise, lanes hold whole stations and a
        period's lanes map to consecutive partitions, whose count scales with the input size.
        """
        readings_with_periods = self.with_periods(readings, stations)
        if sampled_keys is not None:
            range_columns = [*PERIOD_KEY, "station_code", "datetime"]
            repartitioned = repartition_by_sampled_ranges(
                readings_with_periods,
                self.with_periods(sampled_keys, stations),
                range_columns,
            )
            return repartitioned.drop("lane").withColumnRenamed("_range", "lane")
        num_partitions = bounded_task_count(readings)
        partition_id = pmod(
            hash_bucket(PERIOD_KEY, num_partitions) + col("lane"), lit(num_partitions)
        ).cast("int")
        return readings_with_periods.withColumn("lane", partition_id).repartitionById(
            num_partitions, "lane"
        )

    def write_all(
        self, manifests: DataFrame, stations: DataFrame, observations: DataFrame
    ) -> None:
        """Write a new version of every experiment in ``manifests``, using one job per table.

        ``observations`` must be partitioned by `in_lanes`. The ``periods`` already in a manifest
        are carried over from earlier builds, and no new observation may fall within them.
        """
        version_numbers = [
            re.search(r"=(\d+)-\w+$", path)[1] for path in self.current_versions()
        ]
        version = make_unique_name(max(map(int, version_numbers), default=0) + 1)
        stations = stations.hint("rebalance", "experiment")
        stations = stations.sortWithinPartitions("experiment", "station_code")
        observations = observations.sortWithinPartitions(*LANE_SERIES_KEY, "datetime")
        self._append(STATIONS_TABLE, version, stations)
        self._append(OBSERVATIONS_TABLE, version, observations, "period", "variable")
        self._append(MANIFEST_TABLE, version, self._with_periods_of(version, manifests))

    def _with_periods_of(self, version: str, manifests: DataFrame) -> DataFrame:
        """Add newly written periods to the manifests, scanning one narrow column for the counts."""
        store_pattern = f"{self.root}/experiment={self.only or '*'}"
        table_paths = glob(
            self.spark, f"{store_pattern}/version={version}/table={OBSERVATIONS_TABLE}"
        )
        written_periods = (
            self._load(OBSERVATIONS_TABLE, list(table_paths))
            .groupBy(*PERIOD_KEY)
            .agg(
                lit(version).alias("build"),
                count("*").alias("readings"),
                count_if(col("change_kind") == INSERTED).alias("added"),
                count_if(col("change_kind") == REVISED).alias("revised"),
            )
            .groupBy("experiment")
            .agg(collect_list(struct(*_PERIOD_SCHEMA.names)).alias("written"))
        )
        periods = sort_array(concat("periods", "written"))
        return (
            manifests.join(written_periods, "experiment", "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("periods", "written")}
            )
            .withColumns({"periods": periods, "build": lit(version)})
        )

    def _load(self, table: str, paths: list[str]) -> DataFrame:
        schema = _SCHEMAS[table]
        if not paths:
            return create_literal_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.root))
        return reader.load(paths, _get_table_format(table)).select(*schema.names)

    def _newest_version(self, store_path: str) -> str | None:
        for version in reversed(glob(self.spark, f"{store_path}/version=*")):
            if glob(self.spark, f"{version}/table={MANIFEST_TABLE}/*.json"):
                return version
        return None

    def _checks(self) -> MultipartTable:
        return MultipartTable(self.spark, f"{self.root}/checks", _CHECKS_SCHEMA)

    def _append(
        self, table: str, version: str, df: DataFrame, *partition_by: str
    ) -> None:
        (
            df.select(*_SCHEMAS[table].names)
            .withColumns({"version": lit(version), "table": lit(table)})
            .write.partitionBy("experiment", "version", "table", *partition_by)
            .save(str(self.root), _get_table_format(table), mode="append")
        )


def _get_table_format(table: str) -> str:
    return "json" if table == MANIFEST_TABLE else "parquet"
