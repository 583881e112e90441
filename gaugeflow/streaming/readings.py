"""Streaming jobs that process service replies and readings."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when

from gaugeflow.analytics.rain import (
    STATION_DAY_KEYS,
    round_rain_total,
    filter_telemetric_rain_rows,
)
from gaugeflow.functions.times import timestamp_ntz_lit, operational_day
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import (
    current_readings,
    drop_incomplete_readings,
    is_plausible,
    newest_rows,
)
from gaugeflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    POOL_SCHEMA,
    READING_KEY_COLUMNS,
    SERIES_KEY_COLUMNS,
    SERIES_KEY_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.series_xml import (
    select_failed_replies,
    select_pool_readings,
    parse_replies,
)
from gaugeflow.streaming.base import (
    AggregatingTable,
    UpsertTable,
    StreamJob,
    computed_once,
)
from gaugeflow.streaming.condensers import latest_two
from gaugeflow.streaming.keyed import compact_series_history

HEAVY_RAIN_MM = 50.0
SILENCE_THRESHOLD = timedelta(hours=48)

_DAILY_READINGS_SCHEMA = build_schema(POOL_SCHEMA, operational_day=DATE)
_TOTALS_SCHEMA = build_schema(
    station_code=TEXT,
    operational_day=DATE,
    readings=LONG,
    rain_mm=DOUBLE,
    heavy=BOOLEAN,
)
_LATEST_READINGS_SCHEMA = build_schema(
    SERIES_KEY_SCHEMA,
    latest_at=TIMESTAMP,
    latest_value=DOUBLE,
    previous_at=TIMESTAMP,
    previous_value=DOUBLE,
)


class PoolStream(StreamJob):
    """Merges raw replies into the pool, keeping the highest ``seq`` regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._pool = AggregatingTable(spark, f"{folder}/pool", POOL_SCHEMA, newest_rows)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(parse_replies(batch_df)) as parsed_df:
            self._pool.merge(newest_rows(select_pool_readings(parsed_df)), batch_id)
            quarantine_rejected(
                select_failed_replies(parsed_df), self.folder, "replies", batch_id
            )

    def result(self) -> DataFrame:
        return self._pool.read()


class OperationalRainStream(StreamJob):
    """Maintains rainfall totals and heavy-rain alerts per telemetric station and operational day.

    A revision replaces a reading's earlier contribution, so each day affected by a micro-batch is
    recomputed from the stored readings. A day with no valid readings left is written with a zero
    count, which acts as a tombstone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        heavy_mm: float = HEAVY_RAIN_MM,
    ) -> None:
        super().__init__(spark, folder)
        self._stations = stations
        self._heavy_mm = heavy_mm
        self._readings = AggregatingTable(
            spark,
            f"{folder}/readings",
            _DAILY_READINGS_SCHEMA,
            _deduplicate_and_sort_by_day,
        )
        self._totals = UpsertTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, STATION_DAY_KEYS
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        day_col = col("operational_day")
        rain_df = filter_telemetric_rain_rows(batch_df, self._stations)
        rain_df = rain_df.withColumn("operational_day", operational_day()).filter(
            day_col.isNotNull()
        )
        affected_keys_df = self._readings.merge(
            _deduplicate_and_sort_by_day(rain_df), batch_id
        ).select(*STATION_DAY_KEYS)
        min_day, max_day = affected_keys_df.agg(F.min(day_col), F.max(day_col)).first()
        stored_df = self._readings.parts.read().filter(
            day_col.between(min_day, max_day)
        )
        affected_readings_df = lookup_join(
            stored_df,
            affected_keys_df.distinct(),
            STATION_DAY_KEYS,
            "left_semi",
            spread_by=["datetime"],
        )
        valid_value = when(is_plausible(), col("value"))
        totals_df = (
            current_readings(affected_readings_df, per=["operational_day"])
            .groupBy(*STATION_DAY_KEYS)
            .agg(
                count(valid_value).alias("readings"),
                round_rain_total(F.sum(valid_value)).alias("rain_mm"),
            )
        )
        self._totals.merge(
            totals_df.withColumn("heavy", col("rain_mm") >= self._heavy_mm), batch_id
        )

    def result(self) -> DataFrame:
        return self._totals.read().filter(col("readings") > 0)


class LatestReadingStream(StreamJob):
    """Maintains a table of the two latest readings per series.

    A reading among the two latest overall is also among the two latest of its own batch, so
    Spark's state store only needs two rows per series.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: Callable[[], datetime] = datetime.now,
        silence_threshold: timedelta = SILENCE_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self._clock = clock
        self._silent_after = silence_threshold
        self._board = UpsertTable(
            spark, f"{folder}/board", _LATEST_READINGS_SCHEMA, SERIES_KEY_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compact_series_history(
            drop_incomplete_readings(stream_df).select(
                *READING_KEY_COLUMNS, "value", "seq"
            ),
            latest_two,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        has_previous = count("*") > 1
        with computed_once(batch_df) as latest_df:
            summary_df = latest_df.groupBy(*SERIES_KEY_COLUMNS).agg(
                F.max("datetime").alias("latest_at"),
                max_by("value", "datetime").alias("latest_value"),
                when(has_previous, F.min("datetime")).alias("previous_at"),
                when(has_previous, min_by("value", "datetime")).alias("previous_value"),
            )
            self._board.merge(summary_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest readings, flagging stale series as ``silent``.

        The flag is computed at read time because it can change without any new data arriving.
        """
        is_stale = col("latest_at") < timestamp_ntz_lit(
            self._clock() - self._silent_after
        )
        return self._board.read().withColumn("silent", is_stale)


def _deduplicate_and_sort_by_day(rows: DataFrame) -> DataFrame:
    """Deduplicate and sort each partition by day so later batches can skip unaffected Parquet pages."""
    return newest_rows(rows, per=["operational_day"]).sortWithinPartitions(
        "operational_day"
    )
