"""Read and write the file-per-station cache of a single-machine collector.

<folder>/inventory.json, active_inventory.json
<folder>/meta/<variable>/<code>.json
<folder>/observations/<variable>/<code>.parquet
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    regexp_extract,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from gaugeflow.errors import ValidationError
from gaugeflow.functions.text import map_lookup
from gaugeflow.schemas import (
    CACHED_READINGS_SCHEMA,
    LONG,
    OBSERVATIONS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    STATE_FILES_SCHEMA,
    STATIONS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.folders import exists, resolve_hadoop_path
from gaugeflow.sources.listing import (
    list_files,
    iter_resolved_paths,
    repartition_listing,
    to_arrow_uri,
)
from gaugeflow.sources.scratch import is_shared_path
from gaugeflow.vocabulary import ACTIVE_INVENTORY, FULL_INVENTORY

register_pickle_by_value(__name__)

INVENTORY_FILES = {
    "inventory.json": FULL_INVENTORY,
    "active_inventory.json": ACTIVE_INVENTORY,
}

_SERIES_FILE_PATTERN = r"(?s)\Aobservations/([^/]+)/.+\.parquet\z"
# Files larger than this are split by row group across multiple tasks.
BYTES_PER_SHARE = 32 << 20
_STATE_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class FileCache:
    """The contents of a file cache as DataFrames.

    Attributes:
        state_files: State files, with ``STATE_FILES_SCHEMA``.
        readings: Rows from fully written observation files, with ``OBSERVATIONS_SCHEMA``.
        leftovers: The ``file_path`` of each observation file whose write was interrupted.
    """

    state_files: DataFrame
    readings: DataFrame
    leftovers: DataFrame

    @classmethod
    def in_tables(
        cls, state_files: DataFrame, cached_readings: DataFrame
    ) -> "FileCache":
        """Build a cache from state files and readings already loaded into DataFrames."""
        incomplete_files = (
            cached_readings.select("file_path").where(~_is_finished()).distinct()
        )
        return cls(
            state_files, select_completed_readings(cached_readings), incomplete_files
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "FileCache":
        """Load a cache from a folder, listing and reading its files on the executors.

        Incomplete observation files, including zero-byte ones, are never opened. Any other
        unreadable observation file fails the job, since its state would mark the missing days as
        checked.
        """
        if not exists(spark, folder):
            raise FileNotFoundError(f"There is no cache at {folder}")
        files = list_files(spark, folder, "observations/*/*")
        files = files.where(_is_finished() | col("file_path").endswith(".part"))
        is_complete = _is_finished() & (col("size") > 0)
        splits = (
            files.where(is_complete)
            .withColumn("shares", ceil(col("size") / BYTES_PER_SHARE))
            .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        )
        readings = repartition_listing(splits, "file_path", "share").mapInArrow(
            _read_parquet_splits, CACHED_READINGS_SCHEMA
        )
        incomplete_files = files.where(~is_complete).select("file_path")
        return cls(
            read_state_files(spark, folder),
            select_completed_readings(readings),
            incomplete_files,
        )


def select_completed_readings(cached_readings: DataFrame) -> DataFrame:
    """Convert ``CACHED_READINGS_SCHEMA`` rows from completed files to ``OBSERVATIONS_SCHEMA``."""
    variable = regexp_extract("file_path", _SERIES_FILE_PATTERN, 1)
    completed_readings = cached_readings.where(_is_finished()).withColumn(
        "variable", variable
    )
    return completed_readings.select(*OBSERVATIONS_SCHEMA.names)


def read_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``body`` of every state file, including empty files."""
    return list_files(spark, folder, "meta/*/*.json").mapInArrow(
        _read_text_files, STATE_FILES_SCHEMA
    )


def _is_finished() -> Column:
    return col("file_path").rlike(_SERIES_FILE_PATTERN)


def _read_text_files(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_file(file: dict, file_system: FileSystem, path: str) -> dict:
        with file_system.open_input_stream(path) as stream:
            return {
                "file_path": file["file_path"],
                "body": stream.read().decode(errors="replace"),
            }

    records = (read_file(*file) for file in iter_resolved_paths(files))
    return map(pa.RecordBatch.from_pylist, batched(records, _STATE_FILES_PER_BATCH))


def _read_parquet_splits(shares: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(CACHED_READINGS_SCHEMA)
    for split, file_system, path in iter_resolved_paths(shares):
        try:
            with file_system.open_input_file(path) as stream:
                parquet_file = pq.ParquetFile(stream)
                row_groups = range(
                    split["share"], parquet_file.num_row_groups, split["shares"]
                )
                for batch in (
                    parquet_file.iter_batches(row_groups=row_groups)
                    if row_groups
                    else ()
                ):
                    batch = batch.append_column(
                        "file_path", pa.repeat(split["file_path"], len(batch))
                    )
                    yield batch.select(schema.names).cast(schema)
        except (pa.ArrowException, KeyError) as error:
            raise OSError(f"Cannot read the readings in {path}") from error


def write_state_files(files: DataFrame, folder: str) -> None:
    """Write each ``body`` to its ``file_path`` under a new folder, given as a path or URI.

    The writes run on the executors, so the folder must be on shared storage.
    """
    spark = files.sparkSession
    if not is_shared_path(spark, folder):
        raise ValidationError(f"The executors do not share the folder {folder}")
    file_system, target = resolve_hadoop_path(spark, folder)
    if file_system.exists(target):
        raise FileExistsError(f"{folder} already exists")
    file_system.mkdirs(target)
    files.select("file_path", "body").foreachPartition(
        partial(_write_files, to_arrow_uri(spark, folder))
    )


def _write_files(uri: str, files: Iterable[Row]) -> None:
    file_system, root = FileSystem.from_uri(uri)
    for file_path, body in files:
        target = PurePosixPath(root, file_path)
        if ".." in target.parts or not target.is_relative_to(root):
            raise ValueError(f"{file_path!r} leads out of {uri}")
        file_system.create_dir(str(target.parent))
        with file_system.open_output_stream(str(target)) as stream:
            stream.write(body.encode())


def read_cached_inventories(spark: SparkSession, folder: str) -> DataFrame:
    """Read cached inventories as snapshots, using file modification time as ``fetched_at``."""
    records = from_json("value", ArrayType(build_schema(STATIONS_SCHEMA, code=TEXT)))
    return (
        spark.read.text(f"{folder}/{{{','.join(INVENTORY_FILES)}}}", wholetext=True)
        .select(
            map_lookup(INVENTORY_FILES, "_metadata.file_name").alias("inventory_kind"),
            _file_modification_time().alias("fetched_at"),
            posexplode(records).alias("index", "record"),
        )
        .select("*", "record.*")
        .withColumns(
            {"record_id": col("index").cast(LONG), "station_code": col("code")}
        )
        .select(*SNAPSHOTS_SCHEMA.names)
    )


def _file_modification_time() -> Column:
    """Return the file modification time in the session time zone."""
    return col("_metadata.file_modification_time").cast(TIMESTAMP)
