"""Shared streaming infrastructure: merge tables, the base job class, and replay helpers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeflow.operators.joins import get_task_count
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.schemas import LONG, build_schema
from gaugeflow.sources.folders import TablePart, MultipartTable, get_size_bytes
from gaugeflow.sources.scratch import temporary_folder

MAX_LIVE_PARTS = 24
# Soft limit on the input size of a micro-batch; a single larger file is still processed.
MAX_BATCH_BYTES = 16 << 30
MIN_REPLAY_BATCHES = 3


class AggregatingTable:
    """A merge-on-read table that applies the ``fold`` aggregation to all appended rows.

    ``fold`` must return the same result for partially aggregated or duplicated input.
    Recent parts are periodically compacted to keep reads cheap. An older part is included only
    once the newer parts add up to its size, which keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.parts = MultipartTable(spark, folder, schema)
        self._fold = fold

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently and return its rows as written."""
        previous_parts = [
            part for part in self.parts.live_parts() if part.number < 2 * batch_id
        ]
        if len(previous_parts) >= MAX_LIVE_PARTS:
            parts_to_compact = self._worth_folding(previous_parts)
            compacted_df = self._fold(self.parts.read(parts_to_compact))
            self.parts.replace(
                compacted_df, 2 * batch_id, first=parts_to_compact[0].first
            )
        return self.parts.append(rows, 2 * batch_id + 1)

    def read(self) -> DataFrame:
        """Return the current aggregated contents of the table."""
        return self._fold(self.parts.read())

    def _worth_folding(self, parts: list[TablePart]) -> list[TablePart]:
        """Select the trailing parts to compact, always including the last two.

        The selection starts at the oldest part that is no larger than all newer parts combined.
        """
        sizes = [get_size_bytes(self.parts.spark, part.path) for part in parts]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(start_indices, len(parts) - 2) :]


class UpsertTable(AggregatingTable):
    """A table that upserts each micro-batch by key, keeping the row from the latest batch."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ) -> None:
        def get_latest_records(rows: DataFrame) -> DataFrame:
            return top_n_per_group(rows, key, desc("batch_id")).drop("place")

        super().__init__(
            spark, folder, build_schema(schema, batch_id=LONG), get_latest_records
        )

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return super().merge(
            rows.withColumn("batch_id", lit(batch_id).cast(LONG)), batch_id
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store tables and checkpoints in one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query. By default, process all available data and then stop."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger_options or {"availableNow": True}))
            .foreachBatch(self.merge)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``merge``."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Coalesce and cache a micro-batch for reuse across writes, unpersisting it on exit.

    The batch is materialized even if its writes have already completed, because Spark only
    commits streaming state when the batch is evaluated.
    """
    cached_df = rows.coalesce(get_task_count(rows)).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches.

    ``options`` are passed to Spark's file source.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BATCH_BYTES,
    } | options
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    open_job: Callable[[], StreamJob],
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a table through a streaming job in size-limited micro-batches and return the result.

    Files are read in place. The job stops after the first file, then restarts from its checkpoint
    to process the rest. Micro-batches consist of whole files, so a table with too few files for
    several batches is first rewritten as smaller files in a single pass.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < MIN_REPLAY_BATCHES:
        path = temporary_folder(spark)
        rows_per_file = math.ceil(source_df.count() / MIN_REPLAY_BATCHES)
        source_df.write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    first_file = unquote(min(source_df.inputFiles()))
    remaining_bytes = get_size_bytes(spark, path) - get_size_bytes(spark, first_file)
    batch_bytes = max(1, min(batch_bytes, remaining_bytes * 2 // MIN_REPLAY_BATCHES))
    # By default Spark would skip files that are a week older than the newest.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    for glob_pattern in (first_file.rpartition("/")[2], "*"):
        stream_df = watch_folder(
            spark, path, schema, pathGlobFilter=glob_pattern, **options
        )
        open_job().start(stream_df).awaitTermination()
    return open_job().result()
