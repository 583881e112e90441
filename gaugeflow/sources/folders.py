"""Atomic Parquet writes on any file system that Spark supports.

Existing data is never overwritten or deleted: every write goes to a new folder.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from gaugeflow.sources.tables import create_literal_table

_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PART_NAME_PATTERN = re.compile(r"/part=(\d+)-\w+-(more|all|from)(\d+)?$")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> Sequence[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return _LazyPathList(file_system.globStatus(hadoop_path) or [])


class _LazyPathList(Sequence):
    """A sequence of paths fetched lazily from the JVM."""

    def __init__(self, statuses) -> None:
        self._statuses = statuses
        self._length = len(statuses)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, place: int) -> str:
        return self._statuses[range(self._length)[place]].getPath().toString()


def make_unique_name(number: int) -> str:
    """Return a folder name that sorts by ``number`` and is unique across attempts."""
    return f"{number:010d}-{uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Write a new table to a sibling staging folder, rename it to ``path``, and read it back."""
    spark = df.sparkSession
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_unfinished-{name}-{uuid4().hex}"
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(staging_path)
    if not file_system.rename(resolve_hadoop_path(spark, staging_path)[1], target):
        raise OSError(f"Could not move {staging_path} to {path}")
    return spark.read.schema(df.schema).parquet(str(path)).select(*df.columns)


class TablePart(NamedTuple):
    """A committed table part that covers part numbers ``first`` through ``number``."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class MultipartTable:
    """A single-writer Parquet table made up of numbered, atomically committed parts.

    A part is committed once Spark writes its ``_SUCCESS`` marker, so partial output from an
    interrupted job is never read. A part either appends to the earlier parts or supersedes the
    most recent ones.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()
    options: Mapping = field(default_factory=dict)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append a part and read it back. Skip the write if ``number`` is already committed."""
        return self._write(df, number, "more")

    def replace(
        self, df: DataFrame, number: int | None = None, *, first: int = 0
    ) -> DataFrame:
        """Supersede all parts from ``first`` onward with ``df``. Old parts stay on disk, unread."""
        return self._write(df, number, f"from{first}" if first else "all")

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the given parts, or all live parts, as a snapshot unaffected by later writes."""
        return self._scan(self.live_parts() if parts is None else parts).select(
            *self.schema.names
        )

    def read_numbered(self, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts, adding each row's part number as ``part``."""
        df = self._scan(parts)
        # Partition discovery only adds the column if the folders contain at least one file.
        part_name = col("part") if "part" in df.columns else lit(None)
        number = substring_index(part_name, "-", 1).cast("long")
        return df.select(*self.schema.names, number.alias("part"))

    def live_parts(self) -> list[TablePart]:
        """Return the table's current parts, oldest first, skipping superseded ones."""
        folders, parts = self._folders(), []
        index = len(folders)
        while index:
            index -= 1
            if self._is_finished(part := _parse_part_path(folders[index])):
                parts.append(part)
                index = bisect_left(
                    folders, (part.first,), hi=index, key=_parse_part_path
                )
        return parts[::-1]

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return create_literal_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*[part.path for part in parts])

    def _folders(self) -> Sequence[str]:
        return glob(self.spark, f"{self.folder}/part=*")

    def _is_finished(self, part: TablePart) -> bool:
        return exists(self.spark, f"{part.path}/_SUCCESS")

    def _numbered(self, number: int) -> list[TablePart]:
        folders = self._folders()
        indices = range(
            *(
                bisect_left(folders, (n,), key=_parse_part_path)
                for n in (number, number + 1)
            )
        )
        return list(
            filter(
                self._is_finished,
                (_parse_part_path(folders[index]) for index in indices),
            )
        )

    def _write(self, df: DataFrame, number: int | None, scope: str) -> DataFrame:
        if number is None:
            committed_parts = filter(
                self._is_finished, map(_parse_part_path, reversed(self._folders()))
            )
            number = next((part.number + 1 for part in committed_parts), 0)
        elif existing_parts := self._numbered(number):
            return self.read(existing_parts[-1:])
        path = f"{self.folder}/part={make_unique_name(number)}-{scope}"
        writer = df.select(*self.schema.names).write.option(
            _SUCCESS_MARKER_CONF_KEY, "true"
        )
        writer.options(**self.options).partitionBy(*self.partition_by).parquet(path)
        return self.read([_parse_part_path(path)])


def _parse_part_path(path: str) -> TablePart:
    number, scope, first = _PART_NAME_PATTERN.search(path).groups("0")
    return TablePart(int(number), int(number if scope == "more" else first), path)
