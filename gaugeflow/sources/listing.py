"""List and open files on the executors.

Spark's built-in readers hold the full file list on the driver and skip empty files. Here the
listing is a DataFrame, so it is not limited by driver memory. Locations are URIs supported by
Arrow's file systems: local and mounted folders, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import LONG, TEXT, build_schema
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.folders import resolve_hadoop_path
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import create_literal_table

register_pickle_by_value(__name__)

# ``folder`` is a URI, and ``file_path`` is relative to it.
LISTING_SCHEMA = build_schema(folder=TEXT, file_path=TEXT, size=LONG)
_ENTRIES_PER_BATCH = 10_000


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that Arrow can resolve."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = re.sub(r"^s3[an]$", "s3", uri.getScheme())
    return f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the files under ``folder`` that match a glob pattern such as ``meta/*/*.json``.

    The pattern is expanded one level at a time, listing the matched folders in parallel. Hidden
    and empty files are included. The result has ``LISTING_SCHEMA``, is materialized so that it
    stays stable, and is repartitioned by file path.
    """
    folders = create_literal_table(
        spark,
        LISTING_SCHEMA,
        [{"folder": to_arrow_uri(spark, folder), "file_path": ""}],
    )
    *folder_patterns, file_pattern = pattern.split("/")
    for folder_pattern in folder_patterns:
        folders = folders.mapInArrow(
            partial(_list_matching_entries, folder_pattern, FileType.Directory),
            LISTING_SCHEMA,
        )
    if folder_patterns:
        folders = repartition_listing(folders, "file_path")
    files = materialize(
        folders.mapInArrow(
            partial(_list_matching_entries, file_pattern, FileType.File), LISTING_SCHEMA
        )
    )
    return repartition_listing(files, "file_path")


def repartition_listing(files: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a listing across all shuffle partitions.

    The partition count is explicit because row size does not reflect the cost of processing a file.
    """
    return files.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_keys,
    )


def iter_resolved_paths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, FileSystem, str]]:
    """Yield each listing row with its Arrow file system and resolved path. Runs on executors."""
    resolved_folders = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["folder"] not in resolved_folders:
                resolved_folders[row["folder"]] = FileSystem.from_uri(row["folder"])
            file_system, root = resolved_folders[row["folder"]]
            yield row, file_system, f"{root}/{row['file_path']}".rstrip("/")


def _list_matching_entries(
    pattern: str, kind: FileType, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file_system, path in iter_resolved_paths(folders):
        prefix = row["file_path"] and f"{row['file_path']}/"
        entries = (
            row | {"file_path": prefix + entry.base_name, "size": entry.size or 0}
            for entry in file_system.get_file_info(FileSelector(path))
            if entry.type == kind and fnmatchcase(entry.base_name, pattern)
        )
        yield from map(pa.RecordBatch.from_pylist, batched(entries, _ENTRIES_PER_BATCH))
