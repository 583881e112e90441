"""Table fingerprints and statistics computed from file metadata to avoid scanning rows."""

import logging
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, explode, lit, unix_micros, xxhash64

logger = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1


class FileHistory(NamedTuple):
    """A table's ``latest`` file modification time and its fingerprints (``marks``) by cutoff."""

    latest: int
    marks: dict[int, int]


def compute_table_fingerprint(df: DataFrame) -> int:
    """Return a fingerprint that changes when any of a table's files is added, removed or rewritten.

    Sums the hashes of each file's path, size and modification time. If the DataFrame has no input
    files, its rows are hashed instead.
    """
    files = _get_file_metadata(df)
    hash_input = df if files is None else files
    return int(hash_input.agg(F.sum(xxhash64("*").cast("decimal(38)"))).first()[0] or 0)


def get_file_history(df: DataFrame, cutoffs: Iterable[int]) -> FileHistory:
    """Fingerprint the files modified up to each cutoff and up to the latest modification time.

    Cutoffs are inclusive, in epoch microseconds. A cutoff's fingerprint is stable as long as only
    newer files are added. It changes when an older file is removed or rewritten, or a file arrives
    with an older timestamp. An incremental reader can therefore check that changes are append-only
    by storing a cutoff and a fingerprint instead of a file list.
    """
    files = _get_file_metadata(df)
    fingerprints = dict.fromkeys([*cutoffs, _MAX_TIMESTAMP_MICROS], 0)
    latest = 0
    if files is not None:
        mtime = unix_micros("modificationTime")
        cutoff_col = explode(lit(list(fingerprints)))
        files_by_cutoff = files.withColumn("until", cutoff_col).filter(
            mtime <= col("until")
        )
        fingerprint = bit_xor(xxhash64(*files.columns))
        for cutoff, value, max_mtime in (
            files_by_cutoff.groupBy("until").agg(fingerprint, F.max(mtime)).collect()
        ):
            fingerprints[cutoff], latest = value, max(latest, max_mtime)
    fingerprints[latest] = fingerprints.pop(_MAX_TIMESTAMP_MICROS)
    return FileHistory(latest, fingerprints)


def read_max_from_footers(
    spark: SparkSession, paths: Sequence[str], column: str
) -> int | None:
    """Return the maximum of an integer column across the Parquet files under ``paths``.

    The executors read the footer statistics, falling back to a column scan only if a writer
    omitted them.
    """

    def read_max(session: SparkSession) -> int | None:
        df = session.read.schema(f"{column} long").parquet(
            *paths, recursiveFileLookup=True
        )
        return df.agg(F.max(column)).first()[0]

    if not paths:
        return None
    try:
        return read_max(_new_session_with_conf(spark, _AGGREGATE_PUSHDOWN_CONF))
    except (Py4JJavaError, PySparkException):
        logger.warning(
            "Some footer does not give the range of %s; scanning the column", column
        )
        return read_max(spark)


def _get_file_metadata(df: DataFrame) -> DataFrame | None:
    """Return each input file's path, size and modification time, or None if there are no files."""
    paths = [
        re.sub(r"[\\*?[\]{}]", r"\\\g<0>", unquote(file)) for file in df.inputFiles()
    ]
    if not paths:
        return None
    reader = df.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    return reader.load(paths).select("path", "length", "modificationTime")


def _new_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session with ``conf`` and the caller's ``fs.*`` settings, leaving ``spark`` as is."""
    session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_conf | conf).items():
        session.conf.set(key, value)
    return session
