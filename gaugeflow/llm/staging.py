"""Staging tables in the cluster's shared storage, deleted as soon as they are no longer needed.

Corpus jobs shuffle several times their input size. Each step is therefore materialized to a table,
which survives executor loss, and its shuffle files are cleaned up immediately.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.folders import resolve_hadoop_path
from gaugeflow.sources.scratch import temporary_folder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writers and readers hold a whole row group in memory.
_ROW_GROUP_BYTES = 32 << 20


class Staging:
    """Context manager that tracks the staging tables of an operator run and deletes them on exit."""

    def __init__(self) -> None:
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self.drop(*(table for table, _ in self._made.values()))

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a staging table and read it back."""
        table, path = _write_and_reload(df)
        self._made[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given staging tables without waiting for the context to exit."""
        for table in tables:
            _, path = self._made.pop(id(table))
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


def materialize_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to a table that stays readable until the application ends."""
    return _write_and_reload(df, compression)[0]


def _write_and_reload(
    df: DataFrame, compression: str | None = None
) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = temporary_folder(spark)
    writer = df.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
    with _with_shuffle_cleanup(spark):
        writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path), path


@contextmanager
def _with_shuffle_cleanup(spark: SparkSession):
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
