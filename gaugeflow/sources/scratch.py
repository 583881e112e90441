"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.errors import GaugeflowError
from gaugeflow.sources.folders import exists, resolve_hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise GaugeflowError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
    return sc.getCheckpointDir()


def is_shared_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the same directory on every executor.

    A local path qualifies only in local mode, or if it is under the cluster's shared directory.
    """

    def qualify_path(directory: str) -> str:
        file_system, hadoop_path = resolve_hadoop_path(spark, directory)
        return f"{file_system.makeQualified(hadoop_path).toString()}/"

    if spark.sparkContext.master.partition("[")[0] == "local":
        return True
    uri = qualify_path(path)
    return not uri.startswith("file:") or uri.startswith(
        qualify_path(shared_folder(spark))
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_folder(spark)}/gaugeflow/{label}-{uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, "work")
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it preserves column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    temp_dir = temporary_folder(spark)
    df.write.mode("append").parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


def materialize_split(
    df: DataFrame, flag_column: str
) -> tuple[DataFrame | None, DataFrame | None]:
    """Materialize once and split into (true, false) rows by a flag; an empty split is None."""
    spark = df.sparkSession
    temp_dir = temporary_folder(spark)
    df.write.mode("append").partitionBy(flag_column).parquet(temp_dir)
    reader = spark.read.schema(df.drop(flag_column).schema)
    partition_paths = (
        f"{temp_dir}/{flag_column}={value}" for value in ("true", "false")
    )
    return tuple(
        reader.parquet(path) if exists(spark, path) else None
        for path in partition_paths
    )
