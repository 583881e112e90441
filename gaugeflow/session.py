"""SparkSession setup for the jobs."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # XML and readings compress 10x or more on disk, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Fetch waves and micro-batches repeat the same plans; cache the generated code for all stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires, so it must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("gaugeflow").config(
        map=SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
