"""Skew-resistant joins and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

NUM_SALTS = 16
BYTES_PER_ROW = 64
BYTES_PER_TASK = 16 << 20
# A reading takes about 3 bytes in Parquet, and over 100 in a hash table or a sort.
STORED_BYTES_PER_TASK = 2 << 20
# Up to this many partitions, Spark writes a shuffle without buffering its rows in memory.
UNBUFFERED_PARTITIONS = 200

_UNKNOWN_SIZE_BYTES = 2**63 - 1


def hash_bucket(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Deterministically hash rows into roughly equal buckets, numbered from 0."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def get_task_count(rows: DataFrame) -> int:
    """Return one task per core, or more for large data, up to the session's shuffle partitions."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_by_size = min(
        _estimate_size_bytes(rows) // BYTES_PER_TASK, shuffle_partitions
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def get_task_count_for_memory(rows: DataFrame) -> int:
    """Return the number of tasks needed for each partition of a DataFrame to fit in memory.

    By default, Spark sizes tasks by compressed bytes, which gives each one millions of readings.
    The count is capped at `get_max_task_count`.
    """
    return min(
        _estimate_source_bytes(rows) // STORED_BYTES_PER_TASK, get_max_task_count(rows)
    )


def get_max_task_count(rows: DataFrame) -> int:
    """Return the larger of `UNBUFFERED_PARTITIONS` and the session's shuffle partitions."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, UNBUFFERED_PARTITIONS)


def bounded_task_count(rows: DataFrame) -> int:
    """Return the larger of the default parallelism and `get_task_count_for_memory`."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        get_task_count_for_memory(rows),
    )


def repartition_by_size(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns``, choosing the partition count by input size.

    Large DataFrames use `get_task_count_for_memory`; small ones use Spark's default.
    """
    num_tasks = get_task_count_for_memory(rows)
    is_large = num_tasks > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_tasks, *columns)
        if is_large
        else rows.repartition(*columns)
    )


def repartition_across_cores(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce by size."""
    return rows.repartition(get_task_count(rows), *columns)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: int = NUM_SALTS,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with few rows per key (inner, left, semi or anti).

    The table is broadcast if it is within the session's broadcast threshold. Otherwise the join is
    salted: facts are hashed on ``spread_by`` into ``salts`` buckets and the table is replicated
    once per bucket, so use few salts when the table is nearly as large as the facts. Adaptive
    query execution splits any partitions that are still skewed.

    Pass ``table_rows``, an upper bound on the row count, for a table built by exploding arrays,
    whose size the optimizer underestimates.
    """
    if can_broadcast(table, table_rows):
        return facts.join(broadcast(table), list(on), how)
    salted_facts = facts.withColumn("_salt", hash_bucket(spread_by, salts))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    if table_rows is not None:
        replicated_table = replicated_table.hint("merge")
    return salted_facts.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Semi-join ``facts`` to ``keys_df``, whose size only affects the join strategy."""
    return lookup_join(facts, keys_df.select(*on), on, "left_semi", spread_by=spread_by)


def can_broadcast(table: DataFrame, table_rows: int | None = None) -> bool:
    """Check if a table fits the broadcast threshold. See `lookup_join` for ``table_rows``."""
    size_bytes = (
        _estimate_size_bytes(table)
        if table_rows is None
        else table_rows * BYTES_PER_ROW
    )
    return size_bytes <= _get_broadcast_threshold(table)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaves, since Spark estimates a join as their product."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
