"""Pack daily values into monthly arrays, so joins process about a thirtieth of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    sort_array,
    struct,
    when,
)


def collect_by_day_of_month(column: str) -> Column:
    """Aggregate a column into a 31-element array by ``day`` of month, with nulls for missing days."""
    return array(*[F.max(when(col("day") == day, col(column))) for day in range(1, 32)])


def with_nearby_totals(
    df: DataFrame,
    links: DataFrame,
    neighbours: DataFrame,
    num_partitions: int,
    *,
    by: str = "distance_m"
) -> DataFrame:
    """Add a ``nearby`` array to each station and ``month``, sorted by the ``by`` column.

    Each entry holds that column and ``neighbour_code`` from ``links``, plus the neighbour's
    ``totals`` from ``neighbours``. Rows are shuffled by station into ``num_partitions`` partitions.
    """
    key = ["station_code", "month"]
    totals = neighbours.select("station_code", "month", "totals")
    totals = totals.withColumnRenamed("station_code", "neighbour_code")
    entry = struct(by, "neighbour_code", "totals").alias("entry")
    # Force a sort-merge join: the arrays compress so well on disk that Spark would broadcast too much.
    neighbour_entries = links.join(
        totals.hint("merge"), ["neighbour_code", "month"]
    ).select(*key, entry)
    payload = struct(*[name for name in df.columns if name not in key]).alias("own")
    return (
        df.select(*key, payload)
        .unionByName(neighbour_entries, allowMissingColumns=True)
        .repartition(num_partitions, "station_code")
        .groupBy(*key)
        .agg(
            first("own", ignorenulls=True).alias("own"),
            sort_array(collect_list("entry")).alias("nearby"),
        )
        .select(*key, "own.*", "nearby")
    )
