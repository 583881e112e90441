"""Cluster rain gauges by their seasonal rainfall profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    least,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from gaugeflow.errors import GaugeflowError
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import daily_rain

MONTHS = range(1, 13)
SEEDS = range(10)


def build_seasonal_profiles(pool: DataFrame, *, min_days: int = 15) -> DataFrame:
    """Build each station's ``profile``: mean daily rain per calendar month, scaled to sum to 1."""
    rain_by_month = [
        when(F.month("reading_date") == month, col("rain_mm")) for month in MONTHS
    ]
    total = aggregate("means", lit(0.0), lambda acc, mean: acc + mean)
    return (
        daily_rain(pool)
        .groupBy("station_code")
        .agg(
            array(*map(avg, rain_by_month)).alias("means"),
            least(*map(count, rain_by_month)).alias("fewest_days"),
        )
        .withColumn("total", total)
        .filter((col("fewest_days") >= min_days) & (col("total") > 0))
        .withColumn("profile", transform("means", lambda mean: mean / col("total")))
        .select("station_code", "profile")
    )


def assign_clusters(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` using k-means, ensuring that no cluster is empty.

    If there are at most ``clusters`` distinct profiles, each gets its own cluster.
    """
    distinct_rows = (
        profiles.select("profile")
        .distinct()
        .orderBy("profile")
        .limit(clusters + 1)
        .collect()
    )
    if len(distinct_rows) <= clusters:
        distinct_profiles = lit([row["profile"] for row in distinct_rows]).cast(
            "array<array<double>>"
        )
        position = array_position(distinct_profiles, col("profile"))
        return profiles.withColumn("cluster_id", (position - 1).cast("int"))
    vectorized = profiles.withColumn("features", array_to_vector("profile"))
    for seed in SEEDS:
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_id"
        )
        model = kmeans.fit(vectorized)
        if all(model.summary.clusterSizes):
            return model.transform(vectorized).drop("features")
    raise GaugeflowError(f"Could not find {clusters} clusters that all have a station")


def compute_mean_profiles(assignments: DataFrame) -> DataFrame:
    """Return the number of ``stations`` and the ``mean_profile`` of each cluster."""
    mean_profile = array(*[avg(element_at("profile", month)) for month in MONTHS])
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("stations"), mean_profile.alias("mean_profile")
    )


def describe_cluster_members(
    assignments: DataFrame, mean_profiles: DataFrame
) -> DataFrame:
    """Return each station's ``peak_share``, cluster and Euclidean ``distance`` to the centroid."""
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return lookup_join(
        assignments, mean_profiles, ["cluster_id"], spread_by=["station_code"]
    ).select(
        "station_code",
        array_max("profile").alias("peak_share"),
        "cluster_id",
        distance.alias("distance"),
    )
