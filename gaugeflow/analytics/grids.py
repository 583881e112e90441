"""Rainfall interpolation on a regular latitude/longitude grid."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    transform,
    try_divide,
    when,
)

from gaugeflow.functions.aggregates import weighted_mean
from gaugeflow.functions.sphere import EARTH_RADIUS_M, distance_m
from gaugeflow.schemas import POSITION_COLUMNS

NODE = ["node_latitude", "node_longitude"]


@dataclass(frozen=True)
class Grid:
    """A grid with nodes at multiples of ``step`` degrees. Its bounds must exclude the poles."""

    step: float = 0.5
    south: float = -34.0
    north: float = 6.0
    west: float = -74.0
    east: float = -35.0

    def nodes(self) -> list[tuple[float, float]]:
        """Return the latitude and longitude of every node."""
        rows, columns = (
            range(math.ceil(low / self.step), math.floor(high / self.step) + 1)
            for low, high in ((self.south, self.north), (self.west, self.east))
        )
        return [
            (row * self.step, column * self.step) for row in rows for column in columns
        ]

    def nodes_near(self, points: DataFrame, radius_km: float) -> DataFrame:
        """Pair each point with the nodes within ``radius_km`` and add ``distance_km``.

        The few candidate nodes are generated per point, which avoids a join against a node table.
        """
        radius_rad = radius_km * 1000 / EARTH_RADIUS_M
        sin_lon_delta = try_divide(lit(math.sin(radius_rad)), cos(radians("latitude")))
        lon_delta = degrees(asin(least(sin_lon_delta, lit(1.0))))
        latitudes = self._lines(
            col("latitude"), lit(math.degrees(radius_rad)), self.south, self.north
        )
        longitudes = self._lines(col("longitude"), lon_delta, self.west, self.east)
        return (
            points.withColumn("node_latitude", explode(latitudes))
            .withColumn("node_longitude", explode(longitudes))
            .withColumn("distance_km", distance_m(*POSITION_COLUMNS, *NODE) / 1000)
            .filter(col("distance_km") <= radius_km)
        )

    def _lines(
        self, centre: Column, half_width: Column, low: float, high: float
    ) -> Column:
        half_width = half_width + 1e-9
        first_index = ceil(greatest(centre - half_width, lit(low)) / self.step)
        last_index = floor(least(centre + half_width, lit(high)) / self.step)
        coordinates = transform(
            sequence(first_index, last_index), lambda index: index * self.step
        )
        return when(first_index <= last_index, coordinates)


NATIONAL_GRID = Grid()


def interpolate_rainfall_idw(
    totals: DataFrame,
    stations: DataFrame,
    grid: Grid = NATIONAL_GRID,
    radius_km: float = 100.0,
) -> DataFrame:
    """Interpolate operational-day totals to grid nodes by inverse squared distance weighting.

    Distances are clamped to a minimum of 1 km so that no single station fully dominates a node.
    """
    weight = F.pow(greatest("distance_km", lit(1.0)), -2).alias("weight")
    station_nodes = grid.nodes_near(
        stations.select("station_code", *POSITION_COLUMNS), radius_km
    )
    return (
        totals.join(station_nodes.select("station_code", *NODE, weight), "station_code")
        .groupBy("operational_day", *NODE)
        .agg(
            count("*").alias("stations"),
            weighted_mean("rain_mm", "weight").alias("rain_mm"),
        )
        .withColumnsRenamed(dict(zip(NODE, POSITION_COLUMNS)))
    )
