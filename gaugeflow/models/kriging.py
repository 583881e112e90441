"""Daily rainfall maps with standard errors, computed by kriging residuals from the daily mean.

Gauges are first averaged per cell and day. This declusters dense groups of gauges so they do not
outweigh their surroundings, and it bounds the size of every kriging system and every daily task
by the cell geometry without dropping any gauge.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_get,
    col,
    count,
    date_add,
    day,
    floor,
    lit,
    max_by,
    posexplode,
    when,
)

from gaugeflow.analytics.grids import NODE, Grid
from gaugeflow.functions.aggregates import bitmask_agg
from gaugeflow.functions.sphere import EARTH_RADIUS_M, has_position
from gaugeflow.functions.times import truncate_to_month
from gaugeflow.operators.joins import bounded_task_count
from gaugeflow.operators.readings import daily_rain
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_DEGREES = 0.5
MAP_GRID = Grid(step=1.0)
SEARCH_RADIUS_KM = 150.0
LAG_STEP_KM = 25.0

_EARTH_RADIUS_KM = EARTH_RADIUS_M / 1000
# (north, east) offsets for the eight compass directions.
_COMPASS_DIRECTIONS = [step for step in product((-1, 0, 1), repeat=2) if any(step)]
_NODES_PER_BATCH = 256
_CELLS_PER_BATCH = 128
_BLOCK_DEGREES = 8
_MAP_SCHEMA = (
    "reading_date date, latitude double, longitude double, gauges long, nearest_km double,"
    " rain_mm double, standard_error_mm double"
)


class Variogram(NamedTuple):
    """Exponential model of daily rainfall semivariance (mm^2) as a function of distance."""

    nugget: float
    sill: float
    range_km: float

    def at(self, distance_km: np.ndarray) -> np.ndarray:
        """Return the semivariance between two distinct gauges at the given distance."""
        return self.nugget + self.sill * -np.expm1(-distance_km / self.range_km)

    def correlation(self, distance_km: np.ndarray) -> np.ndarray:
        """Return the correlation between two distinct gauges at the given distance."""
        return 1 - self.at(distance_km) / (self.nugget + self.sill)


def get_gauge_rain(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Return daily rainfall with coordinates, for stations that have a known position."""
    positions = stations.filter(has_position()).select(
        "station_code", *POSITION_COLUMNS
    )
    return daily_rain(pool).join(positions, "station_code").drop("station_code")


def aggregate_rain_by_cell(gauges: DataFrame) -> DataFrame:
    """Aggregate gauge count, mean position, mean rainfall and ``rim`` per day and non-empty cell.

    ``rim`` lists the position of the outermost gauge in each compass direction.
    """

    def outermost_position(north: int, east: int) -> Column:
        # One aggregate per axis, because an array in the buffer would rule out hash aggregation.
        projection = north * col("latitude") + east * col("longitude")
        return array(*[max_by(axis, projection) for axis in POSITION_COLUMNS])

    row, column = (floor(col(axis) / CELL_DEGREES) for axis in POSITION_COLUMNS)
    partition_columns = {
        "month": truncate_to_month("reading_date"),
        "row": row,
        "column": column,
    }
    return (
        gauges.withColumns(partition_columns)
        .repartition(bounded_task_count(gauges), *partition_columns)
        .groupBy("reading_date", *partition_columns)
        .agg(
            count("*").alias("gauges"),
            *[avg(name).alias(name) for name in (*POSITION_COLUMNS, "rain_mm")],
            array_distinct(
                array(
                    *[
                        outermost_position(*direction)
                        for direction in _COMPASS_DIRECTIONS
                    ]
                )
            ).alias("rim"),
        )
        .drop("month")
    )


def compute_semivariances(
    cells: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Compute the empirical variogram per lag bin from all cell pairs that kriging can use.

    These pairs are at most twice the search radius apart. Each day's pairs are pre-aggregated in
    the task that generates them, so every cell is shuffled only once.
    """

    def aggregate_day(day_cells: pa.Table) -> pa.Table:
        return _compute_lag_sums(day_cells, 2 * radius_km)

    cell_rain = cells.select("reading_date", *POSITION_COLUMNS, "rain_mm")
    return (
        cell_rain.repartition(bounded_task_count(cells), "reading_date")
        .groupBy("reading_date")
        .applyInArrow(
            aggregate_day,
            "lag long, pairs long, distance_km double, semivariance double",
        )
        .groupBy("lag")
        .agg(
            (F.sum("distance_km") / F.sum("pairs")).alias("distance_km"),
            (F.sum("semivariance") / F.sum("pairs")).alias("semivariance"),
            F.sum("pairs").alias("pairs"),
        )
    )


def _compute_lag_sums(cells: pa.Table, max_distance_km: float) -> pa.Table:
    """Sum one day's pair counts, distances and semivariances per lag bin.

    Each cell is compared with the latitude band immediately north of it.
    """
    cells = cells.sort_by("latitude")
    latitude, longitude, rain = (
        cells[name].to_numpy() for name in (*POSITION_COLUMNS, "rain_mm")
    )
    centres = _directions(np.column_stack([latitude, longitude]))
    # Pad the prefilter slightly so that only the exact distance check decides borderline pairs.
    max_angle = min(max_distance_km / _EARTH_RADIUS_KM + 1e-6, np.pi)
    band_ends = latitude.searchsorted(latitude + np.degrees(max_angle), "right")
    sums = np.zeros((3, int(max_angle * _EARTH_RADIUS_KM / LAG_STEP_KM) + 1))
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        stop = min(start + _CELLS_PER_BATCH, len(cells))
        cosines = centres[start:stop] @ centres[start : band_ends[stop - 1]].T
        left, right = start + np.array(
            np.nonzero(np.triu(cosines >= np.cos(max_angle), 1))
        )
        half_chords = (
            np.sqrt(sum((axis[left] - axis[right]) ** 2 for axis in centres.T)) / 2
        )
        distance_km = 2 * _EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chords, 1))
        left, right, distance_km = (
            values[distance_km <= max_distance_km]
            for values in (left, right, distance_km)
        )
        lags, semivariances = (distance_km / LAG_STEP_KM).astype(int), (
            rain[left] - rain[right]
        ) ** 2 / 2
        sums += [
            np.bincount(lags, terms, sums.shape[1])
            for terms in (None, distance_km, semivariances)
        ]
    lags = np.flatnonzero(sums[0])
    columns = [lags, sums[0, lags].astype(np.int64), sums[1, lags], sums[2, lags]]
    return pa.table(columns, ["lag", "pairs", "distance_km", "semivariance"])


def fit_variogram(lags: DataFrame) -> Variogram | None:
    """Fit a variogram by weighted least squares, favouring short lags and bins with many pairs.

    The lag bins (about a dozen) are collected to the driver. Returns None if there are fewer than
    three bins or the gauges never differ.
    """
    lag_bins = (
        lags.orderBy("lag").select("distance_km", "semivariance", "pairs").collect()
    )
    distance, observed, pair_counts = np.array(lag_bins, dtype=float).reshape(-1, 3).T
    if len(lag_bins) < len(Variogram._fields) or not 0 < observed.max() < np.inf:
        return None
    weight = np.sqrt(pair_counts / np.maximum(distance, LAG_STEP_KM)) / observed.max()
    # A small nugget keeps the systems solvable when two cells' gauges nearly coincide.
    min_variance = observed.max() * 1e-3

    def fit_for_range(range_km: float) -> Variogram:
        design_matrix = np.column_stack(
            [np.ones_like(distance), Variogram(0, 1, range_km).at(distance)]
        )
        nugget, sill = np.linalg.lstsq(
            design_matrix * weight[:, None], observed * weight
        )[0]
        return Variogram(
            float(max(nugget, min_variance)),
            float(max(sill, min_variance)),
            float(range_km),
        )

    fits = map(fit_for_range, np.geomspace(LAG_STEP_KM / 4, 2 * distance.max(), 60))
    return min(
        fits, key=lambda fit: np.sum((weight * (fit.at(distance) - observed)) ** 2)
    )


def krige(
    gauges: DataFrame,
    cells: DataFrame,
    variogram: Variogram | None,
    grid: Grid = MAP_GRID,
    radius_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Estimate ``rain_mm`` and ``standard_error_mm`` at every grid node for each day with readings.

    The output column ``gauges`` counts that day's gauges in the cells within the radius. A node
    with none gets the daily mean and the maximum error. Without a variogram, the estimate is the
    unweighted mean of those cells and the error is null.

    ``nearest_km`` is always the distance to a gauge that reported that day: the nearest one if any
    is within the radius, otherwise the nearest of the cells' outermost (``rim``) gauges.
    """
    nodes = np.array(grid.nodes())
    index_by_node = {tuple(node): index for index, node in enumerate(nodes.tolist())}

    def krige_day(day_cells: pa.Table, day_nearest: pa.Table) -> pa.Table:
        batches = np.split(nodes, range(_NODES_PER_BATCH, len(nodes), _NODES_PER_BATCH))
        kriger = _DailyKriger(
            day_cells.combine_chunks().to_batches()[0], variogram, radius_km
        )
        gauge_counts, rain, error = map(
            np.concatenate, zip(*map(kriger.estimate, batches))
        )
        in_range_indices = [
            index_by_node[node]
            for node in zip(*(day_nearest[axis].to_pylist() for axis in NODE))
        ]
        nearest_km = np.full(len(nodes), np.nan)
        nearest_km[in_range_indices] = day_nearest["nearest_km"].to_numpy()
        out_of_range_indices = np.flatnonzero(np.isnan(nearest_km))
        for batch in np.split(
            out_of_range_indices,
            range(_NODES_PER_BATCH, len(out_of_range_indices), _NODES_PER_BATCH),
        ):
            nearest_km[batch] = kriger.km_to_rim(nodes[batch])
        dates = pa.repeat(day_cells["reading_date"][0], len(nodes))
        columns = [
            dates,
            *nodes.T,
            gauge_counts,
            nearest_km,
            rain,
            pa.array(error, mask=np.isnan(error)),
        ]
        return pa.table(columns, [field.split()[0] for field in _MAP_SCHEMA.split(",")])

    nearest = _find_nearest_gauges(gauges, grid, radius_km)
    # A day's few input rows expand to a full map, so AQE must not coalesce partitions by size.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells_by_day = cells.repartition(num_partitions, "reading_date").groupBy(
        "reading_date"
    )
    nearest_by_day = nearest.repartition(num_partitions, "day").groupBy("day")
    return cells_by_day.cogroup(nearest_by_day).applyInArrow(krige_day, _MAP_SCHEMA)


def _find_nearest_gauges(gauges: DataFrame, grid: Grid, radius_km: float) -> DataFrame:
    """Return ``nearest_km`` per ``day`` and node that has a gauge within the radius.

    Each gauge-to-node distance is computed once per month.
    """
    month = truncate_to_month("reading_date").alias("month")
    day_mask = bitmask_agg(day("reading_date") - 1)
    gauge_months = gauges.groupBy(month, *POSITION_COLUMNS).agg(day_mask.alias("days"))
    daily_min_distances = [
        F.min(when(bit_get("days", lit(index)) == 1, col("distance_km")))
        for index in range(31)
    ]
    # Gauges in a block share nodes, so partial aggregation merges most pairs before the next shuffle.
    block_key = [floor(col(axis) / _BLOCK_DEGREES) for axis in POSITION_COLUMNS]
    return (
        grid.nodes_near(
            gauge_months.repartition(bounded_task_count(gauges), "month", *block_key),
            radius_km,
        )
        .groupBy("month", *NODE)
        .agg(array(*daily_min_distances).alias("distances"))
        .select("month", *NODE, posexplode("distances").alias("index", "nearest_km"))
        .filter(col("nearest_km").isNotNull())
        .select(date_add("month", "index").alias("day"), *NODE, "nearest_km")
    )


class _DailyKriger:
    """Estimates rainfall at arbitrary nodes from one day's cells."""

    def __init__(
        self, cells: pa.RecordBatch, variogram: Variogram | None, radius_km: float
    ) -> None:
        rain = cells["rain_mm"].to_numpy()
        self._variogram = variogram
        self._least_cosine = np.cos(radius_km / _EARTH_RADIUS_KM)
        self._mean = rain.mean()
        self._departures = rain - rain.mean()
        self._gauges = cells["gauges"].to_numpy()
        self._centres = _directions(
            np.column_stack([cells[axis].to_numpy() for axis in POSITION_COLUMNS])
        )
        self._rim = _directions(
            cells["rim"].flatten().flatten().to_numpy().reshape(-1, 2)
        )

    def estimate(self, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gauge count, estimated rainfall and standard error for each node."""
        node_vectors = _directions(nodes)
        node_indices, cell_indices = np.nonzero(
            node_vectors @ self._centres.T >= self._least_cosine
        )
        cell_counts = np.bincount(node_indices, minlength=len(nodes))
        if self._variogram is None:
            weights = 1 / cell_counts[node_indices]
            error = np.full(len(nodes), np.nan)
        else:
            weights, error = self._solve(
                node_vectors, node_indices, cell_indices, cell_counts
            )
        rain = self._mean + np.bincount(
            node_indices, weights * self._departures[cell_indices], len(nodes)
        )
        gauge_counts = np.bincount(
            node_indices, self._gauges[cell_indices], len(nodes)
        ).astype(np.int64)
        return gauge_counts, np.maximum(rain, 0), error

    def km_to_rim(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's distance to the nearest of the cells' outermost (``rim``) gauges."""
        return _cosines_to_km((_directions(nodes) @ self._rim.T).max(axis=1))

    def _solve(
        self,
        node_vectors: np.ndarray,
        node_indices: np.ndarray,
        cell_indices: np.ndarray,
        cell_counts: np.ndarray,
    ):
        """Return the kriging weight of each node-cell pair and the standard error of each node."""
        model = self._variogram
        centres = self._centres[cell_indices]
        target_correlations = model.correlation(
            _cosines_to_km((node_vectors[node_indices] * centres).sum(axis=1))
        )
        weights = np.empty(len(cell_indices))
        for size in np.unique(cell_counts[node_indices]):
            pairs = np.flatnonzero(cell_counts[node_indices] == size).reshape(-1, size)
            correlation_matrices = model.correlation(
                _cosines_to_km(centres[pairs] @ centres[pairs].transpose(0, 2, 1))
            )
            correlation_matrices[:, range(size), range(size)] = 1
            weights[pairs] = np.linalg.solve(
                correlation_matrices, target_correlations[pairs][:, :, None]
            )[:, :, 0]
        unexplained_variance = 1 - np.bincount(
            node_indices, weights * target_correlations, len(node_vectors)
        )
        # The remaining weight goes to the daily mean, which adds its own estimation variance.
        variance_from_mean = (
            1 - np.bincount(node_indices, weights, len(node_vectors))
        ) ** 2 / len(self._centres)
        return weights, np.sqrt(
            (model.nugget + model.sill) * (unexplained_variance + variance_from_mean)
        )


def _directions(positions: np.ndarray) -> np.ndarray:
    """Convert (latitude, longitude) rows to unit vectors from the Earth's centre."""
    lat, lon = np.radians(positions).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _cosines_to_km(cosines: np.ndarray) -> np.ndarray:
    return _EARTH_RADIUS_KM * np.arccos(np.clip(cosines, -1, 1))
