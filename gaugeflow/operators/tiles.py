"""Spatial partitioning for comparing query points with nearby reference points.

Each group's reference points are partitioned into tiles with similar row counts, so tiles are small
in dense areas and large in sparse ones. A query point is first compared with the reference points
in its own tile, then routed only to the other tiles that could affect its result. As in range
partitioning, the boundaries come from a bounded sample: a poor sample causes skew but never
incorrect results.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    to_json,
)
from pyspark.sql.types import StructType

from gaugeflow.functions.sphere import AXES, EARTH_RADIUS_M, to_cartesian
from gaugeflow.operators.joins import bounded_task_count, hash_bucket
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize

register_pickle_by_value(__name__)

SAMPLES_PER_TILE = 32
# Sample size limit. Once it is reached, tiles grow in size rather than in number.
MAX_SAMPLES = 500_000
# Each tile's query points are salted into buckets of roughly this many rows.
VISITORS_PER_SHARE = 50_000
# A distance matrix with this many entries fits in the CPU cache.
PAIRS_PER_BATCH = 1 << 15

_TILE_KEY = ["_group", "_tile"]
# Tile ID for a group that is too small to split.
_UNSPLIT = -1

# Takes query points, one tile's reference points, and the other candidate tiles. Returns the query
# points with their result columns and, for each point, the IDs of the tiles to search next.
TileComparator = Callable[[pa.Table, pa.Table, pa.Table], tuple[pa.Table, pa.ListArray]]


def visit_tiles(
    visitors: DataFrame,
    hosts: DataFrame,
    compare: TileComparator,
    findings: str,
    *,
    within: Sequence[str],
    tile_size: int,
    summaries: Sequence[Column],
) -> DataFrame:
    """Compare query points (``visitors``) with reference points (``hosts``) by tile.

    Returns one row per query point and searched tile. ``findings`` is the DDL schema of the columns
    that ``compare`` adds.

    Points are compared only if they match on the ``within`` columns, and rows missing one of those
    values or a position are dropped. The candidate tiles passed to ``compare`` include their
    ``_tile`` ID, their bounds, and the ``summaries`` aggregated over their reference points.
    """
    group_key = to_json(array(lit(""), *[col(name).cast("string") for name in within]))

    def with_group_key(df: DataFrame) -> DataFrame:
        return df.dropna(subset=[*within, *POSITION_COLUMNS]).withColumn(
            "_group", group_key
        )

    @arrow_udf("int")
    def find_tile(
        groups: pa.Array, latitude: pa.Array, longitude: pa.Array
    ) -> pa.Array:
        return _find_leaf_nodes(
            forest,
            groups,
            to_cartesian_points(pa.table([latitude, longitude], POSITION_COLUMNS)),
        )

    def assign_tiles(df: DataFrame) -> DataFrame:
        tile = (
            find_tile("_group", *POSITION_COLUMNS) if forest.groups else lit(_UNSPLIT)
        )
        return materialize(df.withColumn("_tile", tile))

    hosts = materialize(with_group_key(hosts))
    forest = _fit_kd_forest(hosts, tile_size)
    hosts = assign_tiles(hosts)
    visitors = assign_tiles(with_group_key(visitors))
    bounds = [
        agg_func(to_cartesian()[axis]).alias(f"{side}_{axis}")
        for side, agg_func in (("low", F.min), ("high", F.max))
        for axis in AXES
    ]
    tiles = (
        hosts.filter(col("_tile") != _UNSPLIT)
        .groupBy(*_TILE_KEY)
        .agg(*bounds, *summaries)
        .toArrow()
    )

    results = _compare_by_tile(visitors, hosts, tiles, compare, findings)
    if forest.groups:
        results = materialize(results)
        rerouted = results.withColumn("_tile", explode("_next")).select(
            *visitors.columns
        )
        results = results.union(
            _compare_by_tile(
                rerouted, hosts, tiles.schema.empty_table(), compare, findings
            )
        )
    return results.drop(*_TILE_KEY, "_next")


def to_cartesian_points(table: pa.Table) -> np.ndarray:
    """Convert the table's positions to Cartesian points, matching `to_cartesian`."""
    lat, lon = (
        np.radians(table[axis].to_numpy().astype(float)) for axis in POSITION_COLUMNS
    )
    unit_vectors = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    return EARTH_RADIUS_M * np.stack(unit_vectors).T


def chord_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between ``points`` and ``other_points``."""
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def chunk_indices(count: int, pairs_per_row: int) -> Iterator[np.ndarray]:
    """Split ``range(count)`` into batches sized for ``pairs_per_row`` comparisons per index."""
    step = max(PAIRS_PER_BATCH // max(pairs_per_row, 1), 1)
    return (
        np.arange(start, min(start + step, count)) for start in range(0, count, step)
    )


def filter_tiles_in_range(
    tiles: pa.Table, points: np.ndarray, reach: np.ndarray | float
) -> pa.Table:
    """Return the tiles that intersect the bounding box of the points buffered by ``reach``."""
    low = (points.T - reach).min(axis=1)
    high = (points.T + reach).max(axis=1)
    overlaps = (_get_tile_corners(tiles, "low") <= high) & (
        _get_tile_corners(tiles, "high") >= low
    )
    return tiles.filter(overlaps.all(axis=1))


def iter_tile_distance_bounds(
    tiles: pa.Table, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of point indices with their min and max distances to each tile's bounding box."""
    low = _get_tile_corners(tiles, "low")
    high = _get_tile_corners(tiles, "high")
    for indices in chunk_indices(len(points), len(tiles)):
        below = low - points[indices, None]
        above = points[indices, None] - high
        min_distances = np.linalg.norm(np.maximum(below, above).clip(min=0), axis=2)
        yield indices, min_distances, np.linalg.norm(np.minimum(below, above), axis=2)


def group_into_lists(
    values: pa.Array, row_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group ``values`` by ``row_indices`` into one list for each of ``count`` rows."""
    offsets = np.r_[0, np.bincount(row_indices, minlength=count).cumsum()].astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row_indices, kind="stable"))
    )


class _KdForest(NamedTuple):
    """Per-group k-d trees whose leaves are tiles. Node n is the root for ``groups[n]``.

    Points below a node's ``limit`` on its ``axis`` descend to node ``child``, and the rest to
    ``child + 1``. A ``child`` of 0 marks a leaf.
    """

    groups: list[str]
    axis: np.ndarray
    limit: np.ndarray
    child: np.ndarray


def _fit_kd_forest(hosts: DataFrame, tile_size: int) -> _KdForest:
    """Split each group's sample at the median of its widest axis until the leaves are small enough."""
    fraction = min(
        SAMPLES_PER_TILE / tile_size, MAX_SAMPLES / max(hosts.count(), 1), 1.0
    )
    sample = (
        hosts.select("_group", *POSITION_COLUMNS)
        .sample(fraction, seed=0)
        .toArrow()
        .sort_by("_group")
    )
    names, sizes = pc.value_counts(sample["_group"]).flatten()
    group_samples = zip(
        names.to_pylist(),
        np.split(to_cartesian_points(sample), sizes.to_numpy().cumsum()),
    )
    large_groups = {
        name: points for name, points in group_samples if len(points) > SAMPLES_PER_TILE
    }

    nodes, splits = list(large_groups.values()), []
    while len(splits) < len(nodes):
        points = nodes[len(splits)]
        axis = np.ptp(points, axis=0).argmax()
        values = np.sort(points[:, axis])
        if len(values) <= SAMPLES_PER_TILE or values[0] == values[-1]:
            splits.append((0, 0.0, 0))
            continue
        threshold = values[
            max(len(values) // 2, values.searchsorted(values[0], "right"))
        ]
        splits.append((axis, threshold, len(nodes)))
        nodes += [
            points[points[:, axis] < threshold],
            points[points[:, axis] >= threshold],
        ]
    axes, thresholds, children = np.array(splits).reshape(-1, 3).T
    return _KdForest(
        list(large_groups), axes.astype(int), thresholds, children.astype(int)
    )


def _find_leaf_nodes(
    forest: _KdForest, groups: pa.Array, points: np.ndarray
) -> pa.Array:
    roots = pc.index_in(groups, pa.array(forest.groups, groups.type)).fill_null(
        _UNSPLIT
    )
    nodes = roots.to_numpy().copy()
    rows = np.flatnonzero(nodes != _UNSPLIT)
    while len(rows := rows[forest.child[nodes[rows]] > 0]):
        current = nodes[rows]
        nodes[rows] = forest.child[current] + (
            points[rows, forest.axis[current]] >= forest.limit[current]
        )
    return pa.array(nodes, pa.int32())


def _compare_by_tile(
    visitors: DataFrame,
    hosts: DataFrame,
    tiles: pa.Table,
    compare: TileComparator,
    findings: str,
) -> DataFrame:
    def compare_bucket(queries: pa.Table, references: pa.Table) -> pa.Table:
        group, tile = (queries[name][0].as_py() for name in _TILE_KEY)
        is_other_tile = pc.and_(
            pc.equal(tiles["_group"], group), pc.not_equal(tiles["_tile"], tile)
        )
        results, next_tiles = compare(
            queries.drop_columns("_share"), references, tiles.filter(is_other_tile)
        )
        return results.append_column("_next", next_tiles)

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(broadcast(skewed_tiles), _TILE_KEY, "left").select(
            *df.columns, salt
        )
        return (
            salted.toDF(*df.columns, "_share")
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
        )

    keys = [*_TILE_KEY, "_share"]
    num_partitions = max(map(bounded_task_count, (visitors, hosts)))
    required_buckets = (
        ceil(F.count("*") / VISITORS_PER_SHARE).cast("int").alias("_shares")
    )
    queried_tiles = materialize(visitors.groupBy(*_TILE_KEY).agg(required_buckets))
    skewed_tiles = queried_tiles.filter("_shares > 1")
    num_buckets = coalesce("_shares", lit(1))
    query_groups = group_by_salted_key(
        visitors, hash_bucket(visitors.columns, num_buckets)
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    reference_groups = group_by_salted_key(
        hosts.join(queried_tiles, _TILE_KEY, "left_semi"), all_salts
    )
    result_fields = StructType.fromDDL(f"{findings}, _next array<int>")
    schema = StructType([*visitors.schema, *result_fields])
    return query_groups.cogroup(reference_groups).applyInArrow(compare_bucket, schema)


def _get_tile_corners(tiles: pa.Table, side: str) -> np.ndarray:
    return np.column_stack([tiles[f"{side}_{axis}"].to_numpy() for axis in AXES])
