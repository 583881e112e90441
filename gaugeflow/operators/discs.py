"""Aggregate over all other stations within a radius, avoiding a pairwise join in dense clusters.

Each position scans the tiles that intersect the boundary of its search disc, and uses precomputed
totals for tiles that are fully inside. Within a tile, nearby positions share the total of the sites
common to all their discs, so pairwise distances are computed only near the boundary.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, zeroifnull

from gaugeflow.functions.sphere import EARTH_RADIUS_M, chord_length_m
from gaugeflow.operators.joins import hash_bucket
from gaugeflow.operators.tiles import (
    chord_distances,
    group_into_lists,
    to_cartesian_points,
    iter_tile_distance_bounds,
    filter_tiles_in_range,
    visit_tiles,
)
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize

register_pickle_by_value(__name__)

TILE_SIZE = 4096
# Maximum number of nearby positions processed in one batch.
BLOCK_SIZE = 64
# Within this margin of a disc's boundary, use exact distances instead of bulk totals.
EDGE_MARGIN_M = 0.01
# Number of salt buckets per position, since very many stations may share one position.
SALTS_PER_POSITION = 256


def sum_within_radius(
    df: DataFrame, value: str, radius_m: float, *, within: Sequence[str] = ()
) -> DataFrame:
    """Add the count of ``neighbours`` and their ``neighbour_total`` of ``value`` to each row.

    ``df`` must be materialized, with position columns and one row per ``station_code`` and
    ``within``. A row's neighbours are the other rows that match on ``within`` and are at most
    ``radius_m`` away. A row's own value is never added to its total, so even a very large value
    causes no loss of precision.
    """
    site_keys = [*within, *POSITION_COLUMNS]
    sum_aggs = [F.sum(name).alias(name) for name in ("count", "total")]
    site_aggs = F.count("*").alias("size"), zeroifnull(F.sum(value)).cast(
        "double"
    ).alias("sum")
    sites = materialize(df.groupBy(*site_keys).agg(*site_aggs))
    partial_totals = visit_tiles(
        sites.select(*site_keys),
        sites,
        partial(
            _aggregate_tile, chord_length_m(min(radius_m, math.pi * EARTH_RADIUS_M))
        ),
        "count long, total double",
        within=within,
        tile_size=TILE_SIZE,
        summaries=[F.sum(name).alias(name) for name in ("size", "sum")],
    )
    other_site_totals = partial_totals.groupBy(*site_keys).agg(*sum_aggs)

    bucket_keys = [*site_keys, "_share"]
    site_window = Window.partitionBy(*site_keys)
    salted = df.withColumn("_share", hash_bucket(["station_code"], SALTS_PER_POSITION))
    other_bucket_totals = (
        salted.groupBy(*bucket_keys)
        .agg(F.count("*").alias("members"), F.sum(value).alias("subtotal"))
        .join(other_site_totals, site_keys, "left")
        .select(
            *bucket_keys,
            (zeroifnull("count") + F.sum("members").over(site_window) - 1).alias(
                "neighbours"
            ),
            (
                zeroifnull("total")
                + _leave_one_out_sum("subtotal", site_keys, "_share")
            ).alias("_beyond"),
        )
    )
    total = col("_beyond") + _leave_one_out_sum(value, bucket_keys, "station_code")
    joined = salted.join(other_bucket_totals, bucket_keys)
    return joined.select(*df.columns, "neighbours", total.alias("neighbour_total"))


def _leave_one_out_sum(value: str, group_keys: Sequence[str], member: str) -> Column:
    """Sum ``value`` over a group's preceding and following rows, excluding the current row."""
    windows = (
        Window.partitionBy(*group_keys).orderBy(order(member)) for order in (asc, desc)
    )
    frames = (window.rowsBetween(Window.unboundedPreceding, -1) for window in windows)
    return sum(zeroifnull(F.sum(value).over(frame)) for frame in frames)


def _aggregate_tile(
    reach: float, visitors: pa.Table, sites: pa.Table, tiles: pa.Table
) -> tuple[pa.Table, pa.ListArray]:
    """Sum the other sites and fully contained tiles in each disc, and list its boundary tiles."""
    centres = to_cartesian_points(visitors)
    points = to_cartesian_points(sites)
    query_coords, site_coords = (
        table["latitude"].to_numpy() + 1j * table["longitude"].to_numpy()
        for table in (visitors, sites)
    )
    count = np.zeros(len(visitors), np.int64)
    total = np.zeros(len(visitors))

    def accumulate(
        rows: np.ndarray, mask: np.ndarray, sizes: np.ndarray, sums: np.ndarray
    ) -> None:
        count[rows] += np.where(mask, sizes, 0).sum(axis=-1)
        total[rows] += np.where(mask, sums, 0).sum(axis=-1)

    sizes = sites["size"].to_numpy()
    sums = sites["sum"].to_numpy()
    for rows in _split_into_blocks(centres, np.arange(len(centres))):
        centroid = centres[rows].mean(axis=0, keepdims=True)
        block_radius = chord_distances(centroid, centres[rows]).max() + EDGE_MARGIN_M
        distances = chord_distances(centroid, points)[0]
        in_all_discs = (distances > block_radius) & (distances < reach - block_radius)
        candidates = np.flatnonzero(~in_all_discs & (distances <= reach + block_radius))
        in_range = chord_distances(centres[rows], points[candidates]) <= reach
        accumulate(rows, in_all_discs, sizes, sums)
        accumulate(
            rows,
            in_range & (query_coords[rows, None] != site_coords[candidates]),
            sizes[candidates],
            sums[candidates],
        )

    tiles = filter_tiles_in_range(tiles, centres, reach + EDGE_MARGIN_M)
    boundary_pairs = []
    for rows, min_dist, max_dist in iter_tile_distance_bounds(tiles, centres):
        is_contained = max_dist < reach - EDGE_MARGIN_M
        accumulate(
            rows, is_contained, tiles["size"].to_numpy(), tiles["sum"].to_numpy()
        )
        row_idx, tile_idx = np.nonzero(
            ~is_contained & (min_dist <= reach + EDGE_MARGIN_M)
        )
        boundary_pairs.append((rows[row_idx], tile_idx))
    rows, tile_indices = map(np.concatenate, zip(*boundary_pairs))
    next_tiles = group_into_lists(
        tiles["_tile"].combine_chunks().take(tile_indices), rows, len(visitors)
    )
    return (
        visitors.append_column("count", [count]).append_column("total", [total]),
        next_tiles,
    )


def _split_into_blocks(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the widest axis into blocks of up to ``BLOCK_SIZE``."""
    if len(indices) <= BLOCK_SIZE:
        yield indices
        return
    axis = np.ptp(points[indices], axis=0).argmax()
    for half in np.array_split(indices[points[indices, axis].argsort()], 2):
        yield from _split_into_blocks(points, half)
