"""Exact k-nearest-neighbour search on the sphere, at any distance, without a cross join.

The candidates in the tile of a query point (a row of ``seekers``) give a search radius known to
contain enough neighbours. For most queries no other tile lies within that radius, so the search
ends there. The remaining queries also search the tiles that do.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, inline, lit

from gaugeflow.functions.sphere import EARTH_RADIUS_M
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.operators.tiles import (
    chord_distances,
    chunk_indices,
    group_into_lists,
    to_cartesian_points,
    iter_tile_distance_bounds,
    filter_tiles_in_range,
    visit_tiles,
)
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIZE = 512
SHORTLIST_SIZE = 24
# Distances are rounded to the metre, so a tile a metre beyond the radius may still contain a tie.
TIE_MARGIN_M = 1.01

_EARTH_DIAMETER_M = 2 * EARTH_RADIUS_M


def find_nearest_stations(
    seekers: DataFrame,
    candidates: DataFrame,
    count: int,
    *,
    within: Sequence[str] = (),
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Return the ``count`` nearest candidates per query point, ranked by whole metres, then code.

    Both DataFrames need ``station_code``, ``latitude``, ``longitude`` and the ``within`` columns,
    which act as join keys. The result has these columns from ``seekers``, except the coordinates,
    plus ``neighbour_rank``, ``neighbour_code`` and ``distance_m`` (at most ``max_distance_m``).
    """
    single_occasion_dfs = (
        df.withColumn("occasions", lit(1)) for df in (seekers, candidates)
    )
    pairs = find_nearest_per_occasion(
        *single_occasion_dfs, count, within=within, max_distance_m=max_distance_m
    )
    query_key = [*within, "station_code"]
    rank = F.col("place").alias("neighbour_rank")
    nearest = top_n_per_group(
        pairs, query_key, "distance_m", "neighbour_code", count=count
    )
    return nearest.select(*query_key, rank, "neighbour_code", "distance_m")


def find_nearest_per_occasion(
    seekers: DataFrame,
    candidates: DataFrame,
    count: int,
    *,
    within: Sequence[str] = (),
    max_distance_m: float = math.inf,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return unranked pairs that include the `find_nearest_stations` result for every occasion.

    ``occasions`` is a bitmask in both DataFrames, such as the days of a month on which a station
    reported, so one search covers them all. A few extra pairs may be returned near tile edges.
    The ``shortlist`` nearest candidates in a tile are tried first, which does not affect results.
    """
    columns = [*within, "station_code", *POSITION_COLUMNS, "occasions"]
    # Among candidates that differ only by code, only the lowest codes can be selected.
    tie_key = [*within, *POSITION_COLUMNS, "occasions"]
    eligible = top_n_per_group(
        candidates.select(*columns), tie_key, "station_code", count=count
    )
    matches = visit_tiles(
        seekers.select(*columns)
        .distinct()
        .withColumn("_radius", lit(float(max_distance_m))),
        eligible.drop("place"),
        partial(_search_tile, count, max(shortlist, count, 1)),
        "_found array<struct<neighbour_code string, distance_m long>>",
        within=within,
        tile_size=max(TILE_SIZE, 8 * count),
        summaries=[F.count("*").alias("size"), bit_and("occasions").alias("always")],
    )
    return matches.select(*within, "station_code", inline("_found"))


def _search_tile(
    count: int, shortlist: int, seekers: pa.Table, candidates: pa.Table, tiles: pa.Table
) -> tuple[pa.Table, pa.ListArray]:
    """Find each query's nearest candidates in a tile, shrinking its radius if there are enough."""
    candidates = candidates.sort_by("station_code", null_placement="at_start")
    empty_batch = (np.empty(0, np.int64),) * 4
    batches = (
        _iter_nearest_pairs(seekers, candidates, count, shortlist)
        if len(candidates)
        else ()
    )
    query_idx, candidate_idx, distances_m, has_enough = map(
        np.concatenate, zip(empty_batch, *batches)
    )

    radius = seekers["_radius"].to_numpy().copy()
    satisfied_idx = np.flatnonzero(has_enough)
    radius[query_idx[satisfied_idx]] = 0
    np.maximum.at(radius, query_idx[satisfied_idx], distances_m[satisfied_idx])
    seekers = seekers.set_column(
        seekers.column_names.index("_radius"), "_radius", [radius]
    )
    codes = candidates["station_code"].combine_chunks().take(candidate_idx)
    matches = pa.StructArray.from_arrays(
        [codes, distances_m], ["neighbour_code", "distance_m"]
    )
    next_tiles = _find_tiles_in_radius(seekers, tiles, count)
    return (
        seekers.append_column(
            "_found", group_into_lists(matches, query_idx, len(seekers))
        ),
        next_tiles,
    )


def _iter_nearest_pairs(
    seekers: pa.Table, candidates: pa.Table, count: int, shortlist: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query index, candidate index, metres, whether the query has enough matches)."""
    points = to_cartesian_points(seekers)
    targets = to_cartesian_points(candidates)
    num_candidates = len(candidates)
    query_masks, candidate_masks = (
        table["occasions"].to_numpy() for table in (seekers, candidates)
    )
    radius = seekers["_radius"].to_numpy()
    for query_idx in chunk_indices(len(seekers), num_candidates):
        arcs = _EARTH_DIAMETER_M * np.arcsin(
            np.minimum(
                chord_distances(points[query_idx], targets) / _EARTH_DIAMETER_M, 1
            )
        )
        sort_keys = (arcs + 0.5).astype(np.int64) * num_candidates + np.arange(
            num_candidates
        )
        for limit in (min(shortlist, num_candidates), num_candidates):
            nearest_keys = np.sort(np.partition(sort_keys, limit - 1)[:, :limit])
            distances_m, candidate_idx = np.divmod(nearest_keys, num_candidates)
            in_radius = distances_m <= radius[query_idx, None]
            shared_masks = (
                candidate_masks[candidate_idx] & query_masks[query_idx, None]
            ) * in_radius
            is_selected, satisfied_masks = _select_first_per_bit(shared_masks, count)
            has_enough = satisfied_masks == query_masks[query_idx]
            is_done = has_enough | ~in_radius[:, -1] | (limit == num_candidates)
            row, col = np.nonzero(is_selected & is_done[:, None])
            yield query_idx[row], candidate_idx[row, col], distances_m[
                row, col
            ], has_enough[row]
            if is_done.all():
                break
            query_idx = query_idx[~is_done]
            sort_keys = sort_keys[~is_done]


def _select_first_per_bit(
    masks: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per row, flag the first ``count`` masks that set each bit, and return the bits reaching ``count``."""
    remaining, seen = masks, np.zeros_like(masks)
    for _ in range(count):
        seen = np.bitwise_or.accumulate(remaining, axis=1)
        remaining = np.zeros_like(masks)
        remaining[:, 1:] = masks[:, 1:] & seen[:, :-1]
    return remaining != masks, seen[:, -1]


def _find_tiles_in_radius(
    seekers: pa.Table, tiles: pa.Table, count: int
) -> pa.ListArray:
    """Return the tiles within each query's radius, pruning those beyond a tile with enough candidates."""
    points = to_cartesian_points(seekers)
    query_masks = seekers["occasions"].to_numpy()
    angle = np.minimum(seekers["_radius"].to_numpy() / _EARTH_DIAMETER_M, np.pi / 2)
    chord_radius = _EARTH_DIAMETER_M * np.sin(angle) + TIE_MARGIN_M
    tiles = filter_tiles_in_range(tiles, points, chord_radius)
    has_enough = tiles["size"].to_numpy() >= count
    common_masks = tiles["always"].to_numpy()
    index_pairs = []
    for query_idx, min_distances, max_distances in iter_tile_distance_bounds(
        tiles, points
    ):
        satisfies_query = has_enough & (
            query_masks[query_idx, None] & ~common_masks == 0
        )
        upper_bound = (
            max_distances.min(axis=1, where=satisfies_query, initial=np.inf)
            + TIE_MARGIN_M
        )
        row, tile = np.nonzero(
            min_distances <= np.minimum(chord_radius[query_idx], upper_bound)[:, None]
        )
        index_pairs.append((query_idx[row], tile))
    query_idx, tile_idx = map(np.concatenate, zip(*index_pairs))
    return group_into_lists(
        tiles["_tile"].combine_chunks().take(tile_idx), query_idx, len(seekers)
    )
