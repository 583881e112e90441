"""Per-series state compaction for stateful jobs. Each function is a ``keyed.CompactFn``."""

import numpy as np

from gaugeflow.session import register_pickle_by_value
from gaugeflow.vocabulary import EMPTY, ERROR, HAS_DATA

register_pickle_by_value(__name__)

# Fetch results are encoded as indices into this list.
FETCH_RESULT_VALUES = [HAS_DATA, EMPTY, ERROR]


def condense_fetches(
    series: np.ndarray, log: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compact a fetch log, preserving its state and checked days even if more rows arrive later.

    Successful fetches are reduced to one row per merged date range. Only errors in the current
    streak are retained, each as its own row, because a late-arriving success can split the streak
    at any point.
    """
    is_error = log["result"] == FETCH_RESULT_VALUES.index(ERROR)
    last_success_seq = np.full(series.max() + 1, np.iinfo(np.int64).min)
    np.maximum.at(last_success_seq, series[~is_error], log["seq"][~is_error])
    sort_indices = np.lexsort((log["seq"], log["start_date"], log["result"], series))
    sort_indices = sort_indices[
        (~is_error | (log["seq"] > last_success_seq[series]))[sort_indices]
    ]
    series, log, is_error = (
        series[sort_indices],
        log[sort_indices],
        is_error[sort_indices],
    )

    # Offset each (series, result) pair by more than any date span so ranges never merge across pairs.
    offsets = (series * len(FETCH_RESULT_VALUES) + log["result"]) << 33
    start, end = (
        offsets + log[name].astype(np.int64) for name in ("start_date", "end_date")
    )
    follows_gap = start[1:] > np.maximum.accumulate(end)[:-1] + 1
    is_group_start = np.append(
        True, follows_gap | (is_error[1:] & (np.diff(log["seq"]) != 0))
    )
    group_starts = np.flatnonzero(is_group_start)

    merged = log[np.lexsort((~log["seq"], is_group_start.cumsum()))[group_starts]]
    merged["start_date"] = log["start_date"][group_starts]
    merged["end_date"] = np.maximum.reduceat(log["end_date"], group_starts)
    merged["data_start"] = np.fmin.reduceat(log["data_start"], group_starts)
    merged["data_end"] = np.fmax.reduceat(log["data_end"], group_starts)
    return series[group_starts], merged


def latest_two(series: np.ndarray, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two latest readings per series, deduplicated by keeping the highest ``seq``."""
    sort_indices = np.lexsort((pool["seq"], pool["datetime"], series))
    timestamps = pool["datetime"][sort_indices]
    deduped_indices = sort_indices[
        np.append(
            (np.diff(series[sort_indices]) != 0) | (timestamps[1:] != timestamps[:-1]),
            True,
        )
    ]
    padded_series_ids = np.append(series[deduped_indices], [-1, -1])
    latest_indices = deduped_indices[padded_series_ids[:-2] != padded_series_ids[2:]]
    return series[latest_indices], pool[latest_indices]
