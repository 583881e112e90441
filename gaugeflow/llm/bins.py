"""Bin packing by best fit decreasing, followed by a local search with moves and swaps.

The search maximises the sum of squared bin loads. That sum grows whenever load moves from an
emptier bin to a fuller one, so the least loaded bins are gradually emptied and removed. See Fleszar
and Hindi, *New heuristics for one-dimensional bin-packing* (2002).
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np

# A bin is a list of item sizes. Items of the same size are interchangeable.
Bin = list[int]


def assign_bins(sizes: np.ndarray, capacity: int, max_sweeps: int) -> np.ndarray:
    """Return the bin id of each item. Ids are consecutive and start at 0."""
    bins = improve_packing(
        best_fit_decreasing(sizes.tolist(), capacity), capacity, max_sweeps
    )
    bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    packed_sizes = np.array([size for items in bins for size in items])
    assignments = np.empty(len(sizes), np.int64)
    assignments[np.argsort(sizes, kind="stable")] = bin_ids[
        np.argsort(packed_sizes, kind="stable")
    ]
    return assignments


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int, max_sweeps: int) -> list[Bin]:
    """Swap items between underfull bins until no swap helps or the bin count is minimal."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(max_sweeps):
        underfull = [items for items in bins if sum(items) < capacity]
        if len(bins) == min_bins or not _run_swap_pass(underfull, capacity):
            break
        bins = list(filter(None, bins))
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply the best swaps for each bin, emptiest first, and return whether any were made.

    A swap moves one or two items from the source bin to the target bin, in exchange for up to two
    items with a smaller total size. A modified bin cannot be a target again in the same pass,
    because its precomputed candidates are stale.
    """
    bins.sort(key=sum)
    candidates = sorted(
        (total, target, incoming)
        for target, items in enumerate(bins)
        for total, incoming in (_subsets_by_total(items) | {0: ()}).items()
    )
    totals, targets = np.array([candidate[:2] for candidate in candidates]).T
    target_loads = np.array(list(map(sum, bins)))[targets]
    max_free_space = capacity - sum(bins[0])
    unmodified = np.ones(len(bins), bool)
    for source, items in enumerate(bins):
        while items:
            best_gain, source_load = 0, sum(items)
            for total, outgoing in _subsets_by_total(items).items():
                window = slice(
                    *np.searchsorted(totals, [total - max_free_space, total])
                )
                deltas = total - totals[window]
                new_loads = target_loads[window] + deltas
                feasible = (
                    (new_loads <= capacity)
                    & unmodified[targets[window]]
                    & (targets[window] != source)
                )
                # Half the increase in the sum of the two bins' squared loads.
                gains = deltas * (new_loads - source_load) * feasible
                if gains.max(initial=0) > best_gain:
                    best_gain = gains.max()
                    best_swap = (outgoing, candidates[window.start + gains.argmax()])
            if not best_gain:
                break
            outgoing, (_, target, incoming) = best_swap
            _move_items(outgoing, items, bins[target])
            _move_items(incoming, bins[target], items)
            unmodified[[source, target]] = False
    return not unmodified.all()


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible total of one or two items to a subset with that total."""
    counts = Counter(items)
    pairs = combinations_with_replacement(counts, 2)
    pairs_by_total = {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1}
    return pairs_by_total | {size: (size,) for size in counts}


def _move_items(sizes: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)
