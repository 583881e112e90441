"""Exact integer scoring with dense float64 matrix products, and top-k documents per item.

The score of an item-document pair is the sum, over the item's terms, of the term's weight times
its impact in the document. Both factors are non-negative integers, so a product of tiles is exact
as long as every sum stays below 2**53, regardless of the BLAS summation order.
"""

from typing import NamedTuple

import numpy as np

from gaugeflow.llm import ragged

EXACT_FLOAT_LIMIT = 1 << 53

# Together these keep the three matrices of one product within about 5 MB.
TILE_ITEMS = 128
TILE_TERMS = 1024
TILE_DOCUMENTS = 512


class TermBlock(NamedTuple):
    """A block of a tile's vocabulary (``terms``), with its item-term ``weights`` in COO format."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


class ItemTile(NamedTuple):
    """A contiguous range of ``items``, with term blocks covering only the terms they use."""

    items: slice
    strips: list[TermBlock]


def build_item_tiles(
    terms: np.ndarray, offsets: np.ndarray, weights: np.ndarray, max_impact: int
) -> list[ItemTile]:
    """Split items into tiles. Each item is a row of distinct ``terms`` that index ``weights``."""
    width = max_term_block_width(int(weights.max(initial=1)), max_impact)
    tiles = []
    for first_item in range(0, len(offsets) - 1, TILE_ITEMS):
        bounds = offsets[first_item : first_item + TILE_ITEMS + 1]
        tile_terms = terms[bounds[0] : bounds[-1]]
        rows = ragged.counts_to_row_ids(np.diff(bounds))
        order = np.flatnonzero(weights[tile_terms])
        order = order[np.argsort(tile_terms[order])]
        tile_terms, rows = tile_terms[order], rows[order]
        vocabulary, columns = np.unique(tile_terms, return_inverse=True)
        blocks = []
        for start in range(0, len(vocabulary), width):
            entries = slice(*np.searchsorted(columns, [start, start + width]))
            block_terms = vocabulary[start : start + width]
            blocks.append(
                TermBlock(
                    block_terms,
                    rows[entries],
                    columns[entries] - start,
                    weights[tile_terms[entries]],
                )
            )
        tiles.append(ItemTile(slice(first_item, first_item + len(bounds) - 1), blocks))
    return tiles


def max_term_block_width(max_weight: int, max_impact: int) -> int:
    """Return how many terms one matrix product can sum exactly, capped at ``TILE_TERMS``."""
    width = min(TILE_TERMS, (EXACT_FLOAT_LIMIT - 1) // (max_weight * max_impact))
    if not width:
        raise OverflowError(
            "A single weight times an impact may not be exact in float64"
        )
    return width


class DocumentTile:
    """An inverted index over a small batch of documents: (document, impact) postings by term."""

    def __init__(
        self, terms: np.ndarray, impacts: np.ndarray, counts: np.ndarray
    ) -> None:
        order = np.argsort(terms)
        self._terms = terms[order]
        self._impacts = impacts[order].astype(float)
        self._documents = ragged.counts_to_row_ids(counts)[order]
        self._size = len(counts)

    def scores(self, tile: ItemTile) -> np.ndarray:
        """Return the item-by-document score matrix, accumulating term blocks as integers."""
        total = np.zeros((tile.items.stop - tile.items.start, self._size), np.int64)
        for block in tile.strips:
            weights = np.zeros((len(total), len(block.terms)))
            weights[block.rows, block.columns] = block.weights
            total += (weights @ self._impacts_of(block.terms)).astype(np.int64)
        return total

    def _impacts_of(self, terms: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, side="right") - starts
        postings = ragged.concat_ranges(starts, counts)
        impacts = np.zeros((len(terms), self._size))
        impacts[ragged.counts_to_row_ids(counts), self._documents[postings]] = (
            self._impacts[postings]
        )
        return impacts


class TopKAccumulator:
    """Track the ``top`` best documents per item, ordered by score descending, then id ascending."""

    def __init__(self, num_items: int, top: int) -> None:
        self.scores = np.zeros((num_items, top), np.int64)
        self.ids = np.zeros((num_items, top), np.int64)

    def admit(self, items: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile's documents into the top k, given one row of ``scores`` per item."""
        top = self.scores.shape[1]
        rows = np.flatnonzero(
            scores.max(axis=1) >= np.maximum(self.scores[items, -1], 1)
        )
        if not len(rows):
            return
        id_order = np.argsort(ids)
        scores = scores[np.ix_(rows, id_order)]
        ids = ids[id_order]
        columns = _top_k_columns(scores, min(top, len(ids)))
        rows += items.start
        scores = np.hstack([self.scores[rows], np.take_along_axis(scores, columns, 1)])
        ids = np.hstack([self.ids[rows], ids[columns]])
        order = np.lexsort((ids, -scores))[:, :top]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, breaking ties leftmost first."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    selected = above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
    return np.nonzero(selected)[1].reshape(-1, k)
