"""Shingle sets, MinHash signatures, and exact Jaccard comparison of texts."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm import ragged
from gaugeflow.llm.batches import Columns, iter_text_slices
from gaugeflow.llm.words import Words, mix64, fingerprint_sequences

SKETCH_SCHEMA = "n_shingles long, set_hash binary, signature array<long>, marks binary"

# A signature token packs a MinHash value with its coordinate, which takes this many low bits.
COORDINATE_BITS = 10


@dataclass(frozen=True)
class SimilarityRule:
    """The near-duplicate criterion and the MinHash parameters used to detect it.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. The false negative rate is at most ``miss_rate`` for a pair
    exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not 1 <= self.coordinates <= 1 << COORDINATE_BITS:
            raise ValueError(f"A signature has 1 to {1 << COORDINATE_BITS} coordinates")

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching coordinates for a pair to qualify for exact comparison."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints and their count.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields a single
    shingle of all its words.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.fingerprints()
    hashes, counts = words.windows(word_hashes, shingle_words)
    is_short = (counts == 0) & (words.counts > 0)
    short_word_hashes = word_hashes[
        ragged.concat_ranges(words.offsets[:-1][is_short], words.counts[is_short])
    ]
    short_text_hashes = fingerprint_sequences(short_word_hashes, words.counts[is_short])
    hashes = np.insert(
        hashes, ragged.counts_to_offsets(counts)[:-1][is_short], short_text_hashes
    )
    offsets = ragged.counts_to_offsets(counts + is_short)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], ragged.row_sums(is_distinct, offsets)


def sketch(texts: pa.Array, rule: SimilarityRule) -> Columns:
    """Compute the `SKETCH_SCHEMA` columns. ``marks`` keeps 16 bits of each signature coordinate."""
    hashes, counts = compute_shingle_sets(texts, rule.shingle_words)
    offsets = ragged.counts_to_offsets(counts)
    nonempty_rows = np.flatnonzero(counts)
    coordinates = np.arange(rule.coordinates, dtype=np.uint64)
    minhashes = np.zeros((len(texts), rule.coordinates), np.uint64)
    permuted = np.empty_like(hashes)
    starts = offsets[nonempty_rows]
    for coordinate, multiplier in enumerate(mix64(coordinates + 1) | np.uint64(1)):
        np.multiply(hashes, multiplier, out=permuted)
        minhashes[nonempty_rows, coordinate] = np.minimum.reduceat(permuted, starts)
    tokens = (minhashes << np.uint64(COORDINATE_BITS)) | coordinates
    truncated_hashes = (minhashes >> np.uint64(16)).astype(np.uint16)
    shingle_sets = (hashes[start:stop] for start, stop in pairwise(offsets))
    return {
        "n_shingles": counts,
        "set_hash": [
            blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
        ],
        "signature": ragged.from_matrix(tokens.view(np.int64)),
        "marks": ragged.to_binaries(
            truncated_hashes, np.arange(len(texts) + 1) * rule.coordinates
        ),
    }


class ShingleSetComparator:
    """Runs exact one-to-many Jaccard comparisons on the shingle sets of a batch of texts."""

    def __init__(self, texts: pa.Array, rule: SimilarityRule) -> None:
        chunks = [
            compute_shingle_sets(texts[row_slice], rule.shingle_words)
            for row_slice in iter_text_slices(texts)
        ]
        hashes, self._counts = map(np.concatenate, zip(*chunks))
        encoded = pa.array(hashes).dictionary_encode()
        self._rule = rule
        self._offsets = ragged.counts_to_offsets(self._counts)
        self._shingles = encoded.indices.to_numpy()
        self._present = np.zeros(len(encoded.dictionary), bool)

    def resembles(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` indices that are near-duplicates of text ``index``."""
        shingles = self._shingles[self._offsets[index] : self._offsets[index + 1]]
        counts = self._counts[candidates]
        self._present[shingles] = True
        hits = self._present[
            self._shingles[ragged.concat_ranges(self._offsets[candidates], counts)]
        ]
        self._present[shingles] = False
        intersection = ragged.row_sums(hits, ragged.counts_to_offsets(counts))
        return self._rule.reached(intersection, len(shingles) + counts - intersection)
