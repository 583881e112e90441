"""Vectorized whitespace tokenization and 64-bit fingerprints of words, lines and word n-grams.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

import numpy as np
import pyarrow as pa

from gaugeflow.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries for a column of texts. A null text has no words.

    ``data`` holds the UTF-8 bytes of all texts, each starting at its entry in ``text_offsets`` and
    terminated by a line feed. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has
    ``counts[t]`` words starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = ragged.from_binaries(texts)
        self.data = np.insert(content, offsets[1:], ord("\n"))
        self.text_offsets = offsets + np.arange(len(offsets))
        is_whitespace = (self.data == ord(" ")) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of every word."""
        return fingerprint_spans(self.data, self.starts, self.ends)

    def windows(
        self, word_fingerprints: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word n-grams and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        rolling_hashes = word_fingerprints[
            : max(len(word_fingerprints) - width + 1, 0)
        ].copy()
        for shift in range(1, width):
            rolling_hashes *= _HASH_INCREMENT
            rolling_hashes += word_fingerprints[shift : shift + len(rolling_hashes)]
        return (
            mix64(rolling_hashes[ragged.concat_ranges(self.offsets[:-1], counts)]),
            counts,
        )

    def passage(self, start: int, stop: int) -> bytes:
        """Return the original bytes from word ``start`` up to, but excluding, word ``stop``."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def fingerprint_sequences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an order-sensitive fingerprint for each row of a ragged array of 64-bit values."""
    positions = ragged.concat_ranges(np.ones_like(counts), counts).view(np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix64(values + positions * _HASH_INCREMENT), out=prefix_sums[1:])
    return np.diff(prefix_sums[ragged.counts_to_offsets(counts)])


def fingerprint_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the fingerprint of each byte span, hashing it in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * ragged.concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    blocks = (
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, block_counts) - block_starts, 8)]
    )
    return mix64(
        fingerprint_sequences(blocks, block_counts) + lengths.astype(np.uint64)
    )
