"""Vectorized tokenization of texts into terms.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

import numpy as np
import pyarrow as pa

from gaugeflow.llm import ragged
from gaugeflow.llm.words import fingerprint_spans

# Maps each UTF-8 byte to its case-folded value, or to 0 if it is a term delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


class Terms:
    """The terms of a text column, in order. Text ``t`` has ``counts[t]`` terms; nulls have none."""

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = ragged.from_binaries(texts)
        self._data = _CASE_FOLD_TABLE[np.insert(content, offsets[1:], 0)]
        boundaries = np.flatnonzero(np.diff(self._data != 0, prepend=False))
        self._starts = boundaries[0::2].copy()
        self._ends = boundaries[1::2].copy()
        self.counts = np.diff(
            np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each term."""
        term_bytes = self._data[self._data != 0]
        return ragged.to_binaries(
            term_bytes, ragged.counts_to_offsets(self._ends - self._starts)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each term."""
        return fingerprint_spans(self._data, self._starts, self._ends)
