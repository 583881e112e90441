"""Extract hashed word n-gram and skip-gram features from full texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm import ragged
from gaugeflow.llm.terms import Terms
from gaugeflow.llm.words import mix64

# Reserved bucket: it is emitted for every text, and no n-gram or skip-gram hashes to it.
INTERCEPT = 0

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"


@dataclass(frozen=True)
class WordGrams:
    """Feature hasher for n-grams and skip-grams of lowercased words. Punctuation is a delimiter.

    Attributes:
        max_words: The maximum n-gram length, in words.
        max_skip: The maximum number of words skipped between the two words of a skip-gram.
        bits: Features are hashed to ``2**bits`` buckets, at most 2**30. Weights are stored
            sparsely, so extra buckets cost nothing and keep hash collisions rare in long texts.
    """

    max_words: int = 2
    max_skip: int = 2
    bits: int = 30

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row ids and buckets of all occurrences, one feature type at a time."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        words = Terms(normalized)
        fingerprints = words.fingerprints()
        row_ids = ragged.counts_to_row_ids(words.counts)
        yield np.arange(len(texts)), np.full(len(texts), INTERCEPT)
        for offsets in self._shapes():
            count = max(len(fingerprints) - offsets[-1], 0)
            hashes = fingerprints[:count]
            for offset in offsets[1:]:
                hashes = mix64(
                    hashes * np.uint64(2 * offset + 1)
                    + fingerprints[offset : offset + count]
                )
            in_same_text = row_ids[:count] == row_ids[offsets[-1] :]
            first_bucket = 1 if len(offsets) == 1 else self.first_phrase_bucket
            buckets = (hashes[in_same_text] >> np.uint64(65 - self.bits)).view(
                np.int64
            ) + first_bucket
            yield row_ids[:count][in_same_text], buckets

    @property
    def first_phrase_bucket(self) -> int:
        """The first multi-word bucket. Unigrams hash to the lower half, all others to the upper."""
        return (1 << self.bits - 1) + 1

    def _shapes(self) -> list[tuple[int, ...]]:
        ngram_offsets = [
            tuple(range(length)) for length in range(1, self.max_words + 1)
        ]
        return ngram_offsets + [(0, skip + 1) for skip in range(1, self.max_skip + 1)]


def distinct(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row id, value) pairs and sort them by row id. Values must be below 2**31."""
    pairs = np.sort(
        np.concatenate([row_ids << 32 | values for row_ids, values in occurrences])
    )
    pairs = pairs[ragged.run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.int32)
