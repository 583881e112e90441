"""Compute per-text counts and the ratio features that the quality models use."""

import numpy as np
import pyarrow as pa

from gaugeflow.llm import ragged
from gaugeflow.llm.words import Words, mix64, fingerprint_spans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Every feature except log_words is a ratio of two counts: (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}
FEATURES = ("log_words", *_RATIOS)
# Smooth denominators by about one line of text to avoid extreme ratios for very short texts.
_SMOOTHING_COUNTS = {"n_words": 10, "word_chars": 50, "n_lines": 1}

# The bytes matched by each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_continuations": bytes(range(0x80, 0xC0)),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return all counts by name, with one entry per text. Every count is 0 for a null text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    repeated trigrams, and ``n_stutters`` the words identical to the preceding word.
    """
    words = Words(texts)
    fingerprints = words.fingerprints()
    counts = _count_characters(words)
    word_bytes = ragged.row_sums(words.ends - words.starts, words.offsets)
    repeats_previous = np.zeros(len(fingerprints) + 1, bool)
    repeats_previous[1:-1] = fingerprints[1:] == fingerprints[:-1]
    repeats_previous[words.offsets] = False
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - counts.pop("n_continuations"),
        "n_repeat_words": _count_repeated_words(words, fingerprints),
        "n_stutters": ragged.row_sums(repeats_previous, words.offsets),
        **_count_lines(words),
        **counts,
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of `FEATURES`."""
    ratios = (
        counts[numer] / (counts[denom] + _SMOOTHING_COUNTS[denom])
        for numer, denom in _RATIOS.values()
    )
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


def describe(texts: pa.Array) -> dict[str, pa.Array]:
    """Compute the `FEATURES` of each text and return them as the ``features`` column."""
    return {
        "features": ragged.from_matrix(build_feature_matrix(compute_text_counts(texts)))
    }


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    positions = np.flatnonzero(class_ids > 0)
    class_ids, offsets = class_ids[positions], np.searchsorted(
        positions, words.text_offsets
    )
    classes = enumerate(_CHARACTER_CLASSES, 1)
    return {
        name: ragged.row_sums(class_ids == class_id, offsets)
        for class_id, name in classes
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    line_counts = np.diff(np.searchsorted(starts, words.text_offsets))
    row_ids = ragged.counts_to_row_ids(line_counts)
    fingerprints = fingerprint_spans(words.data, starts, ends) + mix64(row_ids)
    _, first_indices = np.unique(fingerprints, return_index=True)
    distinct_counts = np.bincount(row_ids[first_indices], minlength=len(line_counts))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_repeated_words(words: Words, word_fingerprints: np.ndarray) -> np.ndarray:
    fingerprints, counts = words.windows(word_fingerprints, REPEAT_WINDOW)
    fingerprints += np.repeat(mix64(np.arange(len(counts))), counts)
    order = np.argsort(fingerprints)
    duplicates = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    window_starts = ragged.concat_ranges(words.offsets[:-1], counts)[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    is_repeated = np.zeros(len(word_fingerprints), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[window_starts + shift] = True
    return ragged.row_sums(is_repeated, words.offsets)
