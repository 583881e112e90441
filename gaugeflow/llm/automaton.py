"""A word-level suffix automaton that tracks the earliest document containing each word sequence.

See Blumer et al., *The smallest automaton recognizing the subwords of a text* (1985).
"""

from collections.abc import Iterable
from itertools import chain

import numpy as np

from gaugeflow.llm import blocks, ragged

AUTOMATON_SCHEMA = "vocabulary binary, states binary, edges binary"

# Terminates each passage. Words are never empty, so a match cannot cross a passage boundary.
_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> dict[str, bytes]:
    """Build an automaton from ``(doc_id, passage)`` pairs, serialized as `AUTOMATON_SCHEMA`."""
    vocabulary: dict[bytes, int] = {}
    edges = [{}]
    links = [-1]
    max_lengths = [0]
    first_doc_ids = [0]

    def add_state(transitions: dict, suffix_link: int, length: int, doc_id: int) -> int:
        edges.append(transitions)
        links.append(suffix_link)
        max_lengths.append(length)
        first_doc_ids.append(doc_id)
        return len(links) - 1

    last = 0
    for doc_id, passage in sorted(passages):
        for word in [*passage.split(), _SEPARATOR]:
            symbol = vocabulary.setdefault(word, len(vocabulary))
            state = last
            last = add_state({}, 0, max_lengths[last] + 1, doc_id)
            while (
                state >= 0 and (target := edges[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if max_lengths[target] == max_lengths[state] + 1:
                links[last] = target
                continue
            transitions = dict(edges[target])
            clone = add_state(
                transitions,
                links[target],
                max_lengths[state] + 1,
                first_doc_ids[target],
            )
            links[target] = links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]

    sources = ragged.counts_to_row_ids(np.fromiter(map(len, edges), np.int64))
    symbols = np.fromiter(chain.from_iterable(edges), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
    return {
        "vocabulary": b" ".join(vocabulary),
        "states": blocks.pack_block([links, max_lengths, first_doc_ids]),
        "edges": blocks.pack_block(
            [np.diff(sources, prepend=0), symbols, targets - sources]
        ),
    }


class Matcher:
    """Matches word sequences against an automaton from `build_automaton`."""

    def __init__(self, vocabulary: bytes, states: bytes, edges: bytes) -> None:
        self._link, self._longest, self._earliest = blocks.unpack_block(
            states, 3
        ).tolist()
        num_states = len(self._link)
        source_deltas, symbols, target_deltas = blocks.unpack_block(edges, 3)
        sources = np.cumsum(source_deltas)
        self._moves = dict(
            zip(
                (symbols * num_states + sources).tolist(),
                (sources + target_deltas).tolist(),
            )
        )
        self._symbols = {
            word: i * num_states for i, word in enumerate(vocabulary.split(b" "))
        }

    def matching_statistics(self, words: list[bytes], before_doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before_doc_id`` are matched.
        """
        get_target = self._moves.get
        links = self._link
        max_lengths = self._longest
        first_doc_ids = self._earliest
        lengths = []
        state = length = 0
        for symbol in map(self._symbols.get, words):
            while symbol is not None and state >= 0:
                target = get_target(symbol + state)
                if target and first_doc_ids[target] < before_doc_id:
                    state = target
                    length += 1
                    break
                state = links[state]
                length = max_lengths[state]
            else:
                state = length = 0
            lengths.append(length)
        return lengths

    def maximal_matches(
        self, words: list[bytes], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return half-open spans of matches of at least ``min_words`` that cannot be extended."""
        lengths = self.matching_statistics(words, before_doc_id)
        return [
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), 1
            )
            if next_length <= length >= min_words
        ]
