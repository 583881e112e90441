"""Encode batches of texts to token ids with a pretrained tokenizer from the ``tokenizers`` library.

The tokenizer packages are imported lazily, so other operators do not depend on them.
"""

import json
import os
from collections.abc import Collection
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from gaugeflow.llm import ragged

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The bytes that byte-level vocabularies map to themselves. The rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WORDS_PER_STRING = 256
# A longer string contains a very long word, which can exceed the limits of tiktoken's regex engine.
_MAX_FAST_LENGTH = 1 << 14


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with the tasks so that executors do not need the file.

    For a plain byte-level BPE, ``ranks`` maps token bytes to ids and ``added`` maps added tokens
    to ids. Both are empty for any other tokenizer. With ``specials_as_text``, tokens that the
    definition marks as special are encoded as ordinary text.
    """

    definition: str
    ranks: dict[bytes, int]
    added: dict[str, int]
    specials_as_text: bool = False

    @classmethod
    def read(
        cls, path: str | None = None, special: Collection[str] | None = None
    ) -> "TokenizerFile":
        """Read a tokenizer JSON file, by default `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

        If ``special`` is given, only those special tokens are recognised in the input text.
        """
        file_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file_path.read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens, specials_as_text = config["added_tokens"], special is not None
        if specials_as_text:
            for token in added_tokens:
                token["special"] &= token["content"] not in special
            definition, added_tokens = json.dumps(config), [
                entry for entry in added_tokens if not entry["special"]
            ]
        if not _is_plain_byte_level(config):
            return cls(definition, {}, {}, specials_as_text)
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
        }
        return cls(
            definition,
            ranks,
            {entry["content"]: entry["id"] for entry in added_tokens},
            specials_as_text,
        )


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus are duplicates, and a plain byte-level BPE token never spans a word and
    the following space. For such tokenizers, each distinct word in a batch is encoded only once,
    using ``tiktoken`` with the same vocabulary, which yields the same ids several times faster.
    """

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        self._file = tokenizer_file
        self._general = self._fast = self._token_bytes = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._file.ranks:
            return self._encode_each(texts.fill_null(""))
        data, text_offsets = ragged.from_binaries(texts)
        split_mask = np.append(_find_safe_split_points(data), True)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = ragged.to_binaries(data, word_offsets).dictionary_encode()
        encoded = ragged.to_lists(*self._encode_words(words.dictionary)).take(
            words.indices
        )
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), id_offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate words at safe boundaries, encode them, and split the ids by byte length."""
        if self._fast is None:
            self._load_fast_engine()
        data, offsets = ragged.from_binaries(words)
        is_chunk_boundary = np.append(
            ~_find_safe_split_points(data)[offsets[:-1]], True
        )
        is_chunk_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(
            ragged.to_binaries(data, offsets[is_chunk_boundary]).view(pa.string())
        )
        return ids, np.searchsorted(
            ragged.counts_to_offsets(self._token_bytes[ids]), offsets
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._ids(text), np.int32) for text in texts.to_pylist()
        ]
        ids = np.concatenate([np.empty(0, np.int32), *ids_per_text])
        return ids, ragged.counts_to_offsets(list(map(len, ids_per_text)))

    def _ids(self, text: str) -> list[int]:
        if self._fast is not None and len(text) <= _MAX_FAST_LENGTH:
            return self._fast.encode(text, allowed_special="all")
        if self._general is None:
            self._load_general_engine()
        return self._general.encode(text, add_special_tokens=False).ids

    def _load_general_engine(self) -> None:
        from tokenizers import Tokenizer

        self._general = Tokenizer.from_str(self._file.definition)
        self._general.no_truncation()
        self._general.no_padding()
        self._general.encode_special_tokens = self._file.specials_as_text

    def _load_fast_engine(self) -> None:
        import tiktoken

        ranks = self._file.ranks
        added_tokens = self._file.added
        self._fast = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        vocabulary = ranks | {
            token.encode(): rank for token, rank in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a known non-whitespace character.

    These characters are printable ASCII and two- or three-byte UTF-8 sequences, excluding lead
    bytes 0xC2 and 0xE1 to 0xE3, whose ranges contain the other Unicode whitespace characters.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_non_space[2:] |= (data[:-2] == 0xE0) | ((data[:-2] > 0xE3) & (data[:-2] < 0xF0))
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (data[1:] == ord(" ")) & is_non_space[:-1]
    return split_mask


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard regex and merges in id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    component_types = pre_tokenizer.get("type"), model.get("type")
    if config["normalizer"] or component_types != ("ByteLevel", "BPE"):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unsupported_tokens = [
        token
        for token in config["added_tokens"]
        if " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or unsupported_tokens)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and merge_ids == sorted(set(merge_ids))
    )
