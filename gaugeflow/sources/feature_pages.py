"""Split a GeoJSON file of any size into pages, each a small standalone feature collection.

The file is streamed in two passes. The first validates the whole file and records page offsets,
because a file that is malformed anywhere must yield no features, and its ``crs`` may come last. A
task therefore holds only one page in memory, or one feature if that is larger than a page.
"""

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from typing import BinaryIO

from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Top-level keys needed to interpret the features, so they are repeated on every page.
_HEADER_KEYS = ("type", "crs")
# An error this close to the end of the buffer may just be a token split across chunks.
_MAX_TOKEN_LENGTH = 16
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def iter_feature_pages(
    open_file: Callable[[], BinaryIO], page_size: int
) -> Iterator[dict]:
    """Yield each page's ``body``, its ``features_before`` count and the whole file's ``digest``.

    Always yields at least one page. Its body is empty if the file is not one valid JSON object.
    """
    hasher = sha256()
    with open_file() as file:
        chunks = _iter_text_chunks(file, page_size, hasher.update)
        try:
            header, page_offsets = _scan_page_offsets(_JsonCursor(chunks), page_size)
        except (ValueError, RecursionError):
            header, page_offsets = None, []
        for _ in chunks:
            pass
    metadata = {"digest": hasher.hexdigest()}
    if not page_offsets:
        yield metadata | {
            "features_before": 0,
            "body": "" if header is None else _build_collection_json(header, ""),
        }
        return
    with open_file() as file:
        cursor = _JsonCursor(_iter_text_chunks(file, page_size, len))
        for features_before, start, end in page_offsets:
            body = _build_collection_json(header, cursor.between(start, end))
            yield metadata | {"features_before": features_before, "body": body}


class _JsonCursor:
    """Forward-only cursor over chunked JSON text. Consumed text is dropped from the buffer."""

    def __init__(self, chunks: Iterable[str]) -> None:
        self._chunks = iter(chunks)
        self._decoder = json.JSONDecoder(parse_constant=int)
        self._text, self._at, self._dropped = "", 0, 0

    @property
    def position(self) -> int:
        return self._dropped + self._at

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it; empty at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def take(self, delimiters: str) -> str:
        """Consume and return the next character, which must be one of ``delimiters``."""
        if not (char := self.peek()) or char not in delimiters:
            raise ValueError(
                f"Expected one of {delimiters} at character {self.position}"
            )
        self._at += 1
        return char

    def items(self, brackets: str) -> Iterator[int]:
        """Yield the offset of each item in an array or object. The caller must consume the item."""
        self.take(brackets[0])
        delimiter = self.take(brackets[1]) if self.peek() == brackets[1] else ","
        while delimiter == ",":
            self.peek()
            yield self.position
            delimiter = self.take(f",{brackets[1]}")

    def value(self) -> object:
        """Parse the next JSON value. NaN and Infinity are rejected as invalid JSON."""
        self.peek()
        while True:
            safe_end = len(self._text) - _MAX_TOKEN_LENGTH
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos > safe_end or error.msg.startswith(
                    "Unterminated"
                )
                if not maybe_truncated or not self._read_on():
                    raise
            else:
                if end <= safe_end or not self._read_on():
                    self._at = end
                    return value

    def between(self, start: int, end: int) -> str:
        """Return the text between two absolute offsets at or after the current position."""
        while self._dropped + len(self._text) < end:
            self._at = min(start - self._dropped, len(self._text))
            if not self._read_on():
                raise OSError("The file changed while it was being read")
        return self._text[start - self._dropped : end - self._dropped]

    def _read_on(self) -> bool:
        """At least double the unread buffer, so that a long value is decoded only a few times."""
        new_chunks = []
        chars_needed = len(self._text) - self._at
        for chunk in self._chunks:
            new_chunks.append(chunk)
            if (chars_needed := chars_needed - len(chunk)) < 0:
                break
        if new_chunks:
            self._text = "".join([self._text[self._at :], *new_chunks])
            self._dropped, self._at = self.position, 0
        return bool(new_chunks)


def _iter_text_chunks(
    file: BinaryIO, chunk_size: int, on_chunk: Callable[[bytes], object]
) -> Iterator[str]:
    def read_chunks() -> Iterator[bytes]:
        while chunk := file.read(chunk_size):
            on_chunk(chunk)
            yield chunk

    return codecs.iterdecode(read_chunks(), "utf-8-sig", errors="replace")


def _scan_page_offsets(
    cursor: _JsonCursor, page_size: int
) -> tuple[dict, list[list[int]]]:
    """Return the file's ``_HEADER_KEYS`` entries and ``[features_before, start, end]`` per page."""
    header, page_offsets = {}, []
    for _ in cursor.items("{}"):
        if not isinstance(key := cursor.value(), str):
            raise ValueError(f"{key!r} cannot name a member")
        cursor.take(":")
        if key == "features" and cursor.peek() == "[":
            page_offsets = []
            for features_before, start in enumerate(cursor.items("[]")):
                cursor.value()
                if (
                    not page_offsets
                    or cursor.position - page_offsets[-1][1] > page_size
                ):
                    page_offsets.append([features_before, start, None])
                page_offsets[-1][2] = cursor.position
        elif key in _HEADER_KEYS:
            header[key] = cursor.value()
        else:
            cursor.value()
    if cursor.peek():
        raise ValueError(
            f"There is more after the object, at character {cursor.position}"
        )
    return header, page_offsets


def _build_collection_json(header: dict, features_json: str) -> str:
    members = [f'"{key}":{json.dumps(value)}' for key, value in header.items()]
    return "{" + ",".join([*members, f'"features":[{features_json}]']) + "}"
