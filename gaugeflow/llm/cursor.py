"""Stream an archive's bytes while buffering little more than the current record."""

import re
from collections.abc import Iterable

# Maximum lookahead for pattern matching. A longer record header is treated as corrupt.
HEADER_BYTES = 1 << 20

ByteStream = bytes | Iterable[bytes]


class ByteCursor:
    """A forward-only cursor that tracks its ``position`` in bytes or an iterable of byte chunks."""

    def __init__(self, data: ByteStream) -> None:
        self.position = 0
        self._pieces = iter([data] if isinstance(data, bytes) else data)
        self._held, self._at = b"", 0

    def at_end(self) -> bool:
        """Return whether the stream is exhausted."""
        return not self.peek(0, 1)

    def peek(self, start: int, stop: int) -> bytes:
        """Return the bytes between two offsets from the cursor, or fewer if the stream ends."""
        self._reach(stop)
        return self._held[self._at + start : self._at + stop]

    def match(self, pattern: re.Pattern) -> re.Match | None:
        """Match a pattern at the current position without advancing."""
        self._reach(HEADER_BYTES)
        return pattern.match(self._held, self._at, self._at + HEADER_BYTES)

    def skip(self, size: int) -> None:
        """Advance by ``size`` bytes, which must already have been peeked at or matched."""
        self._at += size
        self.position += size

    def skip_to_next(self, pattern: re.Pattern) -> None:
        """Advance to the first match after the current position, or to the end if there is none."""
        self.skip(1)
        while not (self.at_end() or self.match(pattern)):
            self._reach(2 * HEADER_BYTES)
            next_match = pattern.search(
                self._held, self._at + 1, self._at + 2 * HEADER_BYTES
            )
            stop = next_match.start() if next_match else len(self._held)
            self.skip(min(stop - self._at, HEADER_BYTES))

    def _reach(self, size: int) -> None:
        missing_bytes = self._at + size - len(self._held)
        if missing_bytes <= 0:
            return
        new_chunks = []
        for chunk in self._pieces:
            new_chunks.append(chunk)
            missing_bytes -= len(chunk)
            if missing_bytes <= -HEADER_BYTES:
                break
        if new_chunks:
            # Keep one byte before the cursor for patterns anchored to the start of a line.
            discarded_bytes = max(self._at - 1, 0)
            self._held = b"".join(
                filter(None, [self._held[discarded_bytes:], *new_chunks])
            )
            self._at -= discarded_bytes
