"""Read ARC files, the format that web archives used before WARC.

A file is a sequence of records, each a header line followed by the number of bytes it declares. The
first record is the file header, whose version determines the fields of all header lines ::

    1: URL IP-address date content-type length
    2: URL IP-address date content-type result-code checksum location offset filename length
"""

import re
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from gaugeflow.llm.archive_files import parse_archive_records, split_http
from gaugeflow.llm.cursor import ByteStream, ByteCursor

ARC_RECORD_SCHEMA = (
    "archive string, position long, arc_version int, record_id string, record_type string,"
    " url string, ip_address string, captured_at timestamp_ntz, content_type string,"
    " http_header binary, payload binary, payload_bytes long, payload_digest string,"
    " reject_reason string"
)

# Old crawlers left spaces in URLs and content types, and truncated dates. The atomic group ends the
# URL at the first date, which prevents excessive backtracking on long lines.
_LEADING_FIELDS_PATTERN = (
    rb"(?>(?P<url>[A-Za-z][\w+.-]*+:[^\n]*?) (?P<ip>[^ \n]++) (?P<date>\d{8}(?:\d\d){0,3}) )"
    rb"(?P<type>[^\n]*?)"
)
_VERSION_2_FIELDS_PATTERN = rb" [\d-]+ [^ \n]+ [^ \n]+ [\d-]+ [^ \n]+"
_LENGTH_PATTERN = rb" (?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(b"(?m)^" + _LEADING_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(
        b"(?m)^" + _LEADING_FIELDS_PATTERN + _VERSION_2_FIELDS_PATTERN + _LENGTH_PATTERN
    ),
}
_FILE_HEADER_PATTERN = re.compile(rb"filedesc://[^\n]*\n(?P<version>\d{1,9}) ")
_BLANK_LINES_PATTERN = re.compile(rb"[\r\n]+")


def read_arc(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped ARC files (``path``, ``content``) into WARC-style records.

    A file header becomes a ``warcinfo`` record, a captured HTTP exchange a ``response`` and
    anything else a ``resource``. ``record_id`` is a deterministic UUID derived from the file name
    and the record's offset, URL, date and payload, so reprocessing a file gives the same IDs.
    ``payload_digest`` is the SHA-1 of the bytes after the HTTP header. If ``payloads`` is false,
    the ``payload`` column is null.

    A corrupt record yields a row with only ``archive``, ``position`` and ``reject_reason``, and
    parsing resumes at the next header line; lines over a megabyte are not treated as headers. Null
    or empty files yield no records, duplicate files are not deduplicated, and other columns are
    ignored. An empty input returns an empty DataFrame.
    """
    return parse_archive_records(archives, parse_arc, ARC_RECORD_SCHEMA, payloads)


def parse_arc(file_name: str, data: ByteStream) -> Iterator[dict]:
    """Yield the `read_arc` rows for a single file."""
    cursor, version = ByteCursor(data), None
    while not cursor.at_end():
        if blank_lines := cursor.match(_BLANK_LINES_PATTERN):
            cursor.skip(len(blank_lines[0]))
            continue
        base_row = {"position": cursor.position}
        if file_header := cursor.match(_FILE_HEADER_PATTERN):
            version = int(file_header["version"])
        if version not in _HEADER_PATTERNS:
            yield base_row | {"reject_reason": "unknown_version"}
            cursor.skip_to_next(_FILE_HEADER_PATTERN)
            continue
        header = cursor.match(_HEADER_PATTERNS[version])
        if error := _get_record_error(header, cursor, bool(file_header)):
            yield base_row | {"reject_reason": error}
            cursor.skip_to_next(_HEADER_PATTERNS[version])
        else:
            block = cursor.peek(len(header[0]), _record_size(header))
            yield base_row | _build_record(
                f"{file_name} {cursor.position}", version, header, block
            )
            cursor.skip(_record_size(header))


def _record_size(header: re.Match) -> int:
    return len(header[0]) + int(header["length"])


def _get_record_error(
    header: re.Match | None, cursor: ByteCursor, is_file_header: bool
) -> str | None:
    if header is None:
        return "bad_header_line"
    if _parse_capture_time(header["date"]) is None:
        return "bad_date"
    end = _record_size(header)
    last_byte = cursor.peek(end - 1, end)
    next_byte = cursor.peek(end, end + 1)
    if not last_byte:
        return "cut_off"
    # ARC writers disagree on whether the file header's length includes its trailing newline.
    is_terminated = next_byte in b"\r\n" or (is_file_header and last_byte == b"\n")
    return None if is_terminated else "wrong_length"


def _parse_capture_time(digits: bytes) -> datetime | None:
    digits = digits.ljust(14, b"0").decode()
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
    except ValueError:
        return None


def _build_record(
    source_location: str, version: int, header: re.Match, block: bytes
) -> dict:
    url, ip_address, date, content_type = map(
        _text, header.group("url", "ip", "date", "type")
    )
    http_header, payload = split_http(block)
    digest = sha1(payload).hexdigest()
    record_key = f"{source_location} {url} {date} {digest}"
    non_http_type = "warcinfo" if url.startswith("filedesc:") else "resource"
    return {
        "arc_version": version,
        "record_id": uuid5(NAMESPACE_URL, record_key).urn,
        "record_type": "response" if http_header else non_http_type,
        "url": url,
        "ip_address": None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        "captured_at": _parse_capture_time(header["date"]),
        "content_type": None if content_type in ("", "-", "no-type") else content_type,
        "http_header": http_header,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _text(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")
