"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gaugeflow.llm.arc import read_arc
from gaugeflow.llm.archive_files import (
    compress_gzip_member,
    parse_archive_records,
    split_http,
    write_gzip_members,
)
from gaugeflow.llm.batches import map_batches, iter_text_slices
from gaugeflow.llm.cursor import ByteStream, ByteCursor
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.operators.joins import lookup_join

RECORDS_SCHEMA = (
    "archive string, position long, record_id string, record_type string, url string,"
    " ip_address string, captured_at timestamp_ntz, content_type string, refers_to string,"
    " http_header binary, payload binary, payload_bytes long, payload_digest string,"
    " reject_reason string"
)

# Values defined by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"

_RECORD_END = b"\r\n\r\n"
_RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n")
_RECORD_HEADER = re.compile(
    _RECORD_START.pattern + rb"(?P<fields>(?:[^\r\n]+\r\n)*)\r\n"
)
_SHA1_LABEL = re.compile(r"sha1:[A-Z2-7]{32}")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    records_per_file: int = 2000,
) -> DataFrame:
    """Write ARC records (see `arc.read_arc`) as ``.warc.gz`` files in a new directory.

    Responses that share a payload of at least ``min_revisit_bytes`` are deduplicated: the one with
    the highest ``precedence`` keeps the payload, and the rest become revisit records that refer to
    it. ``precedence`` is an expression over the non-payload columns of `arc.ARC_RECORD_SCHEMA` and
    by default prefers the earliest capture; nulls rank lowest, and the highest record id breaks
    ties. A file passed twice has its records written twice, with the same ids.

    The directory is written atomically, and contains no records if the input has none. Returns the
    ``archive``, ``position`` and ``reject_reason`` of unreadable records. ``archives`` is scanned
    twice, and payloads are shuffled only if the duplicate lookup table is too large to broadcast.
    """
    if precedence is None:
        precedence = lit(datetime(1970, 1, 1)).cast("timestamp_ntz") - col(
            "captured_at"
        )
    is_dedup_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= min_revisit_bytes
    )
    with Staging() as staging:
        metadata_df = staging.table(read_arc(archives, payloads=False))
        capture = struct(
            precedence.alias("precedence"), "record_id", "url", "captured_at"
        )
        originals_df = staging.table(
            metadata_df.filter(is_dedup_candidate)
            .groupBy("payload_digest", "payload_bytes")
            .agg(
                F.max(capture).dropFields("precedence").alias("original"),
                count("*").alias("n"),
            )
            .filter(col("n") > 1)
            .drop("n")
        )
        valid_df = read_arc(archives).filter(col("reject_reason").isNull())
        joined_df = lookup_join(
            valid_df,
            originals_df,
            ["payload_digest", "payload_bytes"],
            "left",
            spread_by=["record_id"],
        )
        is_revisit = is_dedup_candidate & (
            col("original.record_id") != col("record_id")
        )
        records_df = joined_df.withColumn("original", when(is_revisit, col("original")))
        members_df = map_batches(records_df, _compress_records, "member binary")
        write_gzip_members(members_df, output_dir, ".warc.gz", records_per_file)
        rejected_df = metadata_df.filter(col("reject_reason").isNotNull())
        return materialize_table(
            rejected_df.select("archive", "position", "reject_reason")
        )


def read_warc(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC files (``path`` and ``content``) into `RECORDS_SCHEMA` rows.

    ``payload_digest`` is the hex SHA-1 of the payload. A revisit record has its declared digest,
    the original's record id in ``refers_to``, and a null payload and size. If ``payloads`` is
    false, the ``payload`` column is null.

    A corrupt record, including a block digest mismatch, yields a row with only ``archive``,
    ``position`` and ``reject_reason``, and parsing resumes at the next record. Null or empty files
    yield no records, duplicate files are parsed again, and other columns are ignored. An empty
    input returns an empty DataFrame.
    """
    return parse_archive_records(archives, parse_warc, RECORDS_SCHEMA, payloads)


def render_record(record: dict) -> bytes:
    """Serialize an `arc.ARC_RECORD_SCHEMA` row to WARC, as a revisit if it has an ``original``."""
    record_type = record["record_type"]
    original = record.get("original")
    block = (
        record["http_header"] if original else record["http_header"] + record["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else record_type,
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": f"{record['captured_at'].isoformat()}Z",
    }
    if record_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": _escape_url(record["url"]),
            "WARC-IP-Address": record["ip_address"],
            "WARC-Payload-Digest": _format_digest(
                bytes.fromhex(record["payload_digest"])
            ),
        }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": f"{original['captured_at'].isoformat()}Z",
            "WARC-Truncated": "length",
        }
    declared_type = record["content_type"] or "application/octet-stream"
    fields |= {
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "Content-Type": _HTTP_RESPONSE if record_type == "response" else declared_type,
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {value.replace('\r', ' ')}\r\n"
        for name, value in fields.items()
        if value
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + _RECORD_END


def parse_warc(_file_name: str, data: ByteStream) -> Iterator[dict]:
    """Parse a single WARC file and yield its rows for `read_warc`."""
    cursor = ByteCursor(data)
    while not cursor.at_end():
        base_row = {"position": cursor.position}
        header = cursor.match(_RECORD_HEADER)
        fields = _fields(header["fields"]) if header else {}
        length = fields.get("content-length", "")
        end = (
            len(header[0]) + int(length)
            if length.isdecimal() and len(length) < 16
            else None
        )
        if end is None or cursor.peek(end, end + len(_RECORD_END)) != _RECORD_END:
            yield base_row | {
                "reject_reason": "bad_header" if end is None else "wrong_length"
            }
            cursor.skip_to_next(_RECORD_START)
        else:
            yield base_row | _parse_record(fields, cursor.peek(len(header[0]), end))
            cursor.skip(end + len(_RECORD_END))


def _compress_records(batches):
    for batch in batches:
        for chunk in iter_text_slices(batch["payload"]):
            yield {
                "member": [
                    compress_gzip_member(render_record(row))
                    for row in batch[chunk].to_pylist()
                ]
            }


def _fields(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    if _parse_digest(fields.get("warc-block-digest")) not in (
        None,
        sha1(block).hexdigest(),
    ):
        return {"reject_reason": "wrong_digest"}
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, payload = split_http(block) if is_http else (b"", block)
    record = {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "ip_address": fields.get("warc-ip-address"),
        "captured_at": _parse_timestamp(fields.get("warc-date", "")),
        "content_type": fields.get("content-type"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "http_header": http_header,
    }
    if record["record_type"] == "revisit":
        return record | {
            "payload_digest": _parse_digest(fields.get("warc-payload-digest"))
        }
    digest = sha1(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _parse_digest(label: str | None) -> str | None:
    return (
        b32decode(label[5:]).hex() if label and _SHA1_LABEL.fullmatch(label) else None
    )


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except (ValueError, OverflowError):
        return None
