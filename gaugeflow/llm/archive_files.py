"""Read, decompress and write web archive files with Spark."""

import zlib
from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from gaugeflow.llm.batches import Columns, map_batches
from gaugeflow.llm.cursor import ByteStream
from gaugeflow.sources.folders import glob, resolve_hadoop_path

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14
_MAX_BUFFERED_MEMBER_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 1000


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and raw ``content`` of each file matching a path or glob pattern."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archive_records(
    archives_df: DataFrame,
    parser: Callable[[str, ByteStream], Iterator[dict]],
    schema: str,
    include_payloads: bool,
) -> DataFrame:
    """Parse each file into records, adding the file's path as the ``archive`` column.

    ``parser`` receives the file name and its decompressed bytes. A task keeps the raw file in
    memory and decompresses only a few megabytes ahead of the current record.
    """

    def parse_file(path: str | None, content: bytes) -> Iterator[dict]:
        is_intact = True

        def iter_valid_chunks():
            nonlocal is_intact
            for chunk in inflate(content):
                is_intact &= chunk is not None
                yield chunk or b""

        yield from parser((path or "").rpartition("/")[2], iter_valid_chunks())
        if not is_intact:
            yield {"position": 0, "reject_reason": "damaged_gzip"}

    def parse_archives(batches):
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_file(path, content.as_py() or b""):
                    payload = record.get("payload") if include_payloads else None
                    buffer.append(record | {"archive": path, "payload": payload})
                    buffer_bytes += _RECORD_BYTES + len(payload or b"")
                    if buffer_bytes > _BATCH_BYTES:
                        yield _records_to_columns(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield _records_to_columns(buffer)

    return map_batches(archives_df.select("path", "content"), parse_archives, schema)


def inflate(content: bytes) -> Iterator[bytes | None]:
    """Yield the uncompressed bytes of a plain or gzipped file in chunks.

    A corrupt member yields a single None, and reading resumes at the next gzip magic number. A
    member too large to buffer is decompressed twice: once to validate it and once to stream it.
    """
    if not content.startswith(_GZIP_MAGIC):
        yield content
        return
    start = 0
    while 0 <= start < len(content):
        member = _GzipMember(content, start)
        buffer = []
        size = 0
        for chunk in member.pieces():
            size += len(chunk)
            if size <= _MAX_BUFFERED_MEMBER_BYTES:
                buffer.append(chunk)
        if member.end is None:
            yield None
            start = content.find(_GZIP_MAGIC, start + 1)
        else:
            yield from buffer if size <= _MAX_BUFFERED_MEMBER_BYTES else member.pieces()
            start = member.end


def compress_gzip_member(record: bytes) -> bytes:
    """Gzip a record so that it ends in a zero byte, as `write_gzip_members` requires.

    A gzip member ends with its uncompressed length in little-endian order. For records of 16 MiB
    or more the last byte is non-zero, so an empty member is appended.
    """
    member = zlib.compress(record, 1, _GZIP_WBITS)
    return member + zlib.compress(b"", 1, _GZIP_WBITS) if member[-1] else member


def write_gzip_members(
    members_df: DataFrame, output_dir: str, suffix: str, records_per_file: int
) -> None:
    """Write the ``member`` column to files in a new directory, and publish them atomically.

    Values must come from `compress_gzip_member`. Spark's text writer is used so that any file
    system works and failed tasks leave no partial output. It requires a line separator, so each
    member's trailing zero byte is stripped and written back as that separator.
    """
    spark = members_df.sparkSession
    file_system, target = resolve_hadoop_path(spark, output_dir)
    if file_system.exists(target):
        raise FileExistsError(f"{output_dir} already exists")
    staging_dir = f"{target.getParent().toString() or '.'}/_unfinished-{uuid4().hex}"
    stripped = col("member").substr(lit(1), length("member") - 1).cast("string")
    writer = members_df.select(stripped).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(staging_dir, compression="none", lineSep="\0")
    files = glob(spark, f"{staging_dir}/part-*")
    renames = [
        (file, f"{staging_dir}/{index:06d}{suffix}") for index, file in enumerate(files)
    ]
    for src, dst in [*renames, (staging_dir, output_dir)]:
        if not file_system.rename(
            resolve_hadoop_path(spark, src)[1], resolve_hadoop_path(spark, dst)[1]
        ):
            raise OSError(f"Could not move {src} to {dst}")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a captured HTTP response into its header (including the blank line) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    crlf_index = block.find(b"\n\r\n")
    end = len(block) if crlf_index < 0 else crlf_index + 3
    lf_index = block.find(b"\n\n", 0, end)
    end = end if lf_index < 0 else lf_index + 2
    return block[:end], block[end:]


def _records_to_columns(records: list[dict]) -> Columns:
    return {
        name: [record.get(name) for record in records] for name in set().union(*records)
    }


class _GzipMember:
    """A gzip member at a byte offset in a file. ``end`` is set after successful decompression."""

    def __init__(self, content: bytes, start: int) -> None:
        self._content, self._start = content, start
        self.end: int | None = None

    def pieces(self) -> Iterator[bytes]:
        """Yield decompressed chunks, stopping early if the data is corrupt."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        for offset in range(self._start, len(self._content), _READ_CHUNK_BYTES):
            compressed = self._content[offset : offset + _READ_CHUNK_BYTES]
            try:
                yield decompressor.decompress(compressed)
            except zlib.error:
                return
            if decompressor.eof:
                self.end = offset + len(compressed) - len(decompressor.unused_data)
                return
