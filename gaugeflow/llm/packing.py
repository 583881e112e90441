"""Pack documents into training sequences, splitting only those longer than one sequence.

    pieces = pack_pieces(tokenize_and_chunk(docs))
    sequences = assemble_sequences(pieces)

Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gaugeflow.errors import ValidationError
from gaugeflow.llm import ragged
from gaugeflow.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    iter_text_slices,
    unique_column_name,
)
from gaugeflow.llm.bins import assign_bins
from gaugeflow.llm.staging import materialize_table
from gaugeflow.llm.tokens import Encoder, TokenizerFile

SEQUENCE_TOKENS = 1024
# Bytes of text per encoder call. Larger batches have a higher proportion of repeated words.
_ENCODED_BYTES = 8 << 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or empty text
    yields just the end id. Every row counts as a document, even with a null or duplicate id. Other
    columns are dropped unless listed in ``keep``. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = TokenizerFile.read(tokenizer_path)

    def tokenize(batches):
        encoder = Encoder(tokenizer)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _ENCODED_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                    "<i4", copy=False
                )
                doc_metadata = batch[row_slice].drop_columns("text")
                yield _pieces(
                    doc_metadata, terminated_ids, np.diff(offsets) + 1, capacity
                )

    text = make_valid_utf8("text").alias("text")
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text, *keep)
    passthrough_schema = "".join(
        f", `{name}` {dtype}" for name, dtype in texts.dtypes[2:]
    )
    return map_batches(texts, tokenize, _PIECE_SCHEMA + passthrough_schema)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_lot: int = 16_000,
    max_sweeps: int = 12,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's ``sequence_id`` and ``offset``.

    A piece whose ``length`` equals ``capacity`` gets its own sequence. The rest are hashed into
    buckets of about ``pieces_per_lot``, and each bucket is packed in one task by
    `bins.assign_bins`, using only the lengths. Offsets start at 0 and are contiguous.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved.
    Duplicate rows are packed separately. Raises `ValidationError` if a length is null, below 1 or
    above ``capacity``. Empty input returns an empty DataFrame.
    """
    row_id_col = unique_column_name()
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed = materialize_table(indexed, compression="zstd")
    length = col("length").cast("long")
    is_invalid = ~coalesce(length.between(1, capacity), lit(False))
    num_partial, num_invalid = indexed.agg(
        count_if(length < capacity), count_if(is_invalid)
    ).first()
    if num_invalid:
        raise ValidationError(
            f"{num_invalid} pieces have no length from 1 to {capacity}"
        )

    def pack_buckets(batch, offsets):
        row_ids = batch["row"].to_numpy()
        lengths = batch["length"].to_numpy()
        for start, stop in pairwise(offsets):
            yield _pack_bucket(
                row_ids[start:stop], lengths[start:stop], capacity, max_sweeps
            )

    num_buckets = max(1, ceil(num_partial / pieces_per_lot))
    bucket_id = pmod(xxhash64(row_id_col), lit(num_buckets))
    bucketed = (
        indexed.filter(length < capacity)
        .select(row_id_col, length, bucket_id)
        .toDF("row", "length", "lot")
    )
    schema = "row long, sequence_id long, offset long"
    assignments = map_groups(bucketed, "lot", pack_buckets, schema, groups=num_buckets)
    full_piece_defaults = {
        "sequence_id": coalesce("sequence_id", row_id_col),
        "offset": zeroifnull("offset"),
    }
    packed_pieces = indexed.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col, "left"
    )
    return packed_pieces.withColumns(full_piece_defaults).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pieces(
    doc_metadata: pa.RecordBatch,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
) -> Columns:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = ragged.counts_to_row_ids(piece_counts)
    piece_indices = ragged.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - capacity, 0)
    return {
        **dict(zip(doc_metadata.schema.names, doc_metadata.take(doc_indices).columns)),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": ragged.to_binaries(ids, ragged.counts_to_offsets(ends - starts)),
    }


def _pack_bucket(
    row_ids: np.ndarray, lengths: np.ndarray, capacity: int, max_sweeps: int
) -> Columns:
    """Pack one bucket deterministically across retries. A sequence's id is its first row's id."""
    order = np.argsort(row_ids)
    row_ids, lengths = row_ids[order], lengths[order]
    bins = assign_bins(lengths, capacity, max_sweeps)
    order = np.argsort(bins, kind="stable")
    bin_offsets = ragged.run_offsets(bins[order])
    bin_starts = np.repeat(bin_offsets[:-1], np.diff(bin_offsets))
    row_ids = row_ids[order]
    token_offsets = ragged.counts_to_offsets(lengths[order])[:-1]
    return {
        "row": row_ids,
        "sequence_id": row_ids[bin_starts],
        "offset": token_offsets - token_offsets[bin_starts],
    }
