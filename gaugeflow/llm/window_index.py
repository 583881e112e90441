"""Generate candidate pairs of matching segments in a corpus without pairwise comparison.

Each word window produces a posting keyed by its fingerprint. Postings with the same fingerprint
are reduced: the one with the lowest document id is forwarded, and the rest become *candidate
matches* that point to it. The first reduction runs map-side, so even a passage shared by a third
of all documents causes no bucket skew.

There is one posting per word in the corpus, so postings are shuffled in packed blocks. To keep the
blocks large, each shuffle has a fan-out of at most ``2 ** fan_out_bits``. A corpus with more
buckets needs additional shuffle rounds, each of which resolves more bits of the bucket id.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from gaugeflow.llm import blocks, ragged
from gaugeflow.llm.batches import Columns, map_batches, map_groups, iter_text_slices
from gaugeflow.llm.words import Words, mix64

# The number of consecutive windows in each segment of a document.
SEGMENT_WINDOWS = 128
BUCKET_TEXT_BYTES = 2 << 20
FAN_OUT_BITS = 12

_CANDIDATE_COLUMNS = ["doc_id", "segment", "source_id", "source_segment"]
_MESSAGES_SCHEMA = "bucket long, postings binary, " + ", ".join(
    f"{name} long" for name in _CANDIDATE_COLUMNS
)


def find_candidate_matches(
    docs: DataFrame,
    window_size: int,
    *,
    bucket_bytes: int = BUCKET_TEXT_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Return distinct rows of ``doc_id``, ``segment``, ``source_id`` and ``source_segment``.

    For each window of ``window_size`` words that also occurs in a document with a lower id, the
    window's segment is paired with a segment of one such document that contains the window.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_bits = max(4, (total_bytes // bucket_bytes).bit_length())
    unresolved_bits_by_round = [*range(bucket_bits - fan_out_bits, 0, -fan_out_bits), 0]

    def emit_postings(batches):
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], bucket_bytes):
                doc_ids = batch["doc_id"][chunk].to_numpy()
                postings = _build_postings(
                    doc_ids, Words(batch["text"][chunk]), window_size
                )
                initial_bucket = int(mix64(doc_ids[:1])[0]) % (1 << bucket_bits)
                yield from _reduce_postings(
                    postings, initial_bucket, bucket_bits, unresolved_bits_by_round[0]
                )

    messages = map_batches(
        docs.select("doc_id", "text"), emit_postings, _MESSAGES_SCHEMA
    )
    for unresolved_bits in [*unresolved_bits_by_round[1:], None]:
        messages = _shuffle_and_reduce(messages, bucket_bits, unresolved_bits)
    return messages.select(*_CANDIDATE_COLUMNS).distinct()


def _build_postings(doc_ids: np.ndarray, words: Words, window_size: int) -> np.ndarray:
    fingerprints, counts = words.windows(words.fingerprints(), window_size)
    segments = ragged.concat_ranges(np.zeros_like(counts), counts) // SEGMENT_WINDOWS
    return np.stack([fingerprints.view(np.int64), np.repeat(doc_ids, counts), segments])


def _shuffle_and_reduce(
    messages: DataFrame, bucket_bits: int, unresolved_bits: int | None
) -> DataFrame:
    def reduce_buckets(batch, _):
        candidates = batch.filter(batch["postings"].is_null())
        yield {name: candidates[name] for name in ["bucket", *_CANDIDATE_COLUMNS]}
        posting_rows = batch.filter(batch["postings"].is_valid())
        buckets = posting_rows["bucket"].to_numpy()
        for start, stop in pairwise(ragged.run_offsets(buckets)):
            packed_blocks = posting_rows["postings"][start:stop].to_pylist()
            postings = np.concatenate(
                [blocks.unpack_block(block, 3) for block in packed_blocks], axis=1
            )
            yield from _reduce_postings(
                postings, int(buckets[start]), bucket_bits, unresolved_bits
            )

    return map_groups(
        messages, "bucket", reduce_buckets, _MESSAGES_SCHEMA, groups=1 << bucket_bits
    )


def _reduce_postings(
    postings: np.ndarray, bucket: int, bucket_bits: int, unresolved_bits: int | None
) -> Iterator[Columns]:
    """For each fingerprint, forward the lowest document id and emit the rest as candidate matches.

    The next bucket id takes its high bits from the fingerprint and keeps the low
    ``unresolved_bits`` bits of the current bucket. None marks the final round, in which all equal
    fingerprints are colocated and nothing is forwarded.
    """
    if not postings.size:
        return
    fingerprints, doc_ids, segments = postings.take(np.argsort(postings[0]), axis=1)
    offsets = ragged.run_offsets(fingerprints)
    starts = offsets[:-1]
    group_ids = ragged.counts_to_row_ids(np.diff(offsets))
    source_ids = np.minimum.reduceat(doc_ids, starts)
    is_duplicate = doc_ids > source_ids[group_ids]
    source_segments = np.minimum.reduceat(
        np.where(is_duplicate, segments.max(), segments), starts
    )

    matches = [
        doc_ids[is_duplicate],
        segments[is_duplicate],
        source_ids[group_ids[is_duplicate]],
        source_segments[group_ids[is_duplicate]],
    ]
    candidates = (
        pa.table(matches, _CANDIDATE_COLUMNS)
        .group_by(_CANDIDATE_COLUMNS, use_threads=False)
        .aggregate([])
    )
    columns = {name: candidates[name].to_numpy() for name in _CANDIDATE_COLUMNS}
    yield columns | {
        "bucket": mix64(columns["doc_id"]).view(np.int64) % (1 << bucket_bits)
    }

    if unresolved_bits is not None:
        # A later round may find a lower id, so forward every source segment containing the window.
        is_extra_segment = ~is_duplicate & (segments > source_segments[group_ids])
        extra_groups, extra_segments = np.unique(
            [group_ids[is_extra_segment], segments[is_extra_segment]], axis=1
        )
        forwarded = np.stack([fingerprints[starts], source_ids, source_segments])
        extra_postings = np.vstack([forwarded[:2, extra_groups], extra_segments])
        forwarded = np.insert(forwarded, extra_groups, extra_postings, axis=1)
        bucket_prefixes = (
            forwarded[0].view(np.uint64)
            >> np.uint64(64 - bucket_bits + unresolved_bits)
        ).view(np.int64)
        yield _pack_postings(
            (bucket_prefixes << unresolved_bits) | (bucket % (1 << unresolved_bits)),
            forwarded,
        )


def _pack_postings(buckets: np.ndarray, postings: np.ndarray) -> Columns:
    offsets = ragged.run_offsets(buckets)
    packed_blocks = [
        blocks.pack_block(postings[:, start:stop]) for start, stop in pairwise(offsets)
    ]
    return {"bucket": buckets[offsets[:-1]], "postings": packed_blocks}
