"""Substring deduplication: use suffix automata to remove long passages seen in earlier documents.

The *reference* is the part of the corpus that later documents may duplicate. It is partitioned into
shards of bounded size, and a suffix automaton is built for each shard. Documents are streamed
through the automata to compute matching statistics, and every maximal match that is long enough is
removed.

Streaming every document through every shard would take quadratic time, so `window_index` first
determines which segments belong in the reference and which shards each segment must probe. The
automata then find the exact matches and their boundaries by comparing the words themselves.
"""

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gaugeflow.llm import automaton, ragged
from gaugeflow.llm.batches import (
    Columns,
    annotate,
    map_batches,
    map_groups,
    iter_text_slices,
    unique_column_name,
)
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.llm.window_index import SEGMENT_WINDOWS, find_candidate_matches
from gaugeflow.llm.words import Words
from gaugeflow.operators.joins import can_broadcast, lookup_join

# Co-locate adjacent segments in one shard, so that a shifted duplicate rarely has to probe two.
_SEGMENTS_PER_PASSAGE = 16

_PASSAGES_SCHEMA = "shard long, is_reference boolean, doc_id long, text_hash long, first_word long, passage binary"
_MATCHES_SCHEMA = "doc_id long, text_hash long, start long, end long"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
    " kept_text string"
)


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 13,
    shard_words: int = 50_000,
    visitors_per_bundle: int = 2000,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text`` and should be materialized, as it is scanned four times.
    Every row is returned with ``n_words``, ``n_removed``, ``removed_spans`` (zero-based, half-open
    word ranges) and ``kept_text``, which preserves the whitespace between the remaining words.
    Existing columns with those names are overwritten. Matching uses the original input, not the
    text left after removal.

    A null text stays null and has no words. Rows that share an id are never matched against each
    other, and rows with a null id are excluded from matching. Empty input gives empty output. There
    are no false positives; a duplicate can be missed only if two different windows collide on a
    64-bit fingerprint.

    A task holds one automaton of about ``shard_words`` words at a time. The segments that probe a
    shard are split into bundles of about ``visitors_per_bundle``, regardless of document length.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), "text").dropna()
    with Staging() as staging:
        candidates = staging.table(find_candidate_matches(texts, min_words))
        segment_count = candidates.agg(
            approx_count_distinct(xxhash64("source_id", "source_segment"))
        )
        num_shards = max(
            1,
            ceil(
                segment_count.first()[0] * (SEGMENT_WINDOWS + min_words) / shard_words
            ),
        )
        passages = staging.table(
            _build_passages(texts, candidates, num_shards, min_words)
        )
        automata = staging.table(
            _build_shard_automata(passages.filter("is_reference"), num_shards)
        )
        probes = passages.filter("not is_reference")
        num_bundles = F.ceil(count("*") / visitors_per_bundle).alias("bundles")
        bundle_counts = staging.table(probes.groupBy("shard").agg(num_bundles))
        matches = materialize_table(
            _find_matching_spans(probes, automata, bundle_counts, min_words)
        )

    match_col_name = unique_column_name()
    match = col(match_col_name)
    join_condition = (doc_id == match["doc_id"]) & (
        xxhash64("text") == match["text_hash"]
    )
    joined = docs.join(
        matches.select(struct("*").alias(match_col_name)), join_condition, "left"
    )
    return annotate(
        joined, _remove_matched_spans, _RESULT_SCHEMA, col("text"), match["spans"]
    ).drop(match_col_name)


def _build_passages(
    texts: DataFrame, candidates: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Extract the probe and reference segments of the candidates, once per shard that needs them."""
    segment_group = floor(col("source_segment") / _SEGMENTS_PER_PASSAGE)
    shard = pmod(xxhash64("source_id", segment_group), lit(num_shards)).alias("shard")

    def build_side(id_col: str, segment_col: str, is_reference: bool):
        assignment = struct(
            col(segment_col).alias("segment"), shard, lit(is_reference).alias("role")
        )
        return struct(col(id_col).alias("doc_id"), assignment.alias("use"))

    sides = array(
        build_side("doc_id", "segment", False),
        build_side("source_id", "source_segment", True),
    )
    assignments = (
        candidates.select(inline(sides))
        .groupBy("doc_id")
        .agg(collect_set("use").alias("uses"))
    )

    def extract_passages(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _extract_segments(batch[row_slice], min_words)

    joined = texts.join(assignments, "doc_id").withColumn("text_hash", xxhash64("text"))
    return map_batches(joined, extract_passages, _PASSAGES_SCHEMA)


def _extract_segments(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(batch["text"])
    assignments = batch["uses"].flatten()
    row_ids = ragged.counts_to_row_ids(batch["uses"].value_lengths().to_numpy())
    starts = assignments.field("segment").to_numpy() * SEGMENT_WINDOWS
    # If two texts share an id, the segment may be out of bounds for the shorter one.
    in_bounds = starts + min_words <= words.counts[row_ids]
    assignments = assignments.filter(in_bounds)
    row_ids = row_ids[in_bounds]
    starts = starts[in_bounds]
    stops = np.minimum(starts + SEGMENT_WINDOWS + min_words - 1, words.counts[row_ids])
    row_offsets = words.offsets[row_ids]
    return {
        "shard": assignments.field("shard"),
        "is_reference": assignments.field("role"),
        "doc_id": batch["doc_id"].take(row_ids),
        "text_hash": batch["text_hash"].take(row_ids),
        "first_word": starts,
        "passage": list(map(words.passage, row_offsets + starts, row_offsets + stops)),
    }


def _build_shard_automata(reference: DataFrame, num_shards: int) -> DataFrame:
    def build_automata(batch, offsets):
        for start, stop in pairwise(offsets):
            shard = batch[start:stop].to_pydict()
            fields = automaton.build_automaton(
                set(zip(shard["doc_id"], shard["passage"]))
            )
            yield {"shard": shard["shard"][:1]} | {
                name: [value] for name, value in fields.items()
            }

    passages = reference.select("shard", "doc_id", "passage")
    schema = f"shard long, {automaton.AUTOMATON_SCHEMA}"
    return map_groups(passages, "shard", build_automata, schema, groups=num_shards)


def _find_matching_spans(
    probes: DataFrame, automata: DataFrame, bundle_counts: DataFrame, min_words: int
) -> DataFrame:
    """Return the matching ``spans`` of every text with at least one match.

    The automata are broadcast if their total size is within the session's broadcast threshold.
    Otherwise each is replicated only to the bundles that probe it, so the reference never has to
    fit on one machine.
    """
    segment_key = ["doc_id", "text_hash", "first_word"]
    bundles = (
        lookup_join(probes, bundle_counts, ["shard"], spread_by=segment_key)
        .groupBy("shard", pmod(xxhash64(*segment_key), col("bundles")).alias("bundle"))
        .agg(collect_list(struct(*segment_key, "passage")).alias("visitors"))
    )
    if can_broadcast(automata):
        joined = bundles.join(broadcast(automata), "shard")
    else:
        bundle_id = explode(sequence(lit(0), col("bundles") - 1))
        replicated = automata.join(bundle_counts, "shard").withColumn(
            "bundle", bundle_id
        )
        joined = bundles.join(replicated.hint("merge"), ["shard", "bundle"])

    def match_bundles(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield _match_bundle(batch[i : i + 1].to_pylist()[0], min_words)

    return (
        map_batches(joined, match_bundles, _MATCHES_SCHEMA)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _match_bundle(bundle: dict, min_words: int) -> Columns:
    matcher = automaton.Matcher(bundle["vocabulary"], bundle["states"], bundle["edges"])
    matches = [
        (doc_id, text_hash, first_word + start, first_word + end)
        for doc_id, text_hash, first_word, passage in map(
            dict.values, bundle["visitors"]
        )
        for start, end in matcher.maximal_matches(passage.split(), doc_id, min_words)
    ]
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return dict(zip(["doc_id", "text_hash", "start", "end"], columns))


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> Columns:
    """Merge each text's matched spans and remove them along with their trailing whitespace."""
    words = Words(texts)
    row_ids = ragged.counts_to_row_ids(matches.value_lengths().fill_null(0).to_numpy())
    # Pad each text with one unused position so that spans of adjacent texts are not merged.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    coverage_delta = np.zeros(padded_offsets[-1], np.int64)
    np.add.at(
        coverage_delta,
        padded_offsets[row_ids] + matches.flatten().field("start").to_numpy(),
        1,
    )
    np.add.at(
        coverage_delta,
        padded_offsets[row_ids] + matches.flatten().field("end").to_numpy(),
        -1,
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(coverage_delta) > 0, prepend=False))
    span_offsets = np.searchsorted(boundaries[0::2], padded_offsets)
    row_ids = ragged.counts_to_row_ids(np.diff(span_offsets))
    starts = boundaries[0::2] - padded_offsets[row_ids]
    ends = boundaries[1::2] - padded_offsets[row_ids]

    terminators = words.text_offsets[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[row_ids] + starts]
    byte_lengths = (
        np.minimum(word_starts[words.offsets[row_ids] + ends], terminators[row_ids])
        - byte_starts
    )
    kept_data = np.delete(
        words.data,
        np.concatenate([ragged.concat_ranges(byte_starts, byte_lengths), terminators]),
    )
    kept_lengths = (
        np.diff(words.text_offsets) - 1 - ragged.row_sums(byte_lengths, span_offsets)
    )
    kept_texts = ragged.to_binaries(
        kept_data, ragged.counts_to_offsets(kept_lengths)
    ).view(pa.string())
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_words": words.counts,
        "n_removed": ragged.row_sums(ends - starts, span_offsets),
        "removed_spans": ragged.to_lists(spans, span_offsets),
        "kept_text": kept_texts.take(pa.array(np.arange(len(texts)), mask=is_null)),
    }
