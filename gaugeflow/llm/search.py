"""Rank all documents for many queries by BM25, using integer arithmetic and no inverted index.

Queries (items) are processed in batches of bounded size. Each batch scans the corpus once and keeps
term frequencies only for its own terms; both the corpus statistics and the scores are derived from
those. Document text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, octet_length

from gaugeflow.errors import ValidationError
from gaugeflow.llm import ragged
from gaugeflow.llm.batches import BATCH_BYTES, map_batches, iter_text_slices
from gaugeflow.llm.impact_tiles import (
    TILE_DOCUMENTS,
    DocumentTile,
    TopKAccumulator,
    build_item_tiles,
)
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.llm.terms import Terms
from gaugeflow.operators.joins import hash_bucket
from gaugeflow.operators.sequences import top_n_per_group

QUERY_BATCH_BYTES = 4 << 20
MAX_IMPACT = 1_000_000
# Per-partition top-k results are first merged in this many salt buckets per query.
_MERGE_PARALLELISM = 32


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores are identical across engines and partitionings.

    Attributes:
        k1_tenths: Term frequency saturation parameter in tenths; 8 means k1 = 0.8.
        b_percent: Document length normalization parameter in percent; 90 means b = 0.9.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        idf = np.floor(1000 * np.log((2 * documents + 2) / (2 * doc_freqs + 1)))
        return np.where(doc_freqs > 0, idf, 0).astype(np.int64)

    def length_norms(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length norm in percent, using Python ints to avoid overflow."""
        scaled_lengths = lengths.astype(object) * (self.b_percent * documents) // terms
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        scaled_freqs = 1000 * term_freqs.astype(np.int64)
        return (
            MAX_IMPACT * scaled_freqs // (scaled_freqs + self.k1_tenths * length_norms)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    wave_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    The full ``text`` columns are compared, and each item's terms are deduplicated. Ranks are unique
    and start at 1; ties are broken by ascending ``doc_id``. A query batch holds at most
    ``wave_bytes`` of items, excluding its largest one. This bounds the broadcast size and does not
    affect the result.

    Rows with a null id are ignored. A null or empty text has no terms: such an item has no matches,
    and such a document is excluded from the corpus statistics. Rows that share an ``item_id`` are
    merged into one item with the union of their terms. ``docs`` is not deduplicated, so duplicate
    rows are ranked separately. Other columns are ignored, and the result is empty if either input
    is empty.
    """
    if top < 1 or scoring.k1_tenths < 0 or not 0 <= scoring.b_percent <= 100:
        raise ValidationError(f"Cannot rank the top {top} by {scoring}")
    docs = docs.select(col("doc_id").cast("long"), "text").dropna()
    items = items.select(col("item_id").cast("long"), "text").dropna().distinct()
    with Staging() as staging:
        batches = _iter_query_batches(items, wave_bytes, top)
        candidates = reduce(
            DataFrame.union,
            [_search_query_batch(docs, b, scoring, top, staging) for b in batches],
        )
        order = desc("score"), "doc_id"
        salted = candidates.withColumn(
            "lane", hash_bucket(["doc_id"], _MERGE_PARALLELISM)
        )
        bucket_top_k = top_n_per_group(salted, ["item_id", "lane"], *order, count=top)
        ranked = top_n_per_group(bucket_top_k, ["item_id"], *order, count=top)
        rank = col("place").alias("rank")
        return materialize_table(ranked.select("item_id", rank, "doc_id", "score"))


def _iter_query_batches(
    items: DataFrame, wave_bytes: int, top: int
) -> Iterator[pa.Table]:
    """Hash-partition the items until every batch fits, then collect the batches one at a time."""
    item_bytes = F.sum(octet_length("text")) + 16 * top
    sizes = items.groupBy("item_id").agg(item_bytes.alias("size"))
    num_batches = 1
    while True:
        batch_id = hash_bucket(["item_id"], num_batches)
        batch_sizes = sizes.groupBy(batch_id).agg(
            (F.sum("size") - F.max("size")).alias("load")
        )
        max_batch_bytes = batch_sizes.agg(F.max("load")).first()[0] or 0
        if max_batch_bytes <= wave_bytes:
            return (items.filter(batch_id == i).toArrow() for i in range(num_batches))
        num_batches = math.ceil(num_batches * max_batch_bytes / wave_bytes)


def _search_query_batch(
    docs: DataFrame, queries: pa.Table, scoring: Bm25, top: int, staging: Staging
) -> DataFrame:
    """Return each partition's top-k documents for one batch of queries."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    item_ids, row_to_item = np.unique(
        queries["item_id"].to_numpy(), return_inverse=True
    )
    query_terms = Terms(queries["text"].combine_chunks())
    encoded = query_terms.spellings().dictionary_encode()
    item_indices = np.repeat(row_to_item, query_terms.counts)
    terms, _, offsets = _count_terms_by_row(
        item_indices, encoded.indices.to_numpy(), len(item_ids)
    )

    vocabulary_bc = broadcast(encoded.dictionary)
    term_freqs = staging.table(_compute_term_frequencies(docs, vocabulary_bc))
    documents, total_terms, doc_freqs = _compute_corpus_statistics(
        term_freqs, len(encoded.dictionary)
    )
    queries_bc = broadcast(
        (item_ids, terms, offsets, scoring.weights(doc_freqs, documents))
    )
    candidates = staging.table(
        _top_k_per_partition(
            term_freqs, queries_bc, scoring, top, documents, total_terms
        )
    )
    staging.drop(term_freqs)
    vocabulary_bc.destroy()
    queries_bc.destroy()
    return candidates


def _count_terms_by_row(
    row_ids: np.ndarray, terms: np.ndarray, num_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct terms, their frequencies, and the row offsets."""
    packed_keys, term_freqs = np.unique(row_ids << 32 | terms, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(num_rows + 1))
    return packed_keys.astype(np.int32), term_freqs.astype(np.int32), offsets


def _compute_term_frequencies(docs: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    """Return each document's ``length``, in-vocabulary ``terms`` and their counts (``repeats``).

    Documents with no terms at all are dropped.
    """

    def count_terms(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], BATCH_BYTES):
                doc_terms = Terms(batch["text"][row_slice])
                term_ids = (
                    pc.index_in(doc_terms.spellings(), vocabulary_bc.value)
                    .fill_null(-1)
                    .to_numpy()
                )
                in_vocab = term_ids >= 0
                row_ids = ragged.counts_to_row_ids(doc_terms.counts)[in_vocab]
                terms, term_freqs, offsets = _count_terms_by_row(
                    row_ids, term_ids[in_vocab], len(doc_terms.counts)
                )
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "length": doc_terms.counts,
                    "terms": ragged.to_lists(terms, offsets),
                    "repeats": ragged.to_lists(term_freqs, offsets),
                }

    schema = "doc_id long, length long, terms array<int>, repeats array<int>"
    return map_batches(docs, count_terms, schema).filter(col("length") > 0)


def _compute_corpus_statistics(
    term_freqs: DataFrame, vocabulary_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the document count, total term count and each query term's document frequency."""
    documents, total_terms = term_freqs.agg(count("*"), F.sum("length")).first()
    doc_counts = (
        term_freqs.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return documents, total_terms or 0, doc_freqs


def _top_k_per_partition(
    term_freqs: DataFrame,
    queries_bc: Broadcast,
    scoring: Bm25,
    top: int,
    documents: int,
    total_terms: int,
) -> DataFrame:
    def build_document_tile(rows: pa.RecordBatch) -> DocumentTile:
        terms_per_doc = pc.list_value_length(rows["terms"]).to_numpy()
        norms = scoring.length_norms(rows["length"].to_numpy(), documents, total_terms)
        impacts = scoring.impacts(
            rows["repeats"].flatten().to_numpy(), np.repeat(norms, terms_per_doc)
        )
        return DocumentTile(rows["terms"].flatten().to_numpy(), impacts, terms_per_doc)

    def score_partition(batches):
        item_ids, terms, offsets, weights = queries_bc.value
        item_tiles = build_item_tiles(terms, offsets, weights, MAX_IMPACT)
        top_k = TopKAccumulator(len(item_ids), top)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCUMENTS):
                rows = batch.slice(start, TILE_DOCUMENTS)
                doc_tile = build_document_tile(rows)
                doc_ids = rows["doc_id"].to_numpy()
                for item_tile in item_tiles:
                    top_k.admit(item_tile.items, doc_tile.scores(item_tile), doc_ids)
        hits = np.nonzero(top_k.scores)
        yield {
            "item_id": item_ids[hits[0]],
            "doc_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }

    return map_batches(
        term_freqs, score_partition, "item_id long, doc_id long, score long"
    )
