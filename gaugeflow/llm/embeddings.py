"""Find near-duplicate embeddings: retrieve candidates by LSH, then rerank by cosine similarity.

Each distinct vector is inserted into one hash table per key of its binary code, along with a
fixed-size sketch. Vectors in the same bucket with similar sketches become candidates, and only
candidates are joined back to their full vectors. Large buckets are split into tiles, which emit
link counts and star edges rather than every pair.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    when,
    xxhash64,
)

from gaugeflow.llm import ragged
from gaugeflow.llm.batches import map_batches, map_groups
from gaugeflow.llm.binary_codes import (
    MAX_TABLES,
    SKETCH_BITS,
    Quantiser,
    fit_quantiser,
    to_unit_vectors,
)
from gaugeflow.llm.groups import (
    find_connected_components,
    contract_to_stars,
    with_component_id,
)
from gaugeflow.llm.sampling import collect_balanced_sample, uniform
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.operators.joins import lookup_join

# Key width grows with the vector count so that a bucket holds about this many unrelated vectors.
_BUCKET_VECTORS = 64
_MAX_KEY_BITS = 31

_FINGERPRINT_COLUMNS = ["content_a", "content_b"]
# Maps each vector dimension to its quantiser.
LshIndex = Mapping[int, Quantiser]

_TILE_ENTRY_COLUMNS = ["tile", "node", "length", "sketch", "table", "side"]
_RERANK_SCHEMA = "node long, partners long, a long, b long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 8000,
    tile_side: int = 256,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Candidate pairs are linked if their double-precision cosine similarity is at least
    ``min_cosine``. One index per dimension is fitted on at most ``sample_rows`` vectors to reach
    the target ``recall`` for pairs exactly at that threshold; needing more than ``max_tables`` hash
    tables is an error. All vectors are indexed, not just the sample. ``n_links`` is the number of
    other rows linked directly, and ``component_id`` is the smallest id in the connected component.

    Only ``vec_id`` and ``embedding`` are read. Vectors that are null, empty or all zeros, or that
    contain a null or non-finite element, are never linked, nor are vectors of different dimensions.
    Otherwise, identical vectors are always linked, including duplicate rows. Rows with the same id
    share a component. Rows with a null id have no links or component and are kept. Empty input
    produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    rows = _with_fingerprint(
        vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    )
    with Staging() as staging:
        distinct_vectors = staging.table(
            rows.filter(col(_FINGERPRINT_COLUMNS[0]).isNotNull())
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(
                F.min("vec_id").alias("original_id"),
                F.count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        index = defaultdict(Quantiser)
        for dim, key_bits, sample in _sample_by_dimension(
            distinct_vectors, sample_rows
        ):
            index[dim] = fit_quantiser(sample, key_bits, min_cosine, recall, max_tables)
        candidates = _retrieve_candidates(
            staging.table(_compute_binary_codes(distinct_vectors, index)),
            index,
            tile_side,
            staging,
        )
        matches = staging.table(
            _rerank_candidates(candidates, distinct_vectors, index, min_cosine)
        )

        neighbour_counts = (
            matches.dropna(subset="node")
            .groupBy("node")
            .agg(F.sum("partners").alias("n"))
        )
        n_links = (col("copies") - 1 + coalesce("n", lit(0))).alias("n_links")
        link_counts = distinct_vectors.join(neighbour_counts, "node", "left").select(
            *_FINGERPRINT_COLUMNS, "original_id", n_links
        )
        members = staging.table(
            lookup_join(
                rows,
                link_counts,
                _FINGERPRINT_COLUMNS,
                "left",
                spread_by=["vec_id"],
                salts=4,
            )
            .select("vec_id", "original_id", "n_links")
            .fillna({"n_links": 0})
        )
        exact_duplicates = members.filter(col("vec_id") != col("original_id")).drop(
            "n_links"
        )
        components = find_connected_components(
            matches.select("a", "b").dropna().union(exact_duplicates)
        )
        result = with_component_id(members.drop("original_id"), components, "vec_id")
        is_kept = col("vec_id").eqNullSafe(col("component_id"))
        return materialize_table(result.withColumn("kept", is_kept))


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint of each embedding, or nulls if the row cannot be linked."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hash_columns = {
        name: when(col("usable"), xxhash64(lit(name), "embedding"))
        for name in _FINGERPRINT_COLUMNS
    }
    return df.withColumn("usable", is_valid).withColumns(hash_columns).drop("usable")


def _sample_by_dimension(
    distinct_vectors: DataFrame, sample_rows: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (dimension, key bits, sampled unit vectors) per dimension needing multiple buckets."""
    examples = distinct_vectors.select(
        uniform(*_FINGERPRINT_COLUMNS).alias("draw"),
        size("embedding").alias("label"),
        col("embedding").alias("features"),
    )
    dim_counts = (
        examples.groupBy("label").count().filter(col("count") >= _BUCKET_VECTORS)
    )
    for dim, count in dim_counts.collect():
        dim_examples = examples.filter(col("label") == dim)
        sample = collect_balanced_sample(dim_examples, sample_rows, lambda df: df)
        key_bits = min((count // _BUCKET_VECTORS).bit_length(), _MAX_KEY_BITS)
        yield dim, key_bits, to_unit_vectors(sample["features"])


def _compute_binary_codes(distinct_vectors: DataFrame, index: LshIndex) -> DataFrame:
    def encode_vectors(batches):
        for batch in batches:
            dims = batch["length"].to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                bits = index[dim].bits(to_unit_vectors(rows["embedding"]))
                yield {
                    "node": rows["node"],
                    "length": rows["length"],
                    "sketch": list(
                        map(bytes, np.packbits(bits[:, :SKETCH_BITS], axis=1))
                    ),
                    "keys": ragged.from_matrix(index[dim].keys(bits)),
                }

    vectors = distinct_vectors.select(
        "node", "embedding", size("embedding").alias("length")
    )
    schema = "node long, length int, sketch binary, keys array<int>"
    return map_batches(vectors, encode_vectors, schema)


def _retrieve_candidates(
    codes: DataFrame, index: LshIndex, tile_side: int, staging: Staging
) -> DataFrame:
    """Return one row per vector and tile in which that vector is part of a candidate pair.

    Each bucket is split into blocks, with one tile per pair of blocks, including each block paired
    with itself. ``side`` is -1 or 1 in a two-block tile and 0 in a single-block tile.
    """
    postings = codes.select("*", posexplode("keys").alias("table", "key")).select(
        "node",
        "length",
        "sketch",
        "table",
        xxhash64("table", "key", "length").alias("bucket"),
    )
    block_counts = postings.groupBy("bucket").agg(
        ceil(F.count("*") / tile_side).alias("blocks")
    )
    hot_buckets = staging.table(block_counts.filter(col("blocks") > 1))
    block = pmod(xxhash64("node", "table"), col("blocks"))
    other_block = col("other")
    tile_entries = (
        lookup_join(postings, hot_buckets, ["bucket"], "left", spread_by=["node"])
        .fillna({"blocks": 1})
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64("bucket", least(block, other_block), greatest(block, other_block)),
        )
        .withColumn("side", signum(block - other_block).cast("byte"))
        .select(*_TILE_ENTRY_COLUMNS)
    )

    def probe_tiles(batch, offsets):
        is_candidate = np.zeros(len(batch), bool)
        for tile, a, b in _iter_candidate_pairs(batch, offsets, index):
            is_candidate[tile][a] = is_candidate[tile][b] = True
        yield dict(zip(batch.schema.names, batch.filter(is_candidate).columns))

    return map_groups(
        tile_entries, "tile", probe_tiles, tile_entries.schema.toNullable().toDDL()
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, index: LshIndex
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice and pairs with similar sketches showing no earlier collision."""
    sketches = np.unpackbits(ragged.from_binaries(batch["sketch"])[0]).reshape(
        -1, SKETCH_BITS
    )
    tables, sides, dims = (
        batch[name].to_numpy() for name in ("table", "side", "length")
    )
    for start, stop in pairwise(offsets):
        bits = sketches[start:stop]
        side = sides[start:stop]
        quantiser = index[dims[start]]
        signs = bits.astype(np.float32) * 2 - 1
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        within_radius = (
            signs[left] @ signs[right].T >= SKETCH_BITS - 2 * quantiser.radius
        )
        a, b = np.nonzero(within_radius if side[0] else np.triu(within_radius, 1))
        if len(a):
            a, b = _filter_first_collisions(
                left[a], right[b], quantiser.keys(bits), tables[start]
            )
        if len(a):
            yield slice(start, stop), a, b


def _filter_first_collisions(
    a: np.ndarray, b: np.ndarray, keys: np.ndarray, table: int
) -> tuple:
    """Deduplicate pairs across hash tables by dropping those that collide in an earlier table."""
    is_new = (keys[a, :table] != keys[b, :table]).all(axis=1)
    return a[is_new], b[is_new]


def _rerank_candidates(
    candidates: DataFrame,
    distinct_vectors: DataFrame,
    index: LshIndex,
    min_cosine: float,
) -> DataFrame:
    """Return rows of per-tile link counts (``node``, ``partners``) and of edges (``a``, ``b``)."""

    def compare_vectors(batch, offsets):
        ids = batch["original_id"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        edge_batches = [contract_to_stars(ids[:0], ids[:0])]
        for tile, a, b in _iter_candidate_pairs(batch, offsets, index):
            unit_vectors = to_unit_vectors(batch["embedding"][tile])
            quantiser = index[unit_vectors.shape[1]]
            table = batch["table"][tile.start].as_py()
            a, b = _filter_first_collisions(
                a, b, quantiser.keys(quantiser.bits(unit_vectors)), table
            )
            is_match = (unit_vectors @ unit_vectors.T)[a, b] >= min_cosine
            a = a[is_match] + tile.start
            b = b[is_match] + tile.start
            np.add.at(link_counts, a, copy_counts[b])
            np.add.at(link_counts, b, copy_counts[a])
            edge_batches.append(contract_to_stars(ids[a], ids[b]))
        yield {
            "node": batch["node"].filter(link_counts > 0),
            "partners": link_counts[link_counts > 0],
        }
        yield {
            endpoint: np.concatenate([edges[endpoint] for edges in edge_batches])
            for endpoint in "ab"
        }

    vectors = distinct_vectors.select("node", "original_id", "copies", "embedding")
    return map_groups(
        candidates.join(vectors, "node"), "tile", compare_vectors, _RERANK_SCHEMA
    )
