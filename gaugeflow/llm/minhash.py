"""Find near-duplicate documents with an inverted-index join on their MinHash signatures.

Each distinct shingle set is indexed under every coordinate-value pair (*token*) of its signature.
Two sets are candidates if they collide on enough tokens, and are linked if comparing the full sets
confirms the match. Two optimisations avoid enumerating every pair in a posting list:

- **Prefix filtering.** Sets with ``t`` of ``k`` tokens in common share one of their ``k - t + 1``
  rarest tokens. Only those posting lists are merged; collisions in the long lists caused by
  boilerplate are counted by comparing the two signatures. See Li, Lu and Lu, *Efficient merging and
  filtering algorithms for approximate string searches* (2008).
- **Pivot pruning.** The members of a hot posting list are first compared with a single pivot. The
  merge then skips pairs that are already in the same component, so a large cluster of duplicates
  costs one comparison per member.

The remainder of each posting list is merged exhaustively, in tiles of bounded size.
"""

from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeflow.llm import ragged
from gaugeflow.llm.batches import TEXT_SLICE_BYTES, Columns, annotate, map_groups
from gaugeflow.llm.groups import (
    find_connected_components,
    contract_to_stars,
    with_component_id,
)
from gaugeflow.llm.shingles import (
    COORDINATE_BITS,
    SKETCH_SCHEMA,
    SimilarityRule,
    ShingleSetComparator,
    sketch,
)
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.operators.joins import lookup_join

# A posting list is hot if more than this many members are outside its largest component.
HOT_LIST_THRESHOLD = 16
# A set of up to this many shingles occupies one slot in a tile; larger sets occupy more.
_SHINGLES_PER_PLACE = 2000
# Approximate cost of one more pivot pass, in signature comparisons per document.
_COMPARISONS_PER_PASS = 1000
_PAIRS_PER_BATCH = 20_000
_NUM_SALTS = 2

_TEXT_KEY = ["doc_id", "text_hash"]
_CANDIDATE_SCHEMA = (
    "tile long, node long, doc_id long, text_hash long, partners array<long>"
)


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), *, tile_side: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. Only ``doc_id`` and ``text`` are read, and texts are not truncated. Texts that are
    null or contain no words have no shingles or links. Rows with the same id are treated as one
    document with the links of all its texts. Rows with a null id have no links or component and are
    kept. Empty input produces empty output. Each task compares about ``tile_side`` by ``tile_side``
    sets at a time.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, xxhash64("text").alias("text_hash"), "text")
    with Staging() as staging:
        sketched = annotate(
            texts, partial(sketch, rule=rule), SKETCH_SCHEMA, col("text")
        )
        node_id = monotonically_increasing_id()
        sketches = staging.table(sketched.drop("text").withColumn("node", node_id))
        members = staging.table(_with_set_representatives(sketches))
        staging.drop(sketches)
        prefixes = staging.table(
            _compute_prefixes(members.filter(col("marks").isNotNull()), rule)
        )
        exact_duplicates = members.filter(col("doc_id") != col("original_id"))
        links = [
            exact_duplicates.select(
                col("doc_id").alias("a"), col("original_id").alias("b")
            ),
            *_find_verified_links(
                prefixes, texts, rule, tile_side, members.count(), staging
            ),
        ]
        components = find_connected_components(reduce(DataFrame.union, links))
        result = with_component_id(
            members.select("doc_id", "n_shingles"), components, "doc_id"
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return materialize_table(result.withColumn("kept", is_kept))


def _with_set_representatives(sketches: DataFrame) -> DataFrame:
    """Pick one representative row per distinct shingle set and null out the other signatures."""
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = (
        sketches.filter(is_linkable)
        .groupBy("set_hash")
        .agg(
            F.min("node").alias("original"),
            min_by("doc_id", "node").alias("original_id"),
        )
    )
    is_representative = col("node") == col("original")
    return lookup_join(
        sketches, representatives, ["set_hash"], "left", spread_by=["node"], salts=4
    ).select(
        "node",
        *_TEXT_KEY,
        "n_shingles",
        when(is_linkable, col("original_id")).alias("original_id"),
        *(
            when(is_representative, col(name)).alias(name)
            for name in ("signature", "marks")
        ),
    )


def _compute_prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute each set's ``prefix`` of rarest tokens, excluding tokens unique to that set."""
    postings = sets.select("node", explode("signature").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    prefix_length = F.size("tokens") - rule.min_collisions + 1
    prefixes = (
        lookup_join(
            postings, shared_tokens, ["token"], spread_by=["node"], salts=_NUM_SALTS
        )
        .repartition("node")
        .groupBy("node")
        .agg(collect_list(struct("count", "token")).alias("tokens"))
        .filter(prefix_length > 0)
        .select(
            "node",
            F.slice(sort_array("tokens")["token"], 1, prefix_length).alias("prefix"),
        )
    )
    return sets.select("node", *_TEXT_KEY, "n_shingles", "marks").join(prefixes, "node")


def _find_verified_links(
    prefixes: DataFrame,
    texts: DataFrame,
    rule: SimilarityRule,
    tile_side: int,
    num_docs: int,
    staging: Staging,
) -> list[DataFrame]:
    """Return verified links from pivot passes, run while cost-effective, and a final full merge."""
    links = []
    sets = prefixes.withColumn("component_id", col("doc_id"))
    cost_budget, previous_cost = 0, float("inf")
    for iteration in count():
        posting_lists = staging.table(
            _find_unresolved_posting_lists(sets, tile_side, iteration)
        )
        hot_lists = posting_lists.filter(col("outsiders") > HOT_LIST_THRESHOLD)
        comparisons = F.sum(col("outsiders").cast("double") * col("members"))
        merge_cost = hot_lists.agg(comparisons).first()[0] or 0
        if merge_cost <= cost_budget or merge_cost > previous_cost / 2:
            break
        candidates = staging.table(_generate_pivot_candidates(sets, hot_lists))
        links.append(staging.table(_verify_candidates(candidates, texts, rule)))
        components = find_connected_components(reduce(DataFrame.union, links))
        sets = with_component_id(prefixes, components, "doc_id")
        cost_budget = _COMPARISONS_PER_PASS * num_docs
        previous_cost = merge_cost
    candidates = staging.table(_merge_posting_lists(sets, posting_lists, rule))
    return [*links, staging.table(_verify_candidates(candidates, texts, rule))]


def _find_unresolved_posting_lists(
    sets: DataFrame, tile_side: int, seed: int
) -> DataFrame:
    """Return statistics for the posting lists that still span multiple components.

    ``outsiders`` counts the members outside the list's ``largest`` component. ``columns`` and
    ``rows`` are the numbers of tile-sized blocks needed for all members and for the outsiders,
    respectively.
    """
    slots = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    sampling_key = xxhash64(lit(seed), *_TEXT_KEY)
    outside_slots = F.sum("places") - F.max("places")
    return (
        sets.withColumn("token", explode("prefix"))
        .groupBy("token", "component_id")
        .agg(
            F.count("*").alias("members"),
            F.sum(slots).alias("places"),
            F.min(sampling_key).alias("draw"),
            min_by("node", sampling_key).alias("pivot"),
        )
        .groupBy("token")
        .agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            max_by("component_id", "places").alias("largest"),
            ceil(F.sum("places") / tile_side).alias("columns"),
            ceil(outside_slots / tile_side).alias("rows"),
            min_by("pivot", "draw").alias("pivot"),
        )
        .filter(col("outsiders") > 0)
    )


def _join_postings(sets: DataFrame, posting_lists: DataFrame) -> DataFrame:
    postings = sets.withColumn("token", explode("prefix")).drop("prefix")
    return lookup_join(postings, posting_lists, ["token"], spread_by=["node"], salts=4)


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64(*_TEXT_KEY), col(num_blocks_col))


def _generate_pivot_candidates(sets: DataFrame, hot_lists: DataFrame) -> DataFrame:
    """Pair each member of a hot posting list with the pivot that covers the most collisions."""
    assignments = (
        _join_postings(sets, hot_lists)
        .filter(col("node") != col("pivot"))
        .repartition("node")
        .groupBy("node", *_TEXT_KEY, "pivot")
        .agg(F.sum("members").alias("collisions"), F.max("columns").alias("columns"))
        .groupBy("node", *_TEXT_KEY)
        .agg(F.max(struct("collisions", "pivot", "columns")).alias("best"))
        .select("node", *_TEXT_KEY, "best.*")
        .withColumn("tile", xxhash64("pivot", "columns", _block_id("columns")))
    )
    members = assignments.select("tile", "node", *_TEXT_KEY, array().alias("partners"))
    pivots = (
        assignments.groupBy("tile", "pivot")
        .agg(collect_list("node").alias("partners"))
        .withColumnRenamed("pivot", "node")
        .join(sets.select("node", *_TEXT_KEY), "node")
    )
    return pivots.unionByName(members)


def _merge_posting_lists(
    sets: DataFrame, posting_lists: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find candidate pairs by probing each list with the members outside its largest component."""

    def assign_tiles(num_blocks_col: str, tile_id_fn, is_probe: bool) -> Column:
        return transform(
            sequence(lit(0), col(num_blocks_col) - 1),
            lambda block: struct(
                tile_id_fn(block).alias("tile"), lit(is_probe).alias("probes")
            ),
        )

    def extract_coordinate(token: Column) -> Column:
        return token.bitwiseAND((1 << COORDINATE_BITS) - 1).cast("short")

    is_outside = col("component_id") != col("largest")
    member_tiles = assign_tiles(
        "rows", lambda row: xxhash64("token", row, _block_id("columns")), False
    )
    probe_tiles = assign_tiles(
        "columns", lambda column: xxhash64("token", _block_id("rows"), column), True
    )
    tile_entries = _join_postings(
        sets.withColumn("posted_at", transform("prefix", extract_coordinate)),
        posting_lists,
    ).select(
        inline(
            when(is_outside, concat(member_tiles, probe_tiles)).otherwise(member_tiles)
        ),
        is_outside.alias("outside"),
        extract_coordinate(col("token")).alias("coordinate"),
        *["node", *_TEXT_KEY, "component_id", "n_shingles", "marks", "posted_at"],
    )

    def generate_candidates(batch, offsets):
        yield _build_candidate_rows(batch, *_find_colliding_pairs(batch, offsets, rule))

    return map_groups(tile_entries, "tile", generate_candidates, _CANDIDATE_SCHEMA)


def _find_colliding_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Return the row indices of probe-member pairs with enough collisions, ordered by probe.

    A pair appears in every posting list shared by both prefixes. To avoid duplicates, it is emitted
    only from the list with the lowest coordinate.
    """
    node, component, size, coordinate, is_probe, is_outside = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in (
            "node",
            "component_id",
            "n_shingles",
            "coordinate",
            "probes",
            "outside",
        )
    )
    signatures = (
        ragged.from_binaries(batch["marks"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    in_prefix = np.zeros(signatures.shape, bool)
    row_ids = ragged.counts_to_row_ids(batch["posted_at"].value_lengths().to_numpy())
    in_prefix[row_ids, batch["posted_at"].flatten().to_numpy()] = True

    probe_rows = np.flatnonzero(is_probe)
    member_rows = np.flatnonzero(~is_probe)
    tiles = ragged.counts_to_row_ids(np.diff(offsets))[probe_rows]
    bounds = np.searchsorted(member_rows, offsets)
    starts = bounds[tiles]
    counts = np.diff(bounds)[tiles]
    min_collisions = rule.min_collisions
    pairs = [np.empty((2, 0), np.int32)]
    for part in ragged.slice_by_budget(counts, _PAIRS_PER_BATCH):
        a = np.repeat(probe_rows[part], counts[part])
        b = member_rows[ragged.concat_ranges(starts[part], counts[part])]
        is_eligible = (component[a] != component[b]) & (
            ~is_outside[b] | (node[a] < node[b])
        )
        is_eligible &= rule.reached(
            np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        )
        a, b = a[is_eligible], b[is_eligible]
        collisions = signatures[a] == signatures[b]
        meets_threshold = (
            np.bitwise_count(np.packbits(collisions, axis=1)).sum(axis=1)
            >= min_collisions
        )
        a, b = a[meets_threshold], b[meets_threshold]
        is_first_collision = (
            collisions[meets_threshold] & in_prefix[a] & in_prefix[b]
        ).argmax(axis=1) == coordinate[a]
        pairs.append(
            np.stack([a[is_first_collision], b[is_first_collision]]).astype(np.int32)
        )
    return np.concatenate(pairs, axis=1)


def _build_candidate_rows(
    batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> Columns:
    """Build one row per set whose text a tile needs, with the ``partners`` to compare it with."""
    partner_counts = np.bincount(a, minlength=len(batch))
    candidate_rows = np.flatnonzero(
        partner_counts + np.bincount(b, minlength=len(batch))
    )
    partner_lists = ragged.to_lists(
        batch["node"].take(b), ragged.counts_to_offsets(partner_counts[candidate_rows])
    )
    columns = {
        name: batch[name].take(candidate_rows) for name in ["tile", "node", *_TEXT_KEY]
    }
    return columns | {"partners": partner_lists}


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return links connecting all candidate pairs whose full shingle sets meet the threshold."""

    def compare_sets(batch, offsets):
        tile_bytes = np.diff(ragged.from_binaries(batch["text"])[1][offsets])
        for part in ragged.slice_by_budget(tile_bytes, TEXT_SLICE_BYTES):
            bounds = offsets[part.start : part.stop + 1]
            yield _link_matching_pairs(
                batch[bounds[0] : bounds[-1]], bounds - bounds[0], rule
            )

    return map_groups(
        candidates.join(texts, _TEXT_KEY), "tile", compare_sets, "a long, b long"
    )


def _link_matching_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, rule: SimilarityRule
) -> Columns:
    comparator = ShingleSetComparator(batch["text"], rule)
    nodes = batch["node"].to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    partners = batch["partners"].flatten().to_numpy()
    counts = batch["partners"].value_lengths().to_numpy()
    bounds = ragged.counts_to_offsets(counts)
    root_rows = np.arange(len(batch))
    for start, stop in pairwise(offsets):
        unique_nodes, rows, inverse = np.unique(
            nodes[start:stop], return_index=True, return_inverse=True
        )
        rows += start
        components = rows.copy()
        for row in start + np.flatnonzero(counts[start:stop]):
            root = components[inverse[row - start]]
            candidates = np.searchsorted(
                unique_nodes, partners[bounds[row] : bounds[row + 1]]
            )
            candidates = candidates[components[candidates] != root]
            if len(candidates):
                matches = candidates[comparator.resembles(row, rows[candidates])]
                components[np.isin(components, components[matches])] = root
        root_rows[rows] = components
    return contract_to_stars(doc_ids, doc_ids[root_rows])
