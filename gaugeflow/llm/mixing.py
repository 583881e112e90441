"""Mix sources to target weights by entropy balancing.

Among all sampling rates that give each source its target word count, the mix uses those closest
in relative entropy to the documents' base rates. They have the form ::

    rate = min(max_copies, base_rate * exp(multiplier * size))

with one multiplier per source. The multipliers minimise a convex dual and are found by Newton's
method: each iteration runs one distributed aggregation for the dual's gradient and curvature.
The rates are then rounded to integer copy counts. See Hainmueller, *Entropy balancing for causal
effects* (2012). Per-source state stays in DataFrames, so this scales to one source per web host.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugeflow.errors import GaugeflowError
from gaugeflow.llm.batches import map_groups
from gaugeflow.llm.sampling import uniform
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.operators.joins import lookup_join
from gaugeflow.sources.tables import create_literal_table

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_DOCUMENTS_PER_BUCKET = 1000
# At this multiplier magnitude, even a one-word document's rate saturates at the cap or near zero.
_SATURATION_LIMIT = 60.0

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_COLUMNS = ["doc_id", "source", "text_hash", "size", "base_rate"]
_PLAN_SCHEMA = (
    "doc_id long, source string, text_hash long, size long, base_rate double, source_size long,"
    " target double, rate double, copies int"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    base_rate: Column | None = None,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow ``weights``.

    ``weights`` maps sources to weights, or is a function that adds a ``weight`` column to a
    DataFrame of ``source`` and ``source_size``. The mix has ``share`` times the word count of
    ``docs``. A source's target is capped at ``max_copies`` times its size, and the excess is
    redistributed by weight. ``base_rate`` (default 1) favours some documents within a source, for
    example by quality.

    Returns one row per input row, with ``doc_id``, ``source``, ``text_hash``, ``size`` (word
    count), ``base_rate``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (copies
    times size). Other columns are ignored. Row order and partitioning do not affect copy counts.

    Null is a valid source, and a source without a weight gets no copies. Null or empty text has
    size 0 and no copies. Base rates are clamped to [0.001, 1000], and null defaults to 1. Duplicate
    rows and rows with a null id each count as a document. Empty input returns an empty DataFrame.
    """
    if max_copies < 1 or share < 0:
        raise ValueError("max_copies must be at least 1, and share not negative")
    with Staging() as staging:
        doc_sizes = staging.table(_compute_document_sizes(docs, base_rate))
        strata = staging.table(doc_sizes.groupBy("source", "size", "base_rate").count())
        sources = staging.table(_compute_source_weights(strata, weights))
        duals = _solve_multipliers(
            strata,
            compute_capped_targets(sources, share, max_copies),
            max_copies,
            staging,
        )
        doc_rates = _with_duals(doc_sizes, duals, ["doc_id", "text_hash"], max_copies)
        plan = _round_rates_by_bucket(doc_rates).withColumn(
            "taken", col("copies") * col("size")
        )
        return materialize_table(plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count in a plan from `plan_mix`.

    Rows with the same id, source and text are deduplicated: the one with the lowest `tie_breaker`
    is kept and gets the sum of their copy counts. The texts are shuffled once.
    """
    join_keys = [xxhash64("doc_id", "source").alias("origin"), "text_hash"]
    keyed_docs = docs.select(*_document_key_columns(), struct("*").alias("row")).select(
        *join_keys, "row"
    )
    unique_docs = keyed_docs.groupBy("origin", "text_hash").agg(
        min_by("row", tie_breaker()).alias("row")
    )
    copy_counts = (
        plan.filter(col("copies") > 0)
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        unique_docs.join(copy_counts, ["origin", "text_hash"])
        .select("row", copy_index)
        .select("row.*")
    )


def tie_breaker(struct_col: str = "row") -> Column:
    """Hash all document fields except ``text``, to break ties between rows with the same text."""
    return xxhash64(to_json(col(struct_col).dropFields("text")))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, 3 and so on to sources in code point order, nulls last.

    The sort range-partitions the sources, and cumulative partition sizes give each global index.
    """
    position_cols = {
        "range": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    sorted_sources = materialize_table(
        sources.orderBy(asc_nulls_last("source")).withColumns(position_cols)
    )
    partition_stats = sorted_sources.groupBy("range").agg(
        count("*").alias("n"), F.min("row").alias("first_row")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("range")) - col("n")
    partition_offsets = partition_stats.select(
        "range", (preceding_rows - col("first_row")).alias("shift")
    )
    weight = ((col("row") + col("shift")) % 3 + 1).alias("weight")
    return sorted_sources.join(partition_offsets, "range").select(
        *sources.columns, weight
    )


def compute_capped_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` proportional to ``weight``, capped at ``max_copies`` times the source size.

    Uses water-filling: each aggregation caps the sources that have reached their limit and raises
    the words allocated per unit of weight.
    """
    weight = col("weight")
    limit = max_copies * col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = limit <= weight * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight, min_weight = (
            sources.agg(
                count_if(is_capped),
                F.sum("source_size"),
                F.sum(when(is_capped, limit).otherwise(0)),
                F.sum(when(~is_capped, weight)),
                F.min(weight),
            ).first()
        )
        if (min_weight or 0) < 0:
            raise ValueError("Weights must not be negative")
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _document_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return [doc_id, col("source"), xxhash64("text").alias("text_hash")]


def _compute_document_sizes(docs: DataFrame, base_rate: Column | None) -> DataFrame:
    size = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long").alias("size")
    )
    filled_rate = nanvl(coalesce(lit(base_rate), lit(1.0)), lit(1.0))
    clamped_rate = least(greatest(filled_rate, lit(0.001)), lit(1000.0)).alias(
        "base_rate"
    )
    return docs.select(*_document_key_columns(), size, clamped_rate)


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``source`` in a struct."""
    return df.withColumn("key", struct("source"))


def _compute_source_weights(strata: DataFrame, weights: Weights) -> DataFrame:
    sources = strata.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        ceil(F.sum("count") / _DOCUMENTS_PER_BUCKET).alias("lots"),
    )
    if callable(weights):
        weighted_sources = weights(sources)
    else:
        rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        schema = StructType.fromDDL("source string, weight double")
        weights_df = _with_source_key(
            create_literal_table(strata.sparkSession, schema, rows)
        ).drop("source")
        weighted_sources = _with_source_key(sources).join(weights_df, "key", "left")
    return weighted_sources.select(
        *sources.columns, zeroifnull("weight").cast("double").alias("weight")
    )


def _solve_multipliers(
    strata: DataFrame, sources: DataFrame, max_copies: int, staging: Staging
) -> DataFrame:
    """Solve for each source's ``multiplier`` within the bracket from ``low`` to ``high``."""
    target = col("target")
    saturation_sign = when(target == 0, -1).when(
        target == max_copies * col("source_size"), 1
    )
    initial_state = {
        "multiplier": zeroifnull(saturation_sign) * _SATURATION_LIMIT,
        "low": lit(-_SATURATION_LIMIT),
        "high": lit(_SATURATION_LIMIT),
        "solved": saturation_sign.isNotNull(),
    }
    duals = staging.table(
        _with_source_key(sources).drop("source", "weight").withColumns(initial_state)
    )
    for _ in range(_MAX_ITERATIONS):
        if duals.filter(~col("solved")).isEmpty():
            return duals
        duals, prev_duals = (
            staging.table(_newton_step(strata, duals, max_copies)),
            duals,
        )
        staging.drop(prev_duals)
    raise GaugeflowError(f"The mix did not converge in {_MAX_ITERATIONS} iterations")


def _newton_step(strata: DataFrame, duals: DataFrame, max_copies: int) -> DataFrame:
    """Update each multiplier to move the source's expected word count towards its target.

    Each document has one source, so the dual's Hessian is diagonal and sources update
    independently. Newton's method is applied to the log word count, which is nearly linear in the
    multiplier. A step that would leave the bracket falls back to bisection.
    """
    expected_words = col("count") * col("size") * col("rate")
    curvature = F.sum(when(col("rate") < max_copies, expected_words * col("size")))
    strata_rates = _with_duals(
        strata, duals.filter(~col("solved")), ["size", "base_rate"], max_copies
    )
    source_totals = strata_rates.groupBy("key").agg(
        F.sum(expected_words).alias("words"), curvature.alias("curvature")
    )

    words = col("words")
    target = col("target")
    multiplier = col("multiplier")
    solved = col("solved") | (F.abs(words - target) <= TOLERANCE * target)
    low = when(words < target, multiplier).otherwise(col("low"))
    high = when(words > target, multiplier).otherwise(col("high"))
    candidate = multiplier + try_divide((log(target) - log(words)) * words, "curvature")
    next_multiplier = when((low < candidate) & (candidate < high), candidate).otherwise(
        (low + high) / 2
    )
    updates = {
        "multiplier": when(solved, multiplier).otherwise(next_multiplier),
        "low": low,
        "high": high,
    }
    updated_duals = duals.join(source_totals, "key", "left").withColumns(
        updates | {"solved": solved}
    )
    return updated_duals.select(*duals.columns)


def _with_duals(
    df: DataFrame, duals: DataFrame, spread_by: list, max_copies: int
) -> DataFrame:
    """Join ``duals`` by source and compute each row's sampling ``rate`` from its multiplier."""
    uncapped_rate = col("base_rate") * exp(col("multiplier") * col("size"))
    is_eligible = (col("size") > 0) & (col("target") > 0)
    rate = when(is_eligible, least(uncapped_rate, lit(float(max_copies)))).otherwise(
        0.0
    )
    joined = lookup_join(_with_source_key(df), duals, ["key"], spread_by=spread_by)
    return joined.withColumn("rate", rate)


def _round_rates_by_bucket(doc_rates: DataFrame) -> DataFrame:
    """Hash each source into buckets of bounded size and round each bucket's rates independently."""

    def round_buckets(batch, offsets):
        sizes, rates, draws = (
            batch[name].to_numpy() for name in ("size", "rate", "draw")
        )
        buckets = (slice(start, stop) for start, stop in pairwise(offsets))
        copies = [
            round_rates(sizes[bucket], rates[bucket], draws[bucket])
            for bucket in buckets
        ]
        yield dict(zip(batch.schema.names, batch.columns)) | {
            "copies": np.concatenate(copies)
        }

    bucket_id = xxhash64("source", pmod(xxhash64(*_ROW_COLUMNS), col("lots"))).alias(
        "lot"
    )
    draw = uniform(lit("round"), *_ROW_COLUMNS).alias("draw")
    bucketed = doc_rates.select(
        *_ROW_COLUMNS, "source_size", "target", "rate", bucket_id, draw
    )
    return map_groups(bucketed, "lot", round_buckets, _PLAN_SCHEMA)


def round_rates(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round each rate down or up, keeping the total word count close to its expected value.

    Documents are ordered by Rosén's Pareto sampling on the fractional parts of their rates, and
    each is rounded up if it fits the remaining word budget. The error is at most half the size of
    the largest document.
    """
    copies = np.floor(rates).astype(np.int32)
    fractions = rates - copies
    fractional_rows = np.flatnonzero(fractions > 0)
    draw = draws[fractional_rows]
    fraction = fractions[fractional_rows]
    rank = np.log(draw) - np.log1p(-draw) - np.log(fraction) + np.log1p(-fraction)
    order = fractional_rows[np.argsort(rank)]
    remaining_words = float(sizes[order] @ fractions[order])
    skipped_rows = []
    for row, size in zip(order.tolist(), sizes[order].tolist()):
        if size <= remaining_words:
            copies[row] += 1
            remaining_words -= size
        else:
            skipped_rows.append(row)
    smallest_row = min(skipped_rows, key=sizes.__getitem__, default=None)
    if smallest_row is not None and sizes[smallest_row] < 2 * remaining_words:
        copies[smallest_row] += 1
    return copies
