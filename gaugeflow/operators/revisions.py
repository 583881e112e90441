"""How readings change from fetch to fetch: merging, comparing and looking back."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from gaugeflow.functions.aggregates import has_multiple_values
from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.layout import (
    STORAGE_ORDER,
    repartition_by_key_ranges,
    aggregate_in_storage_order,
)
from gaugeflow.operators.readings import (
    drop_incomplete_readings,
    recency_rank,
    latest_row_aggregates,
)
from gaugeflow.operators.sequences import (
    quantile_block,
    number_rows,
    with_bounded_window,
)
from gaugeflow.schemas import POOL_SCHEMA, READING_KEY_COLUMNS
from gaugeflow.sources.scratch import materialize

# What a merge did to a reading.
INSERTED = "inserted"
REVISED = "revised"
UNCHANGED = "unchanged"


def compact(pool: DataFrame) -> DataFrame:
    """The winning row of every reading, with the number of fetches that gave it as ``versions``.

    The rows come in storage order. The one shuffle and sort that this takes also bring each
    reading's versions together, so nothing is aggregated.
    """
    by_seq = Window.partitionBy(*STORAGE_ORDER, "_range").orderBy("seq")
    winning = {
        name: max_by(name, recency_rank(pool)).over(by_seq)
        for name in ("value", "fetched_at")
    }
    marks = {"versions": dense_rank().over(by_seq), "later": lead(lit(1)).over(by_seq)}
    return (
        repartition_by_key_ranges(drop_incomplete_readings(pool), keys=pool)
        .withColumns(winning | marks)
        .filter(col("later").isNull())
        .select(
            *READING_KEY_COLUMNS,
            "value",
            "seq",
            "fetched_at",
            col("versions").cast("long"),
        )
        .sortWithinPartitions(*STORAGE_ORDER)
    )


def upsert(pool: DataFrame, batch: DataFrame) -> DataFrame:
    """The winning rows of a pool and a batch of new rows, which wins at equal ``seq``.

    ``change_kind`` says whether the batch inserted a reading, revised it or left it unchanged.
    The rows come in storage order, whose ranges follow from the key columns of both tables.
    """
    rows = pool.select(*POOL_SCHEMA.names, lit(False).alias("appended")).unionByName(
        batch.select(*POOL_SCHEMA.names, lit(True).alias("appended"))
    )
    earlier = max_by("value", when(~col("appended"), col("seq"))).alias("earlier")
    merged = aggregate_in_storage_order(
        drop_incomplete_readings(rows),
        [*latest_row_aggregates(rows), earlier],
        keys=rows,
    )
    return merged.withColumn("change_kind", change_kind()).drop("earlier")


def count_changes(before: DataFrame, after: DataFrame, per: Sequence[str]) -> DataFrame:
    """Count the readings of ``after`` that are ``added``, ``revised`` or ``unchanged``."""
    key = list(dict.fromkeys([*per, *READING_KEY_COLUMNS]))
    kind = change_kind()
    return (
        after.join(before.select(*key, col("value").alias("earlier")), key, "left")
        .groupBy(*per)
        .agg(
            count_if(kind == INSERTED).alias("added"),
            count_if(kind == REVISED).alias("revised"),
            count_if(kind == UNCHANGED).alias("unchanged"),
        )
    )


def change_kind() -> Column:
    """How a reading's ``value`` relates to its ``earlier`` one. NaN equals NaN."""
    return (
        when(col("earlier").isNull(), INSERTED)
        .when(col("earlier") != col("value"), REVISED)
        .otherwise(UNCHANGED)
    )


def get_readings_as_of(pool: DataFrame, known_at: datetime) -> DataFrame:
    """The readings as they were known at a past moment, beside their ``current_value``."""
    known_seq = when(col("fetched_at") <= timestamp_ntz_lit(known_at), col("seq"))
    return (
        drop_incomplete_readings(pool)
        .groupBy(*READING_KEY_COLUMNS)
        .agg(
            max_by("value", known_seq).alias("value"),
            F.max(known_seq).alias("seq"),
            max_by("value", "seq").alias("current_value"),
        )
        .filter(col("seq").isNotNull())
        .withColumn("revised_since", col("value") != col("current_value"))
    )


def get_value_changes(pool: DataFrame) -> DataFrame:
    """One row for each fetch that changed a reading's value, numbered per reading.

    Few readings ever change, so an aggregate finds those first and only their rows are ordered.
    """
    rows = drop_incomplete_readings(pool).select(*POOL_SCHEMA.names)
    changed = (
        rows.groupBy(*READING_KEY_COLUMNS)
        .agg(has_multiple_values("value").alias("changed"))
        .filter("changed")
        .select(*READING_KEY_COLUMNS)
    )
    history = lookup_join(
        rows, materialize(changed), READING_KEY_COLUMNS, "left_semi", spread_by=["seq"]
    )
    history = materialize(history.distinct())
    block = quantile_block(history, "seq")

    def with_old_value(versions: DataFrame, window: WindowSpec) -> DataFrame:
        return versions.withColumn("old_value", lag("value").over(window))

    steps = with_bounded_window(
        history, READING_KEY_COLUMNS, "seq", block, reach=1, derive=with_old_value
    )
    steps = materialize(steps.filter(col("old_value") != col("value")))
    return number_rows(steps, READING_KEY_COLUMNS, "seq", block).select(
        *READING_KEY_COLUMNS,
        "seq",
        "fetched_at",
        "old_value",
        col("value").alias("new_value"),
        col("number").alias("revision_no"),
        (col("number") == col("length")).alias("is_latest"),
    )
